"""Ranked search against a plain score of every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from changelane.llm import lexical

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranking(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    having = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, count in counted:
            m = 25 + 75 * count.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                        for t in terms(text) if t in count)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item_id, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def made_up(seed=4):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abÉé9Z", k=rng.randint(1, 4))) for _ in range(200)]
    common = vocabulary[:8]

    def prose(n):
        return " ".join(rng.choice(common if rng.random() < 0.6 else vocabulary) + rng.choice(["", ",", "-x", "_"]) for _ in range(n))

    docs = [(i, prose(rng.choice([1, 5, 30, 200]))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, " ,.;"), (503, docs[3][1]), (503, docs[3][1]), (None, docs[3][1]), (504, prose(20_000))]
    items = [(i, prose(rng.choice([1, 6, 25]))) for i in range(25)] + [(90, None), (91, "?!"), (92, docs[3][1]), (93, "nowhere"), (92, "a a a")]
    return docs, items


@pytest.mark.parametrize("bucket_size, most_terms", [(4096, 100_000), (16, 40)])
def test_ranking_equals_a_plain_score(spark, bucket_size, most_terms):
    docs, items = made_up()
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, item_id string, length long").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical.rank(frame, asked, k=10, most_terms=most_terms, bucket_size=bucket_size).collect()
    assert sorted(map(tuple, got)) == plain_ranking(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.rank(docs, items).count() == 0
    assert lexical.rank(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


def test_short_vectors_are_left_out_only_when_none_can_win(spark):
    docs = spark.createDataFrame([(i, "rare " * (i % 3 == 0) + f"common w{i} w{i + 1}") for i in range(300)], "doc_id long, text string")
    items = spark.createDataFrame([(0, "rare common")], "item_id long, text string")
    got = lexical.rank(docs, items, k=5).collect()
    assert sorted(r.doc_id for r in got) == [0, 3, 6, 9, 12]
