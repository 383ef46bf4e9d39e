"""Models and samples against direct computation on small made-up inputs."""

import itertools
import math
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from changelane.llm import fingerprints, mixing, quality


def test_line_chances_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    model = quality.Chain(rng.normal(size=4), rng.normal(size=(2, 2)))
    features, first = rng.normal(size=(11, 4)), np.array([0, 5, 6, 11])
    good, steps = model.marginals(features, first)
    want_good, want_steps = np.zeros(11), np.zeros((2, 2))
    for a, b in itertools.pairwise(first):
        weights = {}
        for labels in itertools.product((0, 1), repeat=b - a):
            score = sum(features[a + i] @ model.weights for i, y in enumerate(labels) if y)
            weights[labels] = math.exp(score + sum(model.steps[x, y] for x, y in itertools.pairwise(labels)))
        total = sum(weights.values())
        for labels, weight in weights.items():
            want_good[a:b] += np.array(labels) * weight / total
            for step in itertools.pairwise(labels):
                want_steps[step] += weight / total
    assert np.allclose(good, want_good) and np.allclose(steps, want_steps)


def test_the_model_is_fitted_on_a_bounded_part_of_long_texts(spark):
    texts = [(i, ("a good plain line of words\n" if i % 2 else "## 77 %% 88 ##\n") * 700, i % 2) for i in range(8)] + [(8, None, 1), (9, "", 0)]
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(t[0], t[2]) for t in texts], "doc_id long, label int")
    for bound in (12, 8000):
        scores = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels, max_chains=bound)).collect()}
        assert all((scores[i] > 0.5) == bool(i % 2) for i in range(8))
    even = quality.fit(docs.limit(0), labels)
    assert [r.score for r in quality.score(docs, even).collect()] == pytest.approx([0.5] * 10)


def plain_winnow(words, gram=4, window=8):
    """The least hash of every window of k-grams, of equal ones the last, with its place."""
    hashes = []
    for i in range(len(words) - gram + 1):
        h = 42
        for word in words[i : i + gram]:
            h = xxh64_intdigest(word, h)
        h &= (1 << 40) - 1
        hashes.append((h - (1 << 40) if h >> 39 else h, -i))
    found = {min(hashes[i : i + window]) for i in range(len(hashes) - window + 1)}
    return sorted((-i, h & ((1 << 40) - 1)) for h, i in found)


def test_fingerprints_equal_plain_winnowing(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["a", "bé", "c", "dd"][:kinds], k=n)) for kinds in (1, 2, 4) for n in (11, 12, 40, 300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    chosen = fingerprints.winnow(rows["text"])
    for r in rows.select("text", fingerprints.places(chosen).alias("at"), fingerprints.hashes(chosen).alias("h")).collect():
        assert list(zip(r.at, r.h)) == plain_winnow(r.text.split())


def plain_targets(sizes, most=3.0):
    """Share all words by weight, hold sources at their limit, and share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    held, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in held]
        rest, shares = total - sum(held.values()), sum(weight[s] for s in free)
        over = {s: most * sizes[s] for s in free if rest * weight[s] / shares > most * sizes[s]}
        if not over:
            return held | {s: rest * weight[s] / shares for s in free}
        held |= over


@pytest.mark.parametrize("rows_per_block", [500_000, 40])
def test_copies_follow_one_running_sum_to_the_target(spark, rows_per_block):
    rng = random.Random(6)
    docs = [(i, rng.choice(["a", "b", "b", "b", "b", "B", "é", None]), "w " * rng.choice([0, 3, 9, 50])) for i in range(600)]
    rows = mixing.mix(spark.createDataFrame(docs, "doc_id long, source string, text string"), strata=1, rows_per_block=rows_per_block).collect()
    sizes = {}
    for _, source, text in docs:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    targets = plain_targets(sizes)
    assert {r.source: r.target for r in rows} == pytest.approx(targets)
    for source, target in targets.items():
        own = sorted((r for r in rows if r.source == source), key=lambda r: (-r.size, r.doc_id))
        rate = target / sizes[source]
        assert {r.copies for r in own} <= {math.floor(rate), math.ceil(rate)}
        if rows_per_block > len(docs):  # one block: documents run from large to small
            taken = list(itertools.accumulate(r.copies for r in own))
            low = max(t - k * rate for k, t in enumerate(taken, 1))
            high = min(t + 1 - k * rate for k, t in enumerate(taken, 1))
            assert max(low, 0) < min(high, 1) + 1e-9  # one offset explains every copy
