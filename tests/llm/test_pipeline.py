"""Each stage of the corpus pipeline on made-up documents whose ids are null or repeat, and the pipeline as a whole."""

import random
from collections import Counter

import pytest

import corpus_pipeline as P
from changelane.llm import jobs, mixing

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id int, copies string, row_key int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 7))) for _ in range(400)]
    shared = " ".join(rng.choices(words, k=60))

    def row(i, text):
        return (rng.choice([None, 3, 3, i]), text, "en", rng.choice(["a", "b", None]), len(text or ""), i, "x", 0)

    rows = [row(i, " ".join(rng.choices(words, k=rng.randint(20, 90)))) for i in range(120)]
    rows += [row(200 + i, " ".join(rng.choices(words, k=20)) + " " + shared) for i in range(3)]
    return spark.createDataFrame([*rows, rows[0], rows[0], row(300, None), row(301, "")], COLUMNS).repartition(3).cache()


def test_mixing_takes_what_the_mix_says(spark, docs):
    mixed = P.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    key = "xxhash64(doc_id, source, text)"
    plan = mixing.mix(docs.selectExpr(f"{key} AS doc_id", "source", "text"))
    want = Counter()
    for r in plan.collect():
        want[r.doc_id] += r.copies
    assert Counter(r[0] for r in mixed.selectExpr(key).collect()) == +want
    assert P.mixed_sources(spark, docs.limit(0), "").count() == 0


def test_shared_passages_leave_and_other_texts_stay(spark, docs):
    left = P.without_shared_passages(spark, docs, "")
    assert left.columns == docs.columns
    before = {r.id: r for r in docs.collect()}
    for r in left.collect():
        text = before[r.id].text
        if r.id in (200, 201, 202):
            assert r.text == " ".join(text.split()[:20]) and r.n_chars == len(r.text)
        elif r.id == 0:
            assert r.text == ("" if len(text.split()) >= 35 else text)
        else:
            assert r == before[r.id]


def test_one_of_each_group_stays_and_columns_keep_their_names(spark, docs):
    kept = P.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    texts = Counter(r.text for r in kept.collect() if r.text)
    assert set(texts) == {r.text for r in docs.collect() if r.text} and texts.most_common(1)[0][1] == 1


def test_the_pipeline_keeps_good_documents(spark, small_dir):
    pieces = P.run(spark, small_dir)
    labels = jobs.table(spark, small_dir, "labels")
    packed = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    good = {r.doc_id for r in labels.where("quality = 1").collect()}
    bad = {r.doc_id for r in labels.where("quality = 0").collect()}
    assert packed and len(packed & bad) < 0.3 * len(bad) and len(packed & good) > 0.5 * len(good)
    assert pieces.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] <= 2048
