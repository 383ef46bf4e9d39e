"""Corpus operators against plain-Python versions, on made-up rows that include nulls, blanks, copies and long texts."""

import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

import corpus_pipeline
from changelane.llm import counts, fingerprints, jobs, mixing, neighbours, packing, quality, simhash, substrings, suffixes, warc
from changelane.llm.components import components
from changelane.llm.fm_index import FmIndex
from changelane.session import checkpoint_root, new_work_dir, stored

SCHEMA = "doc_id long, text string, source string, n_tokens long, kept string, score double"


def made_up_texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    shared = prose(80)
    texts = [None, "", " \n\t ", "One", "one", "two words", "Of " * 130, "a b 　 c\u0085 <|endoftext|>  d's\n\n x"]
    texts += [prose(rng.randint(5, 200)) for _ in range(12)]
    texts += [prose(40) + " " + shared + "\n" + prose(20), shared.replace(" ", "\n"), prose(30) + " " + shared]
    texts += [texts[12]] * 5 + [texts[12] + " more", prose(6000)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], 7, "x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(texts, name="byte_bpe_50k.json"):
    library = Tokenizer.from_file(jobs.tokenizer_file(name))
    return [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_the_library(spark, docs, texts, none, name):
    cache = new_work_dir(spark, "test")
    for _ in range(2):  # the second run finds every digest
        got = {r.doc_id: r.n_tokens for r in counts.count_tokens(docs, jobs.tokenizer_file(name), cache).collect()}
        assert got == {i: len(x) for i, x in enumerate(library_ids(texts, name))}
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts})
    assert counts.count_tokens(none, jobs.tokenizer_file(name), cache).count() == 0


def test_packing_is_an_exact_cover(docs, texts, none):
    rows = packing.pack(docs.union(docs.where("doc_id = 9")), jobs.tokenizer_file(), length=256).collect()
    ids = [x + [0] for x in library_ids(texts)]
    for r in rows:
        assert zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
    assert sum(r.length for r in rows) == sum(map(len, ids)) + len(ids[9])
    place = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == place.get(r.sequence_id, 0)
        place[r.sequence_id] = r.offset + r.length
    assert max(place.values()) <= 256 and len(place) <= math.ceil(sum(place.values()) / 256) + 2
    assert packing.pack(none, jobs.tokenizer_file()).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    capacity = np.array([[100.0], [4.0], [5000.0 * 2]])
    bins = packing.best_fit(lengths, capacity, np.ones((3, 1)), rule)
    for b in np.unique(bins):
        held = lengths[bins == b]
        assert held.sum() <= 100 and len(held) <= 4 and (held**2).sum() <= 10000


def plain_cover(texts, n):
    rows = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + n]) for w in rows for i in range(len(w) - n + 1))
    marks = []
    for w in rows:
        mark = [False] * len(w)
        for i in range(len(w) - n + 1):
            if seen[tuple(w[i : i + n])] > 1:
                mark[i : i + n] = [True] * n
        marks.append(mark)
    return rows, marks


@pytest.mark.parametrize("sizes", [{}, {"crowded": 2, "shard_passages": 3}])
def test_substring_removal_equals_plain_windows(docs, texts, none, sizes):
    rows, marks = plain_cover(texts, 35)
    for r in substrings.remove_repeats(docs, window=35, **sizes).collect():
        assert (r.n_words, r.n_removed) == (len(rows[r.doc_id]), sum(marks[r.doc_id]))
        assert r.kept.encode() == b" ".join(w for w, m in zip(rows[r.doc_id], marks[r.doc_id], strict=True) if not m)
        assert r.score == 0.5
    assert substrings.remove_repeats(none).count() == 0


def shuffle_files(spark):
    held = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {name for name in held.split("\n") if "/shuffle_" in name}


def test_stored_rows_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test")
    until = time.time() + 20
    while shuffle_files(spark) - before and time.time() < until:  # Spark deletes them in the background
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert {r["k"]: r["count"] for r in rows.collect()} == {k: 143 if k < 6 else 142 for k in range(7)}


def test_texts_are_joined_after_the_search_for_repeats(docs):
    last_job = substrings.remove_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" not in last_job and "passage#" not in last_job


@pytest.mark.parametrize("sizes", [{}, {"crowded": 2, "shard_passages": 3}])
def test_passages_take_no_disk_when_texts_are_joined(spark, docs, sizes):
    folder = Path(checkpoint_root(spark).removeprefix("file:"), "changelane")
    before = set(folder.glob("*"))
    substrings.remove_repeats(docs, **sizes)
    left = {path.name.rpartition("-")[0] for path in set(folder.glob("*")) - before}
    assert left <= {"repeated-runs", "anchor-sizes", "repeated-spans"}


def test_index_finds_repeats_of_any_length():
    rng = np.random.default_rng(2)
    rows = [rng.integers(1, 4, rng.integers(5, 40)) for _ in range(60)]
    text = np.concatenate([np.append(r, 0) for r in rows])
    last = np.flatnonzero(text == 0) - 1
    first = np.append(0, last[:-1] + 2)
    which, a, b = FmIndex(text).repeats(text, first, last, 9)
    got, want = np.zeros(len(text), bool), np.zeros(len(text), bool)
    for x, y in zip(a, b, strict=True):
        got[x : y + 1] = True
    windows = {i: tuple(text[i : i + 9]) for f, e in zip(first, last, strict=True) for i in range(f, e - 7)}
    seen = Counter(windows.values())
    for i, w in windows.items():
        if seen[w] > 1:
            want[i : i + 9] = True
    assert (got == want).all() and want.any() and len(which)


def test_shared_passages_are_found_in_every_copy(docs, texts, none):
    _, marks = plain_cover(texts, 50)
    got = [[False] * len(m) for m in marks]
    for r in suffixes.repeated_passages(docs).collect():
        got[r.doc_id][r.start : r.end] = [True] * r.n_words
    assert got == marks
    assert suffixes.repeated_passages(none).count() == 0


def test_passages_are_found_beside_longer_matches_on_either_side(spark):
    """Every text shares more than 50 words with the first; others share more of one side and too little in all."""
    shared = [f"w{i}" for i in range(51)]
    rows = [" ".join(["a", *shared, "b"]), " ".join(["c", *shared, "d"])]
    for n in range(1, 25):
        rows.append(" ".join([f"x{n}", *shared[n + 2 :], "b", f"y{n}"]))
        rows.append(" ".join([f"z{n}", "c", *shared[: 49 - n], f"v{n}"]))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: (r.start, r.end) for r in suffixes.repeated_passages(docs).collect()}
    assert found[0] == found[1] == (1, 52)


def test_passages_around_crowded_anchors_are_the_same(spark, docs):
    for rows in (docs, docs.union(docs.select(F.col("doc_id") + 1000, F.concat(F.lit("z "), "text"), *docs.columns[2:]))):
        few, many = ({tuple(r) for r in suffixes.repeated_passages(rows, crowded=n).collect()} for n in (1, 50_000))
        assert few == many != set()


def test_passages_of_just_the_least_length_are_found(spark):
    """Two texts share 50 words; the others share 49 of them and sort in between."""
    rows = []
    for group in range(30):
        w = [f"w{group}-{i}" for i in range(50)]
        rows += [" ".join(r) for r in (["a", *w, "b"], ["e", *w, "d"], ["x", *w[1:], "c"], ["c", *w[:49], "z"])]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {(r.doc_id, r.start, r.end) for r in suffixes.repeated_passages(docs).collect()}
    assert found == {(i, 1, 51) for i in range(120) if i % 4 < 2}


def test_overlapping_passages_shared_with_different_texts_are_found(spark):
    """The first of three texts shares 60 words with the second and, 20 words on, 55 with the third."""
    rows = []
    for group in range(30):
        w = [f"w{group}-{i}" for i in range(75)]
        rows += [" ".join(["a", *w, "b"]), " ".join(["c", *w[:60], "d"]), " ".join(["e", *w[20:], "f"])]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {(r.doc_id, r.start, r.end) for r in suffixes.repeated_passages(docs).collect()}
    assert found == {(i, 1, [76, 61, 56][i % 3]) for i in range(90)}


def test_passages_that_repeat_within_themselves_are_found(spark):
    for period in (1, 2, 3, 7):
        text = " ".join(["a", *(f"p{i % period}" for i in range(66)), "b"])
        docs = spark.createDataFrame([(0, text)], "doc_id long, text string")
        assert [(r.start, r.end) for r in suffixes.repeated_passages(docs).collect()] == [(1, 67)]


def test_simhash_groups_equal_plain_comparison(docs, texts, none):
    def bits(text):
        words = bytes(text or "", "utf-8").lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    want = [bits(t) for t in texts]
    group = list(range(len(want)))
    for _ in want:
        group = [min(group[j] for j, b in enumerate(want) if (a ^ b).bit_count() <= 2) for a in want]
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in rows} == dict(enumerate(zip(want, group, strict=True)))
    assert simhash.near_duplicates(none).count() == 0


def test_one_document_of_each_group_is_kept_under_any_id(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(40)) for c in "abcd")
    rows = [(None, one), (None, two), (5, three), (5, four), (5, four), (7, four), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(None, one), (None, two), (5, three), (5, four)])


def test_crowded_fingerprints_are_all_compared(spark):
    base = 0x0123456789ABCDEF
    values = [base ^ (1 << a) ^ (1 << b) for a in range(0, 64, 3) for b in range(a, 64, 5)] + [base ^ 0xFFFF, 5]
    prints = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    roots = {r.node % (1 << 64): r.root for r in components(simhash.link(prints, 2, crowded=10)).collect()}
    left, groups = set(values), 0
    while left:
        reach = [left.pop()]
        for v in reach:
            near = {w for w in left if (v ^ w).bit_count() <= 2}
            left -= near
            reach += near
        assert len({roots.get(v, v) for v in reach}) == 1
        groups += 1
    assert groups > 1


def test_fingerprints_keep_the_winnowing_guarantee(docs, texts):
    marks = fingerprints.winnow(F.col("text"))
    rows = {r.doc_id: r for r in docs.select("doc_id", fingerprints.hashes(marks).alias("h"), fingerprints.places(marks).alias("p")).collect()}
    assert rows[0].h == rows[1].h == rows[2].h == [] and rows[12].h == rows[24].h
    assert len(set(rows[20].h) & set(rows[21].h) & set(rows[22].h)) >= (80 - 11) // 8
    for i, t in enumerate(texts):
        assert all(b - a <= fingerprints.WINDOW for a, b in zip(rows[i].p, rows[i].p[1:], strict=False))
        assert all(p < max(1, len((t or "").split())) for p in rows[i].p)


@pytest.mark.parametrize("parts", [1, 7])
def test_every_row_meets_the_next(docs, texts, parts):
    rows = fingerprints.with_next(docs.select("doc_id", "text"), ["doc_id"], parts).collect()
    assert {r.doc_id: r.next.doc_id for r in rows} == {i: (i + 1) % len(texts) for i in range(len(texts))}


def test_mix_comes_near_its_targets(spark, none):
    rng = random.Random(3)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 20), [None, "a", "b", "c"][min(3, rng.randrange(7))]) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs, rows_per_block=50).collect()
    assert len(got) == 600 and all(0 <= r.copies <= 3 for r in got)
    assert sorted(got) == sorted(mixing.mix(docs.repartition(5), rows_per_block=50).collect())
    total = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    for source, target in targets.items():
        assert sum(r.copies * r.size for r in got if r.source == source) == pytest.approx(target, rel=0.05)
    assert mixing.mix(none).count() == 0


def test_archives_round_trip(spark):
    page = "<p>é" + "x" * 300
    html = {1: "short", 2: page, 3: None, 4: page, 5: "short", 6: "\r\n\r\nWARC/1.1\r\n" * 40, 0: page}
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://made.up/{i}\n", h, 1) for i, h in html.items()], "page_id long, url string, html string, chunk int")
    folder = new_work_dir(spark, "warc")
    got = {r.page_id: r for r in warc.archived_pages(pages, folder).collect()}
    for i, h in html.items():
        payload = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 0) if i in (2, 4) else ("response", None))
    chunks = warc.read_archives(warc.write_archives(pages, folder), chunk_bytes=100).where("page_id = 6").orderBy("chunk").collect()
    assert b"".join(bytes(c.data) for c in chunks).decode() == html[6] and len(chunks) > 5
    assert warc.archived_pages(pages.limit(0), folder).count() == 0


def test_neighbours_reach_the_exact_ones(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 12)).round(3)
    x[100:400] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] + [1.0] * 11)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), list_size=40).collect()
    x = x.astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = (unit @ unit[q]).round(12)
        score[q] = -2
        hits += len({r.vec_id for r in got if r.query_id == q} & set(np.lexsort((np.arange(1500), -score))[:5]))
    assert len(got) == 150 and hits >= 0.9 * 150
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 150] == [7, 100, 101, 102, 103]


def test_neighbours_are_found_among_many_lists(spark):
    """Vectors without clusters, whose neighbours lie in lists all over, and vectors in tight clusters."""
    rng = np.random.default_rng(6)
    loose = rng.normal(size=(6000, 48))
    tight = np.repeat(rng.normal(size=(300, 48)), 20, axis=0) + 0.1 * rng.normal(size=(6000, 48))
    for x in (loose, tight):
        vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        got = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), list_size=20).collect()
        unit = x / np.linalg.norm(x, axis=1, keepdims=True)
        score = unit[::50] @ unit.T
        score[np.arange(120), np.arange(0, 6000, 50)] = -2
        want = {(50 * q, int(i)) for q, near in enumerate(np.argsort(-score, axis=1)[:, :5]) for i in near}
        assert len(want & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(want)


def test_repeated_vectors_take_one_place(spark):
    x = np.random.default_rng(8).normal(size=(60, 6)).tolist()
    x[9] = x[3]
    once = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>")
    often = once.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(7)))).drop("n")
    want, got = (sorted(map(tuple, neighbours.nearest(v, v.where("vec_id < 10")).collect())) for v in (once, often))
    assert len(want) == 50 and [r[:3] for r in got] == [r[:3] for r in want]


def test_neighbours_in_the_smallest_tables(spark):
    schema = "vec_id long, embedding array<float>, list int, part string"
    rows = [(1, [1.0, 0.0], 5, "a"), (2, [0.0, 2.0], None, None), (3, [3.0, 0.0], 5, "b")]
    for n, want in ((0, []), (1, []), (3, [(1, 1, 3, 1.0), (1, 2, 2, 0.0)])):
        vectors = spark.createDataFrame(rows[:n], schema)
        assert sorted(map(tuple, neighbours.nearest(vectors, vectors.where("vec_id = 1")).collect())) == want
        assert neighbours.nearest(vectors, vectors.where("vec_id = 7")).count() == 0


def test_quality_separates_held_out_documents(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").withColumn("held_out", jobs.held_out())
    rows = jobs.quality_scores(spark, mid_dir).join(labels.drop("held_out"), "doc_id").where("held_out").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum(g > b for g in good for b in bad) / (len(good) * len(bad)) > 0.97
    assert sum(r.predicted for r in rows if r.quality) / len(good) > 0.95


def test_quality_scores_odd_texts(spark, docs, texts, none):
    width = quality.line_features(np.zeros(0, np.uint8), np.array([0, 0]))[0].shape[1]
    model = quality.Chain(np.linspace(-1, 1, width), np.array([[0.5, 0], [0, 0.5]]))
    scores = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values()) and scores[0] == scores[1]
    assert quality.score(none, model).count() == 0 and quality.keep(docs, model, 0.0).columns == docs.columns


def test_tokenizer_units_never_cross_rows():
    texts = ["a ", " b", "", "\n", "c"]
    ids, offsets = packing.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == library_ids(texts)
