"""Late arrivals against a plain-Python count."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from changelane.operators import arrivals
from changelane.operators.arrivals import late_arrivals
from changelane.plans import jobs
from tests import brute


def _expected(rows):
    first = {}
    for seq, value in sorted(rows, key=lambda r: r[0]):
        o = brute.parse(value)
        p = brute.order_position(o)
        if p is None:
            continue
        db = brute.src(o).get("db")
        first.setdefault((db, p), seq)
    out = Counter()
    for seq, value in rows:
        o = brute.parse(value)
        p = brute.order_position(o)
        if p is None:
            continue
        db = brute.src(o).get("db")
        behind = sum(1 for (d, q), fs in first.items() if d == db and q > p and fs < seq)
        if behind:
            out[(seq, db, brute.src(o).get("file"), p[1], p[2], behind)] += 1
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_late_arrivals_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = jobs.change_log(spark, base)
    rows = [(r.seq, r.value) for r in log.select("seq", "value").collect()]
    got = Counter((r.seq, r.db, r.file, r.pos, r.row, r.behind) for r in late_arrivals(log).collect())
    assert got == _expected(rows)


def test_late_arrivals_with_tiny_chunks_and_buckets(spark, small_dir):
    # Chunks of 5 offsets and buckets of 500 positions force many prefix-table entries and seams.
    log = jobs.change_log(spark, small_dir)
    rows = [(r.seq, r.value) for r in log.select("seq", "value").collect()]
    got = Counter((r.seq, r.db, r.file, r.pos, r.row, r.behind) for r in late_arrivals(log, chunk=5, bucket=500).collect())
    assert got == _expected(rows)


def test_reversed_log_is_counted_like_any_other(spark):
    # Made-up events that land in reverse log order, without a database name.
    rows = [(n, f'{{"op":"c","source":{{"file":"bin.1","pos":{100 - n}}}}}') for n in range(100)]
    log = spark.createDataFrame(rows, "seq long, value string").selectExpr("*", "timestamp'2026-06-01' AS landed_at")
    assert {(r.seq, r.behind) for r in late_arrivals(log, chunk=7, bucket=9).collect()} == {(n, n) for n in range(1, 100)}


def test_running_counts_go_to_as_many_tasks_as_asked(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS g", "id AS s")
    counted = arrivals._running_count(rows, ["g"], F.floor(F.col("s") / 100), ["s"], F.lit(True), 7)
    assert counted.rdd.getNumPartitions() == 7
    assert {r.s: r.before for r in counted.collect()} == {i: i // 3 for i in range(1000)}
