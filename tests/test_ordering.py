"""Ordering, replay removal, compaction and audits against plain-Python versions."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from changelane.operators.keys import with_keys
from changelane.operators.ordering import drop_replays, key_ordered_partitions, per_key_order_audit
from changelane.operators.state import compacted_latest
from changelane.plans import jobs
from changelane.session import stored
from changelane.sources.config import CRM_KEY_RULES
from tests import brute
from tests.conftest import DATA_DIR


def _keyed_rows(spark, base):
    log = jobs.change_log(spark, base)
    return [(r.seq, r.key, r.value) for r in with_keys(log, CRM_KEY_RULES).select("seq", "key", "value").collect()]


def test_key_ordered_partitions_laws(spark, odd_dir):
    out = key_ordered_partitions(jobs.change_log(spark, odd_dir), CRM_KEY_RULES, 12).collect()
    rows = _keyed_rows(spark, odd_dir)
    assert Counter((r.seq, r.key, r.value) for r in out) == Counter(rows)
    parts = defaultdict(set)
    by_part = defaultdict(list)
    for r in out:
        parts[r.key].add(r.partition)
        by_part[r.partition].append(r)
    assert all(len(p) == 1 for p in parts.values())
    for p, rs in by_part.items():
        rs.sort(key=lambda r: r.offset)
        assert [r.offset for r in rs] == list(range(len(rs)))
        last = {}
        for r in rs:
            k = brute.log_order_key(r.seq, brute.parse(r.value))
            assert last.get(r.key, k) <= k
            last[r.key] = k


def test_replay_dedup_matches_brute_force(spark, odd_dir):
    keyed = with_keys(jobs.change_log(spark, odd_dir), CRM_KEY_RULES)
    got = Counter((r.seq, r.key, r.value) for r in drop_replays(keyed).collect())
    best = {}
    want = Counter()
    for seq, key, value in _keyed_rows(spark, odd_dir):
        g = brute.replay_group(brute.parse(value))
        if g is None:
            want[(seq, key, value)] += 1
        elif g not in best or seq < best[g][0]:
            best[g] = (seq, key, value)
    want.update(best.values())
    assert got == want


def test_compacted_latest_matches_brute_force(spark, odd_dir):
    got = {r.key: (r.events, r.seq, r.value) for r in compacted_latest(jobs.change_log(spark, odd_dir), CRM_KEY_RULES).collect()}
    groups = defaultdict(list)
    for seq, key, value in _keyed_rows(spark, odd_dir):
        groups[key].append((brute.log_order_key(seq, brute.parse(value)), seq, value))
    want = {k: (len(v), max(v)[1], max(v)[2]) for k, v in groups.items()}
    assert got == want


def test_order_audit_matches_brute_force_with_tiny_chunks(spark, small_dir):
    # Chunks of 7 landing offsets force the seam stitching across many chunks.
    got = {r.key: (r.positioned, r.inversions) for r in per_key_order_audit(jobs.change_log(spark, small_dir), CRM_KEY_RULES, chunk=7).collect()}
    seqs = defaultdict(dict)
    for seq, key, value in _keyed_rows(spark, small_dir):
        p = brute.order_position(brute.parse(value))
        if p:
            seqs[key][seq] = p
    want = {}
    for key, m in seqs.items():
        ps = [m[s] for s in sorted(m)]
        inv = sum(1 for a, b in zip(ps, ps[1:]) if b < a)
        if inv:
            want[key] = (len(ps), inv)
    assert got == want


def test_partition_balance_sums(spark, small_dir):
    out = jobs.partition_balance_job(spark, small_dir)
    assert out.agg(F.sum("events")).first()[0] == jobs.change_log(spark, small_dir).count()


def test_replica_matches_brute_force(spark, odd_dir):
    rules = {r.table for r in CRM_KEY_RULES}
    best = {}
    for r in jobs.change_log(spark, odd_dir).select("seq", "value").collect():
        o = brute.parse(r.value)
        s = brute.src(o)
        p = brute.order_position(o)
        if not s or s.get("db") != "crm" or s.get("table") not in rules or p is None:
            continue
        a, b = o.get("after"), o.get("before")
        img = a if isinstance(a, dict) else b if isinstance(b, dict) else None
        if img is None or img.get("id") is None:
            continue
        k = (s["table"], brute._text(img["id"]))
        cand = ((p, r.seq), o.get("op"), img, s.get("file"))
        if k not in best or cand[0] > best[k][0]:
            best[k] = cand
    want = {}
    for (t, rid), ((p, _), op, img, f) in best.items():
        if op != "d":
            want[(t, rid)] = ({m: None if v is None else brute._text(v) for m, v in img.items()}, f, p[1], p[2])
    got = {(r.table_name, r.row_id): (dict(r.image), r.file, r.pos, r.row) for r in jobs.replica_upsert_job(spark, odd_dir).collect()}
    assert got == want


def test_entity_history_matches_brute_force(spark, odd_dir):
    from changelane.operators.state import entity_history

    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = entity_history(jobs.change_log(spark, odd_dir), CRM_KEY_RULES).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    by_seq = {}
    for seq, key, value in _keyed_rows(spark, odd_dir):
        by_seq[seq] = (key, value)
    groups = defaultdict(list)
    for seq, (key, value) in by_seq.items():
        groups[key].append((brute.log_order_key(seq, brute.parse(value)), seq))
    want = {}
    for key, items in groups.items():
        for i, (_, seq) in enumerate(sorted(items)):
            want[(key, i)] = (len(items), seq)
    assert {(r.key, r.ordinal): (r.events, r.seq) for r in got} == want
    assert len(got) == len(want)


def test_capture_lag_quantiles_within_rank_tolerance(spark, mid_dir):
    import bisect

    lags = defaultdict(list)
    for r in jobs.change_log(spark, mid_dir).select("landed_at", "value").collect():
        o = brute.parse(r.value)
        s = brute.src(o)
        if not s or s.get("table") is None or not isinstance(s.get("ts_ms"), int) or isinstance(s.get("ts_ms"), bool):
            continue
        landed_ms = (r.landed_at - brute.EPOCH) // brute.MILLISECOND
        lags[s["table"]].append((landed_ms - s["ts_ms"]) / 1000.0)
    out = {r.table_name: r for r in jobs.capture_lag_quantiles_job(spark, mid_dir).collect()}
    assert set(out) == set(lags)
    for t, vals in lags.items():
        vals.sort()
        r, n = out[t], len(vals)
        assert r.events == n and r.min_lag == vals[0] and r.max_lag == vals[-1]
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert lo < hi, (t, q)  # a value of the table
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1, (t, q)



@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_offsets_keep_every_row_of_a_larger_log(spark, coalesce):
    """Written in full: a count alone would not read the payload, and rows once went missing with it."""
    base = f"{DATA_DIR}/sf0.1"
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, coalesce)
    try:
        out = stored(jobs.key_ordered_partitions_job(spark, base), "test")
        rows = spark.read.parquet(f"{base}/change_log.parquet").count()
        per = out.groupBy("partition").agg(F.count("*").alias("n"), F.count_distinct("offset").alias("d"), F.max("offset").alias("m")).collect()
    finally:
        spark.conf.set(name, before)
    assert sum(r.n for r in per) == rows
    assert all(r.n == r.d == r.m + 1 for r in per)
