"""Streaming jobs over several micro-batches of made-up landed events."""

import datetime as dt
import json

from pyspark.sql import functions as F

from changelane.operators.keys import with_keys
from changelane.session import new_work_dir
from changelane.sources.config import CRM_KEY_RULES
from changelane.sources.tables import CHANGE_LOG_SCHEMA, read_change_log_stream
from changelane.streaming import reports as SR

T0 = dt.datetime(2026, 6, 1, 0, 0, 0)


def _event(file, pos, ts, sid):
    # Made-up change event of one student row.
    return json.dumps({"op": "u", "ts_ms": ts, "source": {"db": "crm", "table": "crm_student", "file": file,
                                                          "pos": pos, "row": 0, "ts_ms": ts - ts % 1000},
                       "after": {"id": sid}}, separators=(",", ":"))


def _land(spark, folder, rows):
    spark.createDataFrame(rows, CHANGE_LOG_SCHEMA).coalesce(1).write.parquet(folder)


def _batches(spark, landing):
    # Made-up landed rows in three arrival batches, including deliberately corrupted text ("{bad").
    a = [(1, T0, _event("mysql-bin.000001", 10, 1000, 7)),
         (2, T0, "{bad"),
         (2, T0, "{bad"),
         (3, T0 + dt.timedelta(minutes=5), _event("mysql-bin.000001", 20, 2000, 8))]
    b = [(4, T0 + dt.timedelta(hours=1), _event("mysql-bin.000001", 10, 9000, 7)),   # replay of seq 1 within 24 h
         (5, T0 + dt.timedelta(hours=2), _event("mysql-bin.000001", 30, 3000, 7)),
         (6, T0 + dt.timedelta(hours=2), "{bad")]
    c = [(7, T0 + dt.timedelta(days=3), _event("mysql-bin.000001", 20, 99000, 8)),  # replay of seq 3 after 3 days
         (8, T0 + dt.timedelta(days=3), _event("mysql-bin.000001", 30, 3000, 7))]   # exact copy of seq 5's event
    for i, rows in enumerate((a, b, c)):
        _land(spark, f"{landing}/part={i}", rows)
    return a + b + c


def test_running_key_counts_equal_batch_counts_across_restart(spark):
    work = new_work_dir(spark, "test_stream_counts")
    rows = _batches(spark, f"{work}/landing")
    for _ in range(2):  # the second start finds nothing new and must not change the counts
        stream = read_change_log_stream(spark, f"{work}/landing", max_files_per_trigger=1)
        SR.run_update_stream(spark, SR.key_counts(stream, CRM_KEY_RULES), f"{work}/out", f"{work}/ck")
    got = {r.key: r.events for r in SR.read_latest(spark, f"{work}/out", ["key"]).collect()}
    batch = with_keys(spark.createDataFrame(rows, CHANGE_LOG_SCHEMA), CRM_KEY_RULES)
    want = {r.key: r["count"] for r in batch.groupBy("key").count().collect()}
    assert got == want


def test_stream_ordered_batches_laws(spark, odd_dir):
    from collections import Counter, defaultdict

    from changelane.plans import jobs
    from tests import brute

    out = jobs.stream_ordered_batches_job(spark, odd_dir).collect()
    want = Counter((r.seq, r.key, r.value) for r in jobs.assign_keys_job(spark, odd_dir).collect())
    assert Counter((r.seq, r.key, r.value) for r in out) == want
    home, runs = {}, defaultdict(list)
    for r in out:
        assert home.setdefault(r.key, r.partition) == r.partition
        runs[(r.batch_id, r.partition)].append(r)
    for rs in runs.values():
        rs.sort(key=lambda r: r.offset)
        assert [r.offset for r in rs] == list(range(len(rs)))
        last = {}
        for r in rs:
            k = brute.log_order_key(r.seq, brute.parse(r.value))
            assert last.get(r.key, k) <= k
            last[r.key] = k
