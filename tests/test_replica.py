"""The stored replica and the start with history, batch by batch on made-up and stored events."""

import json
import random

import pytest

from changelane.operators import state as S
from changelane.plans import jobs
from changelane.session import new_work_dir
from changelane.sinks.replica import merge_batch, read_replica
from changelane.sources.config import CRM_KEY_RULES
from changelane.streaming.start import deliver_with_history, load_or_save_mark
from tests.test_history import image_text, made_up_log, plain_events

SCHEMA = "seq long, landed_at timestamp, value string"


def plain_rows(log):
    rows = {}
    for key, events in plain_events(log).items():
        p, o, image = events[-1]
        if o.get("op") != "d":
            rows[key] = (image_text(image), o["source"]["file"], p[1], p[2])
    return rows


def shown(state):
    return {(r.table_name, r.row_id): (r.image, r.file, r.pos, r.row) for r in S.replica_view(state).collect()}


@pytest.fixture(scope="module")
def log():
    return made_up_log()


def test_any_batches_in_any_order_give_the_same_rows(spark, log):
    path = f"{new_work_dir(spark, 'test')}/replica"
    rows = list(log)
    random.Random(1).shuffle(rows)
    for i in range(4):
        changes = S.replica_changes(spark.createDataFrame(rows[i::4], SCHEMA), CRM_KEY_RULES)
        assert merge_batch(changes, path, i, buckets=5)
        assert not merge_batch(changes, path, i, buckets=5)  # tried again after its commit
    assert shown(read_replica(spark, path)) == plain_rows(log)
    # A batch without changes keeps every bucket, and one row's change rewrites one.
    assert merge_batch(changes.limit(0), path, 4, buckets=5)
    one = json.dumps({"op": "d", "source": {"db": "crm", "table": "crm_order", "file": "bin.000999", "pos": 1}, "before": {"id": 1}})
    merge_batch(S.replica_changes(spark.createDataFrame([(9999, None, one)], SCHEMA), CRM_KEY_RULES), path, 5, buckets=5)
    assert shown(read_replica(spark, path)) == {k: v for k, v in plain_rows(log).items() if k != ("crm_order", "1")}
    assert spark.read.parquet(f"{path}/rows").where("batch_id = 5").select("bucket").distinct().count() == 1


def test_streamed_and_batch_replicas_agree(spark, odd_dir):
    want = shown(S.merge_replica(None, S.replica_changes(jobs.change_log(spark, odd_dir), CRM_KEY_RULES)))
    got = jobs.stream_replica_upsert_job(spark, odd_dir).collect()
    assert {(r.table_name, r.row_id): (r.image, r.file, r.pos, r.row) for r in got} == want


def test_start_with_history(spark, log):
    work = new_work_dir(spark, "test")
    df = spark.createDataFrame(log, SCHEMA)
    mark = load_or_save_mark(spark, df.where("seq % 2 = 0 and seq < 400"), f"{work}/mark")
    delivered = [deliver_with_history(df, mark, CRM_KEY_RULES, f"{work}/table").collect() for _ in range(2)]
    assert sorted(delivered[0], key=str) == sorted(delivered[1], key=str)
    top = tuple(mark.first().mark)
    history = [r for r in log if r[0] < 5000 and position(r[2]) <= top]
    snapshot = {}
    for r in delivered[0]:
        if r.part == "snapshot":
            o = json.loads(r.value)
            assert o["op"] == "r" and o["source"]["snapshot"] == "true" and "before" not in o
            snapshot[o["source"]["table"], str(o["after"]["id"])] = image_text(o["after"])
    assert snapshot == {k: v[0] for k, v in plain_rows(history).items()}
    # The snapshot and the changes after it lead to the same rows as the whole log.
    rows = spark.createDataFrame([(r.seq, None, r.value) for r in delivered[0]], SCHEMA)
    assert shown(S.merge_replica(None, S.replica_changes(rows, CRM_KEY_RULES))) == plain_rows(log)


def position(value):
    s = json.loads(value)["source"]
    return int(s["file"].split(".")[1]), s["pos"], s["row"]
