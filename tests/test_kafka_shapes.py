"""Kafka record mapping and producer settings (no broker needed)."""

import datetime as dt

from changelane.sinks.kafka import producer_options
from changelane.sources.kafka import OFFSET_BITS, _as_change_log


def test_topic_records_become_change_log_rows(spark):
    # Made-up records in the shape Spark's Kafka source returns.
    t = dt.datetime(2026, 6, 1, 0, 0, 0)
    rows = [(b"k1", b'{"op":"c"}', "crm_changes", 0, 5, t), (None, None, "crm_changes", 3, 7, t)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    out = _as_change_log(df)
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [
        ("seq", "bigint"), ("landed_at", "timestamp"), ("value", "string")]
    got = sorted((r.seq, r.value) for r in out.collect())
    assert got == [(5, '{"op":"c"}'), ((3 << OFFSET_BITS) + 7, None)]


def test_producer_options_keep_per_key_order():
    opts = producer_options("broker:9092")
    assert opts["kafka.acks"] == "all"
    assert opts["kafka.retries"] == "5"
    assert opts["kafka.max.in.flight.requests.per.connection"] == "1"
