"""Delivery guarantees of the table sinks."""

import pytest
from pyspark.sql import functions as F

from changelane.session import new_work_dir
from changelane.sinks.tables import append_with_retry, read_committed, write_batch


def test_failed_batch_invisible_and_retry_replaces(spark):
    table = new_work_dir(spark, "test_exactly_once")
    a = spark.range(0, 5).withColumn("v", F.lit("a"))
    b = spark.range(5, 9).withColumn("v", F.lit("b"))
    assert write_batch(a, table, 0)

    def crash(_):
        raise RuntimeError("made-up crash before commit")

    with pytest.raises(RuntimeError):
        write_batch(b, table, 1, before_commit=crash)
    assert read_committed(spark, table).count() == 5
    assert write_batch(b, table, 1)
    assert not write_batch(b, table, 1)
    out = read_committed(spark, table)
    assert sorted(r.id for r in out.collect()) == list(range(9))


def test_append_with_retry_never_loses_rows(spark):
    path = new_work_dir(spark, "test_best_effort") + "/t"
    df = spark.range(10)
    calls = []

    def flaky(attempt):
        calls.append(attempt)
        if attempt == 1:
            raise OSError("made-up transient failure")

    assert append_with_retry(df, path, attempts=3, backoff_s=0, on_attempt=flaky) == 2
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(10))


def test_a_commit_folder_without_a_record_does_not_block_the_batch(spark, tmp_path):
    table = str(tmp_path / "table")
    (tmp_path / "table" / "_commits" / "batch_id=0").mkdir(parents=True)  # as a crash during the commit leaves it
    rows = spark.range(5)
    assert write_batch(rows, table, 0)
    assert not write_batch(rows, table, 0)
    assert read_committed(spark, table).count() == 5
