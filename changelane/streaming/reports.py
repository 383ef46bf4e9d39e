"""Running reports over the streamed log: native streaming aggregations.

Each report is a streaming ``groupBy`` whose state lives in the checkpoint's
state store.  In update mode every micro-batch emits the groups it changed;
``upsert_batch`` stores those rows exactly once per batch and
``read_latest`` returns, per group, the row of the newest committed batch --
the current value of the running aggregate.  Writes stay proportional to
what changed, never to the whole result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.functions import events as E
from changelane.operators.keys import with_keys
from changelane.sinks.tables import read_committed, write_batch
from changelane.sources.config import KeyRule


def key_counts(stream: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """Running count of events per business key."""
    return with_keys(stream, rules).groupBy("key").agg(F.count(F.lit(1)).alias("events"))


def trace_totals(stream: DataFrame) -> DataFrame:
    """Running per-table events, payload bytes and largest payload."""
    p = E.with_event(stream).select(E.source_table().alias("table_name"), E.utf8_length(F.col("value")).alias("b"))
    return p.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("events"), F.sum("b").alias("bytes"), F.max("b").alias("max_bytes")
    )


def capture_lag(stream: DataFrame) -> DataFrame:
    """Running capture lag per source table and landing hour (late rows still count)."""
    p = E.with_event(stream)
    sts = E.as_long(E.src("ts_ms"))
    rows = p.where(E.is_event() & sts.isNotNull() & E.source_table().isNotNull()).select(
        E.source_table().alias("table_name"),
        F.date_trunc("hour", "landed_at").alias("hour"),
        (F.unix_millis("landed_at") - sts).alias("lag_ms"),
    )
    return rows.groupBy("table_name", "hour").agg(
        F.count(F.lit(1)).alias("events"), F.max("lag_ms").alias("max_lag_ms"), F.sum("lag_ms").alias("sum_lag_ms")
    )


def upsert_batch(out_dir: str):
    """``foreachBatch`` function storing a batch's updated groups exactly once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    return run


def read_latest(spark: SparkSession, out_dir: str, group: list[str]) -> DataFrame:
    """Current value per group: the row from the newest committed batch."""
    rows = read_committed(spark, out_dir)
    values = [c for c in rows.columns if c not in (*group, "batch_id")]
    latest = rows.groupBy(*group).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*group, *[F.col(f"v.{c}").alias(c) for c in values])


def run_update_stream(spark: SparkSession, agg: DataFrame, out_dir: str, checkpoint: str,
                      processing_time: str | None = None):
    """Run a streaming aggregation in update mode (until the input is done, or continuously)."""
    writer = agg.writeStream.outputMode("update").foreachBatch(upsert_batch(out_dir)).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q
