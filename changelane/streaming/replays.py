"""Replay removal on an endless log, remembering only what landed lately.

Positions that were delivered are kept by the day they landed.  A batch reads
the days that its watermark still covers, and days that the watermark has left
behind are forgotten, so neither the files nor the look-up grow with the log.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.operators.keys import with_keys
from changelane.operators.ordering import drop_replays, with_delivery_columns
from changelane.session import path_exists, remove_folder
from changelane.sinks.tables import is_committed, new_attempt, write_batch
from changelane.sources.config import KeyRule

DELIVERED = "replay_id string, landed_at timestamp, batch_id bigint"


def _days(first: date, last: date) -> list[date]:
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


class RecentPositions:
    """Full positions delivered within ``delay`` of the watermark, laid out ``day=D/batch_id=N/attempt=A``."""

    def __init__(self, path: str, delay: timedelta) -> None:
        self.path, self.delay = path, delay
        self._own: dict[date, list[str]] = {}  # folders that this run wrote, which alone it may remove

    def without_seen(self, spark: SparkSession, batch: DataFrame, batch_id: int, first, last) -> DataFrame:
        """The batch without positions that an earlier one delivered; ``first`` and ``last`` bound its landing times."""
        since = first - self.delay
        folders = [f for d in _days(since.date(), last.date()) if path_exists(spark, f := f"{self.path}/day={d}")]
        if not folders:
            return batch
        # A batch that failed half-way may have left its own positions: only those of earlier batches count.
        seen = spark.read.schema(DELIVERED).option("basePath", self.path).parquet(*folders)
        seen = seen.where((F.col("landed_at") >= F.lit(since)) & (F.col("batch_id") < batch_id))
        return batch.join(seen.select(F.col("replay_id").alias("_rid")), "_rid", "left_anti")

    def remember(self, delivered: DataFrame, batch_id: int, first: date, last: date) -> None:
        attempt = new_attempt()
        rows = delivered.where("_rid is not null").select(F.col("_rid").alias("replay_id"), "landed_at", F.to_date("landed_at").alias("day"))
        for name, value in (("batch_id", batch_id), ("attempt", attempt)):
            rows = rows.withColumn(name, F.lit(value))
        rows.write.mode("append").partitionBy("day", "batch_id", "attempt").parquet(self.path)
        for day in _days(first, last):
            self._own.setdefault(day, []).append(f"{self.path}/day={day}/batch_id={batch_id}/attempt={attempt}")

    def forget(self, spark: SparkSession, last) -> None:
        """Drop what landed on days that no later batch can ask for."""
        for day in [d for d in self._own if d < (last - 2 * self.delay).date()]:
            for folder in self._own.pop(day):
                remove_folder(spark, folder)


def recent_replay_batches(rules: Iterable[KeyRule], out_dir: str, delay: timedelta = timedelta(hours=24)):
    """``foreachBatch`` function: keyed events without the copies that land within ``delay`` of the first.

    Of copies in one batch the smallest ``seq`` stays. Positions are noted before the batch is committed, under its
    number, so a batch tried again after a failure neither misses nor drops any. Events without a full position all
    pass.
    """
    rules = tuple(rules)
    recent = RecentPositions(f"{out_dir}/recent", delay)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_committed(spark, f"{out_dir}/sink", batch_id):
            return
        keyed = with_delivery_columns(with_keys(batch, rules))
        within = drop_replays(keyed, ("seq", "key", "value", "landed_at", "_rid")).persist()
        try:
            first, last = within.agg(F.min("landed_at"), F.max("landed_at")).first()
            fresh = within if first is None else recent.without_seen(spark, within, batch_id, first, last)
            if first is not None:
                recent.remember(fresh, batch_id, first.date(), last.date())
            write_batch(fresh.select("seq", "key", "value"), f"{out_dir}/sink", batch_id)
            if first is not None:
                recent.forget(spark, last)
        finally:
            within.unpersist()

    return run
