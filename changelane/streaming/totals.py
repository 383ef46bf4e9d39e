"""Paid totals per day and channel, kept right while orders change.

The orders' current rows lie in a stored replica. A batch rewrites the buckets that its changes fall into; only these are
summed up again, and the sums of all buckets are committed together. So an order counts once, with its latest state,
whatever the batches and the order of arrival, and a batch that is tried again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.operators.sales import MONEY, ORDERS, day_of, paid
from changelane.operators.state import replica_changes
from changelane.sinks.replica import BUCKETS, merge_batch, read_replica, row_bucket
from changelane.sinks.tables import committed_ids, read_committed, write_batch
from changelane.sources.config import KeyRule

SUMS = f"bucket int, day date, pay_channel string, orders bigint, paid {MONEY}"


def _stored_sums(spark: SparkSession, path: str) -> DataFrame:
    """The sums of each bucket by the newest committed batch."""
    ids = committed_ids(spark, path)
    newest = None if ids is None else ids.agg(F.max("batch_id")).first()[0]
    rows = read_committed(spark, path, SUMS)
    return rows.where(F.col("batch_id") == newest if newest is not None else F.lit(False)).drop("batch_id")


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, pay_channel, orders, paid`` for the events of all batches so far."""
    return _stored_sums(spark, f"{out_dir}/totals").groupBy("day", "pay_channel").agg(
        F.sum("orders").alias("orders"), F.sum("paid").cast(MONEY).alias("paid"))


def order_total_batches(rules: Iterable[KeyRule], out_dir: str, buckets: int = BUCKETS):
    """``foreachBatch`` function that keeps the totals in ``out_dir`` up to date."""
    rules = tuple(rules)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = replica_changes(batch, rules).where(F.col("table_name") == ORDERS).persist()
        try:
            merge_batch(changes, f"{out_dir}/orders", batch_id, buckets)
            touched = [r[0] for r in changes.select(row_bucket(buckets)).distinct().toLocalIterator()]
        finally:
            changes.unpersist()
        image = F.col("image")
        rows = read_replica(spark, f"{out_dir}/orders", touched).where("not deleted")
        sums = rows.groupBy(
            row_bucket(buckets).alias("bucket"), day_of(image["created_at"]).alias("day"), image["pay_channel"].alias("pay_channel"),
        ).agg(F.count("*").alias("orders"), F.sum(paid(image)).cast(MONEY).alias("paid"))
        others = _stored_sums(spark, f"{out_dir}/totals").where(~F.col("bucket").isin(touched))
        write_batch(others.unionByName(sums), f"{out_dir}/totals", batch_id)

    return run
