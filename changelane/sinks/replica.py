"""A stored current-state replica that batches of changes are merged into.

Rows lie in buckets by a hash of table and id.  A batch reads and rewrites
only the buckets that its changes fall into, under a folder of its own, and
then commits the list of folders that make up the replica.  Readers follow
the newest committed list, so they never see half a batch; a batch that is
tried again after its commit changes nothing.  Folders that no list names
any more are left to the storage's retention rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.operators.state import merge_replica
from changelane.sinks.tables import committed_ids, is_committed, new_attempt, read_committed, write_batch

#: Buckets of a new replica; its largest should fit a few tasks.
BUCKETS = 64
STATE = (
    "table_name string, row_id string, position struct<file_no:bigint,pos:bigint,`row`:int>, file string, seq bigint, "
    "deleted boolean, image map<string,string>"
)
FOLDERS = "bucket int, folder string"


def row_bucket(buckets: int) -> Column:
    """The bucket that a row's table and id put it in."""
    return F.pmod(F.xxhash64("table_name", "row_id"), F.lit(buckets)).cast("int")


def _folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Where each bucket lies by the newest committed list; at most one entry per bucket."""
    ids = committed_ids(spark, f"{path}/lists")
    newest = None if ids is None else ids.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return {}
    rows = read_committed(spark, f"{path}/lists", FOLDERS).where(F.col("batch_id") == newest)
    return {r.bucket: r.folder for r in rows.toLocalIterator()}


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(STATE).parquet(*folders) if folders else spark.createDataFrame([], STATE)


def read_replica(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """The replica's state with its delete markers (``operators.state.replica_view`` shows the rows), or some buckets of it."""
    folders = _folders(spark, path)
    return _read(spark, [folder for b, folder in folders.items() if buckets is None or b in buckets])


def merge_batch(changes: DataFrame, path: str, batch_id: int, buckets: int = BUCKETS) -> bool:
    """Merge changes (see ``operators.state.replica_changes``) into the replica at ``path``.

    Batches come one after another with rising ids.  Returns False when this one was merged before.  ``buckets`` must
    stay as it was when the replica began.
    """
    spark = changes.sparkSession
    if is_committed(spark, f"{path}/lists", batch_id):
        return False
    fresh = merge_replica(None, changes).persist()
    try:
        touched = [r[0] for r in fresh.select(row_bucket(buckets)).distinct().toLocalIterator()]
        folders = _folders(spark, path)
        if touched:
            merged = merge_replica(_read(spark, [folders[b] for b in touched if b in folders]), fresh)
            new = f"{path}/rows/batch_id={batch_id}/attempt={new_attempt()}"
            # Rebalancing gives a bucket as many files as its size asks for.
            merged.withColumn("bucket", row_bucket(buckets)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(new)
            folders |= {b: f"{new}/bucket={b}" for b in touched}
    finally:
        fresh.unpersist()
    return write_batch(spark.createDataFrame(sorted(folders.items()), FOLDERS).coalesce(1), f"{path}/lists", batch_id)
