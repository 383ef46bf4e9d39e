"""Table sinks with explicit delivery guarantees.

Exactly once (``write_batch`` / ``read_committed``): every attempt at batch N
writes to a fresh folder ``data/batch_id=N/attempt=<id>``; only then the
commit record ``_commits/batch_id=N`` naming that attempt is written.  Readers
see the committed attempt of each committed batch, so an attempt that failed
before its commit stays invisible, and a retry adds a new attempt instead of
adding rows.  Nothing is overwritten or deleted.  Streaming jobs call
``write_batch`` from ``foreachBatch`` with Spark's batch id, which is stable
across restarts on the same checkpoint.

At least once (``append_with_retry``): a plain append repeated on failure; a
retry may leave extra copies but never loses rows.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.session import path_exists

log = logging.getLogger(__name__)

COMMIT_SCHEMA = "committed boolean, attempt string"


def _commit_dir(table_dir: str) -> str:
    return f"{table_dir}/_commits"


def _data_dir(table_dir: str) -> str:
    return f"{table_dir}/data"


def new_attempt() -> str:
    return uuid.uuid4().hex


def committed_ids(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """(batch_id, attempt) of every committed batch, or None before the first commit."""
    if not path_exists(spark, _commit_dir(table_dir)):
        return None
    ids = spark.read.schema(f"{COMMIT_SCHEMA}, batch_id bigint").option(
        "basePath", _commit_dir(table_dir)
    ).json(_commit_dir(table_dir))
    return ids.where(F.col("committed")).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))


def is_committed(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    """Whether batch ``batch_id`` has a readable commit record (one path lookup)."""
    folder = f"{_commit_dir(table_dir)}/batch_id={batch_id}"
    if not path_exists(spark, folder):
        return False
    rec = spark.read.schema(COMMIT_SCHEMA).json(folder)
    return not rec.where(F.col("committed")).isEmpty()


def commit(spark: SparkSession, table_dir: str, batch_id: int, attempt: str) -> bool:
    """Write the commit record of one batch; False when another attempt committed it first."""
    record = spark.range(1).select(F.lit(True).alias("committed"), F.lit(attempt).alias("attempt"))
    if is_committed(spark, table_dir, batch_id):
        return False
    # A crash may have left the folder without a record, so an existing one is no obstacle.
    record.coalesce(1).write.mode("append").json(f"{_commit_dir(table_dir)}/batch_id={batch_id}")
    return True


def write_batch(
    df: DataFrame,
    table_dir: str,
    batch_id: int,
    partition_by: list[str] | None = None,
    before_commit: Callable[[int], None] | None = None,
) -> bool:
    """Write one batch exactly once; returns False when it was already committed."""
    spark = df.sparkSession
    if is_committed(spark, table_dir, batch_id):
        return False
    attempt = new_attempt()
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{_data_dir(table_dir)}/batch_id={batch_id}/attempt={attempt}")
    if before_commit is not None:
        before_commit(batch_id)
    return commit(spark, table_dir, batch_id, attempt)


def read_committed(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """The rows of all committed batches (with their ``batch_id``).

    Give ``schema`` (data and partition columns, without ``batch_id`` and
    ``attempt``) for tables written with ``partitionBy``: an empty batch then
    leaves no data file to infer from.
    """
    ids = committed_ids(spark, table_dir)
    if ids is None:
        if schema is None:
            raise FileNotFoundError(f"no committed batch in {table_dir}")
        return spark.createDataFrame([], f"batch_id bigint, {schema}")
    reader = spark.read.option("basePath", _data_dir(table_dir))
    if schema is not None:
        reader = reader.schema(f"{schema}, batch_id bigint, attempt string")
    data = reader.parquet(_data_dir(table_dir))
    data = data.withColumn("batch_id", F.col("batch_id").cast("bigint")).withColumn("attempt", F.col("attempt").cast("string"))
    return data.join(ids, ["batch_id", "attempt"], "left_semi").drop("attempt")


def append_with_retry(df: DataFrame, path: str, attempts: int = 5, backoff_s: float = 1.0,
                      on_attempt: Callable[[int], None] | None = None) -> int:
    """Append ``df`` to a parquet table, retrying failed writes; returns attempts used.

    No transaction: if an attempt fails after some rows became visible, the
    retry appends them again, so readers may see copies but never a loss.
    """
    for attempt in range(1, attempts + 1):
        try:
            if on_attempt is not None:
                on_attempt(attempt)
            df.write.mode("append").parquet(path)
            return attempt
        except Exception as err:
            if attempt == attempts:
                raise
            log.warning("append to %s failed (attempt %d): %s", path, attempt, err)
            time.sleep(backoff_s * attempt)
    return attempts
