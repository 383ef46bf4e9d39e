"""Declared schemas and readers for the landed change logs and typed changes.

Change logs are read with their declared schema (never inferred), so that
malformed payloads are carried along unchanged instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.session import apply_defaults

# A landed change log: landing offset, landing time and one JSON event as text.
CHANGE_LOG_SCHEMA = "seq bigint, landed_at timestamp, value string"

# Landed files that one micro-batch takes at most.
FILES_PER_BATCH = 256

SOURCE_STRUCT = (
    "struct<version:string, connector:string, name:string, ts_ms:bigint, snapshot:string, db:string, "
    "sequence:string, `table`:string, server_id:bigint, gtid:string, file:string, pos:bigint, `row`:int, "
    "thread:bigint, query:string>"
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """A pattern that matches one table only, stored as a single file or as a folder of part files."""
    return table_path(base_dir, name)[:-1] + "[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_data_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a data (not configuration) table, spread over the cluster's task slots."""
    return spread(read_table(spark, base_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None, by: str | None = None) -> DataFrame:
    """Deal a batch input to as many tasks as its size asks for, ``min_partitions`` at least.

    Parsing JSON is CPU-bound; a log stored as a few large row groups would
    otherwise be parsed, and kept, by a few tasks.  Inputs whose file splits
    are many and hold like numbers of rows (the normal case for a large log)
    are returned untouched, with no shuffle.  Rows go by the hash of ``by``,
    which needs no memory, or else in turn, for which Spark sorts them first.
    """
    splits = df.rdd.getNumPartitions()
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if splits >= target and (min_partitions or _even(df, splits)):
        return df
    return df.repartition(max(target, splits), *([by] if by else []))


def _even(df: DataFrame, splits: int) -> bool:
    """Whether no split has over twice its share of the rows, which file footers tell. A row group lies in one split."""
    rows = df.groupBy(F.spark_partition_id()).count()
    total, most = rows.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    return most * splits <= 2 * total


def deal_batch(batch: DataFrame) -> DataFrame:
    """A micro-batch of the log in even tasks, as many as its files have splits or the cluster has task slots."""
    slots = batch.sparkSession.sparkContext.defaultParallelism
    return batch.repartition(max(slots, batch.rdd.getNumPartitions()), "seq")


def read_change_log(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Read a landed change log with its declared schema; every row is kept as stored."""
    return spread(spark.read.schema(CHANGE_LOG_SCHEMA).parquet(path), min_partitions, "seq")


def read_change_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream landed change-log parquet files (a folder, or a pattern) with the declared schema.

    A first start works through the backlog in batches of ``max_files_per_trigger`` files.
    """
    apply_defaults(spark)
    reader = spark.readStream.schema(CHANGE_LOG_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_typed_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of typed change records (op, ts_ms, source, before, after).

    The schema is taken from the parquet footer, which declares it exactly.
    """
    return spark.read.parquet(path)


def read_typed_changes_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Stream one typed change table of ``base_dir`` with the schema its files declare."""
    apply_defaults(spark)
    schema = read_table(spark, base_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(FILES_PER_BATCH))
    return reader.parquet(stream_path(base_dir, name))
