"""Session defaults and the shared working folder for jobs that write."""

from __future__ import annotations

import gc
import logging
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC so epoch conversions are stable, ANSI so
# decimal-to-text casts never use exponent notation, AQE for runtime re-plans.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A damaged image may repeat a member name; keep the last one instead of failing the job.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Running per-key state (e.g. counts per business key) can outgrow the heap; keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Compressed bytes of a table that one task reads. Landed events take ten times that as text and more once parsed,
# all of which a task may have to sort or keep.
READ_BYTES = "16m"
# Whether Spark deletes a query's shuffle files when the query ends, not when the driver collects its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that ``stored`` wrote, by the rows that it returned.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str = "local[*]", app: str = "changelane", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for k, v in {**DEFAULT_CONF, **quiet, **conf}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the library's expressions depend on, and the most that one task reads."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.files.maxPartitionBytes", READ_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only
    when neither is set, as in a local session, a fresh private folder is
    created and registered so that lineage cuts and job outputs still work.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="changelane-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/changelane/{job}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a result once under the shared folder and read it back, so that later steps neither recompute it
    nor depend on the executors that made it, and read only the columns they use.

    The shuffle files behind it go as soon as it is written."""
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, job)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    rows = spark.read.schema(df.schema).parquet(path)
    _folders[rows] = path
    return rows


def discard(rows: DataFrame) -> None:
    """Delete the files of a result of ``stored`` once no later step reads it."""
    remove_folder(rows.sparkSession, _folders.pop(rows))


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps now; else they stay until the driver happens to
    collect its garbage, which may be after the job."""
    gc.collect()
    spark._jvm.System.gc()
