"""Every job over the change log copes with a log that has no rows."""

import os
import shutil
import tempfile

import pytest

from changelane.plans import jobs
from changelane.sources.tables import CHANGE_LOG_SCHEMA

CONFIG = ("key_rules", "capture_list", "column_scales")
LOG_JOBS = (
    "assign_keys", "key_kind_summary", "hot_keys_top", "replay_dedup", "compacted_latest", "key_ordered_partitions",
    "per_key_order_audit", "late_arrivals", "entity_history", "replica_upsert", "landed_log_collector",
    "archive_by_table_date", "exactly_once_sink", "best_effort_sink", "collector_fan_out", "stream_replay_dedup",
    "stream_ordered_batches", "stream_key_counts", "stream_capture_lag", "decimal_decode",
    "student_table", "channel_funnel", "order_status_flow", "orders_as_of", "forget_students", "stream_order_totals",
)


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir):
    d = tempfile.mkdtemp(prefix="cl-empty-")
    for t in CONFIG:
        shutil.copy(f"{small_dir}/{t}.parquet", f"{d}/{t}.parquet")
    spark.createDataFrame([], CHANGE_LOG_SCHEMA).coalesce(1).write.parquet(f"{d}/_log")
    part = next(f for f in os.listdir(f"{d}/_log") if f.endswith(".parquet"))
    for t in ("change_log", "raw_change_log"):
        shutil.copy(f"{d}/_log/{part}", f"{d}/{t}.parquet")
    return d


@pytest.mark.parametrize("job", LOG_JOBS)
def test_job_on_empty_log(spark, empty_dir, job):
    assert getattr(jobs, f"{job}_job")(spark, empty_dir).count() == 0
