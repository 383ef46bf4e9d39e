"""Plan shape: keying parses each event once, stays narrow and runs no Python."""

from pyspark.sql import functions as F

from changelane.operators.keys import with_keys
from changelane.plans import jobs
from changelane.sources.config import CRM_KEY_RULES
from changelane.sources.tables import read_change_log, table_path


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keying_parses_once_without_exchange(spark, small_dir):
    log = read_change_log(spark, table_path(small_dir, "change_log"), min_partitions=1)
    keyed = with_keys(log, CRM_KEY_RULES)
    filtered = keyed.where(F.col("key_kind") != "rule").select("seq", "key")
    plan = _plan(filtered)
    typed_parses = plan.count("StructField(source,MapType")
    assert typed_parses == 1, plan
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    out = jobs.payload_fingerprint_job(spark, small_dir)
    plan = _plan(out)
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan


def test_reports_parse_each_event_once(spark, small_dir):
    for job in ("anomaly_report", "replay_dedup", "compacted_latest", "per_key_order_audit", "schema_drift"):
        plan = _plan(getattr(jobs, f"{job}_job")(spark, small_dir))
        assert plan.count("StructField(source,MapType") == 1, job
        assert "Python" not in plan and "ArrowEval" not in plan, job


def test_raw_decimal_decoding_parses_once(spark, small_dir):
    plan = _plan(jobs.decimal_decode_job(spark, small_dir))
    assert plan.count("StructField(source,MapType") == 1
