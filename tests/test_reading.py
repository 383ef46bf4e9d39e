"""How much of a landed log one task reads."""

from changelane import session
from changelane.session import new_work_dir
from changelane.sources.tables import read_change_log, read_change_log_stream


def test_tasks_read_bounded_shares(spark, monkeypatch):
    path = new_work_dir(spark, "test_reading")
    text = "concat(sha2(cast(id AS string), 512), sha2(cast(-id AS string), 512)) AS value"
    log = spark.range(0, 60_000, 1, 1).selectExpr("id AS seq", "timestamp_seconds(id) AS landed_at", text)
    log.write.option("parquet.block.size", 1 << 19).option("compression", "none").parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    with monkeypatch.context() as patch:
        patch.setattr(session, "READ_BYTES", "1m")
        read_change_log_stream(spark, path)
        tasks = read_change_log(spark, path).rdd.getNumPartitions()
    session.apply_defaults(spark)
    assert tasks >= 15


def _one_row_group(spark, rows):
    # Made-up log in a single row group, which Spark gives to one task whatever the number of splits.
    path = new_work_dir(spark, "test_row_group")
    text = "concat(sha2(cast(id AS string), 512), sha2(cast(-id AS string), 512)) AS value"
    log = spark.range(0, rows, 1, 1).selectExpr("id AS seq", "timestamp_seconds(id) AS landed_at", text)
    log.write.option("compression", "none").parquet(path)
    return path


def _largest_share(df):
    return max(len(part) for part in df.select("seq").rdd.glom().collect())


def test_a_large_row_group_is_dealt_to_all_tasks(spark, monkeypatch):
    path = _one_row_group(spark, 20_000)
    with monkeypatch.context() as patch:
        patch.setattr(session, "READ_BYTES", "500k")
        session.apply_defaults(spark)
        log = read_change_log(spark, path)
        assert log.rdd.getNumPartitions() >= 8
        assert _largest_share(log) < 5_000
    session.apply_defaults(spark)
    assert log.count() == 20_000
