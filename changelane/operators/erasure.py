"""Cleaning the landed log of people who were deleted."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.functions import events as E
from changelane.operators.keys import rule_column, rule_prefix
from changelane.operators.state import merge_replica, replica_changes
from changelane.session import new_work_dir, remove_folder
from changelane.sources.config import KeyRule

CLEANED_SCHEMA = "seq bigint, landed_at timestamp, value string, fate string"


def forget_deleted(df: DataFrame, rules: Iterable[KeyRule], out_dir: str, table: str = "crm_student") -> DataFrame:
    """Write the log to ``out_dir`` without what belongs to deleted rows of ``table``; return what was written.

    ``fate=keep`` is the cleaned log. ``fate=review`` holds, unchanged, events that are unreadable or of a table without a
    rule, since they may be anyone's. ``fate=erase`` has only the numbers of the events that went: those whose image
    before or after the change has the business key of a deleted row.
    """
    rules, spark = tuple(rules), df.sparkSession
    prefix, column = rule_prefix(rules, E.source_table()), rule_column(rules, E.source_table())
    keys = F.array_distinct(F.array_compact(F.array(*(F.concat(prefix, E.ev(side)[column]) for side in ("before", "after")))))
    review = ~F.coalesce(E.is_event() & prefix.isNotNull(), F.lit(False))
    work = new_work_dir(spark, "erasure")
    # The ids of deleted rows stand in these working tables, so they go once the log is written.
    E.with_event(df).select("seq", review.alias("review"), keys.alias("keys")).write.parquet(f"{work}/keys")
    last = merge_replica(None, replica_changes(df, rules).where(F.col("table_name") == table).drop("image", "file"))
    gone = last.where("deleted").select(F.concat(rule_prefix(rules, F.lit(table)), "row_id").alias("key"))
    gone.write.parquet(f"{work}/gone")

    known = spark.read.schema("seq bigint, review boolean, keys array<string>").parquet(f"{work}/keys")
    held = known.where("review").select("seq", F.lit("review").alias("fate"))
    theirs = known.where("not review").select("seq", F.explode("keys").alias("key"))
    theirs = theirs.join(spark.read.schema("key string").parquet(f"{work}/gone"), "key", "left_semi").select("seq", F.lit("erase").alias("fate"))
    fates = held.unionByName(theirs).dropDuplicates(["seq"])
    out = df.select("seq", "landed_at", "value").join(fates, "seq", "left").withColumn("fate", F.coalesce("fate", F.lit("keep")))
    out.withColumn("value", F.when(F.col("fate") != "erase", F.col("value"))).write.partitionBy("fate").parquet(out_dir)
    remove_folder(spark, work)
    return spark.read.schema(CLEANED_SCHEMA).parquet(out_dir)
