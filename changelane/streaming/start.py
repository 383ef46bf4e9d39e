"""First starts: with the rows that exist by then, or with later changes only.

At first start the greatest log position among the events landed so far is
saved as the start mark; every later (re)start reuses the saved mark.  Events
positioned at or below it are history and are skipped, wherever they land;
events without a full position are always delivered so they can still be
keyed and inspected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.functions import events as E
from changelane.functions.objects import changed, members, object_text
from changelane.functions.positions import order_position
from changelane.operators.keys import assign_keys, with_keys
from changelane.operators.state import merge_replica, replica_changes
from changelane.sinks.tables import read_committed, write_batch
from changelane.sources.config import KeyRule


def load_or_save_mark(spark: SparkSession, landed: DataFrame, mark_dir: str) -> DataFrame:
    """The saved start mark (one row, column ``mark``); computed and saved at first start."""
    try:
        return spark.read.parquet(mark_dir)
    except AnalysisException:
        pass
    p = E.with_event(landed)
    mark = p.agg(F.max(order_position()).alias("mark"))
    mark.coalesce(1).write.mode("errorifexists").parquet(mark_dir)
    return spark.read.parquet(mark_dir)


def deliver_after_mark(log: DataFrame, mark: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """Keyed events after the mark, plus every event without a full position."""
    m = mark.select("mark").scalar()
    keyed = with_keys(log, rules)
    p = order_position()
    return keyed.where(p.isNull() | m.isNull() | (p > m)).select("seq", "key", "key_kind", "value")


def read_events(log: DataFrame, mark: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """Every row that existed at the mark as a keyed read event, made from the event that left it as it was.

    Its ``op`` is ``r``, ``source.snapshot`` the text ``true`` and ``after`` the row's image; ``before`` leaves and
    other members stay.
    """
    m = mark.select("mark").scalar()
    history = replica_changes(log, rules, F.col("value")).where(F.col("position") <= m)
    rows = merge_replica(None, history).where("not deleted").select("seq", members(F.col("value")).alias("event"))
    event = F.col("event")
    image = F.when(event["after"].startswith("{"), event["after"]).otherwise(event["before"])
    value = object_text(changed(event, {
        "op": F.lit('"r"'), "source": object_text(changed(members(event["source"]), {"snapshot": F.lit('"true"')})),
        "before": F.lit(None).cast("string"), "after": image,
    }))
    return assign_keys(rows.select("seq", value.alias("value")), rules).select("seq", "key", "key_kind", "value")


DELIVERED = "part string, seq bigint, key string, key_kind string, value string"


def deliver_with_history(log: DataFrame, mark: DataFrame, rules: Iterable[KeyRule], table_dir: str) -> DataFrame:
    """Deliver the rows that existed at the mark, then every change after it; returns what a reader sees.

    The snapshot is committed before the first change is written. Run again after a failure or a stop, it repeats
    neither.
    """
    rules = tuple(rules)
    parts = (("snapshot", read_events), ("change", deliver_after_mark))
    for number, (name, build) in enumerate(parts):
        write_batch(build(log, mark, rules).select(F.lit(name).alias("part"), "*"), table_dir, number)
    return read_committed(log.sparkSession, table_dir, DELIVERED).drop("batch_id")
