"""What happened to each row: its versions over time, changes that never arrived, and net changes per day.

A row's events are put in log order by ranges of (table, id, position), which tasks share whatever a single row's part
of the log is. Only the event at each border between ranges is looked at twice.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelane.functions import events as E
from changelane.operators.state import replica_changes
from changelane.session import stored
from changelane.sources.config import KeyRule

ROW = ["table_name", "row_id"]


def first_copies(changes: DataFrame) -> DataFrame:
    """One event per table, row id and position: the copy that landed first."""
    rest = [c for c in changes.columns if c not in (*ROW, "position")]
    first = changes.groupBy(*ROW, "position").agg(F.min_by(F.struct(*rest), "seq").alias("e"))
    return first.select(*ROW, "position", "e.*")


def with_next(changes: DataFrame, columns: Iterable[str], counted: Column | None = None) -> DataFrame:
    """Each event once with ``next``, the ``columns`` of the same row's following event, or null for its last.

    With ``counted``, a condition, ``number`` says how many of the row's events up to this one meet it. Events at one
    position are copies; the first landed stands for them. Ranges keep copies together, and each range also gets the
    first event of the one after it, so a row that fills many ranges needs no task that holds it all.
    """
    columns = list(columns)
    keys = [*ROW, "position"]
    hit = F.lit(False) if counted is None else counted
    ranged = changes.withColumn("_hit", hit).repartitionByRange(*keys).withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "row-events")
    own = Window.partitionBy("_range", *ROW)
    single = ranged.withColumn("_copy", F.row_number().over(Window.partitionBy("_range", *keys).orderBy("seq")))
    single = single.where("_copy = 1").drop("_copy").withColumn("_borrowed", F.lit(False))
    # Range numbers are as few as tasks; a struct of the key columns finds each range's first event before any shuffle.
    firsts = ranged.groupBy("_range").agg(F.min_by(F.struct(*ranged.columns), F.struct(*keys, "seq")).alias("e"))
    lent = firsts.join(_range_before(ranged), "_range").select("_to", "e.*").drop("_range").withColumnRenamed("_to", "_range")
    both = single.unionByName(lent.withColumn("_borrowed", F.lit(True)))
    ordered = own.orderBy("position")
    out = both.withColumn("next", F.lead(F.struct(*columns)).over(ordered))
    if counted is None:
        return out.where("not _borrowed").drop("_range", "_borrowed", "_hit")
    out = out.withColumn("number", F.count_if("_hit").over(ordered)).where("not _borrowed")
    earlier = _earlier_hits(ranged, firsts)
    out = out.join(earlier, ["_range", *ROW], "left")
    return out.withColumn("number", F.col("number") + F.coalesce("earlier", F.lit(0))).drop("_range", "_borrowed", "_hit", "earlier")


def _range_before(ranged: DataFrame) -> DataFrame:
    """For each range that has events the last one before it that has; one small row per task."""
    ranges = ranged.select("_range").distinct()
    return ranges.withColumn("_to", F.lag("_range").over(Window.orderBy("_range"))).where("_to is not null")


def _earlier_hits(ranged: DataFrame, firsts: DataFrame) -> DataFrame:
    """For the row that a range begins with, how many events in earlier ranges count; one small row per task."""
    border = firsts.select(F.col("e.table_name").alias("table_name"), F.col("e.row_id").alias("row_id")).distinct()
    parts = ranged.join(border, ROW, "left_semi").where("_hit").select("_range", *ROW, "position").distinct()
    parts = parts.groupBy("_range", *ROW).count()
    starts = firsts.select("_range", F.col("e.table_name").alias("table_name"), F.col("e.row_id").alias("row_id"), F.lit(0).cast("bigint").alias("count"))
    order = Window.partitionBy(*ROW).orderBy("_range")
    sums = parts.unionByName(starts).groupBy("_range", *ROW).agg(F.sum("count").alias("count"))
    return sums.withColumn("earlier", F.sum("count").over(order.rowsBetween(Window.unboundedPreceding, -1))).drop("count")


def row_versions(df: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """Every state that each captured row was in, and from when to when (the source's epoch milliseconds).

    Each event but a delete begins a version, numbered from 1 also across deletes; the row's next event ends it.
    """
    changes = replica_changes(df, rules, E.as_long(E.src("ts_ms")).alias("source_ms"))
    steps = with_next(changes, ["source_ms"], ~F.col("deleted"))
    return steps.where("not deleted").select(
        *ROW, F.col("number").alias("version"), "image", F.col("source_ms").alias("valid_from_ms"),
        F.col("next.source_ms").alias("valid_to_ms"), F.col("next").isNull().alias("is_current"))


def _members(image: Column) -> Column:
    """A row image without its null members; no image has none."""
    return F.coalesce(F.map_filter(image, lambda _, v: v.isNotNull()), F.create_map().cast(E.MAP_SS))


def differing_members(a: Column, b: Column) -> Column:
    """Names, in code point order, of the members that two row images do not share; null equals absent."""
    names = F.array_union(F.map_keys(_members(a)), F.map_keys(_members(b)))
    return F.array_sort(F.filter(names, lambda n: ~_members(a)[n].eqNullSafe(_members(b)[n])))


def lost_changes(df: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """Neighbouring events of a row where the later does not start from the state that the earlier left.

    In between a change was lost, or arrived unreadable. ``columns`` names the members that differ.
    """
    changes = replica_changes(df, rules, E.ev("before").alias("before"))
    pairs = with_next(changes, ["position", "file", "before"]).where("next is not null")
    left = F.when(~F.col("deleted"), F.col("image"))
    found = pairs.select(
        *ROW, F.col("file").alias("prev_file"), F.col("position.pos").alias("prev_pos"), F.col("position.row").alias("prev_row"),
        "next.file", "next.position.pos", "next.position.row", differing_members(left, F.col("next.before")).alias("columns"))
    return found.where(F.size("columns") > 0)


def net_changes(df: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """What each day did to each captured row: the state before its first event and after its last.

    Rows that came and went within the day, or ended as they began, are left out.
    """
    day = F.to_date(F.timestamp_millis(E.as_long(E.src("ts_ms"))))
    changes = first_copies(replica_changes(df, rules, E.ev("before").alias("before"), day.alias("day")))
    days = changes.groupBy(*ROW, "day").agg(
        F.min_by(F.struct("before"), "position").alias("first"), F.max_by(F.struct("deleted", "image"), "position").alias("last"),
        F.count("*").alias("changes"))
    before, after = F.col("first.before"), F.when(~F.col("last.deleted"), F.col("last.image"))
    op = F.when(before.isNull() & after.isNotNull(), "c").when(before.isNotNull() & after.isNull(), "d").when(
        before.isNotNull() & after.isNotNull() & (F.size(differing_members(before, after)) > 0), "u")
    return days.select(*ROW, "day", op.alias("op"), before.alias("before"), after.alias("after"), "changes").where("op is not null")
