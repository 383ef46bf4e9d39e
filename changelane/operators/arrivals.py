"""Late arrivals: events that landed after a greater log position had already landed.

For a late event the report counts ``behind``: the distinct greater positions of its database that landed
before it. Positions are numbered in log order. The numbers greater than ``r`` fall into one block for each
0 bit of ``r``: those that equal ``r`` above this bit and have a 1 in it. So each event is set against one
block a bit, and within a block a running count in landing order gives the answer. The work grows with the
logarithm of the number of positions, and how disordered the log is does not matter.

Running counts are taken within bounded chunks of landing offsets or buckets of positions, plus a prefix table
with one row for each of them, so that a database holding nearly all events never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelane.functions import events as E
from changelane.functions.positions import order_position
from changelane.session import checkpoint_root

SEQ_CHUNK = 1 << 16
POS_BUCKET = 1 << 20
# Rows that a task orders on average: they are narrow, so tasks measured by their compressed bytes would take far more.
TASK_ROWS = 500_000


def _running_count(rows: DataFrame, group: list[str], part: Column, order: list[str], counted: Column, tasks: int) -> DataFrame:
    """Append ``before``: the counted rows of the group ahead of each row. ``part`` rises with the order."""
    rows = rows.withColumn("part", part).repartition(tasks, *group, "part")
    sizes = rows.groupBy(*group, "part").agg(F.count_if(counted).alias("size"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("start") + F.coalesce(F.count_if(counted).over(inside), F.lit(0))
    return rows.join(starts, [*group, "part"]).withColumn("before", ahead).drop("part", "start")


def _tasks(rows: int) -> int:
    return 1 + rows // TASK_ROWS


def behind_counts(points: DataFrame, queries: DataFrame, chunk: int = SEQ_CHUNK, bucket: int = POS_BUCKET) -> DataFrame:
    """For each query (db, s, p): distinct points with smaller s and greater p, if there are any.

    ``points`` has one row per (db, p) with its first offset ``s``, the position of every query among them;
    ``db`` is never null.
    """
    place = F.struct(F.col("p.file_no").alias("file_no"), F.floor(F.col("p.pos") / bucket).alias("bucket"))
    checkpoint_root(points.sparkSession)
    points = points.checkpoint()
    number = points.count()
    ranked = _running_count(points, ["db"], place, ["p"], F.lit(True), _tasks(number)).withColumnRenamed("before", "r").checkpoint()
    bits = (ranked.agg(F.max("r")).first()[0] or 0).bit_length()
    if not bits:
        return queries.select("db", "s", "p", F.lit(0).cast("long").alias("n")).where("n > 0")
    asked = queries.join(ranked.select("db", "p", "r"), ["db", "p"])
    both = ranked.select("db", "s", "p", "r", F.lit(True).alias("is_point")).unionByName(asked.withColumn("is_point", F.lit(False)))
    levels = both.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))))
    levels = levels.where(F.expr("(shiftright(r, bit) & 1 = 1) = is_point")).withColumn("block", F.expr("shiftright(r, bit + 1)"))
    # At equal offsets a query sorts before the point, which did not land earlier.
    counted = _running_count(levels, ["db", "bit", "block"], F.floor(F.col("s") / chunk), ["s", "is_point"], F.col("is_point"), _tasks(number * bits))
    return counted.where(~F.col("is_point")).groupBy("db", "s", "p").agg(F.sum("before").alias("n")).where("n > 0")


def late_arrivals(df: DataFrame, chunk: int = SEQ_CHUNK, bucket: int = POS_BUCKET) -> DataFrame:
    """Rows landed after a greater position of their database, with how far behind they were.

    ``chunk`` (landing offsets) and ``bucket`` (binlog positions) bound the work of each window task. Events
    without a database name are compared with each other.
    """
    parsed = E.with_event(df)
    pos = order_position()
    rows = parsed.where(pos.isNotNull()).select(
        E.src("db").alias("name"), F.coalesce(F.concat(F.lit("="), E.src("db")), F.lit("")).alias("db"),
        F.col("seq").alias("s"), pos.alias("p"), E.src("file").alias("file"), "landed_at",
    )
    checkpoint_root(df.sparkSession)
    rows = rows.checkpoint()
    points = rows.groupBy("db", "p").agg(F.min("s").alias("s"))
    counts = behind_counts(points, rows.select("db", "s", "p").distinct(), chunk, bucket)
    return rows.join(counts, ["db", "s", "p"]).select(
        F.col("s").alias("seq"), F.col("name").alias("db"), "file", F.col("p.pos").alias("pos"), F.col("p.row").alias("row"),
        "landed_at", F.col("n").alias("behind"),
    )
