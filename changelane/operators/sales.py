"""Students and their orders as the log tells them: typed rows, sales by channel, moves between statuses, and orders
with the student of their time.

All of them read the changes that replicas are made of (``operators.state.replica_changes``). Amounts are exact; one that
is missing or is no plain decimal with at most two digits after the point counts as nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelane.functions import events as E
from changelane.operators.history import ROW, first_copies, with_next
from changelane.operators.ordering import with_offsets
from changelane.operators.state import merge_replica, replica_changes
from changelane.session import stored
from changelane.sources.config import KeyRule

STUDENTS, ORDERS, FOLLOWS = "crm_student", "crm_order", "crm_follow"
MONEY = "decimal(38,2)"

# \z is the very end of a text, where $ would let a line break pass.
_WHOLE = r"\A-?[0-9]+\z"
_PLAIN_MONEY = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
# Years 1 to 9999, in days and in milliseconds since 1970.
_DAYS = (-719_162, 2_932_896)
_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def whole(text: Column, kind: str = "bigint") -> Column:
    """A whole number of the given type, or null."""
    return F.when(text.rlike(_WHOLE), text.try_cast(kind))


def money(text: Column, kind: str = MONEY) -> Column:
    """A plain decimal with at most two digits after the point, or null."""
    return F.when(text.rlike(_PLAIN_MONEY), text.try_cast(kind))


def paid(image: Column) -> Column:
    """What an order's image says was paid."""
    return F.coalesce(money(image["paid_amount"]), F.lit(0).cast(MONEY))


def day_of(millis: Column) -> Column:
    """The UTC date of epoch milliseconds given as text; null for other text and years beyond 1 to 9999."""
    ms = whole(millis)
    return F.to_date(F.timestamp_millis(F.when(ms.between(*_MILLIS), ms)))


def _present(df: DataFrame, rules: Iterable[KeyRule], *tables: str) -> DataFrame:
    """Rows of the tables that are there after all changes."""
    changes = replica_changes(df, rules).where(F.col("table_name").isin(*tables))
    return merge_replica(None, changes).where("not deleted")


def student_table(df: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """The students' current rows with typed columns; ``bad`` lists the columns whose value did not fit and is null."""
    image = F.col("image")
    days = whole(image["birthday"])

    def moment(name: str) -> Column:
        ms = whole(image[name])
        return F.timestamp_millis(F.when(ms.between(*_MILLIS), ms))

    typed = {
        "gender": whole(image["gender"], "int"),
        "owner_admin_id": whole(image["owner_admin_id"]),
        "deposit": money(image["deposit"], "decimal(12,2)"),
        "birthday": F.date_from_unix_date(F.when(days.between(*_DAYS), days).cast("int")),
        "created_at": moment("created_at"),
        "updated_at": moment("updated_at"),
        "is_deleted": F.when(image["is_deleted"] == "1", True).when(image["is_deleted"] == "0", False),
    }
    order = ("name", "mobile", "gender", "grade", "source_channel", "owner_admin_id", "deposit", "birthday", "province", "city",
             "created_at", "updated_at", "is_deleted", "remark")
    rows = _present(df, rules, STUDENTS).select(
        "row_id", "image", *(typed.get(name, image[name]).alias(name) for name in order))
    unfit = (F.when(image[name].isNotNull() & F.col(name).isNull(), name) for name in sorted(typed))
    return rows.select("row_id", *order, F.array_compact(F.array(*unfit)).alias("bad"))


def channel_funnel(df: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """For each channel that students came by: how many there are, were followed up and bought, and what they paid.

    A student's rows of all tables are summed up in one shuffle, each task its own share first, so a student with very
    many orders needs no task of their own.
    """
    image, table = F.col("image"), F.col("table_name")
    rows = _present(df, rules, STUDENTS, ORDERS, FOLLOWS)
    each = rows.select(
        F.when(table == STUDENTS, F.col("row_id")).otherwise(image["student_id"]).alias("student"), "table_name",
        F.when(table == STUDENTS, F.struct(image["source_channel"].alias("name"))).alias("channel"),
        F.when(table == ORDERS, paid(image)).alias("paid")).where("student is not null")
    students = each.groupBy("student").agg(
        F.first("channel", ignorenulls=True).alias("channel"), F.count_if(table == FOLLOWS).alias("follows"),
        F.count_if(table == ORDERS).alias("orders"), F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY).alias("paid"))
    return students.where("channel is not null").groupBy(F.col("channel.name").alias("source_channel")).agg(
        F.count("*").alias("students"), F.count_if(F.col("follows") > 0).alias("followed"),
        F.count_if(F.col("orders") > 0).alias("buyers"), F.sum("orders").alias("orders"), F.sum("paid").cast(MONEY).alias("paid"))


def order_status_flow(df: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """How often orders went from one status to another, and the exact median of the time between the two starts.

    A status lasts until an event with another one; a deleted order's status is 'deleted'. Neither an order with very
    many events nor a pair of statuses with very many moves is gathered in one task.
    """
    status = F.when(E.op().eqNullSafe(F.lit("d")), "deleted").otherwise(E.nz(E.image()["status"]))
    changes = replica_changes(df, rules, status.alias("status"), E.as_long(E.src("ts_ms")).alias("ms"))
    told = ["position", "seq", "status", "ms"]
    events = with_next(changes.where(F.col("table_name") == ORDERS).select(*ROW, *told), told, F.lit(True))
    # A status starts with an order's first event and with each event that differs from the one before it.
    starts = events.select(*ROW, F.explode(F.array_compact(F.array(
        F.when(F.col("number") == 1, F.struct(*told)), F.when(F.col("next.status") != F.col("status"), F.col("next"))))).alias("s")).select(*ROW, "s.*")
    moves = with_next(starts, ["status", "ms"]).where("next is not null").select(
        F.struct(F.col("status").alias("from_status"), F.col("next.status").alias("to_status")).alias("move"),
        F.try_subtract(F.col("next.ms"), F.col("ms")).alias("took"))
    moves = stored(moves, "status-moves")
    ranked = with_offsets(moves.where("took is not null"), "move", [F.col("took")], "place", few_groups=False, total="n")
    middle = ranked.where("place between (n - 1) div 2 and n div 2").groupBy("move").agg(F.avg(F.col("took").cast("double")).alias("median_ms"))
    counts = moves.groupBy("move").agg(F.count("*").alias("moves"))
    return counts.join(middle, "move", "left").select("move.*", "moves", "median_ms")


def orders_as_of(df: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """Each order event with the student's image as it stood at that place of the log.

    Before a student's first event the image is what that event says was there before; a deleted student has none.
    Student and order events are put in order together by ranges of (student, position), and each range begins with the
    last state known from earlier ones, so a student may have any share of the log.
    """
    changes = replica_changes(df, rules, E.op().alias("op"), E.ev("before").alias("before"))
    events = first_copies(changes.where(F.col("table_name").isin(STUDENTS, ORDERS)))
    is_order = F.col("table_name") == ORDERS
    place = F.struct("position", is_order.alias("is_order"))  # a student's change counts for an order at the same place
    state = F.struct(F.when(~F.col("deleted"), F.col("image")).alias("image"))
    order = F.struct(F.col("row_id").alias("order_id"), "op", "file", "position.pos", "position.row")
    rows = stored(events.select(
        F.when(is_order, F.col("image")["student_id"]).otherwise(F.col("row_id")).alias("student_id"), place.alias("place"),
        F.when(is_order, order).alias("order"), F.when(~is_order, state).alias("state"), F.when(~is_order, F.col("before")).alias("before")), "order-events")
    start = F.expr("named_struct('position', named_struct('file_no', -1L, 'pos', 0L, 'row', 0), 'is_order', false)")
    first = rows.where("state is not null").groupBy("student_id").agg(F.min_by(F.struct(F.col("before").alias("image")), "place").alias("state"))
    first = first.select("student_id", start.alias("place"), F.lit(None).cast(rows.schema["order"].dataType).alias("order"), "state")
    ranged = rows.drop("before").unionByName(first).repartitionByRange("student_id", "place").withColumn("_range", F.spark_partition_id())
    ranged = stored(ranged, "order-ranges")
    # One small row per range: the last state before it, which only matters to the student that the range begins with.
    known = F.when(F.col("state").isNotNull(), F.struct("student_id", "place"))
    last = ranged.groupBy("_range").agg(F.max_by(F.struct("student_id", "state"), known).alias("e"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    lent = last.select("_range", F.last("e", ignorenulls=True).over(before).alias("e")).where("e is not null").select(
        "e.*", "_range", start.alias("place"), F.lit(None).cast(rows.schema["order"].dataType).alias("order"))
    so_far = Window.partitionBy("_range", "student_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = ranged.unionByName(lent).withColumn("state", F.last("state", ignorenulls=True).over(so_far))
    return found.where("order is not null").select("order.*", "student_id", F.col("state.image").alias("student"))
