"""Binlog positions of landed events.

A position places an event in the source log: ``(file, pos, row)`` where the
file is ``<name>.<number>``.  Log order compares the file number, then pos,
then row.  The timestamp is never used for order because it ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changelane.functions.events import ev, src
from changelane.functions.let import let

_FILE_NUMBER = r"\.([0-9]+)$"


def file_number() -> Column:
    """Digits after the last dot of source.file, as a number (null when absent)."""
    return F.regexp_extract(src("file"), _FILE_NUMBER, 1).try_cast("bigint")


def pos() -> Column:
    """Offset in the log file, where it is a JSON integer."""
    return ev("pos")


def row() -> Column:
    return ev("row").try_cast("int")


def order_position() -> Column:
    """Struct(file_no, pos, row) for ordering, null without a numbered file and an integer pos (row defaults to 0)."""
    return let(file_number(), lambda number: F.when(
        number.isNotNull() & pos().isNotNull(),
        F.struct(
            number.alias("file_no"),
            pos().alias("pos"),
            F.coalesce(row(), F.lit(0)).alias("row"),
        ),
    ))


def has_replay_position() -> Column:
    """A full position for replay detection: non-empty file, integer pos and row."""
    f = src("file")
    return f.isNotNull() & (f != "") & pos().isNotNull() & ev("row").isNotNull()


def log_order(seq: Column) -> Column:
    """Sort key for log order within a business key.

    Events without an ordering position come first, by landing offset; then
    positioned events by file number, pos, row, and landing offset.
    """
    return let(order_position(), lambda p: F.struct(
        p.isNotNull().alias("positioned"),
        p["file_no"].alias("file_no"),
        p["pos"].alias("pos"),
        p["row"].alias("row"),
        seq.alias("seq"),
    ))
