"""Allow-list and start-position filters over a landed change log.

The capture connector applies its allow-list before an event can be
malformed.  On a landed log a filter runs on text that may be damaged, so
events without a table name (or without a position, for the start mark) are
let through to receive fallback keys downstream rather than silently lost.
Every filter returns the input rows unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.functions import events as E
from changelane.functions.positions import order_position


def _nameless() -> Column:
    t = E.source_table()
    return ~E.is_event() | ~E.has_source() | t.isNull() | (t == "")


def _keep(df: DataFrame, cond: Column, keep_event: bool = False) -> DataFrame:
    cols = [c for c in df.columns if c != E.EVENT]
    parsed = df if E.EVENT in df.columns else E.with_event(df)
    return parsed.where(cond).select(*cols, *([E.EVENT] if keep_event else []))


def filter_captured_tables(df: DataFrame, entries: Iterable[str], keep_event: bool = False) -> DataFrame:
    """Keep events whose ``db.table`` is an allow-list entry (exact match), and nameless events.

    With ``keep_event`` the parsed event column is handed on, so keying the
    kept rows does not parse them again.
    """
    full = F.concat(E.src("db"), F.lit("."), E.source_table())
    entries = sorted(set(entries))
    return _keep(df, _nameless() | F.coalesce(full.isin(entries), F.lit(False)), keep_event)


def table_pattern(patterns: Iterable[str]) -> str:
    """One anchored regular expression matching any of ``patterns`` over the whole text."""
    return "^(?:" + "|".join(f"(?:{p})" for p in patterns) + ")$"


def filter_tables_by_pattern(df: DataFrame, database: str, patterns: Iterable[str]) -> DataFrame:
    """Allow-list where entries are regular expressions over ``db.table`` (full match)."""
    full = F.concat(E.src("db"), F.lit("."), E.source_table())
    listed = (E.src("db") == database) & full.rlike(table_pattern(patterns))
    return _keep(df, _nameless() | F.coalesce(listed, F.lit(False)))


def position_mark(file_no: int, pos: int, row: int = 0) -> Column:
    return F.struct(
        F.lit(file_no).cast("bigint").alias("file_no"),
        F.lit(pos).cast("bigint").alias("pos"),
        F.lit(row).cast("int").alias("row"),
    )


def changes_after_mark(df: DataFrame, mark: Column) -> DataFrame:
    """Skip history: keep events positioned after ``mark`` and every event with no position."""
    p = order_position()
    return _keep(df, p.isNull() | (p > mark))
