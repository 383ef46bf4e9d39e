"""Per-key and per-row state derived from the log: compaction, replicas, parent moves.

All of these reduce with partial aggregation over ordered structs
(``max(struct(order..., payload))``), so each task combines its share of a
hot key or hot row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.functions import events as E
from changelane.functions.positions import log_order, order_position
from changelane.operators.keys import entity_key_of, rule_role, with_keys
from changelane.session import checkpoint_root
from changelane.sources.config import KeyRule


def compacted_latest(df: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """The last event of every key in log order, with the key's event count."""
    keyed = with_keys(df, rules)
    last = F.max(F.struct(log_order(F.col("seq")).alias("o"), F.col("seq"), F.col("value")))
    agg = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("events"), last.alias("last"))
    return agg.select("key", "events", F.col("last.seq").alias("seq"), F.col("last.value").alias("value"))


def parent_moves(df: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """Child-row updates whose parent key changes; the event goes to the new parent only."""
    rules = tuple(rules)
    p = E.with_event(df)
    t = E.source_table()
    old_key = entity_key_of(rules, t, E.ev("before"))
    new_key = entity_key_of(rules, t, E.ev("after"))
    cond = (
        E.is_event() & (E.op() == "u") & E.has_before() & E.has_after() & (rule_role(rules, t) == "child")
    )
    moved = p.where(cond).select("seq", t.alias("table_name"), old_key.alias("old_key"), new_key.alias("new_key"))
    return moved.where(F.col("old_key") != F.col("new_key"))


def replica_changes(df: DataFrame, rules: Iterable[KeyRule], *more: Column, database: str = "crm") -> DataFrame:
    """Positioned row changes of captured tables: table_name, row_id, position, file, seq, deleted, image.

    ``more`` adds columns of the parsed event or of these.
    """
    tables = sorted({r.table for r in rules})
    p = E.with_event(df)
    img = E.image()
    cond = (
        E.is_event()
        & (E.src("db") == database)
        & E.source_table().isin(tables)
        & order_position().isNotNull()
        & img.isNotNull()
        & img["id"].isNotNull()
    )
    return p.where(cond).select(
        E.source_table().alias("table_name"),
        img["id"].alias("row_id"),
        order_position().alias("position"),
        E.src("file").alias("file"),
        F.col("seq"),
        E.op().eqNullSafe(F.lit("d")).alias("deleted"),
        img.alias("image"),
        *more,
    )


def merge_replica(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Fold changes into a replica state keyed by (table_name, row_id).

    The state keeps the winning position and a delete marker per row, so a
    late, older change can never resurrect a deleted row, and re-applying the
    same changes is a no-op.  Of copies at one position the first landed
    counts.  Returns the full new state, markers included, with every column
    of ``changes``.
    """
    rest = [c for c in changes.columns if c not in ("table_name", "row_id")]
    both = changes if current is None else current.select(*changes.columns).unionByName(changes)
    win = F.max_by(F.struct(*rest), F.struct("position", -F.col("seq")))
    return both.groupBy("table_name", "row_id").agg(win.alias("w")).select("table_name", "row_id", "w.*")


def replica_view(state: DataFrame) -> DataFrame:
    """Visible replica rows: the state without deleted rows."""
    return state.where(~F.col("deleted")).select(
        "table_name", "row_id", "image", "file",
        F.col("position.pos").alias("pos"), F.col("position.row").alias("row"),
    )


def entity_profile(state: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """Each business entity as it stands: its main row, and how many rows each child table holds for it.

    ``root`` is null where the key has no row of a root table or several; ``children`` is never null.
    """
    rules = tuple(rules)
    table = F.col("table_name")
    rows = state.where(~F.col("deleted")).select(
        entity_key_of(rules, table, F.col("image")).alias("key"), "table_name", (rule_role(rules, table) == "root").alias("is_root"), "image")
    # Counted per table first, so that a key which very many rows share needs only one row a table.
    parts = rows.groupBy("key", "table_name", "is_root").agg(F.count("*").alias("n"), F.first(F.when(F.col("is_root"), F.col("image"))).alias("image"))
    child = F.when(~F.col("is_root"), F.struct("table_name", "n"))
    found = parts.groupBy("key").agg(
        F.coalesce(F.sum(F.when(F.col("is_root"), F.col("n"))), F.lit(0)).alias("roots"),
        F.first("image", ignorenulls=True).alias("image"), F.map_from_entries(F.collect_list(child)).alias("children"))
    return found.select("key", "roots", F.when(F.col("roots") == 1, F.col("image")).alias("root"), "children")


def entity_history(df: DataFrame, rules: Iterable[KeyRule]) -> DataFrame:
    """Each key's change history as ordered rows: key, ordinal (0-based, log order), events and event fields.

    Exact copies (equal seq) count once.  Ordinals come from a distributed
    index over (key, log order), so a hot key is numbered by many tasks and
    never gathered into one row or one task.
    """
    from changelane.operators.ordering import with_offsets

    keyed = with_keys(df, rules)
    rows = keyed.select(
        "key", "seq", E.source_table().alias("table_name"), E.op().alias("op"), E.src("file").alias("file"),
        E.ev("pos").alias("pos"), E.ev("row").try_cast("int").alias("row"),
        log_order(F.col("seq")).alias("_ord"),
    ).dropDuplicates(["seq"])
    checkpoint_root(df.sparkSession)
    numbered = with_offsets(rows.checkpoint(eager=True), "key", [F.col("_ord")], "ordinal",
                            few_groups=False, total="events")
    return numbered.select("key", "ordinal", "events", "seq", "table_name", "op", "file", "pos", "row")
