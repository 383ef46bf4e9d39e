"""Per-key log order: replay removal, key-ordered layout and order audits.

The source log is sequential; a landed copy is read in parallel and arrives
out of order.  Order is restored from the binlog position (file number, pos,
row), never from timestamps, which tie.  A hot key must stay whole in one
output partition (splitting it would break its order), but no step here puts
a whole key into a single task: layouts use range partitioning on
(partition, key, position), which splits a hot key across tasks, and audits
work on bounded chunks of the landing sequence before stitching the seams.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelane.functions import events as E
from changelane.functions.murmur import kafka_partition
from changelane.functions.positions import file_number, has_replay_position, log_order, order_position
from changelane.operators.keys import with_keys
from changelane.session import checkpoint_root, stored
from changelane.sources.config import KeyRule

# Width, in landing offsets, of the chunks an audit processes independently.
AUDIT_CHUNK = 1 << 20


def replay_group():
    """Identity of a replayed event: (db, table, file, pos, row, op) of a full position."""
    return F.when(
        has_replay_position(),
        F.struct(
            E.src("db").alias("db"),
            E.source_table().alias("table_name"),
            E.src("file").alias("file"),
            E.ev("pos").alias("pos"),
            E.ev("row").try_cast("int").alias("row"),
            E.op().alias("op"),
        ),
    )


def with_delivery_columns(keyed: DataFrame) -> DataFrame:
    """Add the small per-event columns delivery needs, so the parsed event can be dropped.

    ``_ord`` is the log-order sort key, ``_rid`` the replay identity (JSON
    text of the full position and op, null without one) and ``_fno`` the
    binlog file number (-1 when the file name carries none).  Carrying these
    instead of the parsed images keeps later shuffles to the payload and a
    few numbers.
    """
    return keyed.select(
        "*",
        log_order(F.col("seq")).alias("_ord"),
        F.when(has_replay_position(), F.to_json(replay_group())).alias("_rid"),
        F.coalesce(file_number(), F.lit(-1).cast("bigint")).alias("_fno"),
    )


def drop_replays(keyed: DataFrame, keep: Iterable[str] = ("seq", "key", "value")) -> DataFrame:
    """Keep the first-landed (smallest seq) copy of each replayed full position.

    Events without a full position all pass, exact copies included: they are
    grouped by landing offset (copies share it), kept once with their count,
    and expanded back.  One partially aggregated shuffle, no skew: a group is
    only the copies of one event.
    """
    keep = list(keep)
    if "_rid" in keyed.columns:
        group = F.col("_rid")
    else:
        if E.EVENT not in keyed.columns:
            keyed = E.with_event(keyed)
        group = F.when(has_replay_position(), F.to_json(replay_group()))
    g = keyed.select(
        group.alias("_g"),
        F.when(group.isNull(), F.col("seq")).alias("_s"),
        F.struct(*keep).alias("_r"),
        F.col("seq"),
    )
    agg = g.groupBy("_g", "_s").agg(F.min_by("_r", "seq").alias("_r"), F.count(F.lit(1)).alias("_n"))
    rep = F.when(F.col("_g").isNull(), F.col("_n")).otherwise(F.lit(1)).cast("int")
    return agg.select(F.explode(F.array_repeat("_r", rep)).alias("_r")).select("_r.*")


def with_partition(keyed: DataFrame, partitions: int) -> DataFrame:
    """Add ``partition``: the Kafka default-partitioner slot of each key."""
    return keyed.withColumn("partition", kafka_partition("key", partitions))


def with_offsets(df: DataFrame, group: str, order: list, name: str = "offset", few_groups: bool = True,
                 total: str | None = None) -> DataFrame:
    """Dense 0-based offsets within each ``group`` value, following ``order``.

    A distributed index: rows are range-partitioned and sorted by
    (group, order), each task numbers its own rows, and a table of
    per-(task, group) counts supplies the starting offset of every task's
    run.  The numbered rows are stored once: planned twice, the ranges would
    fall differently and rows would find no run.  With ``few_groups`` (e.g. topic partitions) that table is bounded by
    tasks x groups and is broadcast; otherwise (e.g. one group per key) it is
    joined by a shuffle.  ``total`` names an optional column for the group's
    row count, taken from the same table (no join on the group alone, which
    would gather a hot group into one task).
    """
    sort_cols = [F.col(group)] + list(order)
    ranged = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    ranged = stored(ranged, "ranges")
    runs = ranged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_base", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    extra = []
    if total:
        runs = runs.withColumn(total, F.sum("_cnt").over(Window.partitionBy(group)))
        extra = [total]
    runs = runs.select("_pid", group, "_first", "_base", *extra)
    joined = ranged.join(F.broadcast(runs) if few_groups else runs, ["_pid", group])
    return joined.withColumn(name, F.col("_base") + F.col("_mid") - F.col("_first")).drop(
        "_pid", "_mid", "_first", "_base"
    )


def key_ordered_partitions(df: DataFrame, rules: Iterable[KeyRule], partitions: int = 12) -> DataFrame:
    """Each key in one partition (chosen from the key alone), its events in log order."""
    keyed = with_keys(df, rules)
    laid = with_partition(keyed.withColumn("_ord", log_order(F.col("seq"))), partitions)
    # Range partitioning samples its input before shuffling it; a reliable
    # checkpoint (in the cluster's checkpoint folder) keeps that from parsing
    # the log twice and gives retries a short lineage.
    checkpoint_root(df.sparkSession)
    laid = laid.select("partition", "key", "seq", "value", "_ord").checkpoint(eager=True)
    out = with_offsets(laid, "partition", [F.col("key"), F.col("_ord")])
    return out.select("partition", "offset", "key", "seq", "value")


def ordered_layout(keyed: DataFrame, partitions: int, tasks: int | None = None) -> DataFrame:
    """Physical layout for writing: keys whole per ``partition``, log order within.

    Needs ``key``, ``seq`` and either ``_ord`` (see ``with_delivery_columns``)
    or the parsed event; a ``partition`` from ``with_partition`` is kept.  Rows are range-partitioned on (partition, key, log
    order) over ``tasks`` tasks (default: the session's shuffle partitions,
    merged by adaptive execution when small), so a hot key is spread over
    consecutive tasks rather than piled into one.  Written with
    ``partitionBy("partition")``, each partition folder holds its keys in
    order across files taken in name order.
    """
    if "_ord" not in keyed.columns:
        keyed = keyed.withColumn("_ord", log_order(F.col("seq")))
    laid = keyed if "partition" in keyed.columns else with_partition(keyed, partitions)
    cols = [F.col("partition"), F.col("key"), F.col("_ord")]
    # Without an explicit count adaptive execution may merge adjacent ranges of a small batch.
    ranged = laid.repartitionByRange(tasks, *cols) if tasks else laid.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols).drop("_ord")


def partition_balance(df: DataFrame, rules: Iterable[KeyRule], partitions: int = 12) -> DataFrame:
    """How keyed events spread over topic partitions under the default partitioner."""
    keyed = with_partition(with_keys(df, rules), partitions).select(
        "partition", "key", E.utf8_length(F.col("value")).alias("b")
    )
    per_key = keyed.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"), F.sum("b").alias("b"))
    return per_key.groupBy("partition").agg(
        F.sum("n").alias("events"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.sum("b").alias("bytes"),
        (F.max("n") / F.sum("n")).alias("top_share"),
    )


def per_key_order_audit(df: DataFrame, rules: Iterable[KeyRule], chunk: int = AUDIT_CHUNK) -> DataFrame:
    """Keys whose positioned events landed out of log order, with inversion counts.

    Adjacent pairs in landing order are compared inside bounded chunks of the
    landing sequence (so a hot key is spread over many tasks), then each
    chunk's first event is compared with the previous chunk's last one.
    Copies share seq and position, so they never count as inversions.
    """
    keyed = with_keys(df, rules)
    p = keyed.where(order_position().isNotNull()).select(
        "key", "seq", order_position().alias("p"), F.floor(F.col("seq") / chunk).alias("chunk")
    )
    w = Window.partitionBy("key", "chunk").orderBy("seq")
    inner = p.withColumn("prev", F.lag("p").over(w))
    per_chunk = inner.groupBy("key", "chunk").agg(
        F.count_distinct("seq").alias("n"),
        F.count_if(F.col("prev") > F.col("p")).alias("inv"),
        F.min_by("p", "seq").alias("first_p"),
        F.max_by("p", "seq").alias("last_p"),
    )
    seam = Window.partitionBy("key").orderBy("chunk")
    stitched = per_chunk.withColumn("seam", (F.lag("last_p").over(seam) > F.col("first_p")).cast("int"))
    out = stitched.groupBy("key").agg(
        F.sum("n").alias("positioned"),
        (F.sum("inv") + F.coalesce(F.sum("seam"), F.lit(0))).alias("inversions"),
    )
    return out.where(F.col("inversions") > 0)


def replay_report(df: DataFrame) -> DataFrame:
    """Full positions that arrived more than once, and how their copies differ."""
    p = E.with_event(df).where(E.is_event() & has_replay_position())
    g = p.select(replay_group().alias("g"), "seq", "value")
    agg = g.groupBy("g").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return agg.where(F.col("copies") > 1).select(
        "g.db", "g.table_name", "g.file", "g.pos", "g.row", "g.op", "copies", "distinct_values", "first_seq", "last_seq"
    )
