"""Mixing of sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelane.session import stored

#: Documents that one window partition orders; a source with more is split.
ROWS_PER_BLOCK = 500_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """One row per source with its size and the words it should give.

    The targets share the size of all sources by weight. None exceeds ``most`` times its source's size; what
    it leaves is shared again by weight. With sources in order of limit per unit of weight, those that stop at
    their limit come first, so the final share per weight is the largest of the shares left at each place.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(cycle, ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")))
        .withColumn("limit", F.col("source_size") * float(most))
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sources.withColumn("share", rest / F.sum("weight").over(after))
        .withColumn("target", F.least("limit", F.col("weight") * F.max("share").over(everything)))
        .select("source", "source_size", "target")
    )


def _copies(rate: str) -> Column:
    """Integers that the shifted running sum of expected copies crosses at a document."""
    # Offsets are multiples of 2**-20, which keeps the sums exact where whole copies are expected.
    return F.floor(F.col("rank") * F.col(rate) + F.col("shift")) - F.floor((F.col("rank") - 1) * F.col(rate) + F.col("shift"))


def mix(
    docs: DataFrame, *, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, strata: int = 6, seed: int = 42,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    Sources in code-point order, null last, weigh ``weights`` in turn. The running sum of the documents'
    expected copies within a source, shifted by one random offset, crosses an integer once for each copy
    taken. Documents run from large to small in ``strata`` that each hold half of the words left; a stratum
    expects what the larger documents still owe to the target, so that a few very long texts do not carry the
    source off it. Large sources are ordered in blocks, and a block starts from the number of documents before
    it. Reruns agree. A null or empty text has size 0 and counts as a document; repeated rows count each; an
    empty table gives no rows; other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    splits = max(1, math.ceil(sizes.count() / rows_per_block))
    block = ["source", "magnitude", "part"]
    rows = sizes.withColumns({
        "magnitude": -F.floor(F.log2(F.col("size") + 1) * 8),
        "part": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(splits)),
    })
    larger = Window.partitionBy("source").orderBy("magnitude").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("source").orderBy("magnitude", "part").rowsBetween(Window.unboundedPreceding, -1)
    words_left = 1 - F.coalesce(F.sum("words").over(larger), F.lit(0)) / F.greatest(F.sum("words").over(Window.partitionBy("source")), F.lit(1))
    blocks = rows.groupBy(*block).agg(F.count("*").alias("count"), F.sum("size").alias("words")).select(
        *block, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        F.least(F.lit(strata - 1), F.floor(-F.log2(F.greatest(words_left, F.lit(1e-9))))).alias("stratum"),
    )
    place = F.row_number().over(Window.partitionBy(*block).orderBy(F.col("size").desc(), "doc_id"))
    same_block = F.expr("r.source <=> b.source AND r.magnitude = b.magnitude AND r.part = b.part")
    ranked = stored(rows.withColumn("place", place).alias("r").join(blocks.alias("b"), same_block).select(
        "r.doc_id", "r.source", "r.size", "b.stratum", (F.col("place") + F.col("before")).alias("rank")
    ), "ranks")

    shift = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    sources = source_targets(sizes, weights, most).withColumns({
        "shift": shift, "words_due": F.col("target"), "words_left": F.col("source_size"), "rates": F.array().cast("array<double>"),
    })
    for stratum in range(strata):
        due = F.when(F.col("words_left") > 0, F.col("words_due") / F.col("words_left")).otherwise(0.0)
        sources = stored(sources.withColumn("rate", F.greatest(F.lit(0.0), F.least(F.lit(float(most)), due))), "rates")
        taken = ranked.where(F.col("stratum") == stratum).alias("r").join(sources.alias("s"), F.expr("r.source <=> s.source")).groupBy("r.source").agg(
            F.sum(_copies("rate") * F.col("size")).alias("got"), F.sum("size").alias("seen")
        )
        sources = sources.alias("s").join(taken.alias("t"), F.expr("s.source <=> t.source"), "left").select(
            "s.source", "source_size", "target", "shift", (F.col("words_due") - F.coalesce("got", F.lit(0))).alias("words_due"),
            (F.col("words_left") - F.coalesce("seen", F.lit(0))).alias("words_left"), F.array_append("rates", F.col("rate")).alias("rates"),
        )
    return ranked.alias("r").join(stored(sources, "rates").alias("s"), F.expr("r.source <=> s.source")).withColumn(
        "rate", F.get("rates", F.col("stratum").cast("int"))
    ).select("r.doc_id", "r.source", "r.size", "s.source_size", "s.target", _copies("rate").alias("copies"))
