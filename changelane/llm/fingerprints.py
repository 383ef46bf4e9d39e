"""Winnowed fingerprints of whole texts, as column expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 8
#: Low bits of a selected value that hold its place, counted down so that the rightmost of equal hashes is the least.
PLACE_BITS = 24
PLACES = 1 << PLACE_BITS


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value many times and compute it once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _least_with(reach: int) -> Callable[[Column], Column]:
    """The lesser of each value and the one ``reach`` places on; all values if there are no more than that."""
    def least(values: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.size(values) - reach - 1)
        return F.when(F.size(values) <= reach, values).otherwise(
            F.transform(pairs, lambda i: F.least(F.get(values, i), F.get(values, i + reach))))

    return least


def winnow(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Selected word k-grams of a text as an array of longs, in order of place; see ``hashes`` and ``places``.

    Of every ``window`` consecutive k-grams the one with the least hash is selected, the rightmost of equal
    ones. Texts that share ``window + gram - 1`` words in a row therefore share a hash. A text with fewer words
    than a k-gram is one k-gram; null, empty and blank texts select nothing. ``window`` is a power of two.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def pick(w: Column) -> Column:
        count = F.greatest(F.size(w) - gram + 1, F.lit(1))
        grams = F.transform(
            F.sequence(F.lit(0), count - 1),
            lambda i: F.shiftleft(F.xxhash64(*(F.get(w, i + j) for j in range(gram))), PLACE_BITS).bitwiseOR(F.lit(PLACES - 1) - i % PLACES),
        )
        reach, least = 1, grams
        while reach < window:
            least = let(least, _least_with(reach))
            reach *= 2
        return F.array_distinct(least)

    return let(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(pick(w)))


def hashes(selected: Column) -> Column:
    """Hashes of 40 bits, in order of place."""
    return F.transform(selected, lambda v: F.shiftrightunsigned(v, PLACE_BITS))


def places(selected: Column) -> Column:
    """Word places of the selected k-grams, modulo 2**24."""
    return F.transform(selected, lambda v: F.lit(PLACES - 1) - v.bitwiseAND(F.lit(PLACES - 1)))


def as_text(selected: Column) -> Column:
    return F.array_join(F.transform(hashes(selected), lambda v: F.lower(F.hex(v))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of two fingerprints' distinct hashes that both have, 0 to 1; two empty ones are alike."""
    def dice(x: Column, y: Column) -> Column:
        total = F.size(x) + F.size(y)
        return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(x, y)) / total)

    return let(F.struct(F.array_distinct(hashes(a)).alias("x"), F.array_distinct(hashes(b)).alias("y")), lambda s: dice(s["x"], s["y"]))


def with_next(docs: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """Add ``next``, a struct of the columns of the row with the next larger doc_id; the last row gets the first.

    Ids are cut into ``parts`` ranges of about equal counts, and each is ordered by itself. A copy of the first
    row of the following range closes it, so no range has to see another.
    """
    cuts = sorted(set(docs.stat.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    width = max(1, round(len(cuts) ** 0.5))
    groups = [[int(c) for c in cuts[i : i + width]] for i in range(0, len(cuts), width)]

    def count_below(edges: Column) -> Column:
        return F.size(F.filter(edges, lambda c: c <= F.col("doc_id")))

    if groups:
        outer = count_below(F.array(*(F.lit(g[0]) for g in groups)))
        inner = F.get(F.array(*(F.array(*map(F.lit, g)) for g in groups)), outer - 1)
        part = F.when(outer == 0, F.lit(0)).otherwise((outer - 1) * width + count_below(inner))
    else:
        part = F.lit(0)
    rows = docs.withColumn("__part", F.coalesce(part, F.lit(0)))
    firsts = [r for r in rows.groupBy("__part").agg(F.min("doc_id").alias("id")).orderBy("__part").collect() if r.id is not None]
    if not firsts:
        return rows.withColumn("next", F.struct(*columns)).drop("__part")
    after = F.create_map(*(F.lit(x) for i, r in enumerate(firsts) for x in (r.id, firsts[i - 1]["__part"])))
    closing = rows.where(F.col("doc_id").isin([r.id for r in firsts])).dropDuplicates(["doc_id"]).withColumn("__part", F.get(F.array(after[F.col("doc_id")]), F.lit(0)))
    both = rows.withColumn("__closes", F.lit(False)).unionByName(closing.withColumn("__closes", F.lit(True)))
    order = Window.partitionBy("__part").orderBy("__closes", "doc_id")
    return both.withColumn("next", F.lead(F.struct(*columns)).over(order)).where(~F.col("__closes")).drop("__part", "__closes")
