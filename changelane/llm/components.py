"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.session import stored


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it reaches: ``node, root`` (roots themselves included).

    ``links`` holds two columns of one type; direction, repeats and self-links do not matter. Every pass hangs
    a node's neighbours on the smallest of them, first the larger ones, then the smaller, until nothing
    changes; the number of passes grows with the logarithm of the longest chain. Neighbours are reduced to
    their minimum before any shuffle, so a node with very many links does not fill a task.
    """
    a, b = links.columns
    up = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct(), "links")
    state = None
    while True:
        now = up.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = up.union(up.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).where("u != v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("root"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).where("u != v")
        up = stored(smaller.union(least.select("u", "root")).distinct(), "links")
    return up.select(F.col("u").alias("node"), F.col("v").alias("root")).union(up.select("v", "v").distinct())
