"""From raw documents to packed training sequences.

Each stage takes all that the one before kept and returns it with the columns of ``documents``; the last
returns where each document's tokens lie in the sequences. Ids may be null or repeat and further columns may have any
name; a null or empty text is a text without words, and a stage makes no rows of an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.llm import jobs, mixing, packing, quality, simhash, substrings
from changelane.llm.anchors import row_key
from changelane.session import stored


def spare_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not have."""
    while name in docs.columns:
        name += "_"
    return name


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines are mostly junk."""
    return quality.keep(docs, jobs.quality_model(spark, sf_dir), jobs.GOOD_SCORE)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, whatever ids other groups have."""
    key = spare_name(docs, "row_key")
    found = simhash.near_duplicates(docs).where("row_key = first_key").select(F.col("row_key").alias(key)).distinct()
    kept = docs.withColumn(key, row_key()).join(found, key, "left_semi")
    return kept.dropDuplicates([key]).drop(key)


def without_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages that stand anywhere else out of the texts."""
    left = substrings.remove_repeats(docs)
    cut = F.col("n_removed") > 0
    return left.select(*(
        F.when(cut, F.col("kept")).otherwise(F.col("text")).alias("text") if c == "text"
        else F.when(cut, F.length("kept")).otherwise(F.col(c)).cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
        else F.col(c) for c in docs.columns
    ))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources come near their weights.

    Rows equal in id, source and text take their copies together.
    """
    key, copies = spare_name(docs, "row_key"), spare_name(docs, "copies")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "source", "text"))
    mixed = mixing.mix(keyed.select(F.col(key).alias("doc_id"), "source", "text"))
    taken = mixed.groupBy(F.col("doc_id").alias(key)).agg(F.sum("copies").cast("int").alias(copies)).where(F.col(copies) > 0)
    rows = keyed.join(taken, key).dropDuplicates([key, "doc_id", "source"])
    return rows.withColumn(copies, F.explode(F.array_repeat(F.lit(0), F.col(copies)))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", one_of_each_group),
    ("substring dedup", without_shared_passages),
    ("source mixing", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
