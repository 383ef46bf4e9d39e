"""Token counts through a cache of content digests, so that a text is encoded once, however often it recurs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.llm.texts import slices
from changelane.llm.tokens import encoder, tokenizer_digest
from changelane.session import path_exists

CACHE_SCHEMA = "digest string, tokenizer string, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, *, text: str = "text") -> DataFrame:
    """Add ``n_tokens``: how many ids the tokenizer file gives each whole text, without added special tokens.

    ``cache`` is a Parquet folder of counts by SHA-256 of the text and of the tokenizer file. Texts that it
    lacks are encoded once each and appended; a new tokenizer version starts its own entries. Entries that
    concurrent runs added twice count once. A null counts as an empty text (0 tokens). Input rows and
    columns, repeated ones included, stay as they are; a column named ``n_tokens`` is replaced.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    digest = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)

    def known() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache) if path_exists(spark, cache) else spark.createDataFrame([], CACHE_SCHEMA)
        return rows.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts = pa.array(encoder(tokenizer).count(part.column("text")), pa.int64())
                yield pa.record_batch([part.column("digest"), pa.array([version] * part.num_rows), counts], names=["digest", "tokenizer", "n_tokens"])

    # Copies meet in the map-side part of the aggregation, so a text with many copies moves once a task.
    distinct = docs.select(digest.alias("digest"), F.col(text).alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    misses = distinct.join(known(), "digest", "left_anti")
    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)

    kept = [c for c in docs.columns if c != "n_tokens"]
    counts = known().select(F.col("digest").alias("__digest"), F.col("n_tokens").alias("__n_tokens"))
    return docs.withColumn("__digest", digest).join(counts, "__digest").select(*kept, F.col("__n_tokens").alias("n_tokens"))
