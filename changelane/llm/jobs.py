"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelane.llm import counts, fingerprints, lexical, mixing, neighbours, packing, private, quality, simhash, substrings, suffixes, warc
from changelane.session import new_work_dir

VOCABULARY = "byte_bpe_50k.json"
#: Documents that score less are rejected.
GOOD_SCORE = 0.7


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str = VOCABULARY) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names on the driver and every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    docs = table(spark, base_dir, "documents").select("doc_id", "text", size.alias("n_bytes"))
    counted = counts.count_tokens(docs, tokenizer_file(), new_work_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return packing.pack(table(spark, base_dir, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of the sources at weights 1, 2, 3 takes from each document."""
    mixed = mixing.mix(table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most two differing bits."""
    found = simhash.near_duplicates(table(spark, base_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, repeated payloads stored once."""
    return warc.archived_pages(table(spark, base_dir, "pages"), new_work_dir(spark, "warc"))


def quality_model(spark: SparkSession, base_dir: str) -> quality.Chain:
    """Line model fitted on labelled documents, but for the quarter that is held out."""
    labels = table(spark, base_dir, "labels").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(table(spark, base_dir, "documents"), labels)


def held_out() -> Column:
    """Documents that never teach the model: CRC-32 of the id as text leaves 2 when divided by 4."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document from 0 to 1, and whether it reaches 0.7."""
    scored = quality.score(table(spark, base_dir, "documents"), quality_model(spark, base_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def nearest_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, base_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def texts_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that stand anywhere else."""
    left = substrings.remove_repeats(table(spark, base_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, by document and word range."""
    return suffixes.repeated_passages(table(spark, base_dir, "documents"))


def edited_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the latter half taken from the next document."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, base_dir, "documents").select("doc_id", text.alias("text")).withColumn("marks", fingerprints.winnow(F.col("text")))
    pairs = fingerprints.with_next(docs, ["text", "marks"], int(spark.conf.get("spark.sql.shuffle.partitions")))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next.text", F.lit(1), half))
    rows = pairs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "marks", F.col("next.marks").alias("next_marks"))
    rows = rows.withColumn("edited_marks", fingerprints.winnow(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprints.as_text(F.col("marks")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        fingerprints.likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
    )


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: how many finds of each kind, and where they stand."""
    found = private.personal_spans(table(spark, base_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*private.KINDS))
    return found.select("doc_id", *map(count_of, private.KINDS), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical.rank(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
