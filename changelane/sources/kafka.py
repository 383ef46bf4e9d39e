"""Reading a change topic from Kafka as a landed change log.

Each record becomes one change-log row: ``seq`` is a landing offset built
from partition and offset (unique and rising within a partition),
``landed_at`` the broker timestamp and ``value`` the payload text, so every
operator that reads landed logs works on the topic unchanged.  Needs the
Spark Kafka connector on the classpath and a reachable broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Room for offsets below 2^44 per partition inside a positive bigint.
OFFSET_BITS = 44


def _as_change_log(records: DataFrame) -> DataFrame:
    seq = F.shiftleft(F.col("partition").cast("bigint"), OFFSET_BITS) + F.col("offset")
    return records.select(
        seq.alias("seq"), F.col("timestamp").alias("landed_at"), F.col("value").cast("string").alias("value")
    )


def read_change_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                             starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Stream a change topic; ``latest`` skips history on the first start, as a fresh collector does.

    On restart the streaming checkpoint, not ``starting_offsets``, decides
    where reading resumes.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return _as_change_log(reader.load())


def read_change_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", ending_offsets: str = "latest") -> DataFrame:
    """Batch read of a range of a change topic."""
    records = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
        .load()
    )
    return _as_change_log(records)
