"""Kafka records and writers.

``kafka_records`` shapes keyed events for Spark's Kafka sink: one fixed topic,
UTF-8 key and value bytes, no explicit partition, timestamp or headers, so the
producer's default partitioner places each key.  The writers only assemble
options for ``format("kafka")``; they need the Kafka connector on the
classpath and a reachable broker.

Spark's Kafka sink is at least once.  For consumers that must see each event
once, deliver through ``write_batch`` tables, or drop replays downstream by
log position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_records(keyed: DataFrame, topic: str) -> DataFrame:
    """(topic, key, value) with UTF-8 bytes; a SQL NULL value is sent as the text 'null'."""
    return keyed.select(
        F.lit(topic).alias("topic"),
        F.encode(F.col("key"), "UTF-8").alias("key"),
        F.encode(F.coalesce(F.col("value"), F.lit("null")), "UTF-8").alias("value"),
    )


def producer_options(bootstrap_servers: str, acks: str = "all", retries: int = 5,
                     idempotent: bool = False, max_in_flight: int = 1) -> dict[str, str]:
    """Producer settings: all-replica acks, bounded retries, one request in flight for order."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "kafka.acks": acks,
        "kafka.retries": str(retries),
        "kafka.enable.idempotence": str(idempotent).lower(),
        "kafka.max.in.flight.requests.per.connection": str(max_in_flight),
    }


def write_kafka(records: DataFrame, bootstrap_servers: str, **producer: object) -> None:
    """Batch write of ``kafka_records`` rows (at least once)."""
    records.write.format("kafka").options(**producer_options(bootstrap_servers, **producer)).save()


def stream_to_kafka(records: DataFrame, bootstrap_servers: str, checkpoint: str, **producer: object):
    """Streaming write of ``kafka_records`` rows with checkpointed progress."""
    return (
        records.writeStream.format("kafka")
        .options(**producer_options(bootstrap_servers, **producer))
        .option("checkpointLocation", checkpoint)
        .start()
    )
