"""Sinks: committed-batch tables, append with retries, partitioned archives and Kafka records."""
