"""changelane: database change-log processing on Spark.

Row-level change events (inserts, updates, deletes) of many tables arrive
multiplexed in one log.  The library turns them into consumer-friendly JSON
envelopes, gives every event a deterministic business key so that a parent
row and its child rows travel together, removes replays, and delivers the
result in per-key log order to tables or Kafka, on batch and streaming
DataFrames alike.
"""

__version__ = "0.1.0"
