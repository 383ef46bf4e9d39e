"""Archive of the keyed log in folders by source table and event date.

Consumers prune by table and day through the folder layout
(``table_part=<table>/date_part=<yyyy-mm-dd>``).  Events with no usable
table name or binlog time go to ``__none__``.  Each row is written once; the
write creates a new folder and never replaces an existing one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.functions import events as E

NONE = "__none__"


def table_part() -> Column:
    t = E.source_table()
    return F.when(t.isNotNull() & (t != ""), t).otherwise(F.lit(NONE))


def date_part() -> Column:
    sts = E.as_long(E.src("ts_ms"))
    day = F.date_format(F.timestamp_millis(sts), "yyyy-MM-dd")
    return F.coalesce(F.when(sts.isNotNull(), day), F.lit(NONE))


def archive(keyed: DataFrame, path: str, seq_block: int = 1 << 20, max_records_per_file: int = 5_000_000) -> None:
    """Write keyed events (seq, key, key_kind, value) under table/date folders.

    Rows of one folder are split by blocks of ``seq_block`` landing offsets,
    so a hot table-day is written by as many tasks as it spans blocks while a
    small folder stays in one file; files are capped at
    ``max_records_per_file`` rows.  ``path`` must not exist yet.
    """
    out = keyed.select(
        "seq", "key", "key_kind", "value", table_part().alias("table_part"), date_part().alias("date_part")
    )
    salt = F.floor(F.col("seq") / seq_block)
    (
        out.repartition("table_part", "date_part", salt)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("table_part", "date_part")
        .parquet(path)
    )
