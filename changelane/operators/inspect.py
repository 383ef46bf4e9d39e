"""Per-event views of a landed log: parsed fields, row image, fingerprints, passthrough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.functions import events as E


def parse_envelope(df: DataFrame) -> DataFrame:
    """Envelope fields of each landed event, parsed once; table only from source.table."""
    p = E.with_event(df)
    ok = E.is_event()
    return p.select(
        "seq",
        ok.alias("is_event"),
        E.op().alias("op"),
        E.ts_ms_text().alias("ts_ms"),
        F.when(ok, E.has_source()).alias("has_source"),
        E.src("db").alias("source_db"),
        E.source_table().alias("source_table"),
        E.src("file").alias("source_file"),
        E.ev("pos").alias("source_pos"),
        E.ev("row").try_cast("int").alias("source_row"),
        F.when(ok, E.has_after()).alias("has_after"),
        F.when(ok, E.has_before()).alias("has_before"),
    )


def row_image(df: DataFrame) -> DataFrame:
    """The chosen row image per event: after (even empty) else before, regardless of op."""
    p = E.with_event(df)
    return p.select("seq", E.image_side().alias("side"), E.image().alias("image"))


def payload_fingerprints(df: DataFrame) -> DataFrame:
    return df.select("seq", E.payload_fingerprint(F.col("value")).alias("fp"))


def opaque_passthrough(df: DataFrame) -> DataFrame:
    """Forward every value as text ('null' for SQL NULL), flagging change envelopes."""
    p = E.with_event(df)
    return p.select(
        "seq", F.coalesce(F.col("value"), F.lit("null")).alias("out"), E.is_event().alias("is_envelope")
    )
