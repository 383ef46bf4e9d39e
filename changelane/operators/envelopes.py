"""Envelopes for typed change records (op, ts_ms, source, before, after).

The business envelope is the consumer-friendly form: ``op`` (``unknown`` when
missing), ``ts_ms``, normalised ``source``/``before``/``after`` and the
source's database and table promoted to the top level, with null members
omitted.  The raw envelope is the capture connector's own form: the same
members plus ``transaction``, every null written out, decimals as base64
two's-complement bytes and no promoted names.

Both are a single ``to_json`` over one projection built from the table's
schema, so a typed table of any shape needs no code change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.functions import events as E
from changelane.functions.decimals import decode_decimal_base64
from changelane.functions.let import let
from changelane.functions.normalize import BUSINESS, RAW, normalize, to_json_text
from changelane.functions.numbers import at_scale, is_marked, mark_numbers, restore_numbers


def _field_type(df: DataFrame, name: str):
    return df.schema[name].dataType


def op_code(df: DataFrame) -> Column:
    """The record's operation code, ``unknown`` when it carries none."""
    return F.coalesce(F.col("op"), F.lit("unknown"))


def promoted_source(df: DataFrame) -> tuple[Column, Column]:
    """(database, table) copied from the source block; null when source is null."""
    return F.col("source.db"), F.col("source.table")


def position_columns() -> list[Column]:
    return [F.col("source.file").alias("file"), F.col("source.pos").alias("pos")]


def business_struct(df: DataFrame) -> Column:
    parts = [op_code(df).alias("op"), F.col("ts_ms").alias("ts_ms")]
    for name in ("source", "before", "after"):
        parts.append(normalize(F.col(name), _field_type(df, name), BUSINESS).alias(name))
    db, table = promoted_source(df)
    parts.append(F.when(F.col("source").isNotNull(), db).alias("database"))
    parts.append(F.when(F.col("source").isNotNull(), table).alias("table"))
    return F.struct(*parts)


def business_envelope_text(df: DataFrame) -> Column:
    return to_json_text(business_struct(df), BUSINESS)


def raw_struct(df: DataFrame) -> Column:
    parts = [normalize(F.col(n), _field_type(df, n), RAW).alias(n) for n in ("before", "after", "source")]
    parts += [F.col("op").alias("op"), F.col("ts_ms").alias("ts_ms"), F.lit(None).cast("string").alias("transaction")]
    return F.struct(*parts)


def raw_envelope_text(df: DataFrame) -> Column:
    return to_json_text(raw_struct(df), RAW)


def business_envelope(df: DataFrame, input_name: str) -> DataFrame:
    """input, file, pos and the business-envelope JSON of every typed row."""
    return df.select(F.lit(input_name).alias("input"), *position_columns(), business_envelope_text(df).alias("value"))


def raw_envelope(df: DataFrame, input_name: str) -> DataFrame:
    """input, file, pos and the connector-format JSON of every typed row."""
    return df.select(F.lit(input_name).alias("input"), *position_columns(), raw_envelope_text(df).alias("value"))


def after_image_columns(df: DataFrame, columns: dict[str, str], style: str = BUSINESS, as_json: bool = False) -> DataFrame:
    """file, pos and selected after-image columns normalised, for rows with an after image.

    ``columns`` maps output names to after-image field names.  With
    ``as_json`` each value is serialised to JSON text (null stays null).
    """
    after_t = _field_type(df, "after")
    out = []
    for alias, field in columns.items():
        c = normalize(F.col("after")[field], after_t[field].dataType, style)
        if as_json:
            c = F.when(c.isNotNull(), to_json_text(c, style))
        out.append(c.alias(alias))
    return df.where(F.col("after").isNotNull()).select(*position_columns(), *out)


def image_json(df: DataFrame, side: str = "after") -> DataFrame:
    """file, pos and a whole row image as business JSON, for rows that have it."""
    img = normalize(F.col(side), _field_type(df, side), BUSINESS)
    return df.where(F.col(side).isNotNull()).select(*position_columns(), to_json_text(img, BUSINESS).alias("image"))


def decode_decimal_members(raw_log: DataFrame, scales) -> DataFrame:
    """Decimal members of connector-format images, decoded to plain text.

    For every landed event that is a JSON object, every ``after``/``before``
    image and every member listed in ``scales`` for the event's source
    database and table: a JSON string is read as base64 two's-complement
    bytes of the unscaled value, a JSON number as that number, rounded half
    up; both are rendered with exactly the column's scale.  Other kinds of
    JSON and bytes that are no base64 give a null value.  Returns seq, side,
    column_name, value.  Numbers are marked before the parse, which tells
    them from strings and keeps all their digits.
    """
    # The explode keeps later filters from parsing again.
    parsed = raw_log.select("seq", F.explode(F.array(E.parse_listed(mark_numbers(F.col("value"))))).alias("events"))
    p = parsed.where(F.size("events") == 2).select("seq", F.get("events", F.lit(0)).alias("e"))
    db, table = F.col("e.source")["db"], F.col("e.source")["table"]
    cells = []
    for side in ("after", "before"):
        for sc in scales:
            text = F.col(f"e.{side}")[sc.column]
            cells.append(F.when((db == sc.db) & (table == sc.table) & text.isNotNull(), F.struct(
                F.lit(side).alias("side"), F.lit(sc.column).alias("column_name"), F.lit(sc.scale).alias("scale"), text.alias("text"))))
    cell = p.select("seq", F.explode(F.filter(F.array(*cells), lambda c: c.isNotNull())).alias("c"))
    return cell.select("seq", "c.side", "c.column_name", decoded_member(F.col("c.text"), F.col("c.scale")).alias("value"))


def decoded_member(text: Column, scale: Column) -> Column:
    """Plain text of a decimal member parsed with marked numbers: a number, or base64 of its unscaled bytes."""
    return let(text, lambda t: F.when(is_marked(t), at_scale(restore_numbers(t), scale)).otherwise(decode_decimal_base64(t, scale)))
