"""Parsing landed JSON events once, and the column expressions built on top.

A landed event is one JSON text.  ``with_event`` parses it a single time into
a struct column whose row images and source block are ``map<string,string>``,
so new tables and new columns need no schema change.  Numbers keep the digits
they were written with, nested objects and arrays keep their JSON text.

The parse sits below a one-element ``explode``.  That generator is a barrier
for Catalyst: filters on derived columns cannot be pushed beneath it and
re-inline the parser, so each event is parsed exactly once per plan however
many columns and predicates use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.functions.numbers import is_marked, mark_numbers, restore_numbers

EVENT = "_ev"
MAP_SS = "map<string,string>"
# Events are read as members of a list: its end shows that nothing follows the object, and a member that holds
# the wrong kind of JSON becomes null by itself.
_LISTED_SCHEMA = f"array<struct<op:string,ts_ms:string,source:{MAP_SS},before:{MAP_SS},after:{MAP_SS}>>"
_STRICT = {"allowSingleQuotes": "false"}
# Numbers that parsing would rewrite, and positions written as strings; few events hold any. Every event is searched,
# so a match begins with one set of characters; marking an event that needs none changes nothing.
_NEEDS_MARKS = r'[:,\[pr](?:\s*+(?:-?[0-9]++[.eE]|-0)|o[sw]"\s*+:\s*+")'
_INTEGER = r"^-?[0-9]+$"


def parse_listed(text: Column) -> Column:
    """The event of a JSON text in a list of two, or a list of another size, or null, when it is no single object."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), _LISTED_SCHEMA, _STRICT)


def with_event(df: DataFrame, value: str = "value") -> DataFrame:
    """Append the parsed event struct as column ``_ev`` (parsed once per row).

    It has ``op, ts_ms, source, before, after`` and the source position's
    ``pos`` and ``row`` where they are JSON integers.  It is null when the text
    is not exactly one JSON object; a member that should be an object and
    holds something else is null by itself.
    """
    text = F.col(value)
    marked = df.select("*", text.rlike(_NEEDS_MARKS).alias("_ev_m"))
    told = F.when(F.col("_ev_m"), mark_numbers(text)).otherwise(text)
    parsed = marked.select("*", parse_listed(told).alias("_ev_p"))
    first = F.get("_ev_p", F.lit(0))

    def restored(name: str) -> Column:
        if name in ("op", "ts_ms"):
            return F.when(F.col("_ev_m"), restore_numbers(first[name])).otherwise(first[name]).alias(name)
        members = F.transform_values(first[name], lambda _, v: restore_numbers(v))
        return F.when(F.col("_ev_m"), members).otherwise(first[name]).alias(name)

    def integer(name: str) -> Column:
        member = first["source"][name]
        return as_long(F.when(~F.col("_ev_m"), member).when(is_marked(member), restore_numbers(member))).alias(name)

    event = F.struct(*map(restored, ("op", "ts_ms", "source", "before", "after")), integer("pos"), integer("row"))
    single = (F.size("_ev_p") == 2) & first.isNotNull()
    return parsed.select("*", F.explode(F.array(F.when(single, event))).alias(EVENT)).drop("_ev_m", "_ev_p")


def ev(field: str) -> Column:
    return F.col(EVENT)[field]


def is_event() -> Column:
    """True when the value parses as a JSON object."""
    return F.col(EVENT).isNotNull()


def source() -> Column:
    return F.when(is_event(), ev("source"))


def src(field: str) -> Column:
    """A member of the source block as text (null when absent)."""
    return source()[field]


def source_table() -> Column:
    """Table name, read only from ``source.table``."""
    return src("table")


def has_source() -> Column:
    return is_event() & ev("source").isNotNull()


def has_after() -> Column:
    return is_event() & ev("after").isNotNull()


def has_before() -> Column:
    return is_event() & ev("before").isNotNull()


def image() -> Column:
    """The row image: ``after`` when it is an object (even empty), else ``before``."""
    return F.when(is_event(), F.coalesce(ev("after"), ev("before")))


def image_side() -> Column:
    return F.when(has_after(), F.lit("after")).when(has_before(), F.lit("before"))


def op() -> Column:
    return F.when(is_event(), ev("op"))


def ts_ms_text() -> Column:
    return F.when(is_event(), ev("ts_ms"))


def is_integer_text(c: Column) -> Column:
    return c.rlike(_INTEGER)


def as_long(text: Column) -> Column:
    """Integer text as bigint; anything else as null."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def nz(c: Column) -> Column:
    """Text of a key part, with the word 'null' for a missing value."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def payload_fingerprint(value: Column) -> Column:
    """First 16 hex digits of SHA-256 over the UTF-8 text; SQL NULL hashes as 'null'."""
    return F.substring(F.sha2(F.coalesce(value, F.lit("null")), 256), 1, 16)


def utf8_length(value: Column) -> Column:
    """Payload size in UTF-8 bytes; SQL NULL counts as the four bytes of 'null'."""
    return F.octet_length(F.coalesce(value, F.lit("null"))).cast("bigint")
