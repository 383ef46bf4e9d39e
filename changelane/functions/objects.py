"""Rewriting members of JSON objects whose other members are unknown, so that these come out as they went in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changelane.functions.let import let
from changelane.functions.numbers import mark_numbers, restore_numbers

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NULL = r"\s*+:\s*+null(?![A-Za-z])"
# Each match takes what stands before the next null member, strings whole, then the member and a comma after it.
_NULL_MEMBER = rf'\G((?:[^"]++|{_STRING}(?!{_NULL}))*+){_STRING}{_NULL}\s*+,?+'
# What is left of an object whose last members are gone ends with a comma.
_LAST_COMMA = rf'\G((?:[^",]++|{_STRING}|,(?!\s*+\}}))*+),(?=\s*+\}})'


def members(text: Column) -> Column:
    """Each member of a JSON object as JSON text; numbers stay marked until ``object_text``. Null when unreadable."""
    parsed = F.from_json(mark_numbers(text), "map<string,variant>", {"allowSingleQuotes": "false"})
    return F.transform_values(parsed, lambda _, v: F.to_json(v))


def quoted(text: Column) -> Column:
    """A JSON string, or null."""
    return let(text, lambda t: F.when(t.isNotNull(), F.regexp_extract(F.to_json(F.array(t)), r"(?s)^\[(.*)\]$", 1)))


def object_text(parts: Column) -> Column:
    """A JSON object from a map of names to JSON texts, without those that are null; numbers as they were written."""
    pairs = F.map_entries(F.map_filter(parts, lambda _, v: v.isNotNull()))
    listed = F.transform(pairs, lambda p: F.concat(quoted(p["key"]), F.lit(":"), p["value"]))
    return let(F.concat(F.lit("{"), F.array_join(listed, ","), F.lit("}")), restore_numbers)


def changed(parts: Column, new: dict[str, Column]) -> Column:
    """The members with those in ``new`` put in their place; a null one leaves."""
    rest = F.map_filter(parts, lambda k, _: ~k.isin(*new))
    return F.map_concat(rest, F.create_map(*[x for k, v in new.items() for x in (F.lit(k), v)]))


def without_nulls(text: Column) -> Column:
    """Valid JSON text without the members that are null, at any depth; nulls in arrays stay."""
    return F.regexp_replace(F.regexp_replace(text, _NULL_MEMBER, "$1"), _LAST_COMMA, "$1")
