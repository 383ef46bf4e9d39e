"""Connector-format events rewritten as business envelopes, without a schema for their tables."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.functions.objects import members, object_text, quoted, without_nulls
from changelane.operators.envelopes import decoded_member
from changelane.operators.keys import assign_keys
from changelane.sources.config import ColumnScale, KeyRule


def _is_object(text: Column) -> Column:
    return F.coalesce(text.startswith("{"), F.lit(False))


def _with_plain_decimals(image: Column, source: Column, scales: Iterable[ColumnScale]) -> Column:
    """An image's JSON text with the members that ``scales`` lists for its table as plain decimal text.

    One step follows another over the list of members, so that each expression stands in the plan once.
    """
    known = [x for s in scales for x in (F.lit("".join(json.dumps(n, ensure_ascii=False) for n in (s.db, s.table, s.column))), F.lit(s.scale))]
    scale_of = F.create_map(*known) if known else F.create_map().cast("map<string,int>")
    cells = F.transform(F.map_entries(members(image)), lambda m: F.struct(
        m["key"].alias("name"), m["value"].alias("text"),
        F.when(m["value"].startswith('"'), F.substr(m["value"], F.lit(2), F.length(m["value"]) - 2)).alias("content"),
        scale_of[F.concat(source["db"], source["table"], quoted(m["key"]))].alias("scale")))
    decoded = F.transform(cells, lambda c: F.struct(
        c["name"].alias("name"), c["text"].alias("text"),
        F.when(c["scale"].isNotNull(), decoded_member(c["content"], c["scale"])).alias("decimal")))
    entries = F.transform(decoded, lambda c: F.struct(c["name"], F.coalesce(quoted(c["decimal"]), c["text"])))
    return F.when(_is_object(image), object_text(F.map_from_entries(entries))).otherwise(image)


def upgrade_envelopes(df: DataFrame, rules: Iterable[KeyRule], scales: Iterable[ColumnScale]) -> DataFrame:
    """Landed connector-format events as keyed business envelopes: seq, key, key_kind, value.

    Null members leave at any depth, decimals become plain text, and the source's database and table move to the top.
    Values that hold no source and no row image pass unchanged. The key is that of the new value.
    """
    scales = tuple(scales)
    event = df.select("seq", "value", members(F.col("value")).alias("event"))
    event = event.select("*", members(F.col("event")["source"]).alias("origin"))
    e, origin = F.col("event"), F.col("origin")
    converted = _is_object(e["source"]) | _is_object(e["before"]) | _is_object(e["after"])
    op = F.when(e["op"] != "null", e["op"])
    new = {
        "op": F.coalesce(op, F.lit('"unknown"')), "ts_ms": e["ts_ms"], "source": e["source"],
        "before": _with_plain_decimals(e["before"], origin, scales), "after": _with_plain_decimals(e["after"], origin, scales),
        "database": origin["db"], "table": origin["table"],
    }
    text = without_nulls(object_text(F.create_map(*[x for k, v in new.items() for x in (F.lit(k), v)])))
    values = event.select("seq", F.when(F.coalesce(converted, F.lit(False)), text).otherwise(F.col("value")).alias("value"))
    return assign_keys(values, rules).select("seq", "key", "key_kind", "value")
