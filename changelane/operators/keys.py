"""Business keys: a deterministic, never-null key for every landed event.

The first matching step decides the key:

1. the value is not a JSON object            -> ``error-<fp>``               (error)
2. a row image and a rule for source.table   -> ``<prefix><image[column]>``  (rule)
3. a row image and no rule                   -> ``<table>_<image.id>``       (default)
4. no image and a non-integer ts_ms          -> ``error-<fp>``               (error)
5. no image but some log position            -> ``unknown-ts-file-pos-row-op`` (position)
6. anything else                             -> ``unknown-<fp>``             (content)

``fp`` is the payload fingerprint of the exact text.  Child tables key to
their parent entity, so all rows of one entity land on one key and stay in
order downstream.  Everything is one projection over the once-parsed event:
no join, no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.functions import events as E
from changelane.sources.config import KeyRule


def _lookup(pairs: dict[str, str], k: Column) -> Column:
    if not pairs:
        return F.lit(None).cast("string")
    m = F.create_map(*[F.lit(x) for kv in sorted(pairs.items()) for x in kv])
    return m[k]


def rule_prefix(rules: Iterable[KeyRule], table: Column) -> Column:
    """Key prefix for an exact, case-sensitive table-name match (null for no rule)."""
    return _lookup({r.table: r.prefix for r in rules}, table)


def rule_column(rules: Iterable[KeyRule], table: Column) -> Column:
    return _lookup({r.table: r.column for r in rules}, table)


def rule_role(rules: Iterable[KeyRule], table: Column) -> Column:
    return _lookup({r.table: r.role for r in rules}, table)


def entity_key_of(rules: Iterable[KeyRule], table: Column, image: Column) -> Column:
    """``prefix + image[key column]``, with 'null' for a missing member."""
    rules = tuple(rules)
    return F.concat(rule_prefix(rules, table), E.nz(image[rule_column(rules, table)]))


def default_key_of(table: Column, image: Column) -> Column:
    """``<table>_<id>``, where a null or empty table name reads 'unknown_table'."""
    name = F.coalesce(F.nullif(table, F.lit("")), F.lit("unknown_table"))
    return F.concat(name, F.lit("_"), E.nz(image["id"]))


def position_ts() -> Column:
    """ts_ms when non-zero, else source.ts_ms when non-zero, else 0."""
    ts = E.as_long(E.ts_ms_text())
    sts = E.as_long(E.src("ts_ms"))
    return (
        F.when(ts.isNotNull() & (ts != 0), ts)
        .when(sts.isNotNull() & (sts != 0), sts)
        .otherwise(F.lit(0).cast("bigint"))
    )


def has_any_position() -> Column:
    f = E.src("file")
    return (
        (f.isNotNull() & (f != ""))
        | E.src("pos").isNotNull()
        | E.src("row").isNotNull()
        | (position_ts() != 0)
    )


def position_key_of() -> Column:
    return F.concat_ws(
        "-",
        F.lit("unknown"),
        position_ts().cast("string"),
        E.nz(E.src("file")),
        E.nz(E.src("pos")),
        E.nz(E.src("row")),
        E.nz(E.op()),
    )


def bad_timestamp() -> Column:
    ts = E.ts_ms_text()
    return ts.isNotNull() & ~E.is_integer_text(ts)


def key_kind_of(rules: Iterable[KeyRule]) -> Column:
    img = E.image()
    return (
        F.when(~E.is_event(), F.lit("error"))
        .when(img.isNotNull() & rule_prefix(rules, E.source_table()).isNotNull(), F.lit("rule"))
        .when(img.isNotNull(), F.lit("default"))
        .when(bad_timestamp(), F.lit("error"))
        .when(has_any_position(), F.lit("position"))
        .otherwise(F.lit("content"))
    )


def key_for_kind(kind: Column, rules: Iterable[KeyRule], value: Column) -> Column:
    rules = tuple(rules)
    table, img = E.source_table(), E.image()
    fp = E.payload_fingerprint(value)
    return (
        F.when(kind == "error", F.concat(F.lit("error-"), fp))
        .when(kind == "rule", entity_key_of(rules, table, img))
        .when(kind == "default", default_key_of(table, img))
        .when(kind == "position", position_key_of())
        .otherwise(F.concat(F.lit("unknown-"), fp))
    )


def with_keys(df: DataFrame, rules: Iterable[KeyRule], value: str = "value") -> DataFrame:
    """Parse (if needed) and append ``key`` and ``key_kind``; keeps ``_ev`` for reuse."""
    rules = tuple(rules)
    if E.EVENT not in df.columns:
        df = E.with_event(df, value)
    kinded = df.withColumn("key_kind", key_kind_of(rules))
    return kinded.withColumn("key", key_for_kind(F.col("key_kind"), rules, F.col(value)))


def assign_keys(df: DataFrame, rules: Iterable[KeyRule], value: str = "value") -> DataFrame:
    """Every input row once, with a non-null ``key``, its ``key_kind`` and the value unchanged."""
    out = with_keys(df, rules, value)
    return out.drop(E.EVENT)


def typed_rule_key(image: Column, rule: KeyRule) -> Column:
    """Rule key of a typed row image (a struct), as keying its business envelope gives.

    Integer and string key columns render the same digits and text as in the
    JSON envelope, so no serialisation round trip is needed.
    """
    return F.concat(F.lit(rule.prefix), E.nz(image[rule.column].cast("string")))


def _typed_member_text(image: Column, image_type, name: str) -> Column:
    """Text of an image member as keying its business envelope reads it ('null' when absent)."""
    from pyspark.sql.types import ArrayType, MapType, StructType

    from changelane.functions.normalize import BUSINESS, normalize, to_json_text

    if name not in image_type.fieldNames():
        return F.lit("null")
    dtype = image_type[name].dataType
    c = normalize(image[name], dtype, BUSINESS)
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        c = F.when(c.isNotNull(), to_json_text(c, BUSINESS))
    return E.nz(c.cast("string"))


def typed_keys(df: DataFrame, rules: Iterable[KeyRule], value: str = "value", op_text: Column | None = None) -> DataFrame:
    """``key`` and ``key_kind`` of typed change records, equal to keying their envelope text.

    ``df`` has the typed columns (op, ts_ms, source, before, after) and the
    rendered envelope in ``value`` (used only for content fingerprints).
    ``op_text`` is the op as the envelope writes it (business envelopes write
    'unknown' for a missing op).  No JSON is parsed.
    """
    rules = tuple(rules)
    img_t = df.schema["after"].dataType
    image = F.coalesce(F.col("after"), F.col("before"))
    table = F.col("source.table")
    has_image = image.isNotNull()
    rule_key = None
    for r in rules:
        k = F.concat(F.lit(r.prefix), _typed_member_text(image, img_t, r.column))
        rule_key = F.when(table == r.table, k) if rule_key is None else rule_key.when(table == r.table, k)
    has_rule = table.isin([r.table for r in rules]) if rules else F.lit(False)
    default = F.concat(
        F.coalesce(F.nullif(table, F.lit("")), F.lit("unknown_table")), F.lit("_"), _typed_member_text(image, img_t, "id")
    )
    ts, sts = F.col("ts_ms"), F.col("source.ts_ms")
    tsv = F.when(ts.isNotNull() & (ts != 0), ts).when(sts.isNotNull() & (sts != 0), sts).otherwise(F.lit(0).cast("bigint"))
    file, pos, row = F.col("source.file"), F.col("source.pos"), F.col("source.row")
    positioned = (file.isNotNull() & (file != "")) | pos.isNotNull() | row.isNotNull() | (tsv != 0)
    op = F.col("op") if op_text is None else op_text
    position = F.concat_ws(
        "-", F.lit("unknown"), tsv.cast("string"), E.nz(file), E.nz(pos.cast("string")), E.nz(row.cast("string")), E.nz(op)
    )
    kind = (
        F.when(has_image & has_rule, F.lit("rule"))
        .when(has_image, F.lit("default"))
        .when(positioned, F.lit("position"))
        .otherwise(F.lit("content"))
    )
    key = (
        F.when(kind == "rule", rule_key)
        .when(kind == "default", default)
        .when(kind == "position", position)
        .otherwise(F.concat(F.lit("unknown-"), E.payload_fingerprint(F.col(value))))
    )
    return df.withColumn("key_kind", kind).withColumn("key", key)
