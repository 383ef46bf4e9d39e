"""Schema-driven value normalisation for change envelopes.

``normalize(col, dtype, style)`` walks a column's type once on the driver and
returns one column expression that rewrites every value at any depth:

=================  ==========================  ===============================
type               business style              raw (connector) style
=================  ==========================  ===============================
decimal            plain text, scale kept      base64 two's-complement bytes
binary             base64, no line breaks      base64, no line breaks
date               epoch days                  epoch days
timestamp_ntz      epoch milliseconds          epoch milliseconds
timestamp          ISO-8601 UTC text           ISO-8601 UTC text
struct             fields normalised           fields normalised
array              elements normalised         elements normalised
map                string keys, values         string keys, values normalised
                   normalised, null values
                   dropped
other              unchanged                   unchanged
=================  ==========================  ===============================

Null struct fields are dropped by ``to_json`` in the business style and
written out in the raw style (``ignoreNullFields``).  Everything stays in
Catalyst: higher-order functions for arrays and maps, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from changelane.functions.decimals import encode_decimal, plain

BUSINESS = "business"
RAW = "raw"


def base64_text(c: Column) -> Column:
    """Standard padded base64 with no line breaks at any length."""
    return F.regexp_replace(F.base64(c), r"[\r\n]", "")


def iso_utc(c: Column) -> Column:
    """ISO-8601 UTC text; fractional seconds only when present."""
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.regexp_replace(F.date_format(c, "SSSSSS"), "0+$", "")
    return F.concat(whole, F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("Z"))


def needs_rewrite(dtype: DataType) -> bool:
    if isinstance(dtype, (DecimalType, BinaryType, DateType, TimestampNTZType, TimestampType, MapType)):
        return True
    if isinstance(dtype, StructType):
        return any(needs_rewrite(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return needs_rewrite(dtype.elementType)
    return False


def normalize(c: Column, dtype: DataType, style: str = BUSINESS) -> Column:
    """One expression that normalises column ``c`` of type ``dtype``."""
    if isinstance(dtype, DecimalType):
        return plain(c) if style == BUSINESS else encode_decimal(c, dtype)
    if isinstance(dtype, BinaryType):
        return base64_text(c)
    if isinstance(dtype, DateType):
        return F.unix_date(c)
    if isinstance(dtype, TimestampNTZType):
        return F.unix_millis(c.cast("timestamp"))
    if isinstance(dtype, TimestampType):
        return iso_utc(c)
    if isinstance(dtype, StructType):
        if not needs_rewrite(dtype):
            return c
        fields = [normalize(c[f.name], f.dataType, style).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        if not needs_rewrite(dtype.elementType):
            return c
        return F.transform(c, lambda x: normalize(x, dtype.elementType, style))
    if isinstance(dtype, MapType):
        m = c
        if style == BUSINESS:
            m = F.map_filter(m, lambda k, v: v.isNotNull())
        if needs_rewrite(dtype.valueType):
            m = F.transform_values(m, lambda k, v: normalize(v, dtype.valueType, style))
        return F.transform_keys(m, lambda k, v: k.cast("string"))
    return c


def to_json_text(c: Column, style: str = BUSINESS) -> Column:
    """Serialise a normalised struct/array/map: null fields omitted (business) or written (raw)."""
    opts = {"ignoreNullFields": "true" if style == BUSINESS else "false"}
    return F.to_json(c, opts)


def normalize_frame(df, style: str = BUSINESS):
    """Every column of ``df`` normalised (one projection, any depth)."""
    return df.select(*[normalize(F.col(f"`{f.name}`"), f.dataType, style).alias(f.name) for f in df.schema.fields])
