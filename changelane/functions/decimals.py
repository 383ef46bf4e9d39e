"""Decimal rendering and decoding.

Business envelopes carry decimals as exponent-free text with the declared
scale ("12.50", "0.00000001").  The capture connector's own format carries
them as base64 of the big-endian two's-complement unscaled integer, with the
scale kept in the schema.  Both directions are JVM column expressions; wide
values are taken apart into 32-bit limbs with exact decimal arithmetic.
"""

from __future__ import annotations

import base64
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from changelane.functions.let import let

SHORT_BYTES = 15  # 256**15 still fits decimal(38, 0)
_LIMB = 10**9


def plain(c: Column) -> Column:
    """Exponent-free text keeping the scale (requires ANSI mode, set by the session)."""
    return c.cast("string")


def unscaled_long(c: Column) -> Column:
    """The unscaled integer of a decimal of precision <= 18, as bigint."""
    return F.regexp_replace(c.cast("string"), r"\.", "").cast("bigint")


def _strip_sign_bytes(hex16: Column) -> Column:
    """Drop leading bytes that only repeat the sign, keeping the shortest form."""
    return F.regexp_replace(hex16, r"^(?:00(?=[0-7]))+|^(?:FF(?=[89A-F]))+", "")


def twos_complement_base64_long(u: Column) -> Column:
    """Base64 of the shortest big-endian two's-complement bytes of a bigint."""
    hex16 = F.lpad(F.hex(u), 16, "0")
    return F.base64(F.unhex(_strip_sign_bytes(hex16)))


def py_twos_complement_b64(d: Decimal | None, scale: int) -> str | None:
    """Plain-Python encoder for one value, for tests and local checks."""
    if d is None:
        return None
    u = int(d.scaleb(scale))
    n = ((u if u >= 0 else ~u).bit_length() + 8) // 8
    return base64.b64encode(u.to_bytes(n, "big", signed=True)).decode("ascii")


_L32 = 4294967296


def _hex128(u: Column) -> Column:
    """32 hex digits of the 128-bit two's complement of a decimal(38,0).

    The magnitude is split into limbs (a: 64 bits, b, c: 32 bits) with exact
    decimal remainders; a negative value is ~m + 1, taken limb by limb.
    """
    # Taken from the text, since abs() rounds negative values to 34 digits.
    m = F.regexp_replace(u.cast("string"), "^-", "").cast("decimal(38,0)")
    c = (m % _L32).cast("decimal(38,0)")
    q1 = ((m - c) / _L32).cast("decimal(38,0)")
    b = (q1 % _L32).cast("decimal(38,0)")
    a = ((q1 - b) / _L32).cast("bigint")
    c, b = c.cast("bigint"), b.cast("bigint")
    pos = F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 8, "0"), F.lpad(F.hex(c), 8, "0"))
    borrow1 = F.when(c > 0, 1).otherwise(0)
    nc = (F.lit(_L32) - c) % _L32
    nb = (F.lit(_L32) - b - borrow1) % _L32
    borrow2 = F.when((b + borrow1) > 0, 1).otherwise(0)
    na = -(a + borrow2)
    neg = F.concat(F.lpad(F.hex(na), 16, "0"), F.lpad(F.hex(nb), 8, "0"), F.lpad(F.hex(nc), 8, "0"))
    return F.when(u < 0, neg).otherwise(pos)


def encode_decimal(c: Column, dtype: DecimalType) -> Column:
    """Connector form of a decimal: base64 two's-complement of the unscaled value."""
    if dtype.precision <= 18:
        return twos_complement_base64_long(unscaled_long(c))
    u = F.regexp_replace(c.cast("string"), r"\.", "").cast("decimal(38,0)")
    return F.base64(F.unhex(_strip_sign_bytes(_hex128(u))))


def insert_point(signed_digits: Column, scale: Column) -> Column:
    """``u * 10^-scale`` as plain text, from signed integer text ``u``."""

    def placed(u: Column) -> Column:
        sign = F.when(u.startswith("-"), F.lit("-")).otherwise(F.lit(""))
        digits = F.regexp_replace(u, "^-", "")
        padded = F.lpad(digits, F.greatest(F.length(digits), scale + 1).cast("int"), "0")
        return F.concat(sign, let(padded, lambda d: F.when(scale > 0, F.concat(
            F.left(d, F.length(d) - scale), F.lit("."), F.right(d, scale))).otherwise(d)))

    return let(signed_digits, placed)


def _powers_of_256() -> Column:
    return F.array(*[F.lit(Decimal(256**n)).cast("decimal(38,0)") for n in range(0, SHORT_BYTES + 1)])


def _times_256_plus(limbs: Column, x: Column) -> Column:
    """``limbs * 256 + x`` over limbs of nine decimal digits, lowest first; a carry may add one limb."""
    start = F.struct(F.array().cast("array<bigint>").alias("done"), x.cast("bigint").alias("carry"))

    def step(acc: Column, limb: Column) -> Column:
        value = limb * 256 + acc["carry"]
        return F.struct(
            F.concat(acc["done"], F.array(value % _LIMB)).alias("done"), F.floor(value / _LIMB).cast("bigint").alias("carry"))

    return F.aggregate(limbs, start, step, lambda acc: F.when(
        acc["carry"] > 0, F.concat(acc["done"], F.array(acc["carry"]))).otherwise(acc["done"]))


def _long_integer_text(byte_vals: Column, negative: Column) -> Column:
    """Signed integer text of any number of bytes. A negative value is -(v + 1), v having all bits turned."""
    zero = F.array(F.lit(0).cast("bigint"))
    limbs = F.aggregate(byte_vals, zero, lambda acc, x: _times_256_plus(acc, F.when(negative, 255 - x).otherwise(x)))
    one_more = F.aggregate(
        limbs, F.struct(F.array().cast("array<bigint>").alias("done"), F.when(negative, 1).otherwise(0).cast("bigint").alias("carry")),
        lambda acc, limb: F.struct(
            F.concat(acc["done"], F.array((limb + acc["carry"]) % _LIMB)).alias("done"),
            F.floor((limb + acc["carry"]) / _LIMB).cast("bigint").alias("carry")),
        lambda acc: F.concat(acc["done"], F.array(acc["carry"])),
    )
    digits = F.array_join(F.transform(F.reverse(one_more), lambda x: F.lpad(x.cast("string"), 9, "0")), "")
    shown = F.regexp_replace(digits, "^0+(?=[0-9])", "")
    return F.concat(F.when(negative, "-").otherwise(""), shown)


def twos_complement_integer_text(b: Column) -> Column:
    """Signed integer text of big-endian two's-complement bytes of any length; null for none."""

    def byte_values(hx: Column) -> Column:
        n = (F.length(hx) / 2).cast("int")
        places = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.conv(hx.substr(i * 2 + 1, F.lit(2)), 16, 10).cast("int"))

    def integer(v: Column) -> Column:
        n, negative = F.size(v), F.get(v, F.lit(0)) >= 128
        total = F.aggregate(F.when(n <= SHORT_BYTES, v), F.lit(0).cast("decimal(38,0)"), lambda a, x: (a * F.lit(256) + x).cast("decimal(38,0)"))
        short = let(total, lambda t: F.when(negative, (t - F.get(_powers_of_256(), n)).cast("decimal(38,0)")).otherwise(t).cast("string"))
        return F.when((n > 0) & (n <= SHORT_BYTES), short).when(n > SHORT_BYTES, _long_integer_text(v, negative))

    return let(let(F.hex(b), byte_values), integer)


def decode_decimal_base64(text: Column, scale: Column) -> Column:
    """Plain text of a connector decimal: base64 two's-complement bytes at ``scale``."""
    return insert_point(twos_complement_integer_text(F.try_to_binary(text, F.lit("base64"))), scale)
