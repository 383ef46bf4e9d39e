"""Kafka's default key partitioner as a Spark column expression.

Kafka places a keyed record in partition
``(murmur2(utf8 key bytes) & 0x7fffffff) % partitions`` using the 32-bit
MurmurHash2 with seed 0x9747b28c.  Computing the same function on the JVM
side lets a batch job lay data out exactly where a producer would put it, and
lets reports show hot-key skew per topic partition.  Arithmetic is done on
non-negative bigints modulo 2^32, so ANSI overflow checks never trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 0x9747B28C
M = 0x5BD1E995
MASK32 = 0xFFFFFFFF


def _mul32(a: str, b: int) -> str:
    """(a * b) mod 2^32 without leaving the signed 64-bit range."""
    return f"((shiftleft((shiftright({a}, 16) * {b}) & 65535, 16) + (({a}) & 65535) * {b}) & {MASK32})"


def _let(value: str, var: str, body: str) -> str:
    """Bind ``value`` to ``var`` once inside ``body`` (a one-element transform)."""
    return f"element_at(transform(array({value}), {var} -> {body}), 1)"


def _byte(hx: str, i: str) -> str:
    return f"cast(conv(substring({hx}, 2 * ({i}) + 1, 2), 16, 10) as bigint)"


def murmur2_sql(binary_sql: str) -> str:
    """SQL text of the unsigned 32-bit murmur2 hash of a binary expression."""
    hx = "mm_hx"
    n = f"(length({hx}) div 2)"
    n4 = f"({n} div 4)"
    word = (
        f"cast(conv(concat(substring({hx}, 8 * i + 7, 2), substring({hx}, 8 * i + 5, 2), "
        f"substring({hx}, 8 * i + 3, 2), substring({hx}, 8 * i + 1, 2)), 16, 10) as bigint)"
    )
    words = f"transform(if({n4} > 0, sequence(0, {n4} - 1), array()), i -> {word})"
    mixed = f"transform({words}, k -> {_mul32('k', M)})"
    mixed = f"transform({mixed}, k -> k ^ shiftright(k, 24))"
    mixed = f"transform({mixed}, k -> {_mul32('k', M)})"
    body = f"aggregate({mixed}, cast(({SEED} ^ {n}) & {MASK32} as bigint), (h, k) -> ({_mul32('h', M)}) ^ k)"
    base = f"({n} - {n} % 4)"
    t = f"({n} % 4)"
    tail_x = (
        f"(if({t} >= 3, shiftleft({_byte(hx, base + ' + 2')}, 16), 0) ^ "
        f"if({t} >= 2, shiftleft({_byte(hx, base + ' + 1')}, 8), 0) ^ "
        f"if({t} >= 1, {_byte(hx, base)}, 0))"
    )
    tailed = _let(body, "hb", f"if({t} > 0, {_mul32('hb ^ ' + tail_x, M)}, hb)")
    final = _let(tailed, "h1", "h1 ^ shiftright(h1, 13)")
    final = _let(final, "h2", _mul32("h2", M))
    final = _let(final, "h3", "h3 ^ shiftright(h3, 15)")
    return _let(f"hex({binary_sql})", hx, final)


def murmur2(key_column: str) -> Column:
    """Unsigned 32-bit murmur2 of the UTF-8 bytes of the named string column."""
    return F.expr(murmur2_sql(f"encode(`{key_column}`, 'UTF-8')"))


def kafka_partition(key_column: str, partitions: int) -> Column:
    """Partition Kafka's default partitioner gives a record keyed by the named column."""
    return ((murmur2(key_column).bitwiseAND(F.lit(0x7FFFFFFF))) % partitions).cast("int")
