"""Value normalisation: decimals, bytes, nested types, both envelope styles."""

import base64
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from changelane.functions.decimals import (
    decode_decimal_base64,
    encode_decimal,
    py_twos_complement_b64,
    twos_complement_integer_text,
)
from changelane.functions.normalize import BUSINESS, RAW, normalize, to_json_text
from changelane.operators.envelopes import business_envelope, decode_decimal_members, raw_envelope
from changelane.sources.config import ColumnScale


def _norm_json(spark, rows, ddl, style=BUSINESS):
    df = spark.createDataFrame(rows, ddl)
    c = F.struct(*df.columns)
    t = df.select(c.alias("s")).schema["s"].dataType
    return [json.loads(r[0]) for r in df.select(to_json_text(normalize(c, t, style), style)).collect()]


def test_decimal_plain_keeps_scale(spark):
    got = _norm_json(spark, [(Decimal("12.5"), Decimal("1E-8"), Decimal("0"))], "a decimal(10,2), b decimal(8,8), c decimal(20,10)")
    assert got == [{"a": "12.50", "b": "0.00000001", "c": "0.0000000000"}]


def test_binary_base64_has_no_line_breaks(spark):
    got = _norm_json(spark, [(b"a" * 60, b"")], "b binary, e binary")
    assert got == [{"b": "YWFh" * 20, "e": ""}]


def test_arrays_maps_structs(spark):
    rows = [([Decimal("1.50"), None], {1: Decimal("0.10")}, {"k": "v", "n": None}, (None, None))]
    ddl = "a array<decimal(3,2)>, m map<int,decimal(3,2)>, e map<string,string>, s struct<x:string, y:decimal(9,6)>"
    assert _norm_json(spark, rows, ddl) == [{"a": ["1.50", None], "m": {"1": "0.10"}, "e": {"k": "v"}, "s": {}}]


def test_raw_style_writes_nulls_and_encodes_decimals(spark):
    rows = [(Decimal("12.50"), None, Decimal("-1.29"))]
    got = _norm_json(spark, rows, "a decimal(12,2), b string, c decimal(20,10)", RAW)
    assert got == [{"a": "BOI=", "b": None, "c": py_twos_complement_b64(Decimal("-1.29"), 10)}]


def test_decode_golden(spark):
    cases = [("BOI=", 2, "12.50"), ("+x4=", 2, "-12.50"), ("AA==", 2, "0.00"), ("AIA=", 0, "128"),
             ("/38=", 0, "-129"), ("AY7pD/bDc+DuTj8K0g==", 10, "12345678901234567890.1234567890")]
    df = spark.createDataFrame(cases, "t string, s int, want string")
    for r in df.select("want", decode_decimal_base64(F.col("t"), F.col("s")).alias("got")).collect():
        assert r.got == r.want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(10**20) + 1, max_value=10**20 - 1), min_size=1, max_size=40))
def test_decimal_round_trip(spark, ints):
    vals = [Decimal(i).scaleb(-10) for i in ints]
    df = spark.createDataFrame([(v,) for v in vals], "d decimal(20,10)")
    enc = encode_decimal(F.col("d"), DecimalType(20, 10))
    for r in df.select("d", enc.alias("e"), decode_decimal_base64(enc, F.lit(10)).alias("back")).collect():
        assert r.e == py_twos_complement_b64(r.d, 10)
        assert Decimal(r.back) == r.d
        u = int.from_bytes(base64.b64decode(r.e), "big", signed=True)
        assert Decimal(u).scaleb(-10) == r.d


def test_envelopes_of_typed_records(spark, mid_dir):
    from changelane.plans import jobs

    df = jobs.typed(spark, mid_dir, "student_changes")
    biz = business_envelope(df, "student_changes").collect()
    raw = raw_envelope(df, "student_changes").collect()
    src = df.collect()
    for s, b, r in zip(src, biz, raw):
        bj, rj = json.loads(b.value), json.loads(r.value)
        assert bj["op"] == (s.op or "unknown")
        assert set(rj) == {"before", "after", "source", "op", "ts_ms", "transaction"}
        if s.source is None:
            assert "database" not in bj and "source" not in bj
        else:
            assert bj.get("table") == s.source["table"]
        if s.after is not None and s.after["deposit"] is not None:
            assert bj["after"]["deposit"] == f"{s.after['deposit']:.2f}"
            assert rj["after"]["deposit"] == py_twos_complement_b64(s.after["deposit"], 2)


def test_normalize_frame_rewrites_every_column(spark):
    from changelane.functions.normalize import normalize_frame

    df = spark.createDataFrame([(Decimal("1.50"), b"ab", 3)], "d decimal(4,2), b binary, n int")
    assert normalize_frame(df).collect()[0].asDict() == {"d": "1.50", "b": "YWI=", "n": 3}
    assert normalize_frame(df, RAW).collect()[0].asDict() == {"d": "AJY=", "b": "YWI=", "n": 3}


def test_results_do_not_depend_on_caller_session_settings(spark, small_dir):
    from changelane.plans import jobs

    other = spark.newSession()
    other.conf.set("spark.sql.ansi.enabled", "false")
    other.conf.set("spark.sql.session.timeZone", "America/New_York")
    for job in ("decimal_plain", "anomaly_counts", "business_envelope", "capture_lag_quantiles"):
        a = getattr(jobs, f"{job}_job")(spark, small_dir).collect()
        b = getattr(jobs, f"{job}_job")(other, small_dir).collect()
        assert sorted(map(str, a)) == sorted(map(str, b)), job


def test_integers_of_any_number_of_bytes_are_decoded(spark):
    values = []
    for n in range(1, 41):
        top = 1 << (8 * n - 1)
        values += [(v.to_bytes(n, "big", signed=True), str(v)) for v in (0, 1, -1, top - 1, -top, top // 3, -(top // 7) - 1)]
    rows = spark.createDataFrame(values, "b binary, want string").select("want", twos_complement_integer_text(F.col("b")).alias("got"))
    assert [(r.want, r.got) for r in rows.collect() if r.want != r.got] == []


def test_decimals_of_38_digits_are_encoded(spark):
    values = [Decimal(s * v) for s in (1, -1) for v in (10**38 - 1, 10**36 - 1, 10**35 + 1, 1 << 96, 1 << 64, (1 << 64) - 1, 0)]
    rows = spark.createDataFrame([(v,) for v in values], "d decimal(38,0)")
    got = [r.e for r in rows.select(encode_decimal(F.col("d"), DecimalType(38, 0)).alias("e")).collect()]
    assert [base64.b64decode(e) for e in got] == [
        int(v).to_bytes(((int(v) if v >= 0 else ~int(v)).bit_length() + 8) // 8, "big", signed=True) for v in values]


def test_json_numbers_are_decoded_at_the_column_scale(spark):
    # Made-up connector events whose decimal members hold plain JSON numbers.
    texts = ["12.5", "1E-8", "12.999", "-7", "12.995", "true"]
    event = '{"op":"c","source":{"db":"d","table":"t"},"after":{"a":%s,"b":%s}}'
    log = spark.createDataFrame([(i, event % (t, t)) for i, t in enumerate(texts)], "seq long, value string")
    scales = [ColumnScale("d", "t", "a", 10, 2), ColumnScale("d", "t", "b", 10, 8)]
    got = {(r.seq, r.column_name): r.value for r in decode_decimal_members(log, scales).collect()}
    assert [got[i, "a"] for i in range(6)] == ["12.50", "0.00", "13.00", "-7.00", "13.00", None]
    assert [got[i, "b"] for i in range(6)] == ["12.50000000", "0.00000001", "12.99900000", "-7.00000000", "12.99500000", None]
