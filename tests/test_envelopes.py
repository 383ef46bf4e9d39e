"""Envelopes and decimal decoding against plain-Python renderings of every row."""

import base64
import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.types import (ArrayType, BinaryType, DateType, DecimalType, MapType, StructType,
                               TimestampNTZType, TimestampType)

from changelane.functions.decimals import py_twos_complement_b64
from changelane.operators.envelopes import business_envelope, raw_envelope
from changelane.plans import jobs
from tests import brute

EPOCH = dt.datetime(1970, 1, 1)


def render(v, t, raw):
    if v is None:
        return None
    if isinstance(t, DecimalType):
        return py_twos_complement_b64(v, t.scale) if raw else f"{v:.{t.scale}f}"
    if isinstance(t, BinaryType):
        return base64.b64encode(bytes(v)).decode("ascii")
    if isinstance(t, DateType):
        return (v - dt.date(1970, 1, 1)).days
    if isinstance(t, TimestampNTZType):
        return (v - EPOCH) // dt.timedelta(milliseconds=1)
    if isinstance(t, TimestampType):
        frac = f"{v.microsecond:06d}".rstrip("0")
        return v.strftime("%Y-%m-%dT%H:%M:%S") + (f".{frac}" if frac else "") + "Z"
    if isinstance(t, StructType):
        out = {f.name: render(v[f.name], f.dataType, raw) for f in t.fields}
        return out if raw else {k: x for k, x in out.items() if x is not None}
    if isinstance(t, ArrayType):
        return [render(x, t.elementType, raw) for x in v]
    if isinstance(t, MapType):
        out = {str(k): render(x, t.valueType, raw) for k, x in v.items()}
        return out if raw else {k: x for k, x in out.items() if x is not None}
    return v


def expected_envelope(row, schema, raw):
    parts = {n: render(row[n], schema[n].dataType, raw) for n in ("source", "before", "after")}
    if raw:
        return {"before": parts["before"], "after": parts["after"], "source": parts["source"],
                "op": row.op, "ts_ms": row.ts_ms, "transaction": None}
    env = {"op": row.op if row.op is not None else "unknown", "ts_ms": row.ts_ms, **parts}
    if row.source is not None:
        env["database"], env["table"] = row.source["db"], row.source["table"]
    return {k: v for k, v in env.items() if v is not None}


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("raw", [False, True])
def test_envelopes_of_every_typed_row(spark, request, folder, raw):
    base = request.getfixturevalue(folder)
    for name in jobs.TYPED_TABLES:
        df = jobs.typed(spark, base, name)
        build = raw_envelope if raw else business_envelope
        got = Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in build(df, name).collect())
        want = Counter(json.dumps(expected_envelope(r, df.schema, raw), sort_keys=True) for r in df.collect())
        assert got == want, name


def test_decimal_decode_matches_python(spark, mid_dir):
    scales = [(r.db, r.table_name, r.column_name, r.scale) for r in jobs.read_table(spark, mid_dir, "column_scales").collect()]
    want = Counter()
    for r in jobs.read_change_log(spark, jobs.table_path(mid_dir, "raw_change_log")).collect():
        o = brute.parse(r.value)
        if o is None:
            continue
        s = brute.src(o) or {}
        for side in ("after", "before"):
            img = o.get(side)
            if not isinstance(img, dict):
                continue
            for db, table, col, scale in scales:
                v = img.get(col)
                if db != s.get("db") or table != s.get("table") or v is None:
                    continue
                if isinstance(v, str):
                    u = int.from_bytes(base64.b64decode(v), "big", signed=True)
                    text = f"{Decimal(u).scaleb(-scale):.{scale}f}"
                else:
                    text = f"{Decimal(str(v)):.{scale}f}"
                want[(r.seq, side, col, text)] += 1
    got = Counter(tuple(r) for r in jobs.decimal_decode_job(spark, mid_dir).collect())
    assert got == want


def _pos(r):
    return (r.source["file"], r.source["pos"]) if r.source is not None else (None, None)


def test_column_jobs_match_python(spark, odd_dir):
    st = jobs.typed(spark, odd_dir, "student_changes")
    after_t = st.schema["after"].dataType
    rows = [r for r in st.collect() if r.after is not None]

    def col(r, name, as_json=False):
        v = render(r.after[name], after_t[name].dataType, False)
        return json.loads(json.dumps(v)) if v is not None else None

    def norm(v):
        return json.loads(v) if isinstance(v, str) and v[:1] in "[{" else v

    checks = {
        "decimal_plain": lambda r: (*_pos(r), col(r, "deposit"), col(r, "commission_rate"), col(r, "lifetime_value")),
        "binary_base64": lambda r: (*_pos(r), col(r, "avatar_md5"), col(r, "id_card_scan")),
        "struct_normalize": lambda r: (*_pos(r), col(r, "address")),
        "map_normalize": lambda r: (*_pos(r), col(r, "coupon_balance"), col(r, "ext")),
    }
    for job, fn in checks.items():
        got = Counter(json.dumps([norm(v) for v in r], sort_keys=True) for r in getattr(jobs, f"{job}_job")(spark, odd_dir).collect())
        want = Counter(json.dumps(list(fn(r)), sort_keys=True) for r in rows)
        assert got == want, job

    cl = jobs.typed(spark, odd_dir, "clue_extend_changes")
    want = Counter(json.dumps([*_pos(r), render(r.after, cl.schema["after"].dataType, False)], sort_keys=True)
                   for r in cl.collect() if r.after is not None)
    got = Counter(json.dumps([r.file, r.pos, json.loads(r.image)], sort_keys=True) for r in jobs.json_encode_job(spark, odd_dir).collect())
    assert got == want

    od = jobs.typed(spark, odd_dir, "order_changes")
    want = Counter(json.dumps(["student_changes", *_pos(r), col(r, "exam_scores"), col(r, "tags")], sort_keys=True) for r in rows)
    want.update(json.dumps(["order_changes", *_pos(r), render(r.after["sku_lines"], od.schema["after"].dataType["sku_lines"].dataType, False), None],
                           sort_keys=True) for r in od.collect() if r.after is not None)
    got = Counter(json.dumps([r.input, r.file, r.pos, norm(r.scores), norm(r.tags)], sort_keys=True)
                  for r in jobs.array_normalize_job(spark, odd_dir).collect())
    assert got == want


def test_op_code_and_promote_source(spark, odd_dir):
    want_op, want_src = Counter(), Counter()
    for name in jobs.TYPED_TABLES:
        for r in jobs.typed(spark, odd_dir, name).collect():
            want_op[(name, *_pos(r), r.op if r.op is not None else "unknown")] += 1
            s = r.source
            want_src[(name, *_pos(r), s["db"] if s else None, s["table"] if s else None)] += 1
    assert Counter(tuple(r) for r in jobs.op_code_job(spark, odd_dir).collect()) == want_op
    assert Counter(tuple(r) for r in jobs.promote_source_job(spark, odd_dir).collect()) == want_src
