"""Connector-format events as business envelopes, against plain Python, on stored and made-up events."""

import base64
import json

from changelane.operators.keys import assign_keys
from changelane.operators.upgrade import upgrade_envelopes
from changelane.plans import jobs
from changelane.sources.config import CRM_KEY_RULES, ColumnScale
from tests import brute

ODD = [
    None, "null", "{cut", "[1]", "{}", '{"op":"c"}', '{"op":"c","source":"text"}',
    '{"op":null,"source":{"db":"crm","table":"crm_student","x":null},"after":{"id":1,"deposit":"+x4=","n":{"a":null,"b":[null,{"c":null}]},"q":"a\\":null,"},"transaction":null}',
    '{"source":{"db":"crm","table":"crm_student"},"before":{"deposit":1.5,"id":2.50},"after":null,"more":1}',
    '{"source":{"db":"crm","table":"crm_order"},"after":{"id":3,"deposit":"BOI="}}', '{"source":null,"after":{"id":3,"deposit":"BOI="},"ts_ms":1e3}',
    '{"source":{"db":"crm","table":"crm_student"},"after":{"deposit":"no base64!","id":[1.0,null]}}',
]


def plain_decimal(v, scale):
    if isinstance(v, str):
        try:
            u = int.from_bytes(base64.b64decode(v, validate=True), "big", signed=True)
        except ValueError:
            return v
        digits = str(abs(u)).rjust(scale + 1, "0")
        return ("-" if u < 0 else "") + digits[:-scale] + "." + digits[-scale:]
    return f"{v:.{scale}f}"


def without_nulls(v):
    if isinstance(v, dict):
        return {k: without_nulls(x) for k, x in v.items() if x is not None}
    return [without_nulls(x) for x in v] if isinstance(v, list) else v


def plain_upgrade(value, scales):
    o = brute.parse(value)
    if o is None or not any(isinstance(o.get(k), dict) for k in ("source", "before", "after")):
        return value
    s = brute.src(o) or {}
    new = {k: o.get(k) for k in ("ts_ms", "source", "before", "after")}
    for side in ("before", "after"):
        if isinstance(new[side], dict):
            new[side] = {k: plain_decimal(v, scales[s.get("db"), s.get("table"), k]) if (s.get("db"), s.get("table"), k) in scales and v is not None else v
                         for k, v in new[side].items()}
    return without_nulls({"op": "unknown" if o.get("op") is None else o["op"], **new, "database": s.get("db"), "table": s.get("table")})


def check(df, scales):
    out = upgrade_envelopes(df, CRM_KEY_RULES, scales)
    by_table = {(s.db, s.table, s.column): s.scale for s in scales}
    want = {r.seq: plain_upgrade(r.value, by_table) for r in df.collect()}
    got = out.collect()
    assert len(got) == df.count()
    for r in got:
        assert (json.loads(r.value) if isinstance(want[r.seq], dict) else r.value) == want[r.seq]
    keys = {r.seq: (r.key, r.key_kind) for r in assign_keys(out.select("seq", "value"), CRM_KEY_RULES).collect()}
    assert {r.seq: (r.key, r.key_kind) for r in got} == keys


def test_odd_events(spark):
    df = spark.createDataFrame(list(enumerate(ODD)), "seq long, value string")
    check(df, [ColumnScale("crm", "crm_student", "deposit", 12, 2)])
    texts = [r.value for r in upgrade_envelopes(df, CRM_KEY_RULES, []).orderBy("seq").collect()]
    assert '"id":2.50' in texts[8] and '"ts_ms":1e3' in texts[10]


def test_stored_log(spark, mid_dir):
    raw = jobs.read_change_log(spark, jobs.table_path(mid_dir, "raw_change_log")).select("seq", "value")
    check(raw, jobs.load_column_scales(jobs.read_table(spark, mid_dir, "column_scales")))
