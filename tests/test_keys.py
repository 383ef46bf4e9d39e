"""Business keys: every step of the key rules on hand-made events, and laws on real logs."""

import pytest
from pyspark.sql import functions as F

from changelane.operators.inspect import parse_envelope
from changelane.operators.keys import assign_keys, with_keys
from changelane.plans import jobs
from changelane.sources.config import CRM_KEY_RULES

# Made-up events covering each key step; fingerprints depend on the exact text.
GOLDEN = [
    ('{"op":"c","source":{"table":"crm_student"},"after":{"id":7}}', "student_7", "rule"),
    ('{"op":"d","source":{"table":"crm_follow"},"before":{"id":1,"student_id":7}}', "student_7", "rule"),
    ('{"op":"u","source":{"table":"crm_follow"},"before":{"student_id":7},"after":{"student_id":8}}', "student_8", "rule"),
    ('{"op":"c","source":{"table":"crm_order"},"after":{"id":1,"trade_no":"007"}}', "order_007", "rule"),
    ('{"op":"c","source":{"table":"crm_order"},"after":{"id":1}}', "order_null", "rule"),
    ('{"op":"u","source":{"table":"crm_student"},"before":{"id":7},"after":{}}', "student_null", "rule"),
    ('{"op":"c","ts_ms":"abc","source":{"table":"crm_admin"},"after":{"id":18446744073709551615}}',
     "admin_18446744073709551615", "rule"),
    ('{"op":"c","source":{"table":"audit_log"},"after":{"id":3}}', "audit_log_3", "default"),
    ('{"op":"c","source":{"table":"CRM_STUDENT"},"after":{"id":3}}', "CRM_STUDENT_3", "default"),
    ('{"op":"c","table":"crm_student","after":{"id":3}}', "unknown_table_3", "default"),
    ('{"op":"c","source":{"table":""},"after":{"id":3}}', "unknown_table_3", "default"),
    ('{"op":"c","source":{"table":" crm_student"},"after":{"id":4}}', " crm_student_4", "default"),
    ('{"op":"t","ts_ms":1000,"source":{"ts_ms":900,"file":"bin.000001","pos":154,"row":0}}',
     "unknown-1000-bin.000001-154-0-t", "position"),
    ('{"ts_ms":0,"source":{"ts_ms":900}}', "unknown-900-null-null-null-null", "position"),
    ('{"source":{"file":"","pos":0}}', "unknown-0--0-null-null", "position"),
    ('{"op":"u"}', "unknown-b3b4fb8ab2d18b98", "content"),
    ("{}", "unknown-44136fa355b3678a", "content"),
    ('{"ts_ms":"abc"}', "error-a3fb828735dacc7c", "error"),
    ("null", "error-74234e98afe7498f", "error"),
    ("", "error-e3b0c44298fc1c14", "error"),
    ("{bad", "error-17eed55d881c0dd5", "error"),
    ("[1]", "error-080a9ed428559ef6", "error"),
    (None, "error-74234e98afe7498f", "error"),
]


def test_golden_keys(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(GOLDEN)], "seq bigint, value string")
    got = {r.seq: (r.key, r.key_kind) for r in assign_keys(df, CRM_KEY_RULES).collect()}
    for i, (v, key, kind) in enumerate(GOLDEN):
        assert got[i] == (key, kind), v


def test_non_object_member_does_not_spoil_event(spark):
    # A made-up event whose after member is a string: before is the image.
    df = spark.createDataFrame([(1, '{"op":"u","source":{"table":"crm_student"},"after":"x","before":{"id":5}}')],
                               "seq bigint, value string")
    r = assign_keys(df, CRM_KEY_RULES).collect()[0]
    assert (r.key, r.key_kind) == ("student_5", "rule")


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_row_keyed_once_with_value_unchanged(spark, request, folder):
    base = request.getfixturevalue(folder)
    log = jobs.change_log(spark, base)
    out = jobs.assign_keys_job(spark, base)
    assert out.count() == log.count()
    assert out.where(F.col("key").isNull()).count() == 0
    assert out.select("seq", "value").exceptAll(log.select("seq", "value")).count() == 0


def test_key_kind_summary_sums_to_rows(spark, odd_dir):
    s = jobs.key_kind_summary_job(spark, odd_dir)
    assert s.agg(F.sum("events")).first()[0] == jobs.change_log(spark, odd_dir).count()


def test_key_does_not_depend_on_partitioning(spark, small_dir):
    log = jobs.change_log(spark, small_dir)
    a = with_keys(log, CRM_KEY_RULES).select("seq", "key")
    b = with_keys(log.repartition(7, "value"), CRM_KEY_RULES).select("seq", "key")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_raw_and_business_envelopes_agree(spark, mid_dir):
    out = jobs.raw_business_key_agreement_job(spark, mid_dir)
    assert out.where(~F.col("agree")).count() == 0


def test_typed_order_keys_equal_envelope_keys(spark, small_dir):
    fast = jobs.order_row_counts(spark, small_dir)
    full = jobs.order_change_counts_job(spark, small_dir)
    assert fast.exceptAll(full).count() == 0 and full.exceptAll(fast).count() == 0
    rows = jobs.read_table(spark, small_dir, "orders").count() + jobs.read_table(spark, small_dir, "lineitem").count()
    assert fast.agg(F.sum("events")).first()[0] == rows


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("raw", [False, True])
def test_typed_keys_equal_keys_of_envelope_text(spark, request, folder, raw):
    from changelane.operators.envelopes import business_envelope_text, raw_envelope_text
    from changelane.operators.keys import typed_keys

    base = request.getfixturevalue(folder)
    for name in jobs.TYPED_TABLES:
        df = jobs.typed(spark, base, name)
        text = raw_envelope_text(df) if raw else business_envelope_text(df)
        env = df.select("*", text.alias("value"), F.monotonically_increasing_id().alias("rid"))
        op_text = F.col("op") if raw else F.coalesce(F.col("op"), F.lit("unknown"))
        fast = typed_keys(env, CRM_KEY_RULES, "value", op_text).select("rid", "key", "key_kind")
        slow = with_keys(env.select("rid", "value"), CRM_KEY_RULES).select("rid", "key", "key_kind")
        env.persist()
        try:
            assert fast.exceptAll(slow).count() == 0, name
        finally:
            env.unpersist()


def _random_events(n, seed=7):
    # Made-up events mixing every member type and kind of damage the keys must survive.
    import json
    import random

    rnd = random.Random(seed)
    tables = ["crm_student", "crm_follow", "crm_order", "crm_clue_extend", "audit_log", "", " crm_student",
              "CRM_STUDENT", None, 5]
    images = [None, {}, {"id": 7}, {"id": "x"}, {"student_id": 9}, {"trade_no": "007"}, {"clue_id": True},
              {"id": None}, "str", [1], {"id": {"a": 1}}, {"id": 18446744073709551615}]
    out = []
    for i in range(n):
        r = rnd.random()
        if r < 0.05:
            out.append(rnd.choice([None, "", "null", "{bad", "[1]", '"s"', "5", '{"op":"c","after":{"id":1}']))
            continue
        ev = {}
        if rnd.random() < 0.8:
            ev["op"] = rnd.choice(["c", "u", "d", "t", "r", None, 5])
        if rnd.random() < 0.8:
            ev["ts_ms"] = rnd.choice([None, 0, 1000, 1780272084421, "abc", "12", -3])
        if rnd.random() < 0.85:
            if rnd.random() < 0.1:
                ev["source"] = rnd.choice([None, "str", [1]])
            else:
                src = {}
                for k, choices in (("table", tables), ("db", ["crm", "crm_archive", None]),
                                   ("file", [None, "", "mysql-bin.000003", "x"]), ("pos", [None, 0, 154, "7"]),
                                   ("row", [None, 0, 2]), ("ts_ms", [None, 0, 900, "q"])):
                    if rnd.random() < 0.7:
                        src[k] = rnd.choice(choices)
                ev["source"] = src
        for side in ("before", "after"):
            if rnd.random() < 0.6:
                ev[side] = rnd.choice(images)
        out.append(json.dumps(ev, separators=(",", ":")))
    return out


def test_random_events_match_plain_python_keys(spark):
    from tests import brute

    values = _random_events(3000)
    rules = {r.table: (r.prefix, r.column) for r in CRM_KEY_RULES}
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "seq bigint, value string")
    got = {r.seq: (r.key, r.key_kind) for r in assign_keys(df, CRM_KEY_RULES).collect()}
    bad = [(v, got[i], brute.business_key(v, rules)) for i, v in enumerate(values) if got[i] != brute.business_key(v, rules)]
    assert not bad, bad[:5]


def test_text_that_is_no_single_object_is_unreadable(spark):
    made_up = ['{"op":"c"} junk', "{'op':'c'}", '{"op":"c"}  \n', '{"op":"c","source":{"row":3000000000,"pos":1}}']
    rows = parse_envelope(spark.createDataFrame(list(enumerate(made_up)), "seq long, value string")).orderBy("seq").collect()
    assert [r.is_event for r in rows] == [False, False, True, True]
    assert rows[3].source_row is None and rows[3].source_pos == 1
