"""Students and orders against plain Python, on made-up events of which one student and one order hold much of the log."""

import datetime as dt
import json
import random
import re
from collections import Counter
from decimal import Decimal
from statistics import median

import pytest

from changelane.operators import sales
from changelane.operators.erasure import forget_deleted
from changelane.session import new_work_dir
from changelane.sources.config import CRM_KEY_RULES
from changelane.streaming.totals import order_total_batches, read_totals
from tests import brute
from tests.test_history import image_text, millis, plain_events, text

SCHEMA = "seq long, landed_at timestamp, value string"
AMOUNTS = ["12.50", 7, "3.1", "-2.00", "1.234", "1e3", " 5", "5\n", None, "", "x", 10**45]
TIMES = [1_780_300_000_000, "1780400000000", -1, 10**17, "soon", None, 253_402_300_799_999, 253_402_300_800_000]


def made_up_log():
    rng = random.Random(5)
    state, rows = {}, []
    for i in range(1200):
        table = rng.choice(["crm_student", "crm_order", "crm_order", "crm_follow", "notes"])
        row = rng.choice([1, 1, *range(2, 25)])
        before = state.get((table, row))
        op = "c" if before is None else rng.choice("uuuuud")
        after = None
        if op != "d":
            after = {"id": row, "student_id": rng.choice([1, 1, "2", 3, 4, 77, None]), "status": rng.choice(["new", "paid", "paid", 3, None]),
                     "paid_amount": rng.choice(AMOUNTS), "pay_channel": rng.choice(["card", "Card", "", None]), "created_at": rng.choice(TIMES),
                     "source_channel": rng.choice(["web", "web ", "", None]), "gender": rng.choice([1, "2", 2**31, "1.0", None]),
                     "deposit": rng.choice([*AMOUNTS, "9999999999.99", "10000000000"]), "birthday": rng.choice([0, -719162, -719163, 2932896, "2932897", None]),
                     "is_deleted": rng.choice([0, 1, "1", 2, True, None]), "name": rng.choice(["李 雷", "", None])}
            for name in rng.sample(sorted(after), 2):
                if name != "id":
                    del after[name]
        state[table, row] = after
        ts = rng.choice([1_780_300_000_000 + i * 1000 + rng.randint(-5000, 5000)] * 5 + [None])
        source = {"db": rng.choice(["crm"] * 9 + ["other"]), "table": table, "file": f"bin.{i // 100:06d}", "pos": i % 100 // 2, "row": i % 2, "ts_ms": ts}
        value = {"op": op, "source": source, "before": before if rng.random() < 0.9 else None, "after": after}
        rows += [value] * rng.choice([1, 1, 1, 2])
        if after and rng.random() < 0.05:
            rows.append({**value, "after": {**after, "status": "copy"}})  # a copy that differs
    order = list(range(len(rows)))
    rng.shuffle(order)
    log = [(seq, None, json.dumps(rows[i])) for i, seq in enumerate(order)]
    return log + [(9000, None, None), (9001, None, "{cut"), (9002, None, "{}"), (9002, None, "{}")]


@pytest.fixture(scope="module")
def made(spark):
    log = made_up_log()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that rows fill several ranges
    yield spark.createDataFrame(log, SCHEMA).repartition(4).cache(), log, plain_events(log)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def present(events, table):
    return {row: image_text(e[-1][2]) for (t, row), e in events.items() if t == table and e[-1][1].get("op") != "d"}




def amount(value, digits=36):
    fits = value is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", value) and abs(Decimal(value)) < 10**digits
    return Decimal(value) if fits else None


def number(value, low, high):
    return int(value) if value is not None and re.fullmatch(r"-?[0-9]+", value) and low <= int(value) <= high else None


def test_student_table(made):
    df, _, events = made
    epoch, day, ms = dt.datetime(1970, 1, 1), dt.timedelta(days=1), dt.timedelta(milliseconds=1)
    want = {}
    for row, image in present(events, "crm_student").items():
        days = number(image.get("birthday"), -719162, 2932896)
        made_at = number(image.get("created_at"), -62135596800000, 253402300799999)
        typed = {
            "birthday": None if days is None else (epoch + days * day).date(), "created_at": None if made_at is None else epoch + made_at * ms,
            "deposit": amount(image.get("deposit"), 10), "gender": number(image.get("gender"), -(2**31), 2**31 - 1),
            "is_deleted": {"0": False, "1": True}.get(image.get("is_deleted")),
        }
        bad = [k for k, v in typed.items() if v is None and image.get(k) is not None]
        want[row] = (*typed.values(), image.get("name"), bad)
    out = sales.student_table(df, CRM_KEY_RULES).withColumn("created_at", sales.F.col("created_at").cast("timestamp_ntz"))
    got = {r.row_id: (r.birthday, r.created_at, r.deposit, r.gender, r.is_deleted, r.name, r.bad) for r in out.collect()}
    assert got == want and any(bad for *_, bad in want.values())


def test_channel_funnel(made):
    df, _, events = made
    orders, follows = present(events, "crm_order").values(), present(events, "crm_follow").values()
    want = {}
    for row, image in present(events, "crm_student").items():
        own = [amount(o.get("paid_amount")) or Decimal(0) for o in orders if o.get("student_id") == row]
        counts = 1, any(f.get("student_id") == row for f in follows), bool(own), len(own), sum(own)
        channel = image.get("source_channel")
        want[channel] = tuple(a + b for a, b in zip(want.get(channel, (0,) * 5), counts))
    got = {r.source_channel: tuple(r)[1:] for r in sales.channel_funnel(df, CRM_KEY_RULES).collect()}
    assert got == want


def test_order_status_flow(made):
    df, _, events = made
    moves = {}
    for (table, _), steps in events.items():
        if table != "crm_order":
            continue
        stays = []
        for _, o, image in steps:
            status = "deleted" if o.get("op") == "d" else text(image.get("status")) or "null"
            if not stays or stays[-1][0] != status:
                stays.append((status, millis(o)))
        for (a, start), (b, end) in zip(stays, stays[1:]):
            moves.setdefault((a, b), []).append(None if start is None or end is None else end - start)
    want = {k: (len(v), median(known) if (known := [t for t in v if t is not None]) else None) for k, v in moves.items()}
    got = {(r.from_status, r.to_status): (r.moves, r.median_ms) for r in sales.order_status_flow(df, CRM_KEY_RULES).collect()}
    assert got == want


def test_orders_as_of(made):
    df, _, events = made
    want = []
    for (table, row), steps in events.items():
        for p, o, image in steps if table == "crm_order" else ():
            owner = image_text(image).get("student_id")
            theirs = events.get(("crm_student", owner), [])
            past = [e for e in theirs if e[0] <= p]
            if past:
                student = None if past[-1][1].get("op") == "d" else past[-1][2]
            else:
                student = theirs[0][1].get("before") if theirs else None
            want.append((row, o["op"], o["source"]["file"], p[1], p[2], owner, image_text(student)))
    got = [tuple(r) for r in sales.orders_as_of(df, CRM_KEY_RULES).collect()]
    by_place = lambda r: (int(r[0]), r[2:5])
    assert sorted(got, key=by_place) == sorted(want, key=by_place)


def test_deleted_students_leave_the_log(spark, made):
    df, log, events = made
    gone = {f"student_{row}" for (t, row), e in events.items() if t == "crm_student" and e[-1][1].get("op") == "d"}
    rules = {r.table: r for r in CRM_KEY_RULES}
    want = Counter()
    for seq, _, value in log:
        o = brute.parse(value)
        rule = rules.get((brute.src(o) or {}).get("table"))
        images = [o.get(side) or {} for side in ("before", "after")] if rule else []
        if not rule:
            want[seq, "review", value] += 1
        elif any(i.get(rule.column) is not None and rule.prefix + text(i[rule.column]) in gone for i in images):
            want[seq, "erase", None] += 1
        else:
            want[seq, "keep", value] += 1
    got = forget_deleted(df, CRM_KEY_RULES, f"{new_work_dir(spark, 'test')}/log")
    assert gone and Counter(tuple(r) for r in got.select("seq", "fate", "value").collect()) == want


def plain_totals(log):
    totals = {}
    for image in present(plain_events(log), "crm_order").values():
        ms = number(image.get("created_at"), -62135596800000, 253402300799999)
        day = None if ms is None else (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()
        n, paid = totals.get((day, image.get("pay_channel")), (0, 0))
        totals[day, image.get("pay_channel")] = n + 1, paid + (amount(image.get("paid_amount")) or 0)
    return totals


def test_totals_are_right_after_every_batch(spark, made):
    _, log, _ = made
    work = new_work_dir(spark, "test")
    run = order_total_batches(CRM_KEY_RULES, work, buckets=4)
    for i in range(3):
        part = spark.createDataFrame(log[i::3], SCHEMA)
        run(part, i)
        run(part, i)  # tried again after its commit
        got = {(r.day, r.pay_channel): (r.orders, r.paid) for r in read_totals(spark, work).collect()}
        assert got == plain_totals([r for j in range(i + 1) for r in log[j::3]])
