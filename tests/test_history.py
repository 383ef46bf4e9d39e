"""Row history against plain Python, on made-up events of which one row holds a third."""

import datetime as dt
import json
import random

import pytest

from changelane.operators import history as H
from changelane.operators import state as S
from changelane.sources.config import CRM_KEY_RULES
from tests import brute

TABLES = {r.table for r in CRM_KEY_RULES}


def text(v):
    return None if v is None else brute._text(v)


def image_text(image):
    return None if image is None else {k: text(v) for k, v in image.items()}


def made_up_log():
    rng = random.Random(8)
    rows, state = [], {}
    for i in range(900):
        table, row = ("crm_student", 1) if i % 3 == 0 else (rng.choice(["crm_follow", "crm_order", "crm_student", "audit_log"]), rng.randint(1, 40))
        before = state.get((table, row))
        op = "c" if before is None else rng.choice("uuuud")
        after = None if op == "d" else {"id": row, "a": rng.randint(0, 2), "b": rng.choice([None, "x"]), "student_id": rng.randint(1, 5)}
        if after and rng.random() < 0.3:
            del after["b"]
        state[table, row] = after
        ts = rng.choice([1_780_300_000_000 + i * 700_000, 1_780_300_000_000 + i * 700_000, None, "soon"])
        source = {"db": rng.choice(["crm"] * 9 + ["other"]), "table": table, "file": f"bin.{i // 100:06d}", "pos": i % 100 // 2, "row": i % 2, "ts_ms": ts}
        value = {"op": op, "ts_ms": i, "source": source, "before": before, "after": after}
        if rng.random() < 0.03:
            del value["op"]
        if rng.random() < 0.05:
            continue  # a change that is lost
        rows += [value] * rng.choice([1, 1, 1, 2])
        if rng.random() < 0.05:
            rows.append({**value, "after": after and {**after, "a": 9}})  # a copy that differs
    order = list(range(len(rows)))
    rng.shuffle(order)
    log = [(seq, None, json.dumps(rows[i])) for i, seq in enumerate(order)]
    return log + [(5000, None, None), (5001, None, "{cut"), (5002, None, "{}")]


def plain_events(log):
    """Per table and id, its events in log order, of copies the first landed."""
    best = {}
    for seq, _, value in log:
        o = brute.parse(value)
        p, s = brute.order_position(o), brute.src(o)
        image = o and (o.get("after") if o.get("after") is not None else o.get("before"))
        if p and s["db"] == "crm" and s["table"] in TABLES and image and image.get("id") is not None:
            key = (s["table"], text(image["id"]), p)
            if key not in best or seq < best[key][0]:
                best[key] = (seq, o, image)
    rows = {}
    for (table, row, p), (_, o, image) in sorted(best.items(), key=lambda x: x[0]):
        rows.setdefault((table, row), []).append((p, o, image))
    return rows


@pytest.fixture(scope="module")
def made(spark):
    log = made_up_log()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that rows fill several ranges
    yield spark.createDataFrame(log, "seq long, landed_at timestamp, value string").repartition(4).cache(), plain_events(log)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def millis(o):
    ts = o["source"]["ts_ms"]
    return ts if isinstance(ts, int) else None


def test_versions(made):
    df, rows = made
    want = []
    for (table, row), events in rows.items():
        number = 0
        for i, (_, o, image) in enumerate(events):
            if o.get("op") != "d":
                number += 1
                last = i == len(events) - 1
                want.append((table, row, number, sorted(image_text(image).items()), millis(o), None if last else millis(events[i + 1][1]), last))
    got = [(r.table_name, r.row_id, r.version, sorted(r.image.items()), r.valid_from_ms, r.valid_to_ms, r.is_current) for r in H.row_versions(df, CRM_KEY_RULES).collect()]
    assert sorted(got, key=lambda r: r[:3]) == sorted(want, key=lambda r: r[:3])


def present(image):
    return {k: v for k, v in (image_text(image) or {}).items() if v is not None}


def test_lost_changes(made):
    df, rows = made
    want = []
    for (table, row), events in rows.items():
        for (p, o, image), (q, later, _) in zip(events, events[1:]):
            a, b = present(None if o.get("op") == "d" else image), present(later.get("before"))
            names = sorted(k for k in a.keys() | b.keys() if a.get(k) != b.get(k))
            if names:
                want.append((table, row, o["source"]["file"], p[1], p[2], later["source"]["file"], q[1], q[2], names))
    assert want and sorted(map(tuple, H.lost_changes(df, CRM_KEY_RULES).collect())) == sorted(want)


def test_net_changes(made):
    df, rows = made
    days = {}
    for key, events in rows.items():
        for _, o, image in events:
            ms = millis(o)
            day = None if ms is None else (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date()
            days.setdefault((*key, day), []).append((o, image))
    want = {}
    for key, events in days.items():
        before = events[0][0].get("before")
        after = None if events[-1][0].get("op") == "d" else events[-1][1]
        if (before is None and after is None) or (before is not None and after is not None and present(before) == present(after)):
            continue
        want[key] = ("c" if before is None else "d" if after is None else "u", image_text(before), image_text(after), len(events))
    got = {(r.table_name, r.row_id, r.day): (r.op, r.before, r.after, r.changes) for r in H.net_changes(df, CRM_KEY_RULES).collect()}
    assert got == want


def test_entity_profile(made):
    df, rows = made
    rules = {r.table: r for r in CRM_KEY_RULES}
    want = {}
    for (table, _), events in rows.items():
        _, o, image = events[-1]
        if o.get("op") != "d":
            rule = rules[table]
            entry = want.setdefault(rule.prefix + brute._text(image.get(rule.column)), ([], {}))
            if rule.role == "root":
                entry[0].append(image_text(image))
            else:
                entry[1][table] = entry[1].get(table, 0) + 1
    state = S.merge_replica(None, S.replica_changes(df, CRM_KEY_RULES))
    got = {r.key: (r.roots, r.root, r.children) for r in S.entity_profile(state, CRM_KEY_RULES).collect()}
    assert got == {k: (len(roots), roots[0] if len(roots) == 1 else None, children) for k, (roots, children) in want.items()}
