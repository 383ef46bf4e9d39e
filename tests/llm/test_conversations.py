"""Conversation repair against a plain search over edits, on made-up turns."""

import hashlib
import random
from functools import lru_cache

import pytest

from changelane.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
FOLLOW = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(turns):
    """Cost, audit and repaired lines of one conversation given as (turn, role, text) in order."""
    seen, rows = set(), []
    for _, role, text in turns:
        stripped = text.strip(C.SPACES)
        fault = "gone" if not stripped or (role, text) in seen else "" if stripped[-1] in ".!?" else "cut"
        seen.add((role, text))
        rows.append((role, text, fault))

    @lru_cache(None)
    def best(i, last, added):
        options = []
        if i == len(rows) and last in ("", "a"):
            options.append((0, "", ()))
        if added < 3:
            new = FOLLOW[last]
            cost, audit, lines = best(i, new, added + 1)
            options.append((5 + cost, "I" + audit, (NAMES[new] + ":", *lines)))
        if i < len(rows):
            role, text, fault = rows[i]
            cost, audit, lines = best(i + 1, last, 0)
            options.append((2 + cost, "D" + audit, lines))
            if fault != "gone":
                extra = 5 if fault else 0
                new = FOLLOW[last]
                cost, audit, lines = best(i + 1, new, 0)
                options.append((1 + extra + cost, "R" + audit, (f"{NAMES[new]}:{text}", *lines)))
                if role[:1] == new or (role[:1] == "s" and last == ""):
                    cost, audit, lines = best(i + 1, role[:1], 0)
                    options.append((extra + cost, "K" + audit, (f"{role}:{text}", *lines)))
        return min(options, default=(1 << 30, "~", ()))

    return best(0, "", 0)


def made_up():
    rng = random.Random(3)
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            text = rng.choice(["Yes.", "No!", "Why?  ", "cut off", " \t", "", "é。", f"Text {turn}."])
            rows.append((conv, rng.choice([turn, turn, turn + 5]) if turn else None, role, text))
    return rows


@pytest.fixture(scope="module")
def found(spark):
    rows = made_up()
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    return rows, turns, C.audits(turns).cache()


def in_order(rows):
    def key(row):
        return row[1] is not None, row[1] or 0, row[2], row[3][:32]

    convs = {}
    for row in sorted(rows, key=key):
        convs.setdefault(row[0], []).append(row[1:])
    return convs


def test_repair_is_the_cheapest_and_reads_least(found):
    rows, turns, audits = found
    want = {conv: plain_repair(part) for conv, part in in_order(rows).items()}
    assert {r.conv_id: (r.cost, r.audit) for r in audits.collect()} == {c: w[:2] for c, w in want.items()}
    digests = {r.conv_id: r.repaired_sha256 for r in C.repaired_digests(turns, audits).collect()}
    assert digests == {c: hashlib.sha256("\n".join(w[2]).encode()).hexdigest() for c, w in want.items() if w[2]}
    lines = {}
    for r in sorted(C.repaired_turns(turns, audits).collect(), key=lambda r: (r.conv_id, r.turn)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
        assert len(lines[r.conv_id]) == r.turn + 1
    assert lines == {c: list(w[2]) for c, w in want.items() if w[2]}


def test_faults_are_counted_once_per_turn(found):
    rows, _, audits = found
    convs = in_order(rows)
    for r in audits.collect():
        part = convs[r.conv_id]
        numbers = {t for t, _, _ in part if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        roles = [role[:1] for _, role, _ in part]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        blank = sum(not text.strip(C.SPACES) for _, _, text in part)
        assert r.blank == blank and r.duplicate == len(part) - len({x[1:] for x in part if x[2].strip(C.SPACES)}) - blank


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert C.audits(empty).count() == 0
    odd = spark.createDataFrame([(None, None, None, None, None), (1, 1, "user", "Long. " * 50_000, None)], SCHEMA)
    audits = C.audits(odd)
    assert {(r.conv_id, r.cost, r.audit) for r in audits.collect()} == {(None, 2, "D"), (1, 2, "D")}
    assert C.repaired_turns(odd, audits).count() == 0
