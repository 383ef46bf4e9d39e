"""Least-cost repair of conversations: turns in order, none blank, repeated or cut off.

A repaired conversation is an optional system turn and then user and assistant turns by pairs. What the rest of a
conversation costs depends only on the roles and faults still to come, so conversations that end alike share that
work: sorted from their ends, they walk an automaton whose nodes are the distinct endings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelane.session import stored

SPACES = " \t\n\x0b\x0c\r"
#: Costs of changing a role, deleting a turn, adding an empty one, and leaving a cut-off text.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# What has been written so far: nothing, a system turn, a user turn, an assistant turn.
START, AFTER_S, AFTER_U, AFTER_A = range(4)
#: The state that the one role fit to follow leads to: an assistant after a user, else a user.
FOLLOWS = (AFTER_U, AFTER_U, AFTER_A, AFTER_U)
ROLES = {AFTER_U: "user", AFTER_A: "assistant"}
#: A turn that has to go. Others are named by their role's initial, in capitals if cut off.
GONE = "X"
TIES = ("turn", "role", "head", "digest")
PROFILE = "conv_id long, signature string, gaps long, blank long, duplicate long, truncated long, illegal long"


def _ordered(turns: DataFrame, *more: Column) -> DataFrame:
    """Turns with what orders them: turn (nulls first), role, and text by its first characters and digest."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
        F.left(text, F.lit(32)).alias("head"), F.md5(text).alias("digest"), *more)


def profiles(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, and its ``signature``: a letter for the role and fault of every turn.

    A turn counts under its first fault: blank, duplicate (role and text stood earlier), truncated (its text does
    not end a sentence). ``illegal`` counts neighbours whose roles may not follow each other.
    """
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES)), F.lit(1))
    rows = _ordered(turns, end.alias("end")).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = F.when(F.col("end") == "", "b").when(again, "d").when(~F.col("end").isin(".", "!", "?"), "t").otherwise("")
    marked = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", *TIES)
    return marked.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault").mapInArrow(_profile_rows, PROFILE)


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in PROFILE.split(", ")]
    done: list[tuple] = []
    conv, signature = None, []
    turns, last_turn, first_turn, before, counts = 0, None, None, None, {}

    def finish() -> None:
        gaps = last_turn - first_turn + 1 - turns if turns else 0
        done.append((conv, "".join(signature), gaps, *(counts[k] for k in ("b", "d", "t", "illegal"))))

    def rows() -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), *[pa.int64()] * 5]
        columns = zip(*done, strict=True) if done else [[]] * len(names)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    for batch in batches:
        for conv_id, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv_id != conv or not signature:
                if signature:
                    finish()
                conv, signature, before = conv_id, [], None
                turns, last_turn, first_turn, counts = 0, None, None, {"b": 0, "d": 0, "t": 0, "": 0, "illegal": 0}
            if turn is not None and turn != last_turn:
                turns, last_turn, first_turn = turns + 1, turn, turn if turns == 0 else first_turn
            counts[fault] += 1
            counts["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            letter = initial if initial in ("s", "u", "a") else "o"
            signature.append(GONE if fault in ("b", "d") else letter.upper() if fault else letter)
        yield rows()
        done.clear()
    if signature:
        finish()
        yield rows()


Costs = tuple[int, int, int, int]


def _with_inserts(best: list[tuple[int, str]]) -> tuple[int, Costs, str]:
    """Let turns be added first; split the costs into their least and what each state has above it."""
    for _ in range(2):  # a third turn added in a row would lead back to where the first began
        best = [min(own, (INSERT + best[FOLLOWS[state]][0], "I")) for state, own in enumerate(best)]
    least = min(cost for cost, _ in best)
    return least, tuple(cost - least for cost, _ in best), "".join(edit for _, edit in best)


@lru_cache(maxsize=1 << 16)
def ahead(costs: Costs, letter: str) -> tuple[int, Costs, str]:
    """From the costs after a turn, those before it, and the edit that each state begins with.

    The edits differ in their letters, so the first letter decides which of the cheapest reads least.
    """
    best = []
    for state in range(4):
        options = [(DELETE + costs[state], "D")]
        if letter != GONE:
            extra = CUT_OFF if letter.isupper() else 0
            after = _kept(state, letter)
            options.append((REROLE + extra + costs[FOLLOWS[state]], "R"))
            if after is not None:
                options.append((extra + costs[after], "K"))
        best.append(min(options))
    return _with_inserts(best)


def _kept(state: int, letter: str) -> int | None:
    """The state after a turn that stays as it is, or None where its role may not stand."""
    role = letter.lower()
    if role == "s" and state == START:
        return AFTER_S
    return FOLLOWS[state] if role == {AFTER_U: "u", AFTER_A: "a"}[FOLLOWS[state]] else None


_NEVER = (1 << 40, "-")
#: After the last turn: nothing more is due at the start or after an assistant; else turns are added.
THE_END = _with_inserts([(0, "."), _NEVER, _NEVER, (0, ".")])


def _audit(nodes: list[tuple[int, Costs, str]], signature: str) -> str:
    """Follow the cheapest edits from the start of a conversation, whose endings are ``nodes``."""
    state, at, edits = START, len(signature), []
    while (edit := nodes[at][2][state]) != ".":
        edits.append(edit)
        if edit == "K":
            state = _kept(state, signature[-at])
        elif edit != "D":
            state = FOLLOWS[state]
        at -= edit != "I"
    return "".join(edits)


def _audit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audits of conversations sorted from their ends: what a signature shares with the one before is not redone."""
    nodes = [THE_END]
    before, audit = "", _audit(nodes, "")
    for batch in batches:
        totals, audits = [], []
        for signature in batch.column("signature").to_pylist():
            if signature != before:
                shared = _common_end(before, signature)
                del nodes[shared + 1 :]
                for letter in reversed(signature[: len(signature) - shared]):
                    total, costs, _ = nodes[-1]
                    added, costs, edits = ahead(costs, letter)
                    nodes.append((total + added, costs, edits))
                before, audit = signature, _audit(nodes, signature)
            totals.append(nodes[-1][0] + nodes[-1][1][START])
            audits.append(audit)
        yield pa.record_batch([*batch.columns, pa.array(totals, pa.int64()), pa.array(audits, pa.string())],
                              names=[*batch.schema.names, "cost", "audit"])


def _common_end(a: str, b: str) -> int:
    n, least = 0, min(len(a), len(b))
    while n < least and a[-1 - n] == b[-1 - n]:
        n += 1
    return n


def audits(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults and the cheapest repair, ``cost`` and ``audit``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. The audit holds the initial of each
    edit in order: Keep, Rerole, Delete, Insert; of equally cheap repairs it is the one that reads least. Blank and
    duplicate turns are always deleted. A null role or text is an empty one; a null turn comes first; turns with one
    number follow each other by role and text; a null ``conv_id`` is a conversation too; an empty table gives no
    rows. Ranges of endings are dealt to tasks, so an ending that very many share is spread as well.
    """
    found = stored(profiles(turns), "conversation-profiles")
    ends = [F.reverse("signature"), F.col("conv_id")]
    return found.repartitionByRange(*ends).sortWithinPartitions(*ends).mapInArrow(
        _audit_rows, PROFILE + ", cost long, audit string")


Edited = tuple[int | None, str, str, str]


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Edited | None]]:
    """Per batch the turns that remain, ``conv_id, edit, role, text``, and None where a conversation ends."""
    conv, audit, at, state, begun = None, "", 0, START, False
    out: list[Edited | None] = []

    def insert() -> None:
        nonlocal at, state
        while audit[at : at + 1] == "I":
            at, state = at + 1, FOLLOWS[state]
            out.append((conv, "I", ROLES[state], ""))

    for batch in batches:
        for conv_id, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text")), strict=True):
            if not is_turn:
                if begun:
                    insert()
                    out.append(None)
                conv, audit, at, state, begun = conv_id, text, 0, START, True
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit == "R":
                state = FOLLOWS[state]
                role = ROLES[state]
            elif edit == "K":
                state = _kept(state, role[0])
            if edit != "D":
                out.append((conv, edit, role, text))
        yield out
        out = []
    if begun:
        insert()
        yield [*out, None]


def _with_audits(turns: DataFrame, found: DataFrame) -> DataFrame:
    """Every conversation's turns in order behind its audit, so that tasks stream them."""
    rows = _ordered(turns, F.coalesce("text", F.lit("")).alias("text"), F.lit(True).alias("is_turn"))
    plans = found.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    both = rows.unionByName(plans, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", "is_turn", *TIES).select("conv_id", "is_turn", "role", "text")


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns after the repairs that ``audits`` found: ``conv_id, turn`` (from 0), ``role, text, edit``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for part in _edited(batches):
            numbers = []
            for turn in part:
                number = 0 if turn is None else number + 1
                numbers.append(number - 1)
            kept = [(t[0], n, t[2], t[3], t[1]) for t, n in zip(part, numbers, strict=True) if t is not None]
            columns = zip(*kept, strict=True) if kept else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=["conv_id", "turn", "role", "text", "edit"])

    return _with_audits(turns, found).mapInArrow(rows, "conv_id long, turn long, role string, text string, edit string")


def repaired_digests(turns: DataFrame, found: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: the digest of each repaired conversation, written ``role:text`` a line.

    Conversations with no turn left have no row.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for part in _edited(batches):
            convs, digests = [], []
            for turn in part:
                if turn is None:
                    if digest is not None:
                        convs.append(conv)
                        digests.append(digest.hexdigest())
                    digest = None
                    continue
                line = f"{turn[2]}:{turn[3]}"
                if digest is None:
                    conv, digest = turn[0], hashlib.sha256()
                else:
                    line = "\n" + line
                digest.update(line.encode())
            yield pa.record_batch([pa.array(convs, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])

    return _with_audits(turns, found).mapInArrow(rows, "conv_id long, repaired_sha256 string")
