"""Repeated passages by a sparse suffix array."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.llm.anchors import repeated_runs
from changelane.llm.texts import flat, mix, slices, word_hashes, words
from changelane.session import release_shuffles, stored


def _shared(a: list[bytes], b: list[bytes]) -> int:
    """Number of equal words at the start of both."""
    n = 0
    for x, y in zip(a, b, strict=False):
        if x != y:
            break
        n += 1
    return n


def _places(runs: list[dict], row: list[bytes], gram: int) -> set[tuple[int, int]]:
    """Where suffixes start. Of an anchor that repeats within a run, these are the first two and the last two places."""
    found = set()
    for r in runs:
        anchor = row[r["place"] : r["place"] + gram]
        again = [at for at in range(r["place"] + 1, r["last"] + 1) if row[at : at + gram] == anchor]
        found |= {(at, r["anchor"]) for at in (r["place"], *again[:1], *again[-2:])}
    return found


def _suffixes(batches: Iterator[pa.RecordBatch], gram: int, after: int) -> Iterator[pa.RecordBatch]:
    """Suffixes at the anchors, as far as they are compared, and as many words before them as after the
    anchor, nearest first. The anchor's own words are left out, since its hash stands for them."""
    for batch in (part for whole in batches for part in slices(whole)):
        out: list[list] = [[], [], [], [], []]
        for doc_id, text, runs in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("runs").to_pylist(), strict=True):
            row = text.as_buffer().to_pybytes().split()
            for place, anchor in _places(runs, row, gram):
                values = doc_id, place, anchor, b" ".join(row[place + gram : place + after]), b" ".join(row[max(0, place + gram - after) : place][::-1])
                for column, value in zip(out, values, strict=True):
                    column.append(value)
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(out, kinds, strict=True)], names=["doc_id", "place", "anchor", "suffix", "prefix"])


def _word_table(texts: pa.Array, width: int) -> np.ndarray:
    """Hashes of each row's words, ``width`` columns; 0 after the last word."""
    data, offsets = flat(texts)
    starts, ends, first = words(data, offsets)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    table = np.zeros((len(texts), width), np.uint64)
    table[row, np.arange(len(row)) - first[row]] = np.maximum(word_hashes(data, starts, ends), 1)
    return table


def _extend(anchor: np.ndarray, copies: np.ndarray, after: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, words to the left and words to the right of each longest match between suffixes of one anchor.

    The suffixes are sorted once. Those that share n words before the anchor keep that order among themselves, so
    for each n a stable sort by these words brings every suffix beside the one that shares most after the anchor.
    """
    width = after.shape[1]
    keys = np.ascontiguousarray(np.column_stack([anchor.view(np.uint64), after])).view(f"S{8 * (width + 1)}").ravel()
    order = np.argsort(keys, kind="stable")
    anchor, copies, after, before = anchor[order], copies[order], after[order], before[order]
    best = np.full((len(order), width + 1), -1, np.int32)  # most words to the right, by words to the left
    again = np.flatnonzero(copies > 1)
    best[again, (before[again] > 0).sum(axis=1)] = (after[again] > 0).sum(axis=1)
    group, rows = mix(anchor.view(np.uint64)), np.arange(len(order))
    for n in range(width + 1):
        rows = rows[np.argsort(group[rows], kind="stable")]
        same = group[rows[1:]] == group[rows[:-1]]
        a, b = rows[:-1][same], rows[1:][same]
        if n < width:  # pairs that share more words to the left meet again at a larger n
            ends_here = (before[a, n] != before[b, n]) | (before[a, n] == 0)
            a, b = a[ends_here], b[ends_here]
            least = width - n - 1
            near = (after[a, least] == after[b, least]) & (after[a, least] > 0)
            a, b = a[near], b[near]
        equal = (after[a] == after[b]) & (after[a] > 0)
        right = np.where(equal.all(axis=1), width, equal.argmin(axis=1))
        for side in (a, b):
            best[side, n] = np.maximum(best[side, n], right)
        if n < width:
            rows = np.sort(rows[np.append(same, False) | np.append(False, same)]) if len(rows) else rows
            rows = rows[before[rows, n] > 0]
            group[rows] = mix(group[rows] + before[rows, n])
    best[best + np.arange(width + 1) < width] = -1
    beyond = np.maximum.accumulate(best[:, ::-1], axis=1)[:, ::-1]
    best[:, :-1][best[:, :-1] <= beyond[:, 1:]] = -1  # inside a match that reaches further left
    row, left = np.nonzero(best >= 0)
    return order[row], left, best[row, left]


def _match(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Matches of ``width`` words or more beside the anchor, for rows sorted by anchor, some whole anchors at a time."""

    def matches(names: np.ndarray, *suffixes: np.ndarray) -> pa.RecordBatch:
        row, left, right = _extend(*suffixes)
        columns = [*names[row].T, left.astype(np.int32), right.astype(np.int32)]
        return pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in columns], names=["id", "other_id", "left", "right"])

    held = None
    for batch in (part for whole in batches for part in slices(whole, "suffix") if part.num_rows):
        id_, other, anchor, copies = (batch.column(c).to_numpy() for c in ("id", "other_id", "anchor", "copies"))
        block = [np.column_stack([id_, other]), anchor, copies, *(_word_table(batch.column(c), width) for c in ("suffix", "prefix"))]
        if held:
            block = [np.concatenate(pair) for pair in zip(held, block, strict=True)]
        whole = int(np.searchsorted(block[1], block[1][-1]))
        if whole:
            yield matches(*(c[:whole] for c in block))
        held = [c[whole:] for c in block]
    if held:
        yield matches(*held)


def _compare(batches: Iterator[pa.RecordBatch], least: int, begin: int) -> Iterator[pa.RecordBatch]:
    """The same for anchors with more suffixes than a task should hold, one row at a time.

    Extend the match of each suffix with its neighbours in order to both sides of the anchor and keep those that
    have ``least`` words beside the anchor, since the two can reach past each other.

    Rows are sorted from ``begin`` words before the anchor on. A match that shares more words there than these turns up
    again in the order that begins with its first word, or a longer one does, so it is kept in that order alone.
    """
    # So many words take at least so many bytes; most neighbours differ in these and need no splitting.
    near_left, near_right = max(0, 2 * begin - 1), max(0, 2 * (least - begin) - 1)
    last = None  # of the row before: names, suffix, prefix, anchor
    for batch in batches:
        out = []
        columns = (batch.column(c).to_pylist() for c in ("id", "other_id", "anchor", "copies", "suffix", "prefix"))
        for name, other, anchor, copies, suffix, prefix in zip(*columns, strict=True):
            row = (name, other), suffix, prefix, anchor
            if copies > 1 and len(prefix.split()) == begin:
                out.append((name, other, begin, len(suffix.split())))
            if (last is not None and anchor == last[3] and suffix[:near_right] == last[1][:near_right]
                    and prefix[:near_left] == last[2][:near_left] and _shared(last[2].split(), prefix.split()) == begin):
                right = _shared(last[1].split(), suffix.split())
                out += [(*last[0], begin, right), (name, other, begin, right)]
            last = row
        kept = [r for r in out if begin + r[3] >= least]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        yield pa.record_batch([pa.array([r[i] for r in kept], t) for i, t in enumerate(kinds)], names=["id", "other_id", "left", "right"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join a document's overlapping ranges."""
    for batch in batches:
        out = []
        for doc_id, spans in zip(batch.column("doc_id").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            ranges = np.array(sorted((s["a"], s["b"]) for s in spans))
            reach = np.maximum.accumulate(ranges[:, 1])
            begins = np.append(True, ranges[1:, 0] > reach[:-1])
            ends = reach[np.append(np.flatnonzero(begins)[1:] - 1, len(reach) - 1)]
            out += [(doc_id, int(a), int(b), int(b - a)) for a, b in zip(ranges[begins, 0], ends, strict=True)]
        yield pa.record_batch([pa.array([r[i] for r in out], pa.int64()) for i in range(4)], names=["doc_id", "start", "end", "n_words"])


def _match_crowded(suffixes: DataFrame, width: int, schema: str) -> DataFrame:
    """Spark sorts these suffixes anew, spilling to disk, from every word before the anchor on."""
    orders = []
    for n in range(width + 1):
        keys = ["anchor", F.substring_index(F.col("prefix").cast("string"), " ", n)]
        orders.append(suffixes.repartition(*keys).sortWithinPartitions(*keys, "suffix").mapInArrow(lambda b, n=n: _compare(b, width, n), schema))
    return reduce(DataFrame.union, orders).distinct()


def repeated_passages(docs: DataFrame, *, min_words: int = 50, crowded: int = 50_000) -> DataFrame:
    """``doc_id, start, end, n_words``: word ranges of at least ``min_words`` words that also stand elsewhere.

    Suffixes are kept only at anchors, which equal passages have at equal places. Each is compared with the
    one before and after it, to the right and to the left of the anchor. The longest match to the right may hide
    a longer one in all, so suffixes are also ordered from every word before the anchor on; the neighbour then
    shares at least those words too, and every passage of ``min_words`` words is found. A task reads the suffixes
    of an anchor once and orders them in memory; Spark sorts those of anchors with more than ``crowded``.
    Equal suffixes with equal words before them are sorted once.
    All copies of a passage are reported, within one document too. Documents without any are absent, as are
    null and empty texts; rows that repeat an id are reported together under it; other columns are ignored.
    """
    half = min_words // 2
    found = repeated_runs(docs, min_words, half)
    suffixes = stored(found.mapInArrow(
        lambda b: _suffixes(b, half, min_words), "doc_id long, place int, anchor long, suffix binary, prefix binary"), "suffixes")
    release_shuffles(docs.sparkSession)
    names = [F.xxhash64("anchor", "suffix", "prefix").alias("id"), F.xxhash64("prefix", "suffix", "anchor").alias("other_id")]
    distinct = suffixes.groupBy("anchor", "suffix", "prefix").agg(F.count("*").alias("copies")).select("*", *names)
    distinct = stored(distinct, "distinct-suffixes")
    release_shuffles(docs.sparkSession)
    width, schema = min_words - half, "id long, other_id long, left int, right int"
    large = stored(distinct.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor"), "crowded-anchors")
    some = not large.isEmpty()
    small = distinct.join(large, "anchor", "left_anti") if some else distinct
    matches = small.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda b: _match(b, width), schema)
    if some:
        matches = matches.union(_match_crowded(distinct.join(large, "anchor", "left_semi"), width, schema))
    spans = suffixes.select("doc_id", "place", *names).join(matches, ["id", "other_id"]).select(
        "doc_id", F.struct((F.col("place") - F.col("left")).alias("a"), (F.col("place") + half + F.col("right")).alias("b")).alias("span"))
    gathered = spans.groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
    return gathered.mapInArrow(_merge, "doc_id long, start long, end long, n_words long")
