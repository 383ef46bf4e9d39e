"""SimHash fingerprints of whole texts and the groups that few differing bits link."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from changelane.llm.anchors import row_key
from changelane.llm.components import components
from changelane.session import stored

#: Fingerprints that agree on half their bits and are compared at once; a larger set is first split by further bits.
CROWDED = 4096
SEED = 42
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int) -> int:
    """Bits that are set in over half the hashes of a lower-cased text's word shingles; 0 without words."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    shingle = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - shingle + 1]
    parts = (joined[a:b] for a, b in zip(starts.tolist(), ends[shingle - 1 :].tolist(), strict=True))
    hashes = np.fromiter(map(xxh64_intdigest, parts, repeat(SEED)), np.uint64, len(starts))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, row_key, fingerprint`` (the 64 bits as a signed long) of each row's whole text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch.column("text"), ""))
            bits = np.array([fingerprint(t.as_buffer().to_pybytes(), shingle) for t in texts], np.uint64)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(bits.view(np.int64))], names=["doc_id", "row_key", "fingerprint"])

    keyed = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text")
    return keyed.mapInArrow(rows, "doc_id long, row_key long, fingerprint long")


def _agreeing(bits: Column, blocks: int, radius: int) -> Column:
    """A key for every choice of all but ``radius`` of the ``blocks`` into which the 64 bits are cut."""
    size = 64 // blocks
    keys = []
    for which, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum(((1 << size) - 1) << (size * b) for b in chosen)
        keys.append(F.struct(F.lit(which).alias("choice"), bits.bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("key")))
    return F.array(*keys)


def within(planes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """For blocks of 64 fingerprints stored as 64 bit planes and one query each: the lanes within ``radius`` bits.

    The planes are added up in all lanes at once by bitwise counters with carries. Every eight planes, the
    blocks all of whose lanes exceed the radius are abandoned.
    """
    found = np.zeros(len(queries), np.uint64)
    alive = np.arange(len(queries))
    digits = (radius + 1).bit_length()
    counters, over = np.zeros((digits, len(queries)), np.uint64), np.zeros(len(queries), np.uint64)
    for p in range(64):
        carry = planes[p] ^ (np.uint64(0) - ((queries >> np.uint64(p)) & np.uint64(1)))
        for digit in counters:
            digit[:], carry = digit ^ carry, digit & carry
        over |= carry
        if p % 8 == 7:
            beyond = over.copy()
            for value in range(radius + 1, 1 << digits):
                beyond |= np.bitwise_and.reduce([c if value >> i & 1 else ~c for i, c in enumerate(counters)])
            left = beyond != ONES
            if not left.all():
                planes, queries, alive = planes[:, left], queries[left], alive[left]
                counters, over, beyond = counters[:, left], over[left], beyond[left]
    if len(alive):
        found[alive] = ~beyond
    return found


def linked(groups: np.ndarray, bits: np.ndarray, radius: int, step: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a group (rows sorted by group) and the smallest one each reaches within its group."""
    edges = np.flatnonzero(np.diff(groups)) + 1
    starts, ends = np.concatenate([[0], edges]), np.append(edges, len(groups))
    sizes = ends - starts
    n_blocks = -(-sizes // 64)
    block_group = np.repeat(np.arange(len(sizes)), n_blocks)
    block_start = starts[block_group] + 64 * (np.arange(len(block_group)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks))
    block_size = np.minimum(ends[block_group] - block_start, 64)
    lanes = np.zeros((len(block_group), 64), np.uint64)
    filled = np.arange(64) < block_size[:, None]
    lanes[filled] = bits
    by_bit = np.unpackbits(lanes.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little").transpose(2, 0, 1)
    planes = np.ascontiguousarray(np.packbits(by_bit, axis=2, bitorder="little")).view(np.uint64)[:, :, 0]
    used = np.packbits(filled, axis=1, bitorder="little").view(np.uint64)[:, 0]

    tasks = np.cumsum(sizes[block_group])  # each block meets every fingerprint of its group
    root = np.arange(len(bits))
    for at in range(0, int(tasks[-1]) if len(tasks) else 0, step):
        task = np.arange(at, min(at + step, tasks[-1]))
        block = np.searchsorted(tasks, task, side="right")
        query = starts[block_group[block]] + task - (tasks[block] - sizes[block_group[block]])
        near = within(planes[:, block], bits[query], radius) & used[block]
        hit = np.flatnonzero(near)
        pair, lane = np.nonzero(np.unpackbits(near[hit].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        a, b = query[hit[pair]], block_start[block[hit[pair]]] + lane
        while True:  # hang both ends' roots on the smaller one until they agree
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            if (low == high).all():
                break
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    moved = root != np.arange(len(bits))
    return bits[moved], bits[root[moved]]


def link(prints: DataFrame, radius: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints with at most ``radius`` differing bits.

    Fingerprints are cut into more blocks than the radius. Two within the radius agree on all but ``radius``
    of them, so only those that share such a choice of blocks are compared. A set of over ``crowded`` is
    compared by choices of blocks half as wide instead; as fingerprints are distinct, the few bits outside
    these bound the size of a set (16 bits for a radius of 2).
    """
    blocks = 1 << (radius + 1).bit_length()
    keyed = prints.select("fingerprint").distinct().select("fingerprint", F.inline(_agreeing(F.col("fingerprint"), blocks, radius)))
    sizes = keyed.groupBy("choice", "key").agg(F.count("*").alias("n")).where("n > 1")
    sets = stored(keyed.join(sizes, ["choice", "key"]), "bands")
    large = sets.where(F.col("n") > crowded).select("fingerprint").distinct()
    finer = large.select("fingerprint", F.inline(_agreeing(F.col("fingerprint"), 2 * blocks, radius)))
    rows = sets.where(F.col("n") <= crowded).select("choice", "key", "fingerprint").union(
        finer.select(F.col("choice") + 1000, "key", "fingerprint")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, bits in _whole_groups(batches):
            yield pa.record_batch([pa.array(x.view(np.int64)) for x in linked(groups, bits, radius)], names=["a", "b"])

    ordered = rows.select(F.xxhash64("choice", "key").alias("set"), "fingerprint").repartition("set").sortWithinPartitions("set", "fingerprint")
    return ordered.mapInArrow(compare, "a long, b long")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows regrouped so that no group is split between two results."""
    groups, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        groups = np.concatenate([groups, batch.column("set").to_numpy()])
        bits = np.concatenate([bits, batch.column("fingerprint").to_numpy().view(np.uint64)])
        changes = np.flatnonzero(np.diff(groups))
        if len(changes):
            last = changes[-1] + 1
            yield groups[:last], bits[:last]
            groups, bits = groups[last:], bits[last:]
    if len(groups):
        yield groups, bits


def near_duplicates(docs: DataFrame, *, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id, row_key, first_key``: each document with the smallest doc_id that links
    lead to, its row's key, and the key of the row that stands for all that are linked: one with the smallest id.

    Words are runs other than ASCII white space, A-Z in lower case; a text with fewer words than a shingle is
    one shingle. Null, empty and blank texts have fingerprint 0 and link like any other. Repeated rows come
    back each; an empty table gives no rows; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    reached = stored(components(link(prints, radius)), "components")
    rooted = prints.join(reached, prints.fingerprint == reached.node, "left").select(
        "doc_id", "row_key", "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    smallest = rooted.groupBy("root").agg(first.alias("first"))
    return rooted.join(smallest, "root").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"), "row_key", F.col("first.row_key").alias("first_key"))
