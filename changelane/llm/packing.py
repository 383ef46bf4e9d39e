"""Packing of tokenised documents into training sequences under several capacities at once."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.llm.texts import slices
from changelane.llm.tokens import encoder
from changelane.session import stored

#: Pieces that one task packs; each task leaves at most a few sequences part-filled.
PIECES_PER_TASK = 100_000
PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(docs: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Pieces of each document's ids, ``end_id`` last; only the first piece may be shorter when there are several."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, offsets = encoder(tokenizer).encode(part.column("text"))
                rows = np.arange(part.num_rows)
                ids, offsets = np.insert(ids, offsets[1:], end_id).astype("<u4"), offsets + np.append(rows, part.num_rows)
                sizes = np.diff(offsets)
                n = -(-sizes // length)
                row = np.repeat(rows, n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                ends = sizes[row] - (n[row] - 1 - piece) * length
                starts = np.maximum(ends - length, 0)
                at = offsets[row]
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(at + starts, at + ends, strict=True)]
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(starts), pa.array(ends - starts), pa.array(crcs, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.mapInArrow(pieces, PIECES_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray, rule: str = "norm") -> np.ndarray:
    """A bin for each item: vector best-fit, longest items first.

    An item of n tokens takes (n tokens, 1 document, n * n attention cost) of a bin's capacities and enters
    only where all three remain. Of the open bins, ``norm`` takes the one whose weighted remainder is
    smallest, ``dot`` the one whose remainder has the smallest weighted product with the item. Items of one
    length are placed together, so the work grows with the number of lengths, not of items.
    """
    bins, left, opened = np.empty(len(lengths), np.int64), np.empty((3, 0)), 0
    open_ids = np.empty(0, np.int64)
    order = np.argsort(-lengths, kind="stable")
    for items in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if not len(items):
            continue
        n = float(lengths[items[0]])
        need = np.array([[n], [1.0], [n * n]])
        keep = (left >= need).all(axis=0)  # shorter items may fit a bin whose document count or cost is the limit
        usable = left[0] >= 1
        while len(items) and keep.any():
            fits = np.flatnonzero(keep)
            after = (left[:, fits] - need) / capacity
            score = (weights * after**2).sum(axis=0) if rule == "norm" else (weights * after * need / capacity).sum(axis=0)
            best = fits[np.argsort(score, kind="stable")[: len(items)]]
            bins[items[: len(best)]] = open_ids[best]
            left[:, best] -= need
            items = items[len(best) :]
            keep = (left >= need).all(axis=0)
        if len(items):
            each = int(min(capacity // need)[0]) if (capacity >= need).all() else 0
            if not each:
                raise ValueError(f"an item of {n:.0f} tokens exceeds the capacities")
            count = -(-len(items) // each)
            bins[items] = opened + np.arange(len(items)) // each
            held = np.full(count, each)
            held[-1] = len(items) - each * (count - 1)
            left = np.concatenate([left, capacity - need * held], axis=1)
            open_ids = np.concatenate([open_ids, opened + np.arange(count)])
            opened += count
        usable = (left >= 1).all(axis=0)
        left, open_ids = left[:, usable], open_ids[usable]
    return bins


def pack(
    docs: DataFrame, tokenizer: str, *, length: int = 2048, end_id: int = 0, max_documents: int | None = None,
    max_cost: int | None = None, weights: tuple[float, float, float] = (1.0, 0.05, 0.05), rule: str = "norm",
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Pack ``doc_id, text`` into sequences of at most ``length`` tokens, documents and attention cost.

    The attention cost of a sequence is the sum of its pieces' squared lengths. By default neither it nor
    the number of documents binds beyond what ``length`` allows. Documents are encoded once; one over
    ``length`` is cut. Pieces are dealt out evenly to tasks, and each packs its own. Returns one row per
    piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. A null or empty text is the end
    id alone; repeated rows are packed each; an empty table gives no rows; other columns are ignored.
    """
    capacity = np.array([[length], [max_documents or length], [max_cost or length * length]], float)
    if max_cost is not None and max_cost < length * length or max_documents == 0:
        length = min(length, math.isqrt(int(capacity[2, 0])))
    scale = np.array(weights)[:, None]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        lengths = rows.column("length").to_numpy()
        bins = best_fit(lengths, capacity, scale, rule)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.concatenate([[True], np.diff(bins[order]) > 0])
        offsets = ends - lengths[order]
        offsets = offsets - np.maximum.accumulate(np.where(first, offsets, 0))
        rows = rows.take(pa.array(order))
        rows = rows.append_column("sequence_id", pa.array((TaskContext.get().partitionId() << 40) + bins[order]))
        yield from rows.append_column("offset", pa.array(offsets)).to_batches(max_chunksize=50_000)

    def place_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            yield from place(iter(rows))

    pieces = stored(cut(docs.select(F.col("doc_id").cast("long"), "text"), tokenizer, length, end_id), "pieces")
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))
    return pieces.repartition(tasks).mapInArrow(place_all, PIECES_SCHEMA + ", sequence_id long, offset long")
