"""Runs of word windows that share an anchor, and the few of them that can hold repeated text.

The anchor of a window is the smallest hash among its word k-grams. It depends on the window's words alone, so
equal windows have equal anchors wherever they stand, and a text has only a fraction as many runs as windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.llm.texts import flat, run_hashes, slices, sliding_min, word_hashes, words
from changelane.session import discard, stored

RUNS_SCHEMA = "row_key long, anchor long, start int, windows int, place int, last int"


def row_key() -> Column:
    """Names a row by its id and text; rows equal in both share it."""
    return F.xxhash64("doc_id", "text")


def find_runs(part: pa.RecordBatch, window: int, gram: int) -> pa.RecordBatch:
    """Runs of windows with one anchor: first word, number of windows, first and last place of the anchor."""
    data, offsets = flat(part.column("text"))
    starts, ends, first = words(data, offsets)
    grams = run_hashes(word_hashes(data, starts, ends), gram)
    span = window - gram + 1
    low = sliding_min(grams, span)
    row = np.repeat(np.arange(part.num_rows), np.diff(first))
    inside = row[: len(low)] == row[window - 1 : window - 1 + len(low)]
    begins = np.ones(len(low), bool)
    begins[1:] = (low[1:] != low[:-1]) | ~inside[:-1]
    at = np.flatnonzero(begins & inside)
    # A run ends where another begins or where windows leave the row.
    stops = np.flatnonzero(np.append(begins | ~inside, True))
    count = stops[np.searchsorted(stops, at, side="right")] - at
    # In repetitive text one value stays the smallest at place after place: cut such runs to the reach of one.
    cuts = -(-count // span)
    nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
    at, count = np.repeat(at, cuts) + nth * span, np.minimum(np.repeat(count, cuts) - nth * span, span)
    place, last = np.full(len(at), -1), np.full(len(at), -1)
    for shift in range(2 * span - 1 if len(at) else 0):
        found = (grams[np.minimum(at + shift, len(grams) - 1)] == low[at]) & (shift < count + span - 1)
        last[found] = at[found] + shift
        place = np.where(place < 0, last, place)
    base = first[row[at]]
    return pa.record_batch(
        [part.column("row_key").take(pa.array(row[at])), pa.array(low[at].view(np.int64)), *(pa.array(x, pa.int32()) for x in (at - base, count, place - base, last - base))],
        names=["row_key", "anchor", "start", "windows", "place", "last"],
    )


def repeated_runs(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """``row_key, doc_id, text`` with ``runs``: those whose anchor occurs again, and ``times``, how often.

    Every window of ``window`` words that stands anywhere twice lies in such a run of each of its places.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield find_runs(part, window, gram)

    keyed = docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long"), "text")
    runs = stored(keyed.drop("doc_id").mapInArrow(rows, RUNS_SCHEMA), "runs")
    again = runs.groupBy("anchor").agg(F.sum(F.when(F.col("last") > F.col("place"), 2).otherwise(1)).alias("times")).where("times > 1")
    kept = runs.join(again, "anchor").groupBy("row_key").agg(F.collect_set(F.struct("start", "windows", "place", "last", "anchor", "times")).alias("runs"))
    # Stored, so that the runs' way to their anchors takes no disk any more when the whole texts are joined.
    kept = stored(kept, "repeated-runs")
    discard(runs)
    return keyed.join(kept, "row_key")
