"""Removal of passages that stand anywhere else in the corpus, by full-text indexes over shards of it."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelane.llm.anchors import find_runs, repeated_runs, row_key
from changelane.llm.fm_index import FmIndex
from changelane.llm.texts import flat, slices, words
from changelane.session import discard, release_shuffles, stored

#: Word groups that name a passage's anchor, from the short ones that keep passages long to whole windows.
GRAMS = (8, 20)
#: Passages that one index holds on average.
SHARD_PASSAGES = 10_000
#: An anchor that more different passages share has them cut by anchors of longer word groups, so that they spread.
CROWDED = 20_000


def _passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The words that each run's windows cover, joined by single spaces, with the anchor that names its shard."""
    for batch in (part for whole in batches for part in slices(whole)):
        keys, starts, texts, anchors = [], [], [], []
        for key, text, runs in zip(batch.column("row_key").to_pylist(), batch.column("text"), batch.column("runs").to_pylist(), strict=True):
            row = text.as_buffer().to_pybytes().split()
            for run in runs:
                at = run["start"]
                keys.append(key)
                starts.append(at)
                texts.append(b" ".join(row[at : at + run["windows"] + window - 1]))
                anchors.append(run["anchor"])
        yield pa.record_batch(
            [pa.array(keys, pa.int64()), pa.array(starts, pa.int32()), pa.array(texts, pa.binary()), pa.array(anchors, pa.int64())],
            names=["row_key", "start", "passage", "anchor"],
        )


def _pieces(batches: Iterator[pa.RecordBatch], window: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Passages cut into runs of windows that share an anchor of longer word groups; equal windows still share one."""
    for batch in (part for whole in batches for part in slices(whole, "passage")):
        place = pa.array(np.arange(batch.num_rows))
        runs = find_runs(pa.record_batch([place, batch.column("passage")], names=["row_key", "text"]), window, gram)
        rows = [p.as_buffer().to_pybytes().split() for p in batch.column("passage")]
        which, starts, windows = (runs.column(c).to_pylist() for c in ("row_key", "start", "windows"))
        texts = [b" ".join(rows[i][at : at + n + window - 1]) for i, at, n in zip(which, starts, windows, strict=True)]
        whole = [batch.column(c).take(runs.column("row_key")) for c in ("id", "other_id", "copies")]
        yield pa.record_batch([*whole, runs.column("start"), pa.array(texts, pa.binary()), runs.column("anchor")],
                              names=["whole_id", "whole_other_id", "copies", "start", "passage", "anchor"])


def _search(shard: pa.Table, window: int) -> pa.Table:
    """Index the distinct passages of a shard, then stream them through it."""
    data, offsets = flat(shard.column("passage").combine_chunks())
    starts, ends, first = words(data, offsets)
    lengths = ends - starts
    packed = data[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
    spans = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(spans), pa.py_buffer(packed)])
    number = column.dictionary_encode().indices.to_numpy().astype(np.int64)
    often = np.bincount(number) > 1
    number = np.where(often, np.cumsum(often), 0)[number]
    once = number == 0
    number[once] = often.sum() + 1  # words that occur once share a number: no search gets past them
    text = np.insert(number, first[1:], 0)
    begin = first[:-1] + np.arange(len(first) - 1)
    last = begin + np.diff(first) - 1
    copied = shard.column("copies").to_numpy() > 1
    streamed = np.where(text == often.sum() + 1, 0, text)
    single = np.flatnonzero(~copied)
    which, a, b = FmIndex(text).repeats(streamed, begin[single], last[single], window)
    # Overlapping intervals become one: count how many are open at each word.
    opened = np.bincount(np.append(a, begin[copied]), minlength=len(text) + 1) - np.bincount(np.append(b, last[copied]) + 1, minlength=len(text) + 1)
    covered = np.concatenate([[False], np.cumsum(opened) > 0])
    starts_at, ends_at = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(covered[:-1] & ~covered[1:])
    owner = np.searchsorted(begin, starts_at, side="right") - 1
    rows, edges = np.unique(owner, return_index=True)
    spans = pa.StructArray.from_arrays([pa.array(x - begin[owner], pa.int32()) for x in (starts_at, ends_at)], names=["a", "b"])
    return pa.table({
        "id": shard.column("id").take(pa.array(rows)), "other_id": shard.column("other_id").take(pa.array(rows)),
        "spans": pa.ListArray.from_arrays(pa.array(np.append(edges, len(owner)), pa.int32()), spans),
    })


SPANS = "array<struct<a:int,b:int>>"
NAMES = ["id", "other_id"]


def _named(passages: DataFrame) -> DataFrame:
    """Two independent hashes stand for a passage's words wherever these are not needed."""
    return passages.withColumns({"id": F.xxhash64("passage"), "other_id": F.xxhash64(F.md5("passage"))})


def _shifted(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda s: F.struct((s["a"] + by).alias("a"), (s["b"] + by).alias("b")))


def _repeats(passages: DataFrame, window: int, grams: tuple[int, ...], shard_passages: int, crowded: int) -> DataFrame:
    """``id, other_id, spans``: what repeats in each different passage, which may stand in any number of places.

    ``passages`` has ``anchor, passage, copies`` and the names. Each passage enters the index of its anchor's shard
    once. Anchors shared by too many different passages are not indexed whole: their passages are cut by longer word
    groups, at last window by window, and what repeats in the pieces is put together again.
    """
    distinct = stored(passages.groupBy("anchor", *NAMES, "passage").agg(F.sum("copies").alias("copies")), "distinct-passages")
    sizes = stored(distinct.groupBy("anchor").count(), "anchor-sizes")
    total, most = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    split = most > crowded and bool(grams)
    busy = sizes.where(F.col("count") > crowded).select("anchor")
    plain = distinct.join(busy, "anchor", "left_anti") if split else distinct
    shards = max(1, math.ceil(total / shard_passages))
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    found = plain.select(shard, "passage", "copies", *NAMES).groupBy("shard").applyInArrow(
        lambda part: _search(part, window), f"id long, other_id long, spans {SPANS}")
    if not split:
        found = stored(found, "passage-repeats")
        discard(distinct)
        return found
    pieces = _named(distinct.join(busy, "anchor", "left_semi").mapInArrow(
        lambda b: _pieces(b, window, grams[0]), "whole_id long, whole_other_id long, copies long, start int, passage binary, anchor long"))
    pieces = stored(pieces, "passage-pieces")
    inner = _repeats(pieces.select("anchor", "passage", "copies", *NAMES), window, grams[1:], shard_passages, crowded)
    places = pieces.select("whole_id", "whole_other_id", "start", *NAMES).join(inner, NAMES)
    whole = places.groupBy("whole_id", "whole_other_id").agg(F.flatten(F.collect_list(_shifted(F.col("spans"), F.col("start")))).alias("spans"))
    found = stored(found.union(whole), "passage-repeats")
    for rows in (distinct, pieces, inner):
        discard(rows)
    return found


def repeated_spans(docs: DataFrame, *, window: int = 35, shard_passages: int = SHARD_PASSAGES, crowded: int = CROWDED) -> DataFrame:
    """``row_key, spans``: the word ranges of each text covered by windows whose words also stand elsewhere.

    Windows go to shards by their anchor, so all places of a window meet in one index. ``row_key`` is that of
    ``anchors.row_key``.
    """
    runs = repeated_runs(docs, window, GRAMS[0]).mapInArrow(lambda b: _passages(b, window), "row_key long, start int, passage binary, anchor long")
    passages = stored(runs, "passages")
    release_shuffles(docs.sparkSession)
    named = _named(passages)
    counted = named.select("anchor", "passage", F.lit(1).cast("long").alias("copies"), *NAMES)
    found = _repeats(counted, window, (*GRAMS[1:], window), shard_passages, crowded)
    places = named.select("row_key", "start", *NAMES).join(found, NAMES)
    spans = places.groupBy("row_key").agg(F.flatten(F.collect_set(_shifted(F.col("spans"), F.col("start")))).alias("spans"))
    # Stored, so that the passages take no disk any more when the whole texts are joined.
    spans = stored(spans, "repeated-spans")
    for rows in (passages, found):
        discard(rows)
    return spans


def remove_repeats(docs: DataFrame, *, window: int = 35, **sizes: int) -> DataFrame:
    """Rows of ``docs`` with ``kept`` (the words left, joined by one space), ``n_words`` and ``n_removed``.

    A word goes if a window of ``window`` consecutive words that covers it also starts anywhere else, in the
    same text too; windows are judged on the input. A null or empty text has no words; rows equal in id and
    text are places of their own, so both lose what is long enough; an empty table gives no rows. Columns of
    the input named like a new one are replaced.
    """
    added = ["kept", "n_words", "n_removed"]
    rest = [c for c in docs.columns if c not in added]
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    found = repeated_spans(docs, window=window, **sizes).withColumnRenamed("row_key", "__key").withColumnRenamed("spans", "__spans")
    rows = docs.select(*rest, row_key().alias("__key")).join(found, "__key", "left").drop("__key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            kept, sizes, gone = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("__spans").to_pylist(), strict=True):
                row = text.as_buffer().to_pybytes().split() if text.is_valid else []
                sizes.append(len(row))
                if spans:
                    stays = np.ones(len(row), bool)
                    for span in spans:
                        stays[span["a"] : span["b"]] = False
                    row = [row[i] for i in np.flatnonzero(stays)]
                gone.append(sizes[-1] - len(row))
                kept.append(b" ".join(row))
            columns = [batch.column(c) for c in rest] + [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())]
            yield pa.record_batch(columns, names=rest + added)

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in rest), "kept string, n_words long, n_removed long"])
    return rows.mapInArrow(cut, schema)
