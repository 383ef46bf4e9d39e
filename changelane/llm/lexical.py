"""Documents that match each query's words best, by impact vectors searched from the longest down.

A document's impact vector holds what each term adds to a score. No score exceeds the product of the query's and
the document's vector lengths, so once a query has its best documents, buckets of short vectors are left out whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelane.llm.texts import flat, slices, word_hashes, words
from changelane.session import stored

#: Terms of the queries that are searched for together; more queries take further passes over the documents.
BLOCK_TERMS = 100_000
#: Vectors that are judged together.
BUCKET = 4096
#: Share of the vectors, the longest, that sets the score others have to reach.
HEAD = 1 / 32
#: Room for rounding in bounds that are compared with exact scores.
ROOM = 1 + 1e-9
#: Digits, letters in lower case and bytes above ASCII stay; all others part terms.
_BYTES = np.array([b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the place of each row's first (one more entry than rows)."""
    data, offsets = flat(texts)
    data = _BYTES[data]
    starts, ends, first = words(data, offsets)
    return word_hashes(data, starts, ends), first


@dataclass
class Query:
    """A query's distinct terms, as places in the block's vocabulary, and how often it has each."""

    item_id: int | None
    terms: np.ndarray
    times: np.ndarray

    @property
    def length(self) -> float:
        return math.sqrt(float((self.times.astype(float) ** 2).sum()))


def query_blocks(items: DataFrame, most_terms: int) -> Iterator[tuple[np.ndarray, list[Query]]]:
    """Vocabulary and queries by blocks of ``most_terms`` terms, or one query; queries pass the driver one by one."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        terms, times = np.unique(term_hashes(pa.array([row.text], pa.string()))[0], return_counts=True)
        if not len(terms):
            continue
        if block and size + len(terms) > most_terms:
            yield _numbered(block)
            block, size = [], 0
        block.append(Query(row.item_id, terms, times))
        size += len(terms)
    if block:
        yield _numbered(block)


def _numbered(block: list[Query]) -> tuple[np.ndarray, list[Query]]:
    vocabulary = np.unique(np.concatenate([q.terms for q in block]))
    return vocabulary, [Query(q.item_id, np.searchsorted(vocabulary, q.terms), q.times) for q in block]


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, size, terms, times``: every document that has a term, its number of terms, and those of the vocabulary."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            hashes, first = term_hashes(batch.column("text"))
            sizes = np.diff(first)
            row = np.repeat(np.arange(len(sizes)), sizes)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            cells, times = np.unique(row[known] * len(vocabulary) + at[known], return_counts=True)
            has = sizes > 0
            edges = np.searchsorted(cells, np.append(np.flatnonzero(has), len(sizes)) * len(vocabulary))
            yield pa.record_batch([
                batch.column("doc_id").filter(pa.array(has)), pa.array(sizes[has], pa.int64()),
                _lists(edges, cells % len(vocabulary), pa.int32()), _lists(edges, times, pa.int32()),
            ], names=["doc_id", "size", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, size long, terms array<int>, times array<int>")


def _lists(edges: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, kind))


def impact_vectors(vectors: DataFrame, weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """``doc_id, terms, impacts, length`` of documents with an id and any impact, in integers but for the length."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, times = batch.column("terms"), batch.column("times").flatten().to_numpy().astype(np.int64)
            edges = terms.offsets.to_numpy() - terms.offsets[0].as_py()
            share = 25 + 75 * batch.column("size").to_numpy() * n_docs // n_terms
            sizes = np.diff(edges)
            places = terms.flatten().to_numpy()
            impacts = weights[places] * (1_000_000_000 * times // (1000 * times + 8 * np.repeat(share, sizes)))
            row = np.repeat(np.arange(len(sizes)), sizes)
            lengths = np.sqrt(np.bincount(row, impacts.astype(float) ** 2, len(sizes)))
            yield pa.record_batch([batch.column("doc_id"), _lists(edges, places, pa.int32()), _lists(edges, impacts, pa.int64()), pa.array(lengths)],
                                  names=["doc_id", "terms", "impacts", "length"])

    found = vectors.where("doc_id is not null and size(terms) > 0").mapInArrow(
        rows, "doc_id long, terms array<int>, impacts array<long>, length double")
    return found.where("length > 0")


class _Bucket:
    """Impact vectors turned round: for each term, the documents that have it and its impact on them."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids = batch.column("doc_id").to_numpy()
        self.lengths = batch.column("length").to_numpy()
        lists = batch.column("terms")
        terms = lists.flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(self.ids)), np.diff(lists.offsets.to_numpy()))[order]
        self.impacts = batch.column("impacts").flatten().to_numpy()[order]
        self.terms, starts = np.unique(terms[order], return_index=True)
        self.edges = np.append(starts, len(terms))
        self.most = np.maximum.reduceat(self.impacts, starts)

    def scores(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least``, with their exact scores."""
        at = np.minimum(np.searchsorted(self.terms, query.terms), len(self.terms) - 1)
        known = self.terms[at] == query.terms
        at, times = at[known], query.times[known].astype(np.int64)
        gains = times * self.most[at]
        order = np.argsort(-gains)
        at, times, gains = at[order], times[order], gains[order]
        rest = np.append(np.cumsum(gains[::-1])[::-1], 0)
        needed = int(np.searchsorted(-rest, -least, side="right"))  # without any of these terms, no document gets there
        score, square = np.zeros(len(self.ids), np.int64), np.zeros(len(self.ids))
        for i in range(needed):
            docs, impacts = self._of(at[i])
            score[docs] += times[i] * impacts
            square[docs] += impacts.astype(float) ** 2
        left = math.sqrt(float((times[needed:].astype(float) ** 2).sum()))
        more = np.minimum(left * np.sqrt(np.maximum(self.lengths**2 * ROOM - square, 0)), float(rest[min(needed, len(rest) - 1)]))
        alive = (score > 0) & ((score + more) * ROOM >= least)
        for i in range(needed, len(at)) if alive.any() else ():
            docs, impacts = self._of(at[i])
            kept = alive[docs]
            score[docs[kept]] += times[i] * impacts[kept]
        found = np.flatnonzero(alive & (score >= least))
        return self.ids[found], score[found]

    def _of(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.edges[place], self.edges[place + 1])
        return self.docs[part], self.impacts[part]


def search(vectors: DataFrame, queries: list[Query], least: dict[int, int], k: int, bucket_size: int) -> DataFrame:
    """Each query's ``k`` best vectors of every task that score at least ``least``: ``query, doc_id, score``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        floor = [max(1, least.get(i, 1)) for i in range(len(queries))]
        for batch in (whole.slice(i, bucket_size) for whole in batches for i in range(0, whole.num_rows, bucket_size)):
            longest, bucket = batch.column("length").to_numpy().max(), None
            for i, query in enumerate(queries):
                if query.length * longest * ROOM < floor[i]:
                    continue
                bucket = bucket or _Bucket(batch)
                ids, scores = (np.concatenate(x) for x in zip(best[i], bucket.scores(query, floor[i]), strict=True))
                top = np.lexsort((ids, -scores))[:k]
                best[i] = ids[top], scores[top]
                if len(top) == k:
                    floor[i] = max(floor[i], int(scores[top[-1]]))
        found = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])
        yield pa.record_batch([pa.array(found, pa.int32()), *(pa.array(np.concatenate(x), pa.int64()) for x in zip(*best, strict=True))],
                              names=["query", "doc_id", "score"])

    return vectors.mapInArrow(rows, "query int, doc_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank(docs: DataFrame, items: DataFrame, *, k: int = 10, most_terms: int = BLOCK_TERMS, bucket_size: int = BUCKET) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each item, if above 0.

    Terms are runs of digits, letters and characters beyond ASCII, A to Z in lower case. A term weighs the more the
    fewer documents have it, and counts less in long documents; all but the weight is integer arithmetic. Equal
    scores go by ``doc_id``. Items and documents with a null or empty text, or no term, have no results; a document
    without an id counts for the weights but is not ranked; rows that repeat are ranked each; other columns are
    ignored. Without items or documents the result is empty.
    """
    results = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for vocabulary, queries in query_blocks(items, most_terms):
        vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
        n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not n_docs:
            break
        having = np.zeros(len(vocabulary))
        for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            having[row.term] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in having], np.int64)
        longest = F.desc("length")
        impacts = impact_vectors(vectors, weights, n_docs, n_terms)
        impacts = stored(impacts.repartitionByRange(longest).sortWithinPartitions(longest), "impact-vectors")
        cut = impacts.agg(F.approx_percentile("length", 1 - HEAD)).first()[0] or 0.0
        head = stored(_ranked(search(impacts.where(F.col("length") >= cut), queries, {}, k, bucket_size), k), "best-of-longest")
        least = {row.query: row.score for row in head.where(F.col("rank") == k).toLocalIterator()}
        shortest = min(least.get(i, 0) / q.length for i, q in enumerate(queries)) / ROOM
        rest = impacts.where((F.col("length") < cut) & (F.col("length") >= shortest))
        found = _ranked(head.drop("rank").unionByName(search(rest, queries, least, k, bucket_size)), k)
        names = F.array(*[F.lit(q.item_id).cast("long") for q in queries])
        found = stored(found.select(F.get(names, F.col("query")).alias("item_id"), "rank", "doc_id", "score"), "ranked")
        results = results.union(found)
    return results
