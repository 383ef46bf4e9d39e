"""Approximate nearest neighbours by balanced posting lists around centroids."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelane.session import stored

#: Vectors sampled at most, half to fit the centroids and half to measure the recall, and centroids at most.
SAMPLE_VECTORS = 100_000
MOST_LISTS = 10_000
#: Sampled vectors, at most, whose neighbours are sought to measure the recall.
TRIALS = 500
#: Entries of the lists that one task holds, and queries that it compares with them. Small tables are still dealt to
#: up to LEAST_PARTS tasks, if each gets SMALL_PART entries.
PART_VECTORS = 20_000
PART_QUERIES = 20_000
LEAST_PARTS, SMALL_PART = 16, 1_000
#: Squared distance to the nearest centroid from which ratios are taken at least, for vectors that lie on one.
NEAR = 1e-4


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class Centroids:
    """Unit centroids, a graph of each one's nearest others, and the centroids where searches start."""

    points: np.ndarray
    graph: np.ndarray
    entries: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, lists: int, degree: int = 24, seed: int = 3) -> Centroids:
        """Halve the sample again and again at the median along its widest direction, so that lists are even."""
        leaves = [np.arange(len(sample))]
        while len(leaves) < lists and max(map(len, leaves)) > 1:
            leaf = leaves.pop(max(range(len(leaves)), key=lambda i: len(leaves[i])))
            x = sample[leaf] - sample[leaf].mean(axis=0)
            axis = np.linalg.eigh(x.T @ x)[1][:, -1]
            order = np.argsort(x @ axis, kind="stable")
            leaves += [leaf[order[: len(leaf) // 2]], leaf[order[len(leaf) // 2 :]]]
        means = np.stack([sample[leaf].mean(axis=0) for leaf in leaves])
        means = np.where(np.linalg.norm(means, axis=1, keepdims=True) > 1e-9, means, sample[[leaf[0] for leaf in leaves]])
        points = _unit(means)
        rng = np.random.default_rng(seed)
        graph = []
        for at in range(0, len(points), 1024):
            near = -(points[at : at + 1024] @ points.T)
            graph.append(np.argsort(near, axis=1, kind="stable")[:, 1 : degree + 1])
        graph = np.concatenate([*graph]) if len(points) > 1 else np.zeros((1, 1), int)
        far = rng.integers(0, len(points), (len(points), 4))  # links across, so that no region is cut off
        entries = rng.permutation(len(points))[: 4 * math.isqrt(len(points)) + 1]
        return Centroids(points.astype(np.float32), np.hstack([graph, far]), entries)

    def search(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest ``width`` centroids found for each unit vector and their squared distances, nearest first."""
        width = min(width, len(self.points))
        rows = np.arange(len(x))[:, None]
        start = 2 - 2 * x @ self.points[self.entries].T
        best = np.argsort(start, axis=1, kind="stable")[:, :width]
        ids, far = self.entries[best], start[rows, best]
        if ids.shape[1] < width:
            pad = ((0, 0), (0, width - ids.shape[1]))
            ids, far = np.pad(ids, pad, constant_values=-1), np.pad(far, pad, constant_values=np.inf)
        open_ = np.isfinite(far)
        while open_.any():
            at = np.argmin(np.where(open_, far, np.inf), axis=1)
            going = open_[rows[:, 0], at]
            open_[rows[:, 0], at] = False
            near = self.graph[ids[rows[:, 0], at]]
            d = 2 - 2 * np.einsum("bd,bkd->bk", x, self.points[near])
            known = (near[:, :, None] == ids[:, None, :]).any(axis=2) | ~going[:, None]
            known |= np.triu(near[:, :, None] == near[:, None, :], 1).any(axis=1)
            ids, far = np.hstack([ids, near]), np.hstack([far, np.where(known, np.inf, d)])
            open_ = np.hstack([open_, ~known])
            best = np.argsort(far, axis=1, kind="stable")[:, :width]
            ids, far, open_ = ids[rows, best], far[rows, best], open_[rows, best]
        return ids, np.maximum(far, 0)

    def lists(self, x: np.ndarray, ratio: float, most: int, apart: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, list) of the lists whose distance is within ``ratio`` of the nearest, at most ``most``.

        With ``apart``, a list is left out if its centroid is nearer to one already chosen than to the vector.
        """
        ids, far = self.search(x, max(2 * most, 16))
        taken = (far <= ratio**2 * far[:, :1] + 1e-12) & np.isfinite(far)
        if apart:
            for j in range(1, ids.shape[1]):
                between = 2 - 2 * np.einsum("bd,bkd->bk", self.points[ids[:, j]], self.points[ids[:, :j]])
                taken[:, j] &= ~(taken[:, :j] & (between < far[:, j : j + 1])).any(axis=1)
        taken &= np.cumsum(taken, axis=1) <= most
        row, place = np.nonzero(taken)
        return row, ids[row, place]

    def within(self, x: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, list) of the lists whose distance is within ``ratio`` of the nearest, however many.

        The graph is searched for the nearest and then followed outwards as far as the distance allows.
        """
        size, found = len(self.points), []
        step = max(1, 200_000 // size)
        for at in range(0, len(x), step):
            part = x[at : at + step]
            ids, far = self.search(part, 16)
            limit = ratio**2 * np.maximum(far[:, 0], NEAR) + 1e-6
            row, column = np.nonzero(far <= limit[:, None])
            node = ids[row, column]
            seen = np.zeros((len(part), size), bool)
            seen[row, node] = True
            while len(row):
                found.append((row + at, node))
                row, node = np.repeat(row, self.graph.shape[1]), self.graph[node].ravel()
                new = ~seen[row, node]
                row, node = np.divmod(np.unique(row[new] * size + node[new]), size)
                seen[row, node] = True
                near = 2 - 2 * np.einsum("ij,ij->i", part[row], self.points[node]) <= limit[row]
                row, node = row[near], node[near]
        row, node = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))
        return row, node

    def ratio(self, pool: np.ndarray, fitted: np.ndarray, k: int, recall: float, copy_ratio: float, copies: int) -> float:
        """The distance ratio within which a query's lists hold this share of its ``k`` nearest.

        Measured by comparing some of the pool with all of it. In a larger table neighbours are nearer and so
        easier to find than in the pool. The pool holds no vectors that the centroids were fitted on: these lie
        nearer to their own centroid than others do, so they are tried too, in ``fitted``, as often as the table holds them.
        """
        needed = []
        own = min(TRIALS - len(fitted), len(pool))
        tried = np.concatenate([pool[:own], fitted])
        for at in range(0, len(tried), 50):
            x = tried[at : at + 50]
            close = x @ pool.T
            itself = np.arange(at, min(at + len(x), own))
            close[itself - at, itself] = -np.inf
            near = np.argpartition(-close, k - 1, axis=1)[:, :k].ravel()
            row, lists = self.lists(pool[near], copy_ratio, copies, True)
            far = np.maximum(2 - 2 * x @ self.points.T, NEAR)
            far /= far.min(axis=1, keepdims=True)
            least = np.full(len(near), np.inf)
            np.minimum.at(least, row, far[row // k, lists])
            needed.append(least)
        needed = np.sort(np.concatenate(needed))
        return math.sqrt(needed[math.ceil(recall * len(needed)) - 1])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _best(asked: np.ndarray, ids: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of each query, ties by id, every id once."""
    order = np.lexsort((ids, -score, asked))
    again = np.zeros(len(order), bool)
    again[1:] = (asked[order[1:]] == asked[order[:-1]]) & (ids[order[1:]] == ids[order[:-1]])
    order = order[~again]
    begins = np.searchsorted(asked[order], asked[order])
    return order[np.arange(len(order)) - begins < most]


def _compare(held: pa.Table, asking: pa.Table, most: int) -> pa.Table:
    """The ``most`` nearest vectors to each query in the lists that it reads here."""
    found = [(np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0))]
    if held.num_rows and asking.num_rows:
        held, q = held.sort_by([("list", "ascending"), ("vec_id", "ascending")]), _matrix(asking.column("v"))
        x, ids, lists = _matrix(held.column("v")), held.column("vec_id").to_numpy(), held.column("list").to_numpy()
        units, norms = _unit(x), np.sqrt((x * x).sum(axis=1))
        asked_units, asked_norms = _unit(q), np.sqrt((q * q).sum(axis=1))
        reads = asking.column("lists").combine_chunks()
        reader, read = np.repeat(np.arange(len(q)), reads.value_lengths().to_numpy()), reads.flatten().to_numpy()
        for name in np.unique(lists):
            begin, end = np.searchsorted(lists, [name, name + 1])
            readers = reader[read == name]
            step = max(1, 2_000_000 // (end - begin))
            for part in (readers[at : at + step] for at in range(0, len(readers), step)):
                block = asked_units[part] @ units[begin:end].T
                limit = np.partition(block, -most, axis=1)[:, -most] if end - begin > most else np.full(len(part), -2.0)
                row, column = np.nonzero(block >= limit[:, None] - 1e-12)
                row, column = part[row], column + begin
                score = (x[column] * q[row]).sum(axis=1) / (norms[column] * asked_norms[row])
                best = _best(row, ids[column], score, most)
                found.append((row[best], ids[column[best]], score[best]))
    row, vec_id, score = (np.concatenate(c) for c in zip(*found, strict=True))
    best = _best(row, vec_id, score, most)
    return pa.table([asking.column("same").take(pa.array(row[best])), pa.array(vec_id[best]), pa.array(score[best])], names=["same", "vec_id", "score"])


def nearest(
    vectors: DataFrame, queries: DataFrame, *, k: int = 5, list_size: int = 200, copies: int = 4, copy_ratio: float = 1.15,
    recall: float = 0.95,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of largest cosine found for each query, its own id apart.

    Both inputs hold ``vec_id`` and ``embedding`` (arrays of one length). Centroids come from a bounded sample;
    every vector enters the list of its nearest centroid and, near a boundary, those of several. A query reads
    the lists whose centroids are within a ratio of its nearest one's distance, which is as wide as a sample needs
    to find ``recall`` of its true neighbours: a few lists where vectors form clusters, a good part of the table
    where they form none. Scores are taken in double precision on
    the original vectors; ties go to the smaller vec_id. Equal vectors are searched once, and only the
    smallest k + 1 ids of each can be results, so very many copies do not fill a list. Vectors that are null,
    zero, or hold a null or non-finite component take no part. Repeated ids count once, with one of their
    vectors; a table without candidates gives no rows; other columns are ignored.
    """
    parts = F.transform("embedding", lambda v: v.cast("double"))
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("embedding", lambda v: v != 0)

    def clean(df: DataFrame) -> DataFrame:
        same = F.sha2(F.to_binary(F.array_join(parts, ","), F.lit("utf-8")), 256)
        rows = df.where(usable).select(F.col("vec_id").cast("long"), parts.alias("v"), same.alias("same"))
        return rows.groupBy("vec_id").agg(F.min_by("v", "same").alias("v"), F.min("same").alias("same"))

    by_id = Window.partitionBy("same").orderBy("vec_id")
    base = clean(vectors).withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
    base = stored(base.select("vec_id", "v", "same"), "vectors")
    asked = stored(clean(queries).select("vec_id", "v", "same"), "queries")
    total = base.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashed = F.xxhash64("vec_id")
    # A little more than the sample, so that the sort never meets the whole table.
    drawn = base.where(F.pmod(hashed, F.lit(1 << 30)) <= int(1.1 * SAMPLE_VECTORS / total * (1 << 30)))
    sample = _unit(_matrix(drawn.orderBy(hashed).limit(SAMPLE_VECTORS).select("v").toArrow().column("v")))
    centroids = Centroids.fit(sample[::2], min(MOST_LISTS, max(1, total // list_size)))
    pool, fitted = sample[1::2].astype(np.float32), sample[::2].astype(np.float32)
    ratio = centroids.ratio(pool, fitted[: TRIALS * len(fitted) // total], k, recall, copy_ratio, copies) if len(pool) > k else 1e3
    index = vectors.sparkSession.sparkContext.broadcast(centroids)

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(at, 2000) for b in batches for at in range(0, b.num_rows, 2000)):
            row, lists = index.value.lists(_unit(_matrix(part.column("v"))).astype(np.float32), copy_ratio, copies, True)
            yield pa.record_batch([pa.array(lists, pa.int32()), *part.take(pa.array(row)).columns], names=["list", *part.schema.names])

    listed = stored(base.select("vec_id", "v").mapInArrow(enter, "list int, vec_id long, v array<double>"), "lists")
    # The lists stand one after another and are cut into parts of equal size, one for each task: a part holds several
    # small lists or some of a large one. A query goes once to each part that holds any of its lists.
    counts = np.zeros(len(centroids.points), np.int64)
    for name, count in listed.groupBy("list").count().collect():
        counts[name] = count
    ends = np.cumsum(counts)
    size = min(PART_VECTORS, max(SMALL_PART, -(-int(ends[-1]) // LEAST_PARTS)))
    places = vectors.sparkSession.createDataFrame(
        [(i, int(e - c), int(c)) for i, (e, c) in enumerate(zip(ends, counts, strict=True)) if c], "list int, begin long, count long")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(at, 2000) for b in batches for at in range(0, b.num_rows, 2000)):
            row, lists = index.value.within(_unit(_matrix(part.column("v"))).astype(np.float32), ratio)
            row, lists = row[counts[lists] > 0], lists[counts[lists] > 0]
            first, last = (ends[lists] - counts[lists]) // size, (ends[lists] - 1) // size
            often = last - first + 1
            to = np.repeat(first, often) + np.arange(often.sum()) - np.repeat(np.cumsum(often) - often, often)
            row, lists = np.repeat(row, often), np.repeat(lists, often)
            order = np.lexsort((to, row))
            row, lists, to = row[order], lists[order], to[order]
            begins = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (to[1:] != to[:-1]))[: len(row)])
            reads = pa.ListArray.from_arrays(pa.array(np.append(begins, len(row)), pa.int32()), pa.array(lists, pa.int32()))
            yield pa.record_batch([pa.array(to[begins]), reads, *part.take(pa.array(row[begins])).columns], names=["part", "lists", *part.schema.names])

    distinct = asked.groupBy("same").agg(F.first("v").alias("v"))
    shares = -(-asked.count() // PART_QUERIES) or 1
    right = distinct.mapInArrow(ask, "part long, lists array<int>, same string, v array<double>").withColumn(
        "share", F.pmod(F.xxhash64("same"), F.lit(shares)))
    place = F.floor((F.col("begin") + F.pmod(hashed, "count")) / size)
    left = listed.join(F.broadcast(places), "list").select(  # at most MOST_LISTS rows
        "list", "vec_id", "v", place.alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))).alias("share"))
    found = left.groupBy("part", "share").cogroup(right.groupBy("part", "share")).applyInArrow(
        lambda held, asking: _compare(held, asking, k + 1), "same string, vec_id long, score double")
    order = [F.col("score").desc(), "vec_id"]
    best = found.groupBy("same", "vec_id").agg(F.max("score").alias("score")).withColumn(
        "n", F.row_number().over(Window.partitionBy("same").orderBy(*order))).where(F.col("n") <= k + 1)
    mine = asked.select(F.col("vec_id").alias("query_id"), "same").distinct().join(best, "same").where("query_id != vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return mine.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
