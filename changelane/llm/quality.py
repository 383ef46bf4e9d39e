"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.llm.texts import flat, slices, word_hashes, words

#: Labelled documents that the model is fitted on at most.
SAMPLE_DOCUMENTS = 4000
#: Pieces of them that are fitted on at most; together they take at most 64 MB.
SAMPLE_CHAINS = 8000
#: Lines of one chain while fitting; a longer document gives several chains.
CHAIN_LINES = 64
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
KINDS = {
    "upper": np.isin(np.arange(256), range(65, 91)),
    "letter": LETTER,
    "digit": np.isin(np.arange(256), range(48, 58)),
    "stop": np.isin(np.arange(256), [ord(c) for c in ".,;:'\"-?"]),
    "space": np.isin(np.arange(256), [9, 13, 32]),
}


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and each row's first line; an empty row is one empty line.

    A line's own features are shares of byte kinds, its word count and word length, and the share of words
    that repeat the one before. Those of the lines before and after follow, zero at the ends of a row.
    """
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    first = np.searchsorted(breaks, offsets[:-1]) + np.arange(len(offsets) - 1)
    first = np.append(first, len(starts))
    ends = np.append(starts[1:], len(data))
    ends = np.maximum(ends - np.isin(ends - 1, breaks, assume_unique=False) * (ends > starts), starts)
    sizes = np.maximum(ends - starts, 1)

    def share(flags: np.ndarray, of: np.ndarray = sizes) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])
        return (sums[ends] - sums[starts]) / of

    word_starts, word_ends, _ = words(data, offsets)
    hashes = word_hashes(data, word_starts, word_ends)
    again = np.zeros(len(data), bool)
    again[word_starts[1:][hashes[1:] == hashes[:-1]]] = True
    begins = np.zeros(len(data), bool)
    begins[word_starts] = True
    n_words = share(begins, np.ones(len(starts)))
    kinds = [share(KINDS[k][data]) for k in KINDS]
    own = np.column_stack([
        *kinds, 1 - kinds[1] - kinds[2] - kinds[3] - kinds[4], share(again, np.maximum(n_words, 1)),
        np.log1p(n_words) / 5, np.minimum((sizes - n_words) / np.maximum(n_words, 1), 20) / 10, n_words == 0,
    ]).astype(np.float32)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)]), sizes, first


@dataclass
class Chain:
    """Weights of a good line's features, and of each step from one label to the next."""

    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each line is good, and the expected number of each step, by forward-backward."""
        score = np.zeros((len(features), 2))
        score[:, 1] = features @ self.weights
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = first[:-1][order], sizes[order]
        longest = sizes[0] if len(sizes) else 0
        alive = np.searchsorted(-sizes, -np.arange(longest), side="left")
        ahead, back = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            at = starts[: alive[t]] + t
            x = ahead[at - 1][:, :, None] + self.steps
            ahead[at] += np.logaddexp(x[:, 0], x[:, 1])
        for t in range(longest - 2, -1, -1):
            at = starts[: alive[t + 1]] + t
            x = self.steps + (score[at + 1] + back[at + 1])[:, None, :]
            back[at] = np.logaddexp(x[:, :, 0], x[:, :, 1])
        both = ahead + back
        total = np.logaddexp(both[:, 0], both[:, 1])
        inner = np.ones(len(features), bool)
        inner[first[:-1]] = False
        at = np.flatnonzero(inner)
        steps = np.exp(ahead[at - 1][:, :, None] + self.steps + (score[at] + back[at])[:, None, :] - total[at][:, None, None])
        return np.exp(both[:, 1] - total), steps.sum(axis=0)


def fit_chain(features: np.ndarray, labels: np.ndarray, first: np.ndarray, passes: int = 250, penalty: float = 1e-3) -> Chain:
    """Maximise the likelihood of line labels by gradient steps with adaptive rates."""
    model = Chain(np.zeros(features.shape[1]), np.zeros((2, 2)))
    inner = np.ones(len(features), bool)
    inner[first[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at - 1], labels[at]), 1)
    mean, square = np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)
    for i in range(1, passes + 1):
        good, steps = model.marginals(features, first)
        gradient = np.concatenate([features.T @ (labels - good), (seen - steps).ravel()]) / len(features)
        gradient -= penalty * np.concatenate([model.weights, model.steps.ravel()])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        step = 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
        model.weights += step[:-4]
        model.steps += step[-4:].reshape(2, 2)
    return model


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's line features in pieces of ``CHAIN_LINES`` lines."""
    for batch in batches:
        for part in slices(batch):
            x, _, first = line_features(*flat(part.column("text")))
            pieces = [
                (doc_id, start - begin, label, x[start : min(start + CHAIN_LINES, end)].astype(np.float32).tobytes())
                for doc_id, label, begin, end in zip(part.column("doc_id").to_pylist(), part.column("label").to_pylist(), first[:-1], first[1:], strict=True)
                for start in range(begin, end, CHAIN_LINES)
            ]
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.record_batch([pa.array([p[i] for p in pieces], t) for i, t in enumerate(kinds)], names=["doc_id", "line", "label", "features"])


def fit(docs: DataFrame, labels: DataFrame, *, max_documents: int = SAMPLE_DOCUMENTS, max_chains: int = SAMPLE_CHAINS) -> Chain:
    """Fit on at most ``max_documents`` of the rows of ``labels`` (``doc_id, label``), chosen by a hash of the id.

    Every line takes its document's label. Tasks work out the features of whole texts, of which at most ``max_chains``
    pieces of ``CHAIN_LINES`` lines, chosen by a hash too, reach the driver, so that neither very long texts nor
    repeated ids can fill it. Rows with a null or without a text of that id are passed over; without any labelled
    text, the model gives every line an even chance.
    """
    sample = labels.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("doc_id").cast("long"), "text", F.col("label").cast("int"))
    chains = texts.mapInArrow(_chains, "doc_id long, line long, label int, features binary")
    rows = chains.orderBy(F.xxhash64("doc_id", "line"), "features").limit(max_chains).select("label", "features").toArrow()
    width = line_features(np.zeros(0, np.uint8), np.array([0, 0]))[0].shape[1]
    if not rows.num_rows:
        return Chain(np.zeros(width), np.zeros((2, 2)))
    pieces = [np.frombuffer(b, np.float32).reshape(-1, width) for b in rows.column("features").to_pylist()]
    sizes = [len(x) for x in pieces]
    return fit_chain(np.concatenate(pieces), np.repeat(rows.column("label").to_numpy(), sizes), np.append(0, np.cumsum(sizes)))


def _scores(part: pa.RecordBatch, model: Chain) -> np.ndarray:
    x, sizes, first = line_features(*flat(part.column("text")))
    good, _ = model.marginals(x, first)
    return np.clip(np.add.reduceat(good * sizes, first[:-1]) / np.add.reduceat(sizes, first[:-1]), 0, 1)


def score(docs: DataFrame, model: Chain) -> DataFrame:
    """``doc_id, score``: the chance that a line is good, averaged over each whole text by line length.

    A null or empty text is scored as one empty line. Repeated rows come back each; an empty table gives no
    rows; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.record_batch([part.column("doc_id"), pa.array(_scores(part, model))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, score double")


def keep(docs: DataFrame, model: Chain, least: float) -> DataFrame:
    """The rows whose text scores at least ``least``, unchanged and with all their columns."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(_scores(part, model) >= least))

    return docs.mapInArrow(rows, docs.schema)
