"""Token ids of whole texts, exactly as the tokenizer's own library gives them.

A byte-level BPE never joins text across the start of a run of white space. Such a text is therefore cut
there into units, each distinct unit is encoded once and kept in the worker, and the ids of a text are
those of its units in a row. Any other tokenizer encodes whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changelane.llm.texts import SPACE, flat

#: Distinct units that a worker keeps; the units met first are the frequent ones.
CACHED_UNITS = 1_000_000
#: The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_digest(path: str) -> str:
    """Names the tokenizer's version by its content."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranks(spec: dict) -> dict[bytes, int] | None:
    """Byte strings by id if the ids alone determine the encoding: plain byte-level BPE, merges in id order."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
        and not split.get("add_prefix_space") and not spec.get("normalizer")
        and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    )
    if not plain:
        return None
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if any(model["vocab"].get(m) != 256 + i for i, m in enumerate(merged)):
        return None
    letters, added = _byte_letters(), {t["content"] for t in spec["added_tokens"]}
    return {bytes(letters[c] for c in word): i for word, i in model["vocab"].items() if word not in added}


class Encoder:
    """Encodes Arrow arrays of texts with the tokenizer file at ``path`` (.json or .model)."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.specials, self.fast, self.units = [], None, {}
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.whole = lambda texts: model.encode(texts, num_threads=1)
            return
        import tiktoken
        import tokenizers

        library = tokenizers.Tokenizer.from_file(path)
        self.whole = lambda texts: [e.ids for e in library.encode_batch_fast(texts, add_special_tokens=False)]
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if ranks := _ranks(spec):
            self.specials = [t["content"] for t in spec["added_tokens"]]
            self.fast = tiktoken.Encoding("units", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _unit_ids(self, unit: bytes) -> bytes:
        ids = np.array(self.fast.encode_ordinary(unit.decode("utf-8")), np.uint32).tobytes()
        if len(self.units) < CACHED_UNITS:
            self.units[unit] = ids
        return ids

    def _by_units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct units' ids and their offsets, each unit's place among them, and the rows' offsets in units."""
        data, offsets = flat(texts)
        cuts = unit_starts(data, offsets)
        ends = np.append(cuts, len(data)).astype(np.int64)
        units = pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        coded = units.dictionary_encode()
        known = self.units
        ids = [known.get(u) or self._unit_ids(u) for u in coded.dictionary.to_pylist()]
        at = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4)])
        return np.frombuffer(b"".join(ids), np.uint32), at, coded.indices.to_numpy(), np.searchsorted(cuts, offsets)

    def _special_rows(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts), bool)
        for special in self.specials:
            found |= pc.fill_null(pc.match_substring(texts, special), False).to_numpy(zero_copy_only=False)
        return np.flatnonzero(found)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All rows' ids in a row, and each row's offset in them; a null has none."""
        if self.fast is None:
            rows = self.whole([t or "" for t in texts.to_pylist()])
        else:
            ids, at, unit, first = self._by_units(texts)
            sizes = np.diff(at)[unit]
            ends = np.cumsum(sizes)
            out = ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(at[:-1][unit] - ends + sizes, sizes)]
            offsets = np.concatenate([[0], ends])[first]
            special = self._special_rows(texts)
            if not len(special):
                return out, offsets
            rows = np.split(out, offsets[1:-1])
            for i, row in zip(special, self.whole(texts.take(pa.array(special)).to_pylist()), strict=True):
                rows[i] = row
        offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
        return np.concatenate([np.zeros(0, np.uint32), *(np.asarray(r, np.uint32) for r in rows)]), offsets

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each row."""
        if self.fast is None:
            return np.diff(self.encode(texts)[1])
        _, at, unit, first = self._by_units(texts)
        counts = np.diff(np.concatenate([[0], np.cumsum(np.diff(at)[unit])])[first])
        if len(special := self._special_rows(texts)):
            counts[special] = [len(r) for r in self.whole(texts.take(pa.array(special)).to_pylist())]
        return counts


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where rows start and where white space follows anything else.

    A byte that may end a white-space character beyond ASCII, or a control character, counts as white
    space before the cut: the unit is then longer, never wrong.
    """
    space = SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    before = data[at - 1]
    wide = (before >= 0x80) & ((data[np.maximum(at - 2, 0)] == 0xC2) | np.isin(data[np.maximum(at - 3, 0)], [0xE1, 0xE2, 0xE3]))
    cut = np.zeros(len(data), bool)
    cut[at[(before >= 32) & ~wide]] = True
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each worker process and file."""
    return Encoder(path)
