"""Personal data in texts: what fixed patterns find, and what a classifier taught by their votes adds.

Numbers that no pattern names may still be accounts, identity numbers or local phone numbers. Labelers vote on
every find; how far each can be trusted follows from how they agree over all texts, without labelled examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelane.llm.texts import slices
from changelane.session import stored

#: Kinds that a pattern alone decides, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
#: Kind of the spans that the classifier adds.
NUMBER = "number"
LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Digits without the rest of an address match too, so that a long number is read only once.
ADDRESS = re.compile(r"[0-9][0-9]*+((?:\.[0-9]++){3})?+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBERS = re.compile(r"[0-9](?:[ ./()-]{0,2}[0-9])++")
NOT_DIGITS = re.compile("[^0-9]+")
#: Digits that a number needs to be looked at.
LEAST_DIGITS = 7
#: Characters before and after a find that labelers read.
NEAR = 40

#: Words that stand before personal numbers, and before others.
PERSONAL_WORDS = frozenset(
    "account call card carte cell compte contact cuenta fax handy iban id karte konto mail mobile móvil number "
    "passport phone portable ssn tarjeta tax tel telefon teléfono telephone téléphone whatsapp".split())
OTHER_WORDS = frozenset(
    "article bytes chapter copyright doi edition isbn issn issue line lines page pages patent population price "
    "section seconds serial size total version vol volume year years".split())
WORD = re.compile(r"[^\W\d_]+")
DATE = re.compile(r"(?:1[0-9]|20)[0-9]{2}[ ./-]?(?:0?[1-9]|1[0-2])[ ./-]?(?:0?[1-9]|[12][0-9]|3[01])(?![0-9]{3})|(?:[12][0-9]{3}[ /-]{1,2})+[12][0-9]{3}$")
GROUPED = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}$|\(?[0-9]{2,5}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}$")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of what the patterns find, leftmost first and without overlap within a kind."""
    found, floor = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > floor and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            floor = m.end()
    for m in ADDRESS.finditer(text):
        if m[1] and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m.end() - m.start() - m[0].count(" ") - m[0].count("-")
        if 12 <= digits <= 19 and passes_luhn(NOT_DIGITS.sub("", m[0])):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def number_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Numbers of at least seven digits that stand alone and touch none of the spans ``taken``, which are sorted."""
    busy: list[list[int]] = []
    for start, _, end in taken:
        if busy and start <= busy[-1][1]:
            busy[-1][1] = max(busy[-1][1], end)
        else:
            busy.append([start, end])
    found, at = [], 0
    for m in NUMBERS.finditer(text):
        start, end = m.span()
        if end - start < LEAST_DIGITS or len(NOT_DIGITS.sub("", m[0])) < LEAST_DIGITS:
            continue
        if text[start - 1 : start].isalnum() or text[end : end + 1].isalnum():
            continue
        while at < len(busy) and busy[at][1] <= start:
            at += 1
        if at == len(busy) or busy[at][0] >= end:
            found.append((start, len(KINDS), end))
    return found


def votes(kind: int, span: str, before: str, after: str) -> str:
    """What each labeler says: ``+`` for personal, ``-`` for not, ``0`` for nothing."""
    digits = NOT_DIGITS.sub("", span)
    lead = {w.lower() for w in WORD.findall(before)}
    ahead, behind = before.rstrip()[-1:], after.lstrip()[:1]
    return "".join((
        "+" if kind < len(KINDS) else "-" if 13 <= len(digits) <= 19 else "0",  # a strict pattern; no card without its check digit
        "-" if DATE.match(span) else "+" if GROUPED.match(span) else "0",  # how its digits are grouped
        "-" if len(digits) > 19 else "0",  # longer than any number people have
        "+" if lead & PERSONAL_WORDS else "-" if lead & OTHER_WORDS else "0",  # words before it
        "-" if ahead in tuple("$€£=#<") or behind in tuple("$€£%>") else "0",  # sums and code
        "-" if ahead.isdigit() or behind.isdigit() else "0",  # one of a row of numbers
    ))


#: Values that each trait of a find can take.
TRAIT_SIZES = (6, 4, 4, 4, 3)
TRAIT_STARTS = tuple(int(x) for x in np.cumsum((0, *TRAIT_SIZES[:-1])))


def traits(span: str, before: str, after: str, others: int) -> list[int]:
    """Places in one table of all traits: digits, separators, the characters around it, other finds in the text."""

    def around(c: str) -> int:
        return 0 if not c else 1 if c.isspace() else 2 if c.isalnum() else 3

    digits = len(NOT_DIGITS.sub("", span))
    values = (min(digits // 4, 5), min(len(span) - digits, 3), around(before[-1:]), around(after[:1]), min(others // 3, 2))
    return [start + value for start, value in zip(TRAIT_STARTS, values, strict=True)]


FOUND = "struct<kind:int, start:long, `end`:long, votes:string, traits:array<int>>"


def finds(docs: DataFrame) -> DataFrame:
    """``doc_id, found``: per document every pattern span and every other long number, with votes and traits."""
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.string()), ("traits", pa.list_(pa.int32()))]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            found = []
            for text in batch.column("text").to_pylist():
                text = text or ""
                spans = pattern_spans(text)
                spans = sorted(spans + number_spans(text, spans))
                own = []
                for start, number, end in spans:
                    span, before, after = text[start:end], text[max(0, start - NEAR) : start], text[end : end + NEAR]
                    own.append({"kind": number, "start": start, "end": end, "votes": votes(number, span, before, after),
                                "traits": traits(span, before, after, len(spans) - 1)})
                found.append(own)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, f"doc_id long, found array<{FOUND}>")


@dataclass
class SpanModel:
    """What each trait adds to the log-odds of a find being personal."""

    bias: float
    weights: np.ndarray


def reliabilities(patterns: list[str], times: np.ndarray, passes: int = 200) -> np.ndarray:
    """Chance that finds with each pattern of votes are personal, by expectation-maximisation.

    Each labeler that votes is right at a rate of its own for personal and for other finds. Made-up finds, a tenth of
    all, on which labelers are mostly right, keep a corpus that has only one class from turning it round. What a
    strict pattern finds, the first vote, is personal from the start.
    """
    said = np.array([["-+".find(v) for v in p] for p in patterns])
    picked = said[:, :, None] == np.arange(2)
    chance = 1 / (1 + np.exp(-1.5 * (picked[:, :, 1].sum(axis=1) - picked[:, :, 0].sum(axis=1))))
    known = said[:, 0] == 1
    chance[known] = 1.0
    belief = np.array([[0.8, 0.2], [0.2, 0.8]]) * max(4.0, times.sum() / 10)
    for _ in range(passes):
        weight = np.stack([times * (1 - chance), times * chance])
        rates = np.einsum("cp,plv->clv", weight, picked) + belief[:, None, :]
        rates /= rates.sum(axis=2, keepdims=True)
        share = weight[:, ~known].sum(axis=1) + 2
        score = np.log(share / share.sum())[:, None] + np.einsum("plv,clv->cp", picked, np.log(rates))
        new = np.where(known, 1.0, 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500))))
        if np.abs(new - chance).max(initial=0) < 1e-9:
            break
        chance = new
    return chance


def fit(found: DataFrame) -> SpanModel:
    """Train the classifier on all numbers that no pattern decides, each counted as far as its votes make it personal.

    How far labelers can be trusted is learned from the finds of the patterns too. Only counts reach the driver: at most one row for every pattern of votes and trait, 3**6 * 21.
    """
    each = found.select(F.explode("found").alias("f")).select("f.votes", F.explode("f.traits").alias("trait"))
    counts = each.groupBy("votes", "trait").count().toArrow()
    names, trait, n = (counts.column(i).combine_chunks() for i in range(3))
    patterns = names.dictionary_encode()
    which, trait, n = patterns.indices.to_numpy(), trait.to_numpy(), n.to_numpy().astype(float)
    labels = patterns.dictionary.to_pylist()
    if not labels:
        return SpanModel(0.0, np.zeros(sum(TRAIT_SIZES)))
    # Every find has one value of each trait, so those of the first trait count the finds.
    times = np.bincount(which, n * (trait < TRAIT_SIZES[0]), len(labels))
    chance = reliabilities(labels, times)
    times, n = (x * np.array([p[0] != "+" for p in labels])[i] for x, i in ((times, slice(None)), (n, which)))
    yes, no = (np.bincount(trait, n * c[which], sum(TRAIT_SIZES)) + 1 for c in (chance, 1 - chance))
    weights = np.log(yes / no)
    for start, size in zip(TRAIT_STARTS, TRAIT_SIZES, strict=True):
        part = slice(start, start + size)
        weights[part] -= np.log(yes[part].sum() / no[part].sum())
    return SpanModel(float(np.log((times @ chance + 1) / (times @ (1 - chance) + 1))), weights)


def personal_spans(docs: DataFrame, *, least: float = 0.5) -> DataFrame:
    """``doc_id, spans``: personal data in each whole text, by ``start``, then kind; places count code points.

    A span has ``kind``, ``start``, ``end`` (exclusive) and ``chance``, 1 for those that a pattern decides. Numbers
    that no pattern names are added if the classifier gives them at least ``least``. A null or empty text has no
    spans; repeated rows come back each; an empty table gives no rows; other columns are ignored.
    """
    found = stored(finds(docs), "personal-finds")
    model = fit(found)
    weights = F.array(*[F.lit(float(w)) for w in model.weights])
    names = F.array(*[F.lit(k) for k in (*KINDS, NUMBER)])

    def judged(f: F.Column) -> F.Column:
        odds = F.aggregate(f["traits"], F.lit(model.bias), lambda total, trait: total + F.get(weights, trait))
        chance = F.when(f["kind"] < len(KINDS), 1.0).otherwise(1 / (1 + F.exp(-odds)))
        return F.struct(F.get(names, f["kind"]).alias("kind"), f["start"].alias("start"), f["end"].alias("end"), chance.alias("chance"))

    return found.select("doc_id", F.filter(F.transform("found", judged), lambda s: s["chance"] >= least).alias("spans"))
