"""Personal data found by patterns, against the plain patterns, and by votes. All addresses and numbers are made up."""

import random
import re

import numpy as np
import pytest

from changelane.llm import private as P

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed([int(c) for c in digits])):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if fits:
                found.append((m.start(), number, m.end()))
    return sorted(found)


def test_patterns_find_what_the_plain_ones_find():
    rng = random.Random(1)
    parts = ["a@b.c", "@", ".", "1", "255", "0256", "+1", " ", "-", "(", ")", "4539 1488 0343 6467", "é", "x", "+49 171 5550123",
             "10.0.0.1", "..", "%", "1.2.3", "@d-e.f", "4539148803436467"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert P.pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_no_long_time():
    for text in ("1" * 300_000, "1." * 200_000, "a" * 300_000 + "@", "+1" + " " * 300_000, "a@b" * 100_000, "1 " * 200_000):
        P.number_spans(text, P.pattern_spans(text))


def test_votes_teach_how_far_labelers_can_be_trusted():
    rng = np.random.default_rng(2)
    truth = rng.random(6000) < 0.3
    right = (0.95, 0.9, 0.8, 0.7, 0.55)
    said = ["0" + "".join("0" if rng.random() < 0.2 else "+" if (rng.random() < r) == t else "-" for r in right) for t in truth]
    patterns, which, times = np.unique(said, return_inverse=True, return_counts=True)
    chance = P.reliabilities(list(patterns), times.astype(float))[which]
    assert ((chance > 0.5) == truth).mean() > 0.95
    majority = np.array([s.count("+") > s.count("-") for s in said])
    assert ((chance > 0.5) == truth).mean() > (majority == truth).mean()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = "the and river wrote blue after of".split()
    texts = [None, "", "Ünï 😀 a.b@mail.example, 10.0.0.1", "a@b.c " * 3000]
    for i in range(400):
        lead = " ".join(rng.choices(words, k=12))
        digits = "".join(rng.choices("123456789", k=16))
        local = f"0{digits[:3]} {digits[3:10]}"
        kinds = [f"phone {local}", local, "1990 1991 1992 1993", f"price ${digits[:8]}%", "4539148803436460"]
        texts.append(f"{lead} {kinds[i % 5]} {lead}")
    return texts


def test_numbers_in_personal_surroundings_are_added(spark, texts):
    rows = [(i, t, "x", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, kind int").repartition(3)
    got = {r.doc_id: r.spans for r in P.personal_spans(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        fixed = [(s.start, P.KINDS.index(s.kind), s.end) for s in got[i] if s.kind != P.NUMBER]
        assert fixed == plain_spans(text or "")
    added = [any(s.kind == P.NUMBER for s in got[i]) for i in range(4, 404)]
    assert all(added[0::5]) and all(added[1::5])
    assert not any(added[2::5] + added[3::5] + added[4::5])


def test_empty_table(spark):
    assert P.personal_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
