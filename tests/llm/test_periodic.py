"""Runs of repeated words against a search of every period."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.cases import corpus, documents

from tradelens.llm.periodic import SHORTEST, TIMES, collapse_runs


def runs(words):
    """(start, length, period) of every run, each period tried from every place."""
    found = set()
    for p in range(1, len(words) // TIMES + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            stretch = words[start : end + p]
            if len(stretch) >= max(SHORTEST, TIMES * p) and not any(stretch[q:] == stretch[:-q] for q in range(1, p)):
                found.add((start, len(stretch), p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    letters = "abcdef"[: rng.choice([1, 2, 3, 6])]
    words = []
    for _ in range(rng.randrange(5)):
        block = [rng.choice(letters) for _ in range(rng.randrange(1, 14))]
        words += (block * rng.randrange(1, 9))[: rng.randrange(1, 90)]
    return rng.choice([" ", "  ", "\n"]).join(words)


def test_runs_and_what_is_left(spark):
    rng = random.Random(7)
    rows = [(i // 2, repetitive(rng), "a", "extra") for i in range(800)] + corpus(4) + [(None, None, "a", "extra")]
    want = Counter()
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        found = runs(words)
        gone = {i for start, length, p in found for i in range(start + p, start + length)}
        want[doc_id, tuple(found), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    got = collapse_runs(documents(spark, rows)).collect()
    assert Counter((r.doc_id, tuple((x.start, x.length, x.period) for x in r.runs), r.text) for r in got) == want


def test_long_texts(spark):
    texts = ["a " * 600_000, "a b c a " * 100_000, " ".join(map(str, range(400_000))), "x y " + "p q r " * 5 + "z"]
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in collapse_runs(documents(spark, [(i, t, "a", "") for i, t in enumerate(texts)])).collect()}
    assert got[0] == ([(0, 600_000, 1)], "a")
    assert got[1] == ([(0, 400_000, 4)], "a b c a")
    assert got[2] == ([], texts[2])
    assert got[3] == ([(2, 15, 3)], "x y p q r z")


def test_no_documents(spark):
    assert collapse_runs(documents(spark, [])).collect() == []
