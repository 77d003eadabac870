"""Stretches of a text that repeat the same few words over and over.

A square is a word sequence followed by itself.  Catchers stand over blocks of 1, 2, 4, ... words
that the text has completed: the one over a block of s words waits for the block to come back s to
2s - 1 words later, and again after as many.  Each catch is a pair of squares.  Comparing word by
word what lies before and after it merges all squares of the same period that overlap into one run.
The texts of a batch stand one behind the other, so that all catchers of a size move together.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMES = 4  # periods that a run holds at least; three copies of a block fit into any such run
SHORTEST = 6  # words of a run
TOGETHER = 1 << 19  # words whose catchers move together, about
MIX = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: long, length: long, period: long>>"


def numbered(texts: list[list[bytes]]) -> np.ndarray:
    """Numbers of all words, equal where words are; a number of its own ends each text."""
    number = defaultdict(count().__next__)
    parts = []
    for i, words in enumerate(texts):
        parts.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        parts.append(np.array([-1 - i]))
    return np.concatenate(parts)


def equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of the two equal each other."""
    n, lo, step = min(len(a), len(b)), 0, 64
    while lo < n:
        hi = min(lo + step, n)
        other = a[lo:hi] != b[lo:hi]
        if other.any():
            return lo + int(other.argmax())
        lo, step = hi, step * 4
    return n


def catches(prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, by period, of blocks of ``size`` words that come back twice at equal distances.

    ``prints`` has a hash of the ``size`` words from each place on.  Of blocks that follow one
    another and come back at the same distance only the first is named: they are in one run.
    """
    n = (len(prints) - size) // size
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ahead = prints[size : size + n * size].reshape(n, size)
    block, wait = np.nonzero(ahead == prints[: n * size : size, None])
    at, period = block * size, wait + size
    third = at + 2 * period
    again = third < len(prints)
    again[again] = prints[third[again]] == prints[at[again]]
    at, period = at[again], period[again]
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    first = np.ones(len(at), bool)
    first[1:] = (np.diff(period) != 0) | (np.diff(at) != size)
    return at[first], period[first]


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in ``words``, whose texts have at most ``longest`` words.

    A run's period is the smallest it has, and neither neighbour would keep it.
    """
    found: dict[tuple[int, int], int] = {}
    prints, size = words.view(np.uint64) * MIX, 1
    while TIMES * size <= longest:
        at, period = catches(prints, size)
        if found and len(at):
            # Inside a run of smaller period a catch only finds that run once more.
            spans = np.array(sorted(found))
            ends = np.append(0, np.maximum.accumulate(spans[:, 1]))
            fresh = ends[np.searchsorted(spans[:, 0], at, "right")] < at + period + size
            at, period = at[fresh], period[fresh]
        for i, p in zip(at.tolist(), period.tolist()):
            before = equal_ahead(words[:i][::-1], words[: i + p][::-1])
            after = equal_ahead(words[i:], words[i + p :])
            if before + after + p >= max(TIMES * p, SHORTEST):
                found.setdefault((i - before, i + after + p), p)
        mixed = prints[:-size] * MIX + prints[size:]
        prints, size = mixed ^ mixed >> np.uint64(31), size * 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def judged(texts: list[list[bytes]]) -> list[tuple[list[dict], bytes]]:
    """The runs of each text, and its words joined by blanks with only the first period of each run."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    runs: list[list[dict]] = [[] for _ in texts]
    for start, length, period in find_runs(numbered(texts), max(map(len, texts))):
        i = int(np.searchsorted(ends, start, "right"))
        runs[i].append({"start": start - int(ends[i]) + len(texts[i]) + 1, "length": length, "period": period})
    out = []
    for words, own in zip(texts, runs):
        if own:
            kept = np.ones(len(words), bool)
            for run in own:
                kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        out.append((own, b" ".join(words)))
    return out


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and text of each row of ``docs`` (doc_id, text).

    A run is a stretch of words with smallest period p, at least four periods and six words long,
    that neither neighbouring word extends.  ``runs`` (start, length, period, counted in words) are
    in order of start, then period.  ``text`` has the words joined by one blank, without those that
    some run holds after its first period.  Words are separated by ASCII white space.  Null and
    empty texts have no runs and become empty.  No row is dropped or merged, whatever its doc_id;
    other columns are ignored.
    """

    def collapsed(batches):
        for batch in batches:
            texts, first, size = [], 0, 0
            for i, text in enumerate(batch.column(1)):
                texts.append(text.as_py().encode().split())
                size += len(texts[-1])
                if size >= TOGETHER or i == batch.num_rows - 1:
                    runs, kept = zip(*judged(texts))
                    columns = [batch.column(0).slice(first, len(texts)), pa.array(runs, RUN_TYPE), pa.array(kept, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "text"])
                    texts, first, size = [], i + 1, 0

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(collapsed, f"doc_id long, runs {RUNS}, text string")


RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
