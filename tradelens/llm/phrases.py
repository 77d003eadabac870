"""Removal of long strings that occur more than once, by prefix-free parsing.

Texts are parsed into phrases: one starts wherever the eight bytes before it hash to a trigger,
so equal passages are parsed alike.  As a window of 400 bytes moves through a text, the phrases
whole inside it, its core, stay the same for a while; those neighbouring windows form a stretch.
Distinct stretches are the dictionary, and texts are sequences of them.  Only windows of one core
can be equal.  Of a core with one stretch, all windows are repeated if the stretch is; of a core
with several, a window of each stretch is compared with those of the others.  A stretch is looked
at once, however many documents hold it.

The order of all suffixes is needed only up to 400 bytes and only as far as equality, so cores
and windows are grouped by hash where suffix arrays would sort them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tradelens.llm.postings import MIX, PACKED, by_document, dealt_out, settled, texts_by_part, undealt, with_keys
from tradelens.llm.staging import partitions, staged
from tradelens.llm.substrings import found_once, once_or_several, places

LENGTH = 400
TRIGGER = 8  # bytes that decide on a phrase start
PHRASE = 64  # mean bytes of a phrase
#: What a bucket answers on a stretch; one without an answer is repeated as a whole.
ALONE, COMPARE, REPEATED = 1, 2, 3


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as long as the longest text so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            base, size = int(MIX), 2 * n
            for name, factor in (("up", base), ("down", pow(base, -1, 1 << 64))):
                row = np.full(size, factor, dtype=np.uint64)
                row[0] = 1
                setattr(self, name, np.multiply.accumulate(row))
        return self.up[:n], self.down[:n]


class Parsed:
    """A text of at least ``length`` bytes with its phrases and the hash of any of its substrings."""

    LETTERS = np.random.default_rng(1).integers(0, 1 << 64, 256, dtype=np.uint64)

    def __init__(self, data: bytes, length: int, powers: Powers):
        n, self.length = len(data), length
        eight = np.empty(n - TRIGGER + 1, dtype=np.uint64)
        for k in range(TRIGGER):
            eight[k::TRIGGER] = np.frombuffer(data, "<u8", (n - k) // TRIGGER, k)
        self.phrases = np.flatnonzero(eight * MIX >> np.uint64(40) < (1 << 24) // PHRASE) + TRIGGER
        up, self.down = powers.upto(n)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.LETTERS[np.frombuffer(data, np.uint8)] * up, out=self.sums[1:])
        self.last = n - length

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        found = (found ^ found >> np.uint64(32)) * MIX
        return found ^ found >> np.uint64(29)

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, last window and core hash of each stretch.

        A window with no phrase start inside is a stretch of its own, and its own core.
        """
        starts = np.concatenate([[0], self.phrases - TRIGGER + 1, self.phrases - self.length])
        starts = np.unique(starts[(starts >= 0) & (starts <= self.last)])
        ends = np.append(starts[1:] - 1, self.last)
        first, last = self.core(starts)
        if (bare := first > last).any():
            singles = [np.arange(a, b + 1) for a, b in zip(starts[bare], ends[bare])]
            starts = np.sort(np.concatenate([starts[~bare], *singles]))
            ends = np.append(starts[1:] - 1, self.last)
            first, last = self.core(starts)
        bare = first > last
        phrases = np.append(self.phrases, 0)
        core_start = np.where(bare, starts, phrases[first] - TRIGGER)
        core_end = np.where(bare, starts + self.length, phrases[np.maximum(last, 0)])
        return starts, ends, self.hashes(core_start, core_end)

    def core(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the first and the last phrase start whose trigger lies in the window."""
        first = np.searchsorted(self.phrases, starts + TRIGGER)
        return first, np.searchsorted(self.phrases, starts + self.length, "right") - 1


def one_per_stretch(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Of each stretch (core, whole) one place, and whether there were more."""
    core, whole, several, doc, pos = columns
    order = np.lexsort((whole, core))
    core, whole = core[order], whole[order]
    new = np.append(True, (core[1:] != core[:-1]) | (whole[1:] != whole[:-1]))
    starts = np.flatnonzero(new)
    more = np.diff(np.append(starts, len(order))) > 1
    return [core[new], whole[new], more | several[order[new]], doc[order[new]], pos[order[new]]]


def judged(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Answers on the stretches of a bucket: code, document, position.

    Stretches met more than once are repeated.  The others stand alone if their core has no
    other stretch, else their windows are compared; a repeated stretch then takes part through one place.
    """
    core, _, several, doc, pos = one_per_stretch(columns)
    starts = np.flatnonzero(np.append(True, core[1:] != core[:-1]))
    sizes = np.diff(np.append(starts, len(core)))
    shared = np.repeat(sizes, sizes) > 1
    code = np.where(several, np.where(shared, REPEATED, 0), np.where(shared, COMPARE, ALONE)).astype(np.uint8)
    return [code[code > 0], doc[code > 0], pos[code > 0]]


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` without bytes in strings of ``length`` bytes that also start elsewhere.

    Returns its columns, with ``text`` as the bytes that stay (a cut may part a character), then
    _n_bytes, _n_removed and _n_spans, the runs removed.  All occurrences go, also within one
    document; strings are judged on the input and never cross documents.

    A null text counts as empty.  Rows that share or lack a doc_id are documents of their own.
    Other columns are passed on.
    """
    parts = partitions(docs.sparkSession)
    keyed = with_keys(docs)
    texts = texts_by_part(keyed, parts)
    at = docs.columns.index("text") + 3
    unpack = lambda row: zstandard.decompress(row) if row else b""

    def parsed(batches):
        powers = Powers()

        def each():
            for batch in batches:
                for i in range(batch.num_rows):
                    data = (batch.column(1)[i].as_py() or "").encode()
                    if len(data) >= length:
                        doc, text = batch.column(0)[i].as_py(), Parsed(data, length, powers)
                        starts, ends, cores = text.stretches()
                        whole, several = text.hashes(starts, ends + length), np.zeros(len(starts), dtype=bool)
                        yield [cores, whole, several, *places(cores, doc, starts)[1:]]

        yield from dealt_out(each(), parts, one_per_stretch)

    codes = staged(settled(keyed.select("_doc", "text").mapInArrow(parsed, PACKED), parts, judged), "stretches")

    def windows(text: Parsed, answers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each window whether it is surely repeated, and whether it is to be compared."""
        starts, ends, _ = text.stretches()
        code = np.zeros(len(starts), dtype=np.uint8)
        if answers:
            code[np.searchsorted(starts, answers[1])] = answers[0]
        code = np.repeat(code, ends - starts + 1)
        return (code == 0) | (code == REPEATED), code >= COMPARE

    def compared(texts: pa.Table, codes: pa.Table) -> pa.Table:
        answers, powers = by_document(undealt(codes["data"].to_pylist())), Powers()

        def each():
            for doc, row in zip(texts["_doc"].to_pylist(), texts.column(at).to_pylist()):
                if len(data := unpack(row)) >= length:
                    text = Parsed(data, length, powers)
                    starts = np.flatnonzero(windows(text, answers(doc))[1])
                    if len(starts):
                        yield places(text.hashes(starts, starts + length), doc, starts)

        batches = list(dealt_out(each(), parts, once_or_several))
        return pa.Table.from_batches(batches, pa.schema([("number", pa.int32()), ("data", pa.binary())]))

    met = texts.groupBy("_part").cogroup(codes.groupBy("number")).applyInArrow(compared, PACKED)
    lone = settled(met, parts, found_once)
    answers = codes.selectExpr("number", "data", "true as coded").unionByName(lone.selectExpr("number", "data", "false as coded"))
    counts = [StructField(name, LongType()) for name in ("_n_bytes", "_n_removed", "_n_spans")]
    fields = [StructField("text", BinaryType()) if f.name == "text" else f for f in docs.schema.fields]
    schema = StructType([*fields, *counts])

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        rows, powers = list(zip(answers["coded"].to_pylist(), answers["data"].to_pylist())), Powers()
        codes, lone = (by_document(undealt(data for coded, data in rows if coded == kind)) for kind in (True, False))
        out, numbers = [], []
        for doc, row in zip(texts["_doc"].to_pylist(), texts.column(at).to_pylist()):
            data = unpack(row)
            change = np.zeros(len(data) + 1, dtype=np.int64)
            if len(data) >= length:
                sure, compare = windows(Parsed(data, length, powers), codes(doc))
                repeated = sure | compare
                for positions in lone(doc):
                    repeated[positions[~sure[positions]]] = False
                starts = np.flatnonzero(repeated)
                change[starts] += 1
                change[starts + length] -= 1
            gone = np.cumsum(change)[:-1] > 0
            out.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            numbers.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
        columns = texts.columns[3:]
        columns[at - 3] = pa.array(out, pa.binary())
        counts = np.array(numbers, dtype=np.int64).reshape(-1, 3).T
        return pa.Table.from_arrays([*columns, *map(pa.array, counts)], names=schema.names)

    return texts.groupBy("_part").cogroup(answers.groupBy("number")).applyInArrow(cut, schema)
