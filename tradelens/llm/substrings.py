"""Removal of passages that appeared earlier in the corpus, by anchors on a difference cover.

Positions in a document count modulo 13, and short word sequences are hashed only where the
remainder is 0, 1, 3 or 9.  Every difference modulo 13 lies between two of these, so two equal
windows of 20 words, wherever they start, share an anchor of 8 words at the same place inside
them.  Windows without a repeated anchor can't be repeated; the others are compared whole.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tradelens.llm.postings import (
    MIX, PACKED, SEVERAL, by_document, dealt_out, settled, texts_by_part, undealt, with_keys,
)
from tradelens.llm.staging import partitions, staged

PERIOD, COVER = 13, (0, 1, 3, 9)
WINDOW = 20


def hashed_words(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def sequence_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of the sequences of hashed words that begin at ``starts``."""
    out = np.zeros(len(starts), dtype=np.uint64)
    for i in range(length):
        out = (out ^ words[starts + i]) * MIX
        out ^= out >> np.uint64(32)
    return out


def anchors(n_words: int, window: int) -> np.ndarray:
    """Positions of the cover at which an anchor fits."""
    starts = np.arange(max(0, n_words - (window - PERIOD + 1) + 1))
    return starts[np.isin(starts % PERIOD, COVER)]


def doubtful(n_words: int, unique: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that hold an anchor not in ``unique``."""
    repeated = np.zeros(n_words + 1, dtype=np.int64)
    repeated[anchors(n_words, window)] = 1
    repeated[unique] = 0
    before = np.concatenate([[0], np.cumsum(repeated)])
    starts = np.arange(max(0, n_words - window + 1))
    return starts[before[starts + PERIOD] > before[starts]]


def first_of_each(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Of each hash only its first place: the smallest doc_id, there the smallest key and position."""
    key, tag, doc, pos = columns
    order = np.lexsort((pos, doc, doc ^ tag, key))
    new = np.append(True, key[order][1:] != key[order][:-1])
    return [c[order[new]] for c in columns]


def once_or_several(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Of each hash one place; its position is SEVERAL if there were more."""
    order = np.argsort(columns[0], kind="stable")
    starts = np.flatnonzero(np.append(True, columns[0][order][1:] != columns[0][order][:-1]))
    key, doc, pos = (c[order[starts]] for c in columns)
    several = np.diff(np.append(starts, len(order))) > 1
    return [key, np.where(several, 0, doc), np.where(several, SEVERAL, pos).astype(np.uint32)]


def found_once(columns: list[np.ndarray]) -> list[np.ndarray]:
    """Document and position of the hashes that one place alone has."""
    _, doc, pos = once_or_several(columns)
    return [doc[pos != SEVERAL], pos[pos != SEVERAL]]


def places(keys: np.ndarray, doc: int, positions: np.ndarray) -> list[np.ndarray]:
    return [keys, np.full(len(keys), doc, dtype=np.int64), positions.astype(np.uint32)]


def unique_anchors(docs: DataFrame, window: int, parts: int) -> DataFrame:
    """The anchors of ``docs``, which has keys, that are found nowhere else, by part."""

    def hashed(batches):
        def each():
            for batch in batches:
                for i in range(batch.num_rows):
                    doc = batch.column(0)[i].as_py()
                    words = hashed_words((batch.column(1)[i].as_py() or "").encode().split())
                    starts = anchors(len(words), window)
                    if len(starts):
                        keys = sequence_hashes(words, starts, window - PERIOD + 1)
                        yield places(keys, doc, starts)

        yield from dealt_out(each(), parts, once_or_several)

    found = docs.select("_doc", "text").mapInArrow(hashed, PACKED)
    return settled(found, parts, found_once)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without words of passages that start earlier: its columns, then _n_words and _n_removed.

    Words lie between white space.  A word goes if a window of ``window`` (13 or more) words that
    covers it also starts at a smaller doc_id, or earlier in the same document; windows are judged
    on the input.  The words that stay are joined by single blanks in ``text``.

    A null text has no words and becomes an empty text.  Shorter texts keep their words.  A null
    doc_id counts as the smallest.  Rows that share or lack a doc_id are documents of their own, in
    an order set by their texts.  Other columns are passed on.
    """
    parts = partitions(docs.sparkSession)
    keyed = with_keys(docs)
    unique = staged(unique_anchors(keyed, window, parts), "unique-anchors")
    texts = texts_by_part(keyed, parts)
    at = docs.columns.index("text") + 3
    unpack = lambda row: zstandard.decompress(row).split() if row else []

    def compared(texts: pa.Table, unique: pa.Table) -> pa.Table:
        lone = by_document(undealt(unique["data"].to_pylist()))

        def each():
            for doc, tag, text in zip(texts["_doc"].to_pylist(), texts["_tag"].to_pylist(), texts.column(at).to_pylist()):
                words = hashed_words(unpack(text))
                starts = doubtful(len(words), np.concatenate([np.zeros(0, int), *lone(doc)]).astype(int), window)
                if len(starts):
                    keys, *place = places(sequence_hashes(words, starts, window), doc, starts)
                    yield [keys, np.full(len(keys), tag, dtype=np.int64), *place]

        batches = list(dealt_out(each(), parts, first_of_each))
        return pa.Table.from_batches(batches, pa.schema([("number", pa.int32()), ("data", pa.binary())]))

    groups = texts.groupBy("_part").cogroup(unique.groupBy("number"))
    first = settled(groups.applyInArrow(compared, PACKED), parts, lambda columns: first_of_each(columns)[2:])
    answers = unique.withColumn("first", F.lit(False)).unionByName(first.withColumn("first", F.lit(True)))
    schema = StructType([*docs.schema.fields, StructField("_n_words", LongType()), StructField("_n_removed", LongType())])

    def cut(texts: pa.Table, answers: pa.Table) -> pa.Table:
        rows = list(zip(answers["first"].to_pylist(), answers["data"].to_pylist()))
        lone, kept = (by_document(undealt(data for is_first, data in rows if is_first == kind)) for kind in (False, True))
        out, sizes, removed, met = [], [], [], set()
        for doc, text in zip(texts["_doc"].to_pylist(), texts.column(at).to_pylist()):
            words = unpack(text)
            starts = doubtful(len(words), np.concatenate([np.zeros(0, int), *lone(doc)]).astype(int), window)
            # Rows equal in doc_id and text share the answers; only one of them comes first.
            if doc not in met:
                starts = np.setdiff1d(starts, np.concatenate([np.zeros(0, int), *kept(doc)]).astype(int), assume_unique=True)
            met.add(doc)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            change[starts] += 1
            change[starts + window] -= 1
            stays = np.cumsum(change)[:-1] == 0
            out.append(b" ".join([w for w, stay in zip(words, stays.tolist()) if stay]).decode())
            sizes.append(len(words))
            removed.append(len(words) - int(stays.sum()))
        columns = texts.columns[3:]
        columns[at - 3] = pa.array(out, pa.string())
        return pa.Table.from_arrays([*columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], names=schema.names)

    return texts.groupBy("_part").cogroup(answers.groupBy("number")).applyInArrow(cut, schema)
