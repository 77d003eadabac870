"""Exchange of hashed places in texts: from documents to buckets of equal hashes, and answers back.

A place is a document and a position in it.  Places travel as packed arrays, one row per task
and bucket, because a row each would take several times the disk.  Answers travel to the part
of the corpus that holds their document, where they meet its texts.  Buckets and parts are as
many as the session's shuffle partitions, so their size stays the same when those grow with the data.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from tradelens.llm.staging import staged

SEVERAL = 0xFFFFFFFF  # position of a hash that one task met more than once
HELD = 1_000_000  # places a task holds before it passes them on
MIX = np.uint64(0x9E3779B97F4A7C15)
PACKED = "number int, data binary"
NO_ID = -1 << 63  # stands for a null doc_id, and so comes first


def deal(number: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """Rows by number; the last two columns, document and position, are packed as differences."""
    order = np.argsort(number, kind="stable")
    numbers, starts = np.unique(number[order], return_index=True)
    rows = []
    for lo, hi in zip(starts, [*starts[1:], len(order)]):
        part = [c[order[lo:hi]] for c in columns]
        part[-2:] = [np.diff(c, prepend=c.dtype.type(0)) for c in part[-2:]]
        rows.append(zstandard.compress(pickle.dumps(part, protocol=5), 1))
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(rows, pa.binary())], names=["number", "data"])


def undealt(data: Iterable[bytes]) -> list[np.ndarray] | None:
    """The columns of all rows, one after the other; None without rows."""
    parts = [pickle.loads(zstandard.decompress(row)) for row in data]
    for part in parts:
        part[-2:] = [np.cumsum(c, dtype=c.dtype) for c in part[-2:]]
    return [np.concatenate(column) for column in zip(*parts)] if parts else None


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket by the upper half of 64-bit hashes; their lower half is independent of it."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def part_of(doc_ids: np.ndarray, parts: int) -> np.ndarray:
    mixed = doc_ids.astype(np.int64).view(np.uint64) * MIX
    return bucket_of(mixed ^ mixed >> np.uint64(29), parts)


def dealt_out(places: Iterator[list[np.ndarray]], buckets: int, condense: Callable) -> Iterator[pa.RecordBatch]:
    """Rows of packed places.  The first column of ``places`` is the 64-bit hash that sets the bucket.

    ``condense`` sees what a task holds and drops what other tasks need not know, so a very
    frequent hash sends a row per task and not per place.
    """
    held, size = [], 0

    def flush():
        columns = condense([np.concatenate(c) for c in zip(*held)])
        return deal(bucket_of(columns[0], buckets), columns)

    for columns in places:
        held.append(columns)
        size += len(columns[0])
        if size >= HELD:
            yield flush()
            held, size = [], 0
    if size:
        yield flush()


def settled(places: DataFrame, parts: int, judge: Callable) -> DataFrame:
    """Answers by part of the corpus, of all places in a bucket together.

    ``judge`` gets the columns of a bucket and returns those of its answers, document and position last.
    """

    def answer(table: pa.Table) -> pa.Table:
        columns = judge(undealt(table["data"].to_pylist()))
        return pa.Table.from_batches([deal(part_of(columns[-2], parts), columns)])

    return places.groupBy("number").applyInArrow(answer, PACKED)


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` after _doc, a key of each row for the exchange, and _tag; ``_doc ^ _tag`` is the doc_id.

    The key is the doc_id itself where one row alone has it, because ids pack well.  Rows that lack
    one or share it have the hash of their text mixed in, so only rows equal in both share a key.
    """
    own = F.col("doc_id").cast("long")
    shared = docs.select(own.alias("_shared")).where("_shared is not null").groupBy("_shared").count().where("count > 1")
    marked = docs.join(staged(shared.select("_shared"), "shared-ids"), own == F.col("_shared"), "left")
    alone = own.isNotNull() & F.col("_shared").isNull()
    tag = F.when(alone, F.lit(0).cast("long")).otherwise(F.xxhash64("text"))
    return marked.select(F.coalesce(own, F.lit(NO_ID)).bitwiseXOR(tag).alias("_doc"), tag.alias("_tag"), *docs.columns)


def texts_by_part(docs: DataFrame, parts: int) -> DataFrame:
    """``docs``, which has keys, with the number of its part first and its text compressed."""
    at = docs.columns.index("text")
    fields = [StructField(f.name, BinaryType()) if i == at else f for i, f in enumerate(docs.schema.fields)]
    schema = StructType([StructField("_part", IntegerType()), *fields])

    def compressed(batches):
        pack = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                piece = batch.slice(lo, 512)
                columns = piece.columns
                texts = [None if t is None else pack.compress(t.encode()) for t in columns[at].to_pylist()]
                columns[at] = pa.array(texts, pa.binary())
                part = pa.array(part_of(columns[0].to_numpy(), parts), pa.int32())
                yield pa.RecordBatch.from_arrays([part, *columns], names=schema.names)

    return docs.mapInArrow(compressed, schema)


def by_document(columns: list[np.ndarray] | None) -> Callable[[int], list[np.ndarray]]:
    """A lookup from a document to the columns of its answers, without the document itself."""
    if columns is None:
        return lambda doc: []
    order = np.argsort(columns[-2], kind="stable")
    columns = [c[order] for c in columns]
    doc_ids = columns.pop(-2)

    def answers(doc: int) -> list[np.ndarray]:
        lo, hi = np.searchsorted(doc_ids, doc), np.searchsorted(doc_ids, doc, "right")
        return [c[lo:hi] for c in columns]

    return answers
