"""SimHash fingerprints of texts, linked through Golay-code keys.

A 64-bit fingerprint is cut into three segments.  Where two fingerprints differ in at most
three bits, at least two of the segments differ in at most one bit each.  The binary Golay
code puts every 23-bit word within three bits of exactly one codeword, so a segment with one
bit changed decodes to one of at most six codewords.  One fingerprint's two codeword indices
are therefore among the other's few neighbouring pairs: an equality join finds every link.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.components import components
from tradelens.llm.staging import staged

SEED = 42
MOST_BITS = 3  # what the segments and the code allow for
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b110001110101  # of the (23, 12) Golay code, as a polynomial over GF(2)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64 bits; each is 1 if it is set in over half of the shingles' hashes."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[lo : lo + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (a long with the same 64 bits) of each row of ``docs``."""

    def hashed(batches):
        for batch in batches:
            values = [fingerprint(batch.column(1)[i].as_py(), shingle_words) for i in range(batch.num_rows)]
            bits = np.array(values, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def remainder(words: np.ndarray) -> np.ndarray:
    """23-bit words modulo the generator: 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= (words >> bit & 1) * (GENERATOR << (bit - 11))
    return words


def nearest_codewords() -> np.ndarray:
    """For each remainder, the at most three bits to flip in a word that leaves it."""
    flips = [sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)]
    table = np.zeros(1 << 11, dtype=np.int64)
    table[remainder(np.array(flips))] = flips
    return table


def segment_keys(values: np.ndarray, first: int, width: int, table: np.ndarray) -> np.ndarray:
    """12-bit codeword indices, a row per value: of its segment, then with each bit flipped."""
    words = (values >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
    words = words[:, None] ^ np.array([0, *(1 << b for b in range(width))])
    return (words ^ table[remainder(words)]) >> 11


def keyed(prints: DataFrame, neighbours: bool) -> DataFrame:
    """Join keys of fingerprints: key, fingerprint, node; one key per pair of segments, or all neighbouring ones."""

    def keys(batches):
        table = nearest_codewords()
        for batch in batches:
            for lo in range(0, batch.num_rows, 2048):
                piece = batch.slice(lo, 2048)
                values = piece.column(0).to_numpy().view(np.uint64)
                found = [segment_keys(values, *s, table) for s in SEGMENTS]
                rows, out = [], []
                for pair, (a, b) in enumerate(combinations(found, 2)):
                    if neighbours:
                        joint = (a[:, :, None] << 12 | b[:, None, :]).reshape(len(values), -1)
                        joint.sort(axis=1)
                        new = np.ones(joint.shape, dtype=bool)
                        new[:, 1:] = joint[:, 1:] != joint[:, :-1]
                        row, column = np.nonzero(new)
                    else:
                        joint, row, column = a[:, :1] << 12 | b[:, :1], np.arange(len(values)), 0
                    rows.append(row)
                    out.append(joint[row, column] | pair << 24)
                rows = pa.array(np.concatenate(rows))
                columns = [pa.array(np.concatenate(out).astype(np.int32)), piece.column(0).take(rows), piece.column(1).take(rows)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "fingerprint", "node"])

    return prints.select("fingerprint", "node").mapInArrow(keys, "key int, fingerprint long, node long")


def close_pairs(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Nodes a and b of every two fingerprints that differ in at most ``most_bits`` bits.

    ``distinct`` has columns fingerprint and node, a row per fingerprint.
    """
    # Spark takes the keys for as short as the fingerprints, though each has dozens, and would broadcast them.
    one, many = keyed(distinct, False).hint("merge").alias("a"), keyed(distinct, True).alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= most_bits
    links = one.join(many, (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near)
    return links.select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """Documents with their fingerprint and the group they fall in: doc_id, fingerprint, component_id.

    Fingerprints link at ``most_bits`` (up to three) or fewer differing bits; ``component_id`` is
    the smallest doc_id that links lead to, the document's own included.  Equal fingerprints
    are linked once, through their smallest doc_id.  A null or blank text has fingerprint 0 and
    is linked like any other.  A row without doc_id is kept; it lends no id to its group.
    Rows that repeat a doc_id are kept.  Other columns are ignored.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be from 0 to {MOST_BITS}")
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    distinct = staged(distinct, "distinct-fingerprints")
    groups = components(close_pairs(distinct, most_bits))
    of_print = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(of_print, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with only the row of smallest doc_id of each group of near duplicates.

    Rows without doc_id are grouped like any other and come last in their group.
    """
    # A key that every row has; only rows equal in doc_id and text share it.
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words, most_bits)
    own = docs.select(key.alias("_key"), F.col("doc_id").alias("_own"))
    members = own.join(groups.select(F.col("doc_id").alias("_key"), "component_id").distinct(), "_key")
    first = F.min(F.struct(F.col("_own").isNull(), "_own", "_key")).alias("_first")
    kept = members.groupBy("component_id").agg(first).select("_first._key")
    return docs.withColumn("_key", key).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)
