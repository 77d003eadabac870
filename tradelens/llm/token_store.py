"""Token ids of a corpus as binary blocks with Elias-Fano document boundaries.

A store is a Parquet folder.  Each row is a block of consecutive documents in doc_id order:
the concatenated ids as little-endian integers of two or four bytes, and the position where
each document ends as an Elias-Fano sequence, which takes about two bits a document plus the
logarithm of the mean document length, and finds the n-th boundary without decoding the rest.
Blocks are rows, so Spark's commit protocol keeps the store whole when executors are lost,
and any store Spark can write to will do.
"""

from __future__ import annotations

import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tradelens.llm.staging import partitions, per_process
from tradelens.llm.words import LETTERS, MARKS, WordIds, slices

STORE_SCHEMA = (
    "shard int, shard_start long, n_tokens long, width int, doc_ids array<long>, ids binary, bounds binary"
)
SAMPLE = 256  # every so many boundaries, the select structure keeps a position


class EliasFano:
    """A non-decreasing sequence of integers from 0, compressed, with random access.

    The low bits of each value are packed side by side; the high parts are a bit vector with
    one set bit per value, at the high part plus the value's index.
    """

    HEAD = "<QBQ"

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // n).bit_length() - 1) if n else 0
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low, np.packbits(bits, bitorder="little"), ones[::SAMPLE].astype("<u4"))

    def tobytes(self) -> bytes:
        return struct.pack(self.HEAD, self.n, self.low_bits, len(self.low)) + self.samples.tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def frombytes(cls, data: bytes) -> EliasFano:
        n, low_bits, n_low = struct.unpack_from(cls.HEAD, data)
        at = struct.calcsize(cls.HEAD)
        samples = np.frombuffer(data, "<u4", -(-n // SAMPLE), at)
        at += samples.nbytes
        raw = np.frombuffer(data, np.uint8, offset=at)
        return cls(n, low_bits, raw[:n_low], raw[n_low:], samples)

    def _low(self, first: int, count: int) -> np.ndarray:
        start = first * self.low_bits
        piece = self.low[start // 8 : -(-(start + count * self.low_bits) // 8)]
        bits = np.unpackbits(piece, bitorder="little")[start % 8 :][: count * self.low_bits]
        return bits.reshape(count, self.low_bits) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The i-th value: from the nearest sample, over at most SAMPLE set bits."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = at // 8
        word = int(self.high[byte]) >> (at % 8) << (at % 8)
        while (ones := word.bit_count()) <= left:
            left -= ones
            byte += 1
            word = int(self.high[byte])
        for _ in range(left):
            word &= word - 1
        high = byte * 8 + (word & -word).bit_length() - 1 - i
        return (high << self.low_bits) + int(self._low(i, 1)[0])

    def decode(self) -> np.ndarray:
        """All values."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        return ((ones - np.arange(self.n)) << self.low_bits) + self._low(0, self.n)


def word_encoder(tokenizer_json: str, dtype: str) -> WordIds:
    """Ids of words by a tokenizer that ignores case and white space and marks the end of each word.

    Words of letters are encoded many at a time, and told apart by the tokens that end a word.
    Small LETTERS need neither normalizing nor a pattern to split them, which take half of the
    library's time, if the tokenizer works on bytes and so encodes them alike without.
    The library encodes lists on threads of its own, which wait for work on cores that other tasks
    need; so it gets one text at a time.
    """
    tokenizer, quick = Tokenizer.from_str(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    quick.normalizer = None
    quick.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
    ends = np.zeros(tokenizer.get_vocab_size(), dtype=bool)
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def ids_of(text: str, tokenizer: Tokenizer = tokenizer) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=dtype)

    small = re.compile(f"[{LETTERS}]+")
    letters = "".join(small.findall("".join(map(chr, range(0x500))))).lower()
    every = f"{letters} {' '.join(letters)}"
    if not np.array_equal(ids_of(every), ids_of(every, quick)):
        quick = tokenizer

    def encode(words: list[str]) -> list[bytes]:
        found = {}
        plain = [w for w in words if small.fullmatch(w)]
        others = [w for w in words if w.isalpha() and not small.fullmatch(w)]
        for some, by in ((plain, quick), (others, tokenizer)):
            for lo in range(0, len(some), 64):
                line = some[lo : lo + 64]
                ids = ids_of(" ".join(line), by)
                cuts = np.flatnonzero(ends[ids]) + 1
                if len(cuts) == len(line):  # else some letter is none to the tokenizer
                    data, cuts = ids.tobytes(), (cuts * ids.itemsize).tolist()
                    found.update(zip(line, [data[a:b] for a, b in zip([0, *cuts], cuts)]))
        return [found[w] if w in found else ids_of(w).tobytes() for w in words]

    # Other alphabets have rules of their own for small letters.
    fold = lambda words: pc.if_else(pc.match_substring_regex(words, rf"^[\x00-\x7f{LETTERS}]*$"), pc.utf8_lower(words), words)
    return WordIds(encode, {m: ids_of(m).tobytes() for m in MARKS}, fold)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, block_tokens: int = 1 << 20) -> None:
    """Encode ``text`` of ``docs`` (doc_id, text) and write a token store to ``folder``.

    ``tokenizer_file`` is read here, on the driver; it must end words with ``</w>`` and ignore case
    and white space.
    Each document's ids end with ``end_id``.  A null text counts as empty; a null doc_id comes
    first; rows that repeat a doc_id are kept one after the other.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    dtype = f"<u{width}"
    end = np.array([end_id], dtype=dtype).tobytes()

    def blocks(batches):
        with per_process(("word encoder", tokenizer_file), lambda: word_encoder(tokenizer_json, dtype)) as encode:
            yield from packed(batches, encode)

    def packed(batches, encode):
        shard, start = TaskContext.get().partitionId(), 0
        doc_ids, parts, size = [], [], 0

        def block():
            ends = np.cumsum([len(p) // width for p in parts])
            row = [shard, start, int(ends[-1]), width, doc_ids, b"".join(parts), EliasFano.encode(ends).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=names)

        names = ["shard", "shard_start", "n_tokens", "width", "doc_ids", "ids", "bounds"]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        for batch in batches:
            for piece in slices(batch):
                doc_ids += piece.column(0).to_pylist()
                new = [ids + end for ids in encode.of_lists(pc.ascii_split_whitespace(piece.column(1)))]
                parts += new
                size += sum(map(len, new))
                if size >= block_tokens * width:
                    yield block()
                    start += size // width
                    doc_ids, parts, size = [], [], 0
        if parts:
            yield block()

    (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange(partitions(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(blocks, STORE_SCHEMA)
        .write.parquet(folder)
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a token store: doc_id, start (ids before it in the store) and its ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(STORE_SCHEMA).parquet(folder)
    # One row per shard, that is per writing task.
    sizes = store.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("shard", before.alias("store_start"))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                ends = EliasFano.frombytes(row["bounds"]).decode()
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["start"]),
                        pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    blocks = store.join(F.broadcast(starts), "shard")
    return blocks.select(
        (F.col("store_start") + F.col("shard_start")).alias("start"), "width", "doc_ids", "ids", "bounds"
    ).mapInArrow(documents, "doc_id long, start long, ids binary")


def read_documents(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """The token ids of single documents: doc_id and ids, for each stored document whose doc_id is in ``wanted``.

    Ids are as ``read_tokens`` gives them.  Their places in a block come from its boundaries by
    random access, so neither the other boundaries nor the other ids are decoded.  A doc_id
    stored several times gives as many rows; one that isn't stored, or null, gives none.
    """
    store = spark.read.schema(STORE_SCHEMA).parquet(folder)
    # Reads the document ids only; a list is no longer than its block's.
    places = store.select("shard", "shard_start", F.posexplode("doc_ids").alias("place", "doc_id"))
    found = places.join(wanted.select("doc_id"), "doc_id", "left_semi")
    found = found.groupBy("shard", "shard_start").agg(F.collect_list("place").alias("places"))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                bounds, width = EliasFano.frombytes(row["bounds"]), row["width"]
                for i in row["places"]:
                    start = bounds.select(i - 1) if i else 0
                    ids = np.frombuffer(row["ids"], f"<u{width}", bounds.select(i) - start, start * width)
                    yield pa.RecordBatch.from_pydict({"doc_id": [row["doc_ids"][i]], "ids": [ids.astype("<u4").tobytes()]})

    blocks = store.join(found, ["shard", "shard_start"])
    return blocks.select("width", "doc_ids", "ids", "bounds", "places").mapInArrow(documents, "doc_id long, ids binary")
