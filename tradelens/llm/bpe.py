"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

The merges decide locally: a sequence of tokens is the encoding of its bytes exactly if each
token re-encodes to itself next to its neighbour.  So a nondeterministic transducer can read
bytes, guess where tokens end, and keep a guess only while neighbours agree.  It follows all
guesses at once, over many pieces of text side by side.
"""

from __future__ import annotations

import base64
import codecs
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.staging import per_process
from tradelens.llm.words import MARKS, WordIds, slices

PAIR_BITS = 21  # room for two million pairs of tokens
#: The pattern that splits text before the merges apply, as the vocabulary's publisher gives it.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A blank before white space or the end, which belongs to a run of white space and not to a word.
RUN = r" ([\s\v\x1c-\x1f\x{85}\pZ]|$)"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def edges(token: bytes, ranks: dict[bytes, int]) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
    """The first and the last part of a token while its merges run, each with the rank that ends it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    first, last, never = [], [], len(ranks)
    while len(parts) > 1:
        rank, at = min((ranks.get(a + b, never), i) for i, (a, b) in enumerate(pairwise(parts)))
        if at == 0:
            first.append((parts[0], rank))
        if at == len(parts) - 2:
            last.append((parts[-1], rank))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [*first, (token, never)], [*last, (token, never)]


class Transducer:
    """Byte pieces to token ids, many pieces at a time.

    A guess is (piece, last token, node), where the node of the vocabulary's trie stands for the
    bytes since the last token.  Of the tokens that may end at a byte, exactly one agrees with its
    neighbour: the last token of the bytes so far.  It is noted for every byte, and the tokens of
    the whole piece are then read from its end.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # Nodes by their bytes: the root is 0, and those with arcs come first.
        nodes = {b"": 0}
        for token in ranks:
            for i in range(1, len(token)):
                nodes.setdefault(token[:i], len(nodes))
        self.inner = len(nodes)
        for token in ranks:
            nodes.setdefault(token, len(nodes))
        self.arcs = np.zeros(self.inner << 8, dtype=np.int32)  # by node * 256 + byte; 0: no arc
        self.ends = np.full(len(nodes), -1, dtype=np.int32)  # token that ends at a node
        self.lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for path, node in nodes.items():
            if path:
                self.arcs[nodes[path[:-1]] << 8 | path[-1]] = node
            if path in ranks:
                self.ends[node], self.lengths[ranks[path]] = ranks[path], len(path)
        self.edges: dict[int, tuple] = {}
        # Pairs judged lately, each in the one place its hash allows: (pair, whether they agree).
        self.judged = np.full(1 << PAIR_BITS, -1, dtype=np.int64)

    def neighbours(self, left: int, right: int) -> bool:
        """Whether the merges leave a boundary between the two tokens.

        They don't if two parts that meet there merge before either merges inside its own
        token; of two equal merges the left one comes first.
        """
        for token in (left, right):
            if token not in self.edges:
                self.edges[token] = edges(self.tokens[token], self.ranks)
        ranks, first = self.ranks, self.edges[right][0]
        for a, a_ends in self.edges[left][1]:
            for b, b_ends in first:
                if a + b in ranks and (rank := ranks[a + b]) < a_ends and rank <= b_ends:
                    return False
        return True

    def agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``neighbours`` of many pairs; a left token of -1 is the start of a piece, which suits any."""
        pairs = (left.astype(np.int64) + 1) << 32 | right
        places = (pairs * np.int64(-7046029254386353131)).view(np.uint64) >> np.uint64(64 - PAIR_BITS)
        judged = self.judged[places]
        ok = (judged & 1).astype(bool)
        unknown = np.flatnonzero(judged >> 1 != pairs)
        if len(unknown):
            new, which = np.unique(pairs[unknown], return_inverse=True)
            found = [pair >> 32 == 0 or self.neighbours((pair >> 32) - 1, pair & 0xFFFFFFFF) for pair in new.tolist()]
            ok[unknown] = np.array(found)[which]
            self.judged[places[unknown]] = pairs[unknown] << 1 | ok[unknown]
        return ok

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of pieces of the split pattern, one piece after the other, and where each piece's ids end."""
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        stops = np.cumsum(sizes)
        # Long pieces first, so that those with an i-th byte are the first ones.
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = (stops - sizes)[order], sizes[order]
        reach = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0))
        lasts = np.full(len(data), -1, dtype=np.int32)  # by byte: the token that ends there
        last = np.full(len(pieces), -1, dtype=np.int32)
        piece, before, node = np.zeros(0, np.int64), last[:0], last[:0]
        for i, n in enumerate(reach.tolist()):
            going = piece < n
            piece = np.concatenate([piece[going], np.arange(n)])
            before = np.concatenate([before[going], last[:n]])
            node = np.concatenate([node[going], np.zeros(n, np.int32)])
            node = self.arcs[node << 8 | data[starts[piece] + i]]
            token = self.ends[node]
            ended = np.flatnonzero(token >= 0)
            ended = ended[self.agree(before[ended], token[ended])]
            last[:n] = -1
            last[piece[ended]] = token[ended]
            lasts[starts[:n] + i] = last[:n]
            going = np.flatnonzero((node > 0) & (node < self.inner))
            piece, before, node = piece[going], before[going], node[going]
        if (lasts < 0).any():
            raise ValueError("the vocabulary lacks a byte of the text")
        written = np.zeros(len(data) + 1, dtype=bool)
        at = starts + sizes
        while len(at):
            going = at > starts
            at, starts = at[going], starts[going]
            written[at] = True
            at = at - self.lengths[lasts[at - 1]]
        return lasts[written[1:]], np.cumsum(written)[stops]


class TextEncoder:
    """Whole texts to ids, two bytes each for vocabularies that allow it, else four."""

    def __init__(self, ranks: dict[bytes, int]):
        self.dtype = "<u2" if max(ranks.values()) < 1 << 16 else "<u4"
        self.transducer = Transducer(ranks)
        self.split = regex.compile(SPLIT)
        led = lambda words: self.each([" " + w for w in words])
        self.words = WordIds(led, dict(zip(MARKS, self.each(list(MARKS)))), most=250_000)

    def each(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that are short or few."""
        out = []
        for lo in range(0, len(texts), 1 << 16):
            pieces, counts = [], [0]
            for text in texts[lo : lo + (1 << 16)]:
                if text[0:1] == " " and text[1:].isalpha():
                    pieces.append(text.encode())
                else:
                    pieces += map(str.encode, self.split.findall(text))
                counts.append(len(pieces))
            ids, stops = self.transducer.encode(pieces)
            data = ids.astype(self.dtype).tobytes()
            cuts = (np.concatenate([[0], stops])[counts] * np.dtype(self.dtype).itemsize).tolist()
            out += [data[a:b] for a, b in pairwise(cuts)]
        return out

    def encode(self, texts: pa.Array) -> list[bytes]:
        if pc.any(pc.match_substring_regex(texts, RUN)).as_py():
            # The split never crosses the start of a blank that leads a word.
            words = pa.array([regex.split(r"(?<=[^\s]) (?=[^\s])", text) for text in texts.to_pylist()], pa.list_(texts.type))
        else:
            words = pc.split_pattern(texts, " ")
        first = self.each(pc.list_element(words, 0).to_pylist())
        return [a + b for a, b in zip(first, self.words.of_lists(pc.list_slice(words, 1)))]


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Token ids of each text: doc_id and ids, little-endian unsigned 32-bit integers.

    ``ranks_file`` is read here, on the driver.  A null text counts as empty and has no ids; no
    row is dropped or merged, whatever its doc_id.  Other columns are ignored.
    """
    ranks = read_ranks(ranks_file)

    def encoded(batches):
        with per_process(("text encoder", ranks_file), lambda: TextEncoder(ranks)) as encoder:
            for batch in batches:
                for piece in slices(batch):
                    ids = [np.frombuffer(found, encoder.dtype).astype("<u4").tobytes() for found in encoder.encode(piece.column(1))]
                    yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encoded, "doc_id long, ids binary")


class StreamDecoder:
    """Ids to text as they arrive; a character cut between two tokens waits for its last byte."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids, final: bool = False) -> str:
        return self.utf8.decode(b"".join(map(self.tokens.__getitem__, ids)), final)


def decode(encoded: DataFrame, ranks_file: str, step: int = 4096) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``text``, decoded ``step`` ids at a time."""
    ranks = read_ranks(ranks_file)

    def decoded(batches):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        for batch in batches:
            for lo in range(0, batch.num_rows, 512):
                piece, texts = batch.slice(lo, 512), []
                for ids in piece.column(1).to_pylist():
                    stream, ids = StreamDecoder(tokens), np.frombuffer(ids, "<u4").tolist()
                    parts = [stream.feed(ids[at : at + step]) for at in range(0, len(ids), step)]
                    texts.append("".join(parts) + stream.feed([], final=True))
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids binary, text string")
