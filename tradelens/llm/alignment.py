"""Alignment of two tokenizers' ids over the same texts, by the bytes that tokens cover.

Both id lists of a text are cut where a token of each ends at the same byte.  The cumulative ends
of one list become a dictionary from end to index; those of the other found in it are the cuts.
A blank before a word starts a token in both tokenizers, so texts are aligned word by word, and
words met before need no second look.
"""

from __future__ import annotations

from array import array
from itertools import accumulate, count, filterfalse

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelens.llm.staging import per_process, staged

CACHED_WORDS = 220_000
LINE = 64  # words that are encoded as one text
#: A blank that no visible character leads, or that none follows.
UNEVEN = regex.compile(r"^ | (?:[\s\x1c-\x1f]|$)")
BETWEEN_WORDS = regex.compile(r"(?<=[^\s\x1c-\x1f]) (?=[^\s\x1c-\x1f])")
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"]


def cuts(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> list[tuple[int, int]]:
    """How many ids of each list lie before every byte offset where tokens of both end, given bytes by id."""
    b_ends = dict(zip(accumulate(map(b_sizes.__getitem__, b)), count(1)))
    return [(i, b_ends[end]) for i, end in enumerate(accumulate(map(a_sizes.__getitem__, a)), 1) if end in b_ends]


def letter_bytes() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: their own if visible, else the next from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)).difference(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevel:
    """Ids of a byte-level BPE; strings of special tokens are ordinary text to it.

    Both libraries encode lists on threads of their own, and starting or waking those takes longer
    than a line of words does; so they get one text at a time.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        letters, vocabulary = letter_bytes(), self.tokenizer.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(map(letters.__getitem__, token))
        self.sizes = list(map(len, self.bytes))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text after a blank."""
        return [self.tokenizer.encode(" " + t, add_special_tokens=False).ids for t in texts]


class Pieces:
    """Ids of a sentence piece model with byte fallback, which puts a blank before each text itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        piece = self.model.id_to_piece
        self.bytes = [bytes([int(piece(i)[1:-1], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode() for i in ids]
        self.sizes = list(map(len, self.bytes))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode(t) for t in texts]


def by_word(tokenizer: ByteLevel | Pieces, words: list[str]) -> list[list[int]]:
    """Ids of each word.  Words without blanks are encoded a line at a time, and told apart by the tokens that start with one."""
    out: list[list[int]] = []
    for lo in range(0, len(words), LINE):
        line = words[lo : lo + LINE]
        if all(w and " " not in w for w in line):
            [ids] = tokenizer.encode([" ".join(line)])
            starts = [i for i, token in enumerate(ids) if tokenizer.bytes[token][:1] == b" "]
            if len(starts) == len(line):
                out += [ids[i:j] for i, j in zip(starts, [*starts[1:], len(ids)])]
                continue
        out += tokenizer.encode(line)
    return out


class TextAligner:
    """Whole texts to groups and links.

    What is kept of a word: its numbers of ids and groups, the groups as text, and the links.  A
    link is the last pair of ids in a group, as one number.  Words of two sets of ``words`` each
    are kept; what has been dropped is aligned again when it comes back.
    """

    def __init__(self, a: ByteLevel, b: Pieces, words: int = CACHED_WORDS):
        self.a, self.b, self.most_words = a, b, words
        self.letter = np.dtype(link_type(len(a.bytes), len(b.bytes))).char
        self.written = list(map(str, range(max(len(a.bytes), len(b.bytes)))))
        self.known: dict[str, tuple | None] = {}
        self.before: dict[str, tuple | None] = {}

    def aligned(self, word: str, a: list[int], b: list[int]) -> tuple | None:
        """What is kept of a word; None if the ids don't give its bytes."""
        text = b" " + word.encode("utf-8", "surrogatepass")
        if b"".join(map(self.a.bytes.__getitem__, a)) != text or b"".join(map(self.b.bytes.__getitem__, b)) != text:
            return None
        groups, links, a_from, b_from, n_b = [], [], 0, 0, len(self.b.sizes)
        a_written, b_written = ([self.written[i] for i in ids] for ids in (a, b))
        for a_to, b_to in cuts(a, b, self.a.sizes, self.b.sizes):
            groups.append(f"{','.join(a_written[a_from:a_to])}|{','.join(b_written[b_from:b_to])}")
            links.append(a[a_to - 1] * n_b + b[b_to - 1])
            a_from, b_from = a_to, b_to
        return len(a), len(b), len(groups), ";".join(groups), array(self.letter, links).tobytes()

    def learn(self, words: list[str]) -> None:
        if len(self.known) > self.most_words:
            self.before, self.known = self.known, {}
        new = []
        for word in set(words).difference(self.known):
            if word in self.before:
                self.known[word] = self.before[word]
            else:
                new.append(word)
        for word, a, b in zip(new, by_word(self.a, new), by_word(self.b, new)):
            self.known[word] = self.aligned(word, a, b)

    def align(self, text: str) -> tuple:
        """Numbers of ids of both and of groups, groups as text, and links; zeros if a tokenizer changes the text."""
        words = BETWEEN_WORDS.split(text) if UNEVEN.search(text) else text.split(" ")
        if text and next(filterfalse(self.known.__contains__, words), None) is not None:
            self.learn(words)
        parts = [self.known[w] for w in words] if text else [None]
        if None in parts:
            return 0, 0, 0, "", b""
        a, b, groups, texts, links = zip(*parts)
        return sum(a), sum(b), sum(groups), ";".join(texts), b"".join(links)


def link_type(a_size: int, b_size: int) -> str:
    return "<u4" if a_size * b_size <= 1 << 32 else "<u8"


def align(docs: DataFrame, byte_level_json: str, piece_model: str) -> DataFrame:
    """Both tokenizers' ids of each text in groups that cover the same bytes.

    ``docs`` has doc_id and text; the files are read here, on the driver.  Returned per row: doc_id,
    n_a, n_b, n_groups, groups (``a1,a2|b1;a3|b2,b3``: ids of both, in order) and links, for
    ``with_link_counts``.  Texts are encoded after one blank.  Null and empty texts, and texts that
    a tokenizer doesn't give back byte by byte, have no ids.  No row is dropped or merged; other
    columns are ignored.
    """
    with open(byte_level_json, encoding="utf-8") as f:
        a_file = f.read()
    with open(piece_model, "rb") as f:
        b_file = f.read()

    def aligned(batches):
        with per_process(("aligner", byte_level_json, piece_model), lambda: TextAligner(ByteLevel(a_file), Pieces(b_file))) as aligner:
            for batch in batches:
                for lo in range(0, batch.num_rows, 128):
                    piece = batch.slice(lo, 128)
                    rows = zip(*map(aligner.align, piece.column(1).to_pylist()))
                    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([piece.column(0), *map(pa.array, rows, types)], names=COLUMNS)

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(aligned, "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary")


def link_counts(links: DataFrame, dtype: str) -> DataFrame:
    """link and count over all rows of ``links``, whose one column holds them packed.

    Of two tokens that end together one's bytes end with the other's, so each token has at most as
    many partners as its length and the vocabulary allow: the result is bounded by the
    vocabularies, whatever the corpus.
    """

    def counted(batches):
        found, counts = np.zeros(0, dtype), np.zeros(0, np.int64)
        for batch in batches:
            new, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype), return_counts=True)
            found, at = np.unique(np.concatenate([found, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, n]), len(found)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(counts)], names=["link", "count"])

    return links.mapInArrow(counted, "link long, count long").groupBy("link").agg(F.sum("count").alias("count"))


def with_link_counts(aligned: DataFrame, byte_level_json: str, piece_model: str) -> DataFrame:
    """``aligned`` with how often its links occur in the whole corpus, in place of ``links``.

    n_links; n_best, those whose count is the highest of any link with their second id (ties
    included); and count_sum, over all links.  ``aligned`` is what ``align`` returns with the same
    files, with any columns but doc_id and links replaced.
    """
    a_size = max(Tokenizer.from_file(byte_level_json).get_vocab().values()) + 1
    b_size = sentencepiece.SentencePieceProcessor(model_file=piece_model).get_piece_size()
    dtype, rows = link_type(a_size, b_size), staged(aligned, "aligned")
    table = link_counts(rows.select("links"), dtype).toArrow().sort_by("link")
    known, counts = (table[c].to_numpy() for c in ("link", "count"))
    highest = np.zeros(b_size, np.int64)
    np.maximum.at(highest, known % b_size, counts)
    # Sent to the workers once each, not with every task.
    shared = aligned.sparkSession.sparkContext.broadcast((known.astype(dtype), counts, counts == highest[known % b_size]))

    def judged(batches):
        known, counts, best = shared.value
        for batch in batches:
            links = [np.searchsorted(known, np.frombuffer(x, dtype)) for x in batch.column("links").to_pylist()]
            sums = [[len(at) for at in links], [int(best[at].sum()) for at in links], [int(counts[at].sum()) for at in links]]
            kept = batch.drop_columns(["links"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(x, pa.int64()) for x in sums)], names=schema.names)

    numbers = [F.lit(0).cast("long").alias(name) for name in ("n_links", "n_best", "count_sum")]
    schema = rows.drop("links").select("*", *numbers).schema
    return rows.mapInArrow(judged, schema)
