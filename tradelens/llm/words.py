"""Token ids by word, for tokenizers whose tokens never reach past a blank."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import filterfalse

import pyarrow as pa
import pyarrow.compute as pc

MARKS = ",."
#: Letters with one small form each, which never change when text is normalized.  Others may leave a
#: loose accent, which would join a mark behind it.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿЀ-џ"


def slices(batch: pa.RecordBatch, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``size`` bytes: enough that most words repeat, whatever the length of the texts."""
    step = 1 + batch.num_rows * size // max(batch.nbytes, 1)
    for lo in range(0, batch.num_rows, step):
        yield batch.slice(lo, step)


class WordIds:
    """Ids of words as bytes, each distinct word encoded once.

    ``encode`` turns a list of words into their ids.  A comma or full stop right behind letters
    must be a piece of its own for the tokenizer, so such words share the ids of their letters
    (of LETTERS; other words are encoded with their mark).
    ``fold`` maps an array of words to ones with the same ids, so that fewer are distinct.  Up to
    ``most`` words seen lately are kept; what has been dropped is encoded again when it comes back.
    """

    def __init__(self, encode: Callable, marks: dict[str, bytes], fold: Callable = lambda words: words, most: int = 1_000_000):
        self.encode, self.fold, self.most = encode, fold, most
        self.tails = pa.array([b"", *map(marks.__getitem__, MARKS)], pa.large_binary())
        self.known: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> bytes:
        return b"".join(self.each(pa.array(words, pa.string())).to_pylist())

    def of_lists(self, words: pa.ListArray) -> list[bytes]:
        """Ids of each list of words.  A word is looked up once for all lists."""
        coded = words.flatten().dictionary_encode()
        ids = self.each(coded.dictionary).take(coded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()

    def each(self, words: pa.Array) -> pa.Array:
        marked = pc.match_substring_regex(words, f"^[{LETTERS}]+[{MARKS}]$")
        stems = self.fold(pc.if_else(marked, pc.utf8_slice_codeunits(words, 0, -1), words))
        stems = stems.to_numpy(zero_copy_only=False).tolist()
        if new := set(filterfalse(self.known.__contains__, stems)):
            if len(self.known) + len(new) > self.most:
                self.known.clear()
                new = set(stems)
            new = list(new)
            self.known.update(zip(new, self.encode(new)))
        ids = pa.array(map(self.known.__getitem__, stems), pa.large_binary(), size=len(stems))
        tail = pc.if_else(marked, pc.if_else(pc.ends_with(words, MARKS[0]), 1, 2), 0)
        return pc.binary_join_element_wise(ids, self.tails.take(tail), pa.scalar(b"", pa.large_binary()))
