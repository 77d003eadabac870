"""Alignment of two tokenizers against encoding whole texts at once."""

from __future__ import annotations

import os
from collections import Counter

from tests.llm.cases import corpus, documents, threads_started

from tradelens.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
#: Blanks, lookalikes of blanks and of special tokens in places where cutting a text into words could go wrong.
TRICKY = ["a  b", " a", "a ", "\n a\n", "▁x", "<s> </s> <|endoftext|>", "x\x1c y", "᠎ b", "a\x00b", "á ́b", "a, b. c", "\x85 a"]


def tokenizers():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        return alignment.ByteLevel(a.read()), alignment.Pieces(b.read())


def expected(texts):
    """Groups and links of each text, with both id lists walked byte by byte."""
    a_side, b_side = tokenizers()
    for text in texts:
        groups, links = [], []
        [a], [b] = (t.encode([text]) if text else [[]] for t in (a_side, b_side))
        a_bytes, b_bytes = ([t.bytes[i] for i in ids] for t, ids in ((a_side, a), (b_side, b)))
        whole = b" " + (text or "").encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            yield 0, 0, groups, links
            continue
        end, end_of = 0, {}
        for i, token in enumerate(a_bytes):
            end += len(token)
            end_of[end] = i
        end = a_from = b_from = 0
        for j, token in enumerate(b_bytes):
            end += len(token)
            if end in end_of:
                i = end_of[end]
                groups.append(",".join(map(str, a[a_from : i + 1])) + "|" + ",".join(map(str, b[b_from : j + 1])))
                links.append((a[i], b[j]))
                a_from, b_from = i + 1, j + 1
        yield len(a), len(b), groups, links


def test_groups_and_link_counts(spark):
    rows = corpus(1) + [(None, t, "a", "extra") for t in TRICKY] + [(5000, "grain " * 40_000, "a", "extra"), (5000, "y" * 30_000, "a", "extra")]
    found = list(expected([r[1] for r in rows]))
    counts, best = Counter(link for *_, links in found for link in links), {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    want = Counter(
        (r[0], a, b, len(groups), ";".join(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        for r, (a, b, groups, links) in zip(rows, found)
    )
    got = alignment.with_link_counts(alignment.align(documents(spark, rows), *FILES), *FILES)
    assert Counter(map(tuple, got.collect())) == want


def test_dropped_words_are_aligned_again():
    a, b = tokenizers()
    small, large = alignment.TextAligner(a, b, words=3), alignment.TextAligner(a, b)
    for _, text, *_ in corpus(2) * 2:
        assert small.align(text or "") == large.align(text or "")


def align_texts():
    aligner = alignment.TextAligner(*tokenizers())
    for _, text, *_ in corpus(1):
        aligner.align(text or "")


def test_texts_are_aligned_on_the_thread_of_the_task():
    assert threads_started(align_texts) == 0


def test_no_documents(spark):
    rows = alignment.with_link_counts(alignment.align(documents(spark, []), *FILES), *FILES)
    assert rows.collect() == [] and rows.columns[-3:] == ["n_links", "n_best", "count_sum"]
