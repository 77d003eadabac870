"""Operators on documents against brute force, round trips and the tokenizer libraries."""

from __future__ import annotations

import gc
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from tests.llm.cases import corpus, documents, sentence, threads_started
from tokenizers import Tokenizer

from tradelens.llm import bpe, mixing, phrases, quality, simhash, substrings, syncmers, token_store
from tradelens.llm.staging import fresh_folder

SEEDS = [1, 2]


def with_unclear_ids(rows):
    """``rows`` after made-up ones that lack a doc_id or share one, of different lengths, with passages of ``rows``."""
    rng = random.Random(9)
    long = [r[1] for r in rows if r[1] and len(r[1].split()) > 60]
    texts = [sentence(rng, n) + " " + passage + " " + sentence(rng, n // 2) for n, passage in zip((300, 5, 200, 30, 40), long)]
    return [(d, texts[i], "a", "extra") for d, i in ((None, 0), (None, 1), (-1000, 2), (-1000, 3), (10**6, 4), (10**6, 4))] + rows


def in_order(rows):
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))


def test_rows_without_an_id_of_their_own_are_documents(spark):
    rows = with_unclear_ids(corpus(1))
    seen, want = set(), Counter()
    for doc_id, text, *_ in in_order(rows):
        words = (text or "").encode().split()
        windows = [tuple(words[i : i + 20]) for i in range(len(words) - 19)]
        gone = {i + k for i, w in enumerate(windows) if w in seen or w in windows[:i] for k in range(20)}
        seen.update(windows)
        want[doc_id, b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(gone)] += 1
    got = substrings.without_repeats(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.text, r._n_removed) for r in got) == want
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    counts, want = Counter(t[i : i + 400] for _, t in texts for i in range(len(t) - 399)), Counter()
    for doc_id, text in texts:
        gone = {i + k for i in range(len(text) - 399) if counts[text[i : i + 400]] > 1 for k in range(400)}
        want[doc_id, bytes(b for i, b in enumerate(text) if i not in gone)] += 1
    assert Counter((r.doc_id, bytes(r.text)) for r in phrases.without_repeats(documents(spark, rows)).collect()) == want


@pytest.mark.parametrize("seed", SEEDS)
def test_first_occurrence_of_a_passage_stays(spark, seed):
    rows = corpus(seed)
    seen, want = set(), {}
    for doc_id, text, *_ in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        want[doc_id] = (b" ".join(w for w, g in zip(words, gone) if not g).decode(), len(words), sum(gone))
    got = substrings.without_repeats(documents(spark, rows))
    assert got.columns[:4] == ["doc_id", "text", "source", "taken"]
    assert {r.doc_id: (r.text, r._n_words, r._n_removed) for r in got.collect()} == want
    assert sum(n for *_, n in want.values()) > 100


@pytest.mark.parametrize("seed", SEEDS)
def test_every_occurrence_of_a_long_string_goes(spark, seed):
    rows = corpus(seed)
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    counts = Counter(t[i : i + 400] for t in texts.values() for i in range(len(t) - 399))
    want = {}
    for doc_id, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if counts[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[doc_id] = (bytes(b for b, g in zip(text, gone) if not g), len(text), sum(gone), spans)
    got = phrases.without_repeats(documents(spark, rows)).collect()
    assert {r.doc_id: (bytes(r.text), r._n_bytes, r._n_removed, r._n_spans) for r in got} == want
    assert sum(w[2] for w in want.values()) > 1000


def simhash_by_definition(text: str | None) -> int:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("seed", SEEDS)
def test_simhash_groups_are_the_components_of_all_close_pairs(spark, seed):
    rows = corpus(seed)
    prints = {r[0]: simhash_by_definition(r[1]) for r in rows}
    group = {d: d for d in prints}
    for _ in prints:
        for a, x in prints.items():
            for b, y in prints.items():
                if (x ^ y).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in got} == {d: (prints[d], group[d]) for d in prints}
    kept = simhash.keep_one(documents(spark, rows))
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_near_duplicates_without_an_id_of_their_own_leave_one_row(spark):
    texts = [sentence(random.Random(i), 60) for i in range(4)]
    ids = [(None, 0), (None, 0), (None, 1), (5, 1), (5, 1), (9, 1), (7, 2), (7, 3)]
    kept = simhash.keep_one(documents(spark, [(d, texts[i], "a", "") for d, i in ids])).collect()
    assert Counter((r.doc_id, texts.index(r.text)) for r in kept) == Counter([(None, 0), (5, 1), (7, 2), (7, 3)])


def test_mix_takes_rows_without_an_id_of_their_own(spark):
    rows = [(None if i % 2 else i // 4, sentence(random.Random(i), 20 + i), "a", "") for i in range(40)]
    docs = documents(spark, rows)
    got = mixing.words_taken(mixing.mix(docs, block_words=16)).collect()
    assert len(got) == len(rows) and all(r.taken == r.size for r in got)
    assert Counter(map(tuple, mixing.repeated_by_mix(docs).collect())) == Counter(rows)


def test_keys_of_fingerprints_are_never_broadcast(spark):
    distinct = spark.createDataFrame([(0, 1), (7, 2), (1 << 40, 3), (15, 4)], "fingerprint long, node long")
    pairs = simhash.close_pairs(distinct)
    assert {frozenset(r) for r in pairs.collect()} == {frozenset(p) for p in ((1, 2), (1, 3), (2, 4))}
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_parts_of_mixed_documents_are_never_broadcast(spark):
    pieces = mixing.mix(documents(spark, corpus(1))).pieces
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"(\w+Join) \[source_no#\w+, block#\w+\]", plan)
    assert joins and set(joins) == {"SortMergeJoin"}


def test_golay_keys_meet_for_every_close_pair():
    rng, table = np.random.default_rng(3), simhash.nearest_codewords()
    a = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(b)).astype(np.uint64)
    shared = sum(
        (simhash.segment_keys(a, *s, table)[:, :1] == simhash.segment_keys(b, *s, table)).any(axis=1).astype(int)
        for s in simhash.SEGMENTS
    )
    assert (shared >= 2).all()


def test_token_store_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*corpus(), (None, "no id", None, ""), (10**12, "<|endoftext|> inside<|endoftext|>", "a", "")]
    folder = fresh_folder(spark, "test-tokens")
    token_store.write_tokens(documents(spark, rows), folder, path, end_id=2, block_tokens=500)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = sorted(token_store.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d))
    texts = {r[0]: r[1] or "" for r in rows}
    for row in got:
        ids = [*tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert zlib.crc32(b"") == 0


def test_words_of_all_alphabets_get_the_ids_of_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encode, library = token_store.word_encoder(text := f.read(), "<u2"), Tokenizer.from_str(text)
    asked, ids_of = [], encode.encode
    encode.encode = lambda words: asked.extend(words) or ids_of(words)
    encode("Été ÉTÉ, été. Été,".split())
    assert asked == ["été"]
    rng = random.Random(3)
    letters = [c for c in map(chr, [*range(33, 0x600), *range(0x1E00, 0x2040), 0x2126, 0x212A, 0x4E00]) if not c.isspace()]
    for _ in range(4000):
        # Made-up words, some with loose accents.
        words = ["".join(rng.choices(letters, k=rng.randrange(1, 5))) + rng.choice(["", ",", ".", "a", "A."]) for _ in range(5)]
        assert np.frombuffer(encode(words), "<u2").tolist() == library.encode(" ".join(words), add_special_tokens=False).ids


def encode_words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encode = token_store.word_encoder(f.read(), "<u2")
    for _, text, *_ in corpus():
        encode((text or "").split(" "))


def test_words_are_encoded_on_the_thread_of_the_task():
    assert threads_started(encode_words) == 0


def test_single_documents_of_a_token_store(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*corpus(), (None, "no id", None, ""), (50, "same id", None, ""), (50, "same id again", None, "")]
    folder = fresh_folder(spark, "test-tokens")
    token_store.write_tokens(documents(spark, rows), folder, path, end_id=2, block_tokens=500)
    wanted = spark.createDataFrame([(-7,), (50,), (50,), (20,), (10**9,), (None,)], "doc_id long")
    got = sorted(tuple(r) for r in token_store.read_documents(spark, folder, wanted).collect())
    every = token_store.read_tokens(spark, folder).where("doc_id in (-7, 50, 20)").select("doc_id", "ids")
    assert got == sorted(tuple(r) for r in every.collect()) and len(got) >= 4
    assert token_store.read_documents(spark, folder, wanted.limit(0)).count() == 0


def test_elias_fano_access():
    rng = np.random.default_rng(2)
    for n, top in ((0, 1), (1, 1), (1, 10**9), (1000, 3), (1000, 10**7), (700, 700)):
        values = np.sort(rng.integers(0, top, n))
        packed = token_store.EliasFano.frombytes(token_store.EliasFano.encode(values).tobytes())
        assert packed.decode().tolist() == values.tolist() == [packed.select(i) for i in range(n)]


def test_transducer_encodes_like_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    parts = ["a", "b", " ", "  ", "\n", " \n", "\t", "é", "漢字", "'s", "don't", "1", "!?", "\x1c", "\x85", "​", " ", "🙂", " the", "ing"]
    rng = np.random.default_rng(4)
    mixed = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(3000)]
    rows = corpus() + [(10**6 + i, t, None, "") for i, t in enumerate(mixed)]
    got = bpe.decode(bpe.encode(documents(spark, rows), path), path).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert len(got) == len(rows)
    for row in got:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert row.text == texts[row.doc_id]


def test_new_words_are_encoded_side_by_side():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    # Made-up words of word parts, none of them twice.
    words = [*{" " + "".join(rng.choices(["ing", "th", "er", "é", "st", "o", "漢", "ation"], k=rng.randrange(1, 9))) for _ in range(20_000)}]
    transducer = bpe.Transducer(ranks)
    ids, stops = transducer.encode([w.encode() for w in words])
    assert [ids[a:b].tolist() for a, b in zip([0, *stops], stops)] == [library.encode_ordinary(w) for w in words]
    # Python's own steps per word are what takes long: none but for pairs of tokens not judged before.
    judged, judge = [], transducer.neighbours
    transducer.neighbours = lambda *pair: judged.append(pair) or judge(*pair)
    again, _ = transducer.encode([w.encode() for w in words])
    assert again.tolist() == ids.tolist() and len(judged) < len(words) / 20


def test_decoder_waits_for_whole_characters():
    stream = bpe.StreamDecoder(["é".encode()[:1], "é".encode()[1:], b"x"])
    assert [stream.feed([0]), stream.feed([1, 2]), stream.feed([0]), stream.feed([], final=True)] == ["", "éx", "", "�"]


@pytest.mark.parametrize("seed", SEEDS)
def test_mix_meets_targets(spark, seed):
    rows = corpus(seed, 150)
    got = mixing.words_taken(mixing.mix(documents(spark, rows), block_words=16)).collect()
    again = mixing.words_taken(mixing.mix(documents(spark, rows[::-1]), block_words=16)).collect()
    assert sorted(got) == sorted(again) and len(got) == len(rows)
    sizes = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    source = {r[0]: r[2] for r in rows}
    total, size_of = sum(sizes.values()), Counter()
    for d, n in sizes.items():
        size_of[source[d]] += n
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(size_of, key=lambda s: (s is None, s or "")))}
    target, free = {}, dict(weights)
    while True:  # reshare until no source is above its limit
        level = (total - sum(target.values())) / sum(free.values())
        over = [s for s in free if free[s] * level > 3 * size_of[s]]
        if not over:
            break
        target |= {s: 3.0 * size_of[s] for s in over}
        free = {s: w for s, w in free.items() if s not in over}
    target |= {s: w * level for s, w in free.items()}
    taken = Counter()
    for row in got:
        assert row.size == sizes[row.doc_id] and row.taken <= 3 * row.size and row.source_size == size_of[source[row.doc_id]]
        assert row.target == pytest.approx(target[source[row.doc_id]])
        taken[source[row.doc_id]] += row.taken
    for s, n in taken.items():
        assert n == pytest.approx(target[s], abs=1.001)


def test_schedule_mixes_every_stretch(spark):
    sources = spark.createDataFrame([(0, 5000, 5000.0), (1, 9000, 15000.0)], "source_no long, source_size long, target double")
    slots = [r.source_no for r in mixing.schedule(sources, 10).orderBy("slot").collect()]
    assert all(abs(sum(slots[i : i + 100]) - 75) <= 4 for i in range(0, len(slots) - 100, 50))


def python_fingerprint_texts(rows):
    """Edited texts by definition."""
    order = sorted(rows, key=lambda r: -r[0])
    for row, after in zip(order, order[1:] + order[:1]):
        text, other = row[1] or "", after[1] or ""
        half = len(text) // 2
        yield row[0], text, text[: len(text) - half] + other[:half], after[0]


def test_syncmer_fingerprints(spark):
    rows = corpus(3, 90)
    got = {r.doc_id: r for r in syncmers.edit_likeness(documents(spark, rows)).collect()}
    by_text = {}
    likely, unlikely = [], []
    for doc_id, text, edited, after in python_fingerprint_texts(rows):
        row = got[doc_id]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        assert by_text.setdefault(edited, row.edited_fingerprint) == row.edited_fingerprint
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert (row.near_next == 1) == (row.fingerprint == got[after].fingerprint)
        if len(text) > 300:
            likely.append(row.near_edited)
            unlikely.append(row.near_next)
    assert len(got) == len(rows) and np.median(likely) > 0.15 > np.median(unlikely)


def test_anchors_outlive_edits_elsewhere(spark):
    text = " ".join(f"w{i}" for i in range(60))
    df = spark.createDataFrame([(text,), ("new words here " + text,)], "text string")
    a, b = (r.anchors for r in syncmers.with_anchors(df, "text", "anchors").collect())
    assert a and b[-len(a) :] == a


def test_likeness_counts_anchors_at_matching_places(spark):
    rng = random.Random(4)
    rows = [([], []), ([1], []), ([-5], [-5]), ([-(2**31), 2**31 - 1, 0], [2**31 - 1, 7, -(2**31)])]
    for n in (3, 10, 40, 200):
        whole = [rng.randrange(-n, n) for _ in range(n)]
        other = [rng.randrange(-n, n) for _ in range(n)]
        rows += [(whole, whole[n // 2 :] + whole[: n // 2]), (whole, other + whole), (whole[: n // 2] + other, whole), (whole, other)]

    def expected(a, b):
        if a == b or not a or not b:
            return float(a == b)
        moved = [b.index(h) - a.index(h) for h in set(a) & set(b)]
        slack = 2 + max(len(a), len(b)) // syncmers.SLACK
        return max((sum(lo <= m <= lo + slack for m in moved) for lo in moved), default=0) / len(set(a) | set(b))

    df = spark.createDataFrame(rows, "a array<int>, b array<int>").select("a", "b", syncmers.likeness("a", "b").alias("like"))
    for a, b, like in df.collect():
        assert like == pytest.approx(expected(a, b))


def test_passages_in_another_order_are_no_match(spark):
    first, second = (" ".join(f"{letter}{i}" for i in range(200)) for letter in "ab")
    df = spark.createDataFrame([(f"{first} {second}", f"{second} {first}", f"new {first} {second}")], "text string, swapped string, longer string")
    for name in df.columns:
        df = syncmers.with_anchors(df, name, name)
    swapped, longer = df.select(syncmers.likeness("text", "swapped"), syncmers.likeness("text", "longer")).first()
    assert swapped < 0.55 and longer > 0.95


def test_each_text_meets_the_next_one(spark):
    rng = random.Random(8)
    # Made-up rows, most of which lack a doc_id or share one.
    ids = [None] * 150 + [7] * 150 + list(range(-50, 50))
    rows = [(d, sentence(rng, rng.randrange(1, 12)), None, "") for d in ids] + [(3, None, None, ""), (10**12, "", None, "")]
    texts = [(-(2**63) if r[0] is None else r[0], r[1] or "") for r in rows]
    signed = lambda text: (xxhash.xxh64(text.encode(), seed=42).intdigest() + 2**63) % 2**64 - 2**63
    texts.sort(key=lambda r: (r[0], signed(r[1])), reverse=True)
    want = Counter()
    for (_, text), (_, after) in zip(texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        want[hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()] += 1
    assert Counter(r.edited_sha256 for r in syncmers.edit_likeness(documents(spark, rows)).collect()) == want


def test_classifier_on_held_out_labels(spark):
    good = [(i, t or "fine grain", None, "") for i, (_, t, *_) in enumerate(corpus(5, 300))]
    bad = [(1000 + i, re.sub(r"(\w) ", r"\1!! ", (t or "poor") + " end of text").upper(), None, "") for i, t, *_ in good]
    rows = [r for r in good + bad if r[1].strip()]
    labels = [(r[0], int(r[0] < 1000), 0) for r in rows if r[0] % 2] + [(None, 1, 0), (5000, None, None)]
    kept = quality.keep_good(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    kept = {r.doc_id for r in kept.collect()}
    held_out = [r[0] for r in rows if r[0] % 2 == 0]
    assert sum((d in kept) == (d < 1000) for d in held_out) > 0.95 * len(held_out)


def test_operators_on_empty_tables(spark):
    none = documents(spark, []).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    results = [
        substrings.without_repeats(none),
        phrases.without_repeats(none),
        simhash.near_duplicates(none),
        mixing.words_taken(mixing.mix(none)),
        syncmers.edit_likeness(none),
        quality.good_documents(none, labels),
        bpe.decode(bpe.encode(none, path), path),
    ]
    assert [df.count() for df in results] == [0] * len(results)


def test_log_weights_by_the_formula(spark):
    rows = [r for r in corpus(6, 80)]
    labels = spark.createDataFrame([(r[0], int(r[0] % 3 > 0), 0) for r in rows], "doc_id long, quality int, toxic int")
    # Labels that fit the models, as against those that set the limit.
    fitted = {r.doc_id for r in labels.where("pmod(xxhash64(doc_id, 0), 2) = 0 and quality = 1").collect()}
    grams = {r[0]: quality.grams(r[1] or "").tolist() for r in rows}
    corpus_counts = Counter(g for found in grams.values() for g in found)
    target = Counter(g for d in fitted for g in grams[d])
    total, prior = corpus_counts.total(), quality.PRIOR * len(corpus_counts)

    def log_weight(found):
        share = {g: corpus_counts[g] / total for g in found}
        ratios = [np.log((target[g] + prior * share[g]) / (target.total() + prior) / share[g]) for g in found]
        return quality.LENGTH * sum(ratios) / (len(found) + quality.UNDECIDED)

    got = {r.doc_id: r.log_weight for r in quality.good_documents(documents(spark, rows), labels).collect()}
    assert got and all(abs(w - log_weight(grams[d])) < 1e-3 for d, w in got.items())


def test_caches_are_dropped_when_idle(monkeypatch):
    from tradelens.llm import staging

    monkeypatch.setattr(staging, "IDLE", 0.2)
    made = []
    for wait in (0, 0, 1, 0):
        with staging.per_process("made-up key", lambda: made.append(1) or object()):
            assert not gc.isenabled()
        assert gc.isenabled()
        time.sleep(wait)
    assert len(made) == 2
