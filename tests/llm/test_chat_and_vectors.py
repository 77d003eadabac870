"""Chat transcripts and vector search against brute force."""

from __future__ import annotations

import random

import numpy as np

from tradelens.llm import chat, neighbours


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns.
    rng = random.Random(1)
    talks = {}
    for conv_id in range(120):
        old = rng.choice(list(talks.values())) if talks and rng.random() < 0.6 else []
        old = old[: rng.randrange(len(old) + 1)]
        talks[conv_id] = old + [(rng.choice(["user", None]), rng.choice(["hi", "", None, "bye"])) for _ in range(rng.randrange(1, 4))]
    talks[500] = [("user", str(i)) for i in range(1300)]
    talks[501] = talks[500][:1100]
    rows = [(c, t, *turn, "x") for c, talk in talks.items() for t, turn in enumerate(talk)]
    df = spark.createDataFrame(rows + rows[:50], "conv_id long, turn long, role string, text string, place string")
    want = {}
    for c, talk in talks.items():
        if not any(len(o) > len(talk) and o[: len(talk)] == talk for o in talks.values()):
            same = [o for o in talks if talks[o] == talk]
            text = "".join(f"<|im_start|>{r or ''}\n{t or ''}<|im_end|>\n" for r, t in talk)
            want[min(same)] = (len(talk), len(same), text)
    got = chat.render(chat.maximal_conversations(df)).collect()
    assert {r.conv_id: (r.n_turns, r.n_copies, r.text) for r in got} == want
    assert chat.render(chat.maximal_conversations(df.limit(0))).count() == 0


def test_nearest_vectors_reach_recall(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((3000, 32)) * rng.uniform(0.5, 2, (3000, 1))
    data[100:160] = data[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    # Odd vectors: null, zero, with a null, with an infinite part, and of another dimension.
    odd = [None, [0.0] * 32, [None] + [1.0] * 31, [float("inf")] * 32, [1.0, 2.0], [2.0, 1.0]]
    rows += [(4000 + i * 20, v, "x") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    got = neighbours.nearest(df, df.where("vec_id % 20 = 0"), k=10, block=1000, batch=100).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert found.pop(4080) == [(1, 4100, 4.0)] and found.pop(4100) == [(1, 4080, 4.0)]
    hits = 0
    for q in range(0, 3000, 20):
        scores = data @ data[q]
        best = sorted((i for i in range(3000) if i != q), key=lambda i: (-round(scores[i], 9), i))[:10]
        assert [r for r, *_ in found[q]] == list(range(1, 11))
        hits += len({v for _, v, _ in found[q]} & set(best))
        assert all(abs(s - scores[v]) < 1e-9 for _, v, s in found[q])
    assert set(found) == set(range(0, 3000, 20)) and hits > 0.95 * 10 * len(found)
