"""Small corpora that the tests build; all of their texts are made up."""

from __future__ import annotations

import os
import random
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

WORDS = "grain feed barley maize wheat corn soy meal ship port dock silo truck the of and to in".split()
ODD_TEXTS = [None, "", " ", "\n\t", "one", "one two", "é ü 漢字 🙂", "a\x0bb\x0cc d", "İ, क़, Ω. K.", "x" * 900, "ab " * 500, "  two  blanks \n", "don't 123!?"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) * rng.randrange(2) for _ in range(n))


def corpus(seed: int = 1, n: int = 60) -> list[tuple]:
    """Rows (doc_id, text, source, taken): shared passages, whole copies, near copies and odd texts."""
    rng = random.Random(seed)
    passages = [sentence(rng, rng.randrange(15, 120)) for _ in range(4)]
    texts = list(ODD_TEXTS)
    while len(texts) < n:
        kind = rng.randrange(5)
        own = sentence(rng, rng.randrange(0, 150))
        if kind == 0:
            texts.append(rng.choice(texts))
        elif kind == 1:
            texts.append(own + " " + rng.choice(passages) + " " + sentence(rng, 9))
        elif kind == 2:
            texts.append(rng.choice(passages) + "\n" + rng.choice(passages) + own)
        elif kind == 3:
            words = (rng.choice(texts) or "none").split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        else:
            texts.append(own)
    rng.shuffle(texts)
    return [(i * 3 - 7, t, rng.choice(["a", "b", "b", "b", None, "é"]), "extra") for i, t in enumerate(texts)]


def documents(spark, rows):
    # The last column has the name of a result column on purpose.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, taken string").repartition(3)


def started(work: Callable[[], object]) -> int:
    threads = lambda: len(os.listdir("/proc/self/task"))
    before = threads()
    work()
    return threads() - before


def threads_started(work: Callable[[], object]) -> int:
    """How many threads ``work`` leaves running in a new process."""
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as process:
        return process.submit(started, work).result()
