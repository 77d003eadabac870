"""Nearest vectors by inner product, through collision counting on sorted projections.

Vectors stand in blocks; every query visits every block of its dimension.  In a block each
random direction has one sorted array of projections.  A query looks at the window around its
own projection in every array and counts in how many a vector falls; windows widen until
enough vectors collide often, and only those are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.staging import staged

PROJECTIONS = 128
COLLISIONS = 0.88  # share of the windows a vector must fall in
FIRST_RADIUS, WIDER = 1.8, 1.12  # of the longest vector's length
CHECKED = 0.15  # share of a block that must collide before windows stop widening


def directions(dim: int) -> np.ndarray:
    """The same random directions for every block: orthogonal in sets, each of length sqrt(dim)."""
    rng = np.random.default_rng(dim)
    sets = [np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(-(-PROJECTIONS // dim))]
    return np.concatenate(sets, axis=1)[:, :PROJECTIONS] * np.sqrt(dim)


class Block:
    """Vectors with their sorted projections.

    A further component brings all vectors to the length of the longest, so that the largest
    inner product is also the smallest distance.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        squares = (vectors**2).sum(axis=1)
        self.length = np.sqrt(squares.max())
        rest = np.sqrt(np.maximum(self.length**2 - squares, 0))
        self.directions = directions(vectors.shape[1] + 1)
        projected = (np.column_stack([vectors, rest]) @ self.directions).T
        order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, order, axis=1)
        # Each vector's place in every sorted array, in the fewest bytes that hold it.
        self.places = np.argsort(order, axis=1).astype(np.uint16 if len(vectors) < 1 << 16 else np.uint32)

    def candidates(self, queries: np.ndarray, k: int):
        """For each query its number and the vectors that collide with it often enough."""
        n, kind = len(self.vectors), self.places.dtype
        enough = min(n, k + int(CHECKED * n))
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        centres = (unit * self.length @ self.directions[:-1]).T
        waiting, radius = np.arange(len(queries)), FIRST_RADIUS * self.length
        behind, inside = np.empty_like(self.places), np.empty(self.places.shape, bool)
        while len(waiting):
            first, last = (
                np.array([np.searchsorted(values, at[waiting] + side) for values, at in zip(self.sorted, centres)]) for side in (-radius, radius)
            )
            widths, first, wider = (last - first).astype(kind), first.astype(kind), []
            for i, query in enumerate(waiting):
                # Places before the window wrap around to large numbers.
                np.less(np.subtract(self.places, first[:, i, None], out=behind), widths[:, i, None], out=inside)
                found = np.flatnonzero(inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= COLLISIONS * len(self.sorted))
                if len(found) >= enough:
                    yield query, found
                else:
                    wider.append(query)
            waiting, radius = np.array(wider, dtype=int), radius * WIDER


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that have a direction: no null, no infinite part, not zero."""
    parts = F.col("embedding")
    good = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", parts.cast("array<double>").alias("embedding")).where(
        parts.isNotNull() & good & F.exists(parts, lambda x: x != 0)
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, block: int = 8192, batch: int = 4096) -> DataFrame:
    """The ``k`` nearest found of each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding.  The score is the inner product in double precision;
    equal scores rank by vec_id.  A query's own vec_id is no candidate.  Vectors that are null,
    zero or hold null or non-finite parts take no part, and vectors meet only queries of their own
    dimension.  Rows that repeat a vec_id and its vector count once.  Fewer than ``k`` candidates
    are all returned.  Other columns are ignored.
    """
    rows = staged(usable(vectors).withColumn("dim", F.size("embedding")), "vectors")
    asked = staged(usable(queries).withColumn("dim", F.size("embedding")), "queries")
    blocks, batches = -(-max(rows.count(), 1) // block), -(-max(asked.count(), 1) // batch)
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    turn = F.pmod(F.xxhash64("vec_id"), F.lit(batches)).alias("batch")
    rows = rows.select("*", place, numbers(batches).alias("batch"))
    asked = asked.select("*", turn, numbers(blocks).alias("block"))

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": np.array([], np.int64), "vec_id": np.array([], np.int64), "score": np.array([], float)})]
        if len(stored) and len(asked):
            ids, data = stored["vec_id"].to_numpy(), Block(np.stack(stored["embedding"].to_numpy()))
            points = np.stack(asked["embedding"].to_numpy())
            asked_ids = asked["vec_id"].to_numpy()
            for i, found in data.candidates(points, k + 1):
                query_id, found = asked_ids[i], found[ids[found] != asked_ids[i]]
                scores = (data.vectors[found] * points[i]).sum(axis=1)
                best = np.lexsort((ids[found], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found][best], "score": scores[best]}))
        return pd.concat(out)

    key = ["dim", "block", "batch"]
    found = rows.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
