"""Chat transcripts for training, without the snapshots that longer logs contain.

A conversation logged after every answer leaves one row group per snapshot, each a prefix of
the next.  Every turn gets the hash of all turns up to it; a conversation whose last hash is
also that of an earlier turn of a longer one is a snapshot and goes before rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.staging import staged

CHUNK = 512  # turns that one window partition handles


def turn_hash(seed: int) -> Column:
    """64 bits of a turn's place, role and text; a null differs from an empty text."""
    parts = ["place", F.col("role").isNull(), "role", F.col("text").isNull(), "text"]
    return F.xxhash64(F.lit(seed), *parts)


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` with place (from 0 within the conversation) and the rolling hash h1, h2 up to the turn.

    The hash is the exclusive or of the hashes of all turns so far, each with its place: 128
    bits that one more turn updates.  Very long conversations are handled in chunks of turns.
    """
    order = ["turn", "role", "text"]
    inside = Window.partitionBy("conv_id", "chunk").orderBy(*order)
    past = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    rows = turns.withColumn("chunk", F.coalesce(F.expr(f"turn div {CHUNK}"), F.lit(-1 << 62)))
    counts = rows.groupBy("conv_id", "chunk").agg(F.count("*").alias("n"))
    starts = counts.select("conv_id", "chunk", F.coalesce(F.sum("n").over(past), F.lit(0)).alias("start"))
    same = [rows["conv_id"].eqNullSafe(starts["conv_id"]), rows["chunk"] == starts["chunk"]]
    rows = rows.join(starts, same).select(rows["*"], "start")
    rows = rows.withColumn("place", F.col("start") + F.row_number().over(inside) - 1)
    rows = rows.withColumn("t1", turn_hash(1)).withColumn("t2", turn_hash(2))
    sums = rows.groupBy("conv_id", "chunk").agg(F.bit_xor("t1").alias("s1"), F.bit_xor("t2").alias("s2"))
    for n in "12":
        sums = sums.withColumn(f"s{n}", F.coalesce(F.bit_xor(f"s{n}").over(past), F.lit(0)))
        rows = rows.withColumn(f"h{n}", F.bit_xor(f"t{n}").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    same = [rows["conv_id"].eqNullSafe(sums["conv_id"]), rows["chunk"] == sums["chunk"]]
    both = [F.col(f"h{n}").bitwiseXOR(F.col(f"s{n}")).alias(f"h{n}") for n in "12"]
    return rows.join(sums, same).select(rows["conv_id"], "turn", "role", "text", "place", *both)


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """Turns of the conversations that no longer one starts with: conv_id, place, role, text, n_copies.

    Of equal conversations the smallest conv_id stays, and ``n_copies`` counts them.  Exact
    repeats of a turn count once.  Turns of equal number are ordered by role and text; a null
    turn number comes first; a null role or text is a value of its own; rows without conv_id
    form one conversation.  Other columns are ignored.
    """
    turns = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").distinct()
    hashed = staged(prefix_hashes(turns), "turns")
    hashes = ["place", "h1", "h2"]
    last = hashed.groupBy("conv_id").agg(F.max(F.struct(*hashes)).alias("end")).select("conv_id", "end.*")
    ends = last.groupBy(*hashes).agg(F.min(F.struct("conv_id")).alias("first"), F.count("*").alias("n_copies"))
    # A turn is inside its conversation if another follows, that is if its place isn't the last.
    inner = hashed.alias("t").join(
        last.select("conv_id", F.col("place").alias("end")).alias("l"), F.expr("t.conv_id <=> l.conv_id and t.place < l.end")
    )
    inner = inner.select(*hashes).distinct()
    kept = ends.join(inner, hashes, "left_anti").select(F.col("first.conv_id").alias("kept_id"), "n_copies")
    return hashed.join(kept, hashed["conv_id"].eqNullSafe(kept["kept_id"])).select("conv_id", "place", "role", "text", "n_copies")


def render(turns: DataFrame, opening: str = "<|im_start|>", closing: str = "<|im_end|>\n") -> DataFrame:
    """One text per conversation: conv_id, n_turns, n_copies, text.

    A turn is its opening mark, role, line break, text and closing mark; a null role or text is empty.
    """
    nothing = F.lit("")
    turn = F.concat(
        F.lit(opening), F.coalesce("role", nothing), F.lit("\n"), F.coalesce("text", nothing), F.lit(closing)
    )
    parts = F.array_sort(F.collect_list(F.struct("place", turn.alias("turn"))))
    rendered = turns.groupBy("conv_id", "n_copies").agg(F.count("*").alias("n_turns"), parts.alias("parts"))
    return rendered.select("conv_id", "n_turns", "n_copies", F.array_join(F.col("parts.turn"), "").alias("text"))
