"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a sequence of slots.  Slot t belongs to the source whose share of the cumulative
weights holds the t-th van der Corput point, so any stretch of the mix is close to the target
weights.  Each source's documents stand in a shuffled order, cut into blocks of equal size;
the r-th slot of a source takes its r-th block, starting over when the source is used up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
POINT_BITS = 40
CELLS = 4096  # equal parts of the unit interval in which points and shares meet
CHUNK = 4096  # slots that one window partition ranks
ORDER_BITS = 12  # leading bits of the shuffled order that one window partition sums


@dataclass
class Mix:
    """A mix: its documents (doc_id, text_hash, source_no, size, start), its sources and its pieces."""

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def van_der_corput(t: Column) -> Column:
    """The t-th point of the base-2 sequence: the bits of t mirrored at the binary point."""
    mirrored = F.reverse(F.lpad(F.bin(t), POINT_BITS, "0"))
    return F.conv(mirrored, 2, 10).cast("double") / F.lit(float(1 << POINT_BITS))


def sum_before(df: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the group's earlier rows, by bucket and order.

    Sums per bucket come first, so no task sorts a whole group.
    """
    past = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    offsets = sums.select(group, bucket, F.coalesce(F.sum("_sum").over(past), F.lit(0)).alias("_offset"))
    return df.join(offsets, [group, bucket]).select(
        *df.columns, (F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0))).alias(name)
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_passes: int) -> DataFrame:
    """One row per source: source, source_no, source_size, target.

    Sources are numbered by code point, null last, and weigh ``weights`` in turn.  Together they
    get as many words as they hold; none gets over ``most_passes`` times its own size, and what
    it can't take goes to the others by weight.
    """
    turn = (F.col("source_no") % len(weights) + 1).cast("int")
    rows = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("most", F.col("source_size") * most_passes)
    )
    # Sources in the order in which they reach their limit.  With the earlier ones at their limits,
    # the rest would get `level` per unit of weight; the highest such level is the final one.
    fill = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everyone = Window.partitionBy()
    words_left = F.sum("source_size").over(everyone) - F.sum("most").over(fill) + F.col("most")
    weight_left = F.sum("weight").over(everyone) - F.sum("weight").over(fill) + F.col("weight")
    rows = rows.withColumn("level", words_left / weight_left).withColumn("level", F.max("level").over(everyone))
    target = F.least(F.col("weight") * F.col("level"), F.col("most").cast("double"))
    return rows.select("source", "source_no", "source_size", target.alias("target"))


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """The slots of a mix: slot, source_no, block and the words taken from the block.

    A source's last slot ends at its target.  Slots a source still lacks when the sequence
    ends, as one with a tiny share may, stand at the end.
    """
    size, due = F.col("source_size"), F.floor("target")
    plan = staged(
        sources.where("source_size > 0").select(
            "source_no",
            "source_size",
            due.alias("due"),
            F.ceil(size / block_words).alias("blocks"),
            (F.floor(due / size) * F.ceil(size / block_words) + F.ceil(due % size / block_words)).alias("slots"),
            (F.sum("target").over(Window.orderBy("source_no")) / F.sum("target").over(Window.partitionBy())).alias("upper"),
        ),
        "mix-sources",
    )
    total = plan.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    lower = F.lag("upper", 1, 0.0).over(Window.orderBy("source_no"))
    shares = plan.select("source_no", lower.alias("lower"), "upper").select(
        "*", F.explode(F.sequence(F.floor(F.col("lower") * CELLS), F.floor(F.col("upper") * CELLS))).alias("cell")
    )
    points = (
        sources.sparkSession.range(total)
        .withColumn("point", van_der_corput(F.col("id")))
        .withColumn("cell", F.floor(F.col("point") * CELLS))
    )
    slots = points.join(shares, "cell").where("lower <= point and point < upper")
    slots = slots.select(F.col("id").alias("slot"), "source_no", F.expr(f"id div {CHUNK}").alias("chunk"), F.lit(1).alias("one"))
    ranked = sum_before(slots, "source_no", "chunk", ["slot"], "one", "rank").select("slot", "source_no", "rank")
    reached = slots.groupBy("source_no").agg(F.count("*").alias("reached"))
    late = (
        plan.join(reached, "source_no", "left")
        .withColumn("reached", F.coalesce("reached", F.lit(0)))
        .where("reached < slots")
        .select("source_no", F.explode(F.expr("sequence(reached, slots - 1)")).alias("rank"))
        .select((F.lit(total) + F.col("rank")).alias("slot"), "source_no", "rank")
    )
    placed = ranked.unionByName(late).join(plan, "source_no").withColumn("block", F.col("rank") % F.col("blocks"))
    first = F.col("block") * block_words
    taken_before = F.expr("rank div blocks") * F.col("source_size") + first
    words = F.least(F.lit(block_words), F.col("source_size") - first, F.col("due") - taken_before)
    return placed.select("slot", "source_no", "block", words.alias("words")).where("words > 0")


def mix(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3, block_words: int = 256, seed: int = 7
) -> Mix:
    """Mix ``docs`` (doc_id, text, source) so that sources get words in proportion to ``weights``.

    ``pieces`` is the mix: slot, doc_id, source_no, start, and the words from ``first_word`` on
    that the slot takes.  A source's words come in whole passes, so none is taken more than once
    more than another, nor over ``most_passes`` times.  The order follows from ``seed`` and the
    ids, or the text where a row has none, so reruns agree.  A null text has no words and is never
    taken; a null source is a source of its own; rows that repeat or lack a doc_id are documents of
    their own.  Other columns are ignored.
    """
    sizes = staged(
        docs.select(
            "doc_id",
            "source",
            F.xxhash64("text").alias("text_hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    sources = staged(source_targets(sizes, weights, most_passes), "mix-targets")
    numbered = sizes.join(sources.select("source", "source_no"), sizes["source"].eqNullSafe(sources["source"]))
    key = F.xxhash64(F.coalesce("doc_id", "text_hash"), F.lit(seed)).alias("key")
    shuffled = numbered.select("doc_id", "text_hash", "source_no", "size", key).withColumn(
        "bucket", F.shiftrightunsigned("key", 64 - ORDER_BITS)
    )
    placed = staged(
        sum_before(shuffled, "source_no", "bucket", ["key", "doc_id", "size", "text_hash"], "size", "start").select(
            "doc_id", "text_hash", "source_no", "size", "start"
        ),
        "mix-order",
    )
    parts = placed.where("size > 0").withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))
    )
    block_start = F.col("block") * block_words
    first = F.greatest(F.col("start"), block_start)
    last = F.least(F.col("start") + F.col("size"), block_start + F.col("words"))
    # Spark takes the parts for as few as the documents, though each has many, and would broadcast them.
    pieces = (
        parts.hint("merge")
        .join(schedule(sources, block_words), ["source_no", "block"])
        .where(last > first)
        .select("slot", "doc_id", "source_no", "start", (first - F.col("start")).alias("first_word"), (last - first).alias("words"))
    )
    return Mix(placed, sources, pieces)


def taken_by_row(mixed: Mix) -> DataFrame:
    """The documents of a mix with their source's columns and the words ``taken`` of each."""
    # Where a document with words starts in its source tells it from all others.
    key = ["source_no", "start"]
    taken = mixed.pieces.groupBy(*key).agg(F.sum("words").alias("taken"))
    some = mixed.documents.where("size > 0").join(taken, key, "left")
    none = mixed.documents.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return some.unionByName(none).join(mixed.sources, "source_no").withColumn("taken", F.coalesce("taken", F.lit(0)))


def words_taken(mixed: Mix) -> DataFrame:
    """How much of each document a mix takes: doc_id, size, source_size, target, taken."""
    return taken_by_row(mixed).select("doc_id", "size", "source_size", "target", "taken")


def repeated_by_mix(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as often as a mix takes it, to the nearest whole time.

    Rows equal in doc_id, source and text share evenly what the mix takes of them.
    """
    key = ["doc_id", "source", "text_hash"]
    times = F.expr("cast(round(try_divide(sum(taken), sum(size))) as int)").alias("_times")
    taken = taken_by_row(mix(docs)).groupBy(*key).agg(times).where("_times >= 1")
    taken = taken.select(*[F.col(c).alias(f"_{c}") for c in key], "_times")
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source"))
    rows = docs.join(taken, same & (F.xxhash64("text") == F.col("_text_hash")))
    return rows.withColumn("_time", F.explode(F.expr("sequence(1, _times)"))).select(docs.columns)
