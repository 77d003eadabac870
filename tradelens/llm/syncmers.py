"""Document fingerprints from closed syncmers, with built-in expressions only.

The letters are words.  Of every run of five words the inner pairs are hashed; the run is
chosen as an anchor if its smallest pair stands first or last.  Whether a run is chosen depends
on its own words alone, so an edit elsewhere never moves the anchors.  Of any three neighbouring
runs at least one is chosen, so an anchor's place among the anchors tells where in the text it
stands.  A fingerprint holds all anchors in text order, and two are compared by anchor and place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.staging import partitions

RUN = 5  # words of a syncmer; the expressions below spell it out
SLACK = 8  # shared anchors may be displaced against each other by one part in so many of the longer text


def with_anchors(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the anchors of column ``text`` in text order, as an array of 32-bit hashes.

    A text of fewer than five words has one anchor, all its words; one without words has none.
    White space only separates.
    """
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    df = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    pairs = F.zip_with("_words", F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    df = df.withColumn("_pairs", pairs)
    # Each run of pairs p0 p1 p2 p3 covers five words.
    starts = f"sequence(0, size(_words) - {RUN})"
    edge = "least(get(_pairs, i), get(_pairs, i + 3)) <= least(get(_pairs, i + 1), get(_pairs, i + 2))"
    anchors = F.expr(
        f"""CASE WHEN size(_words) >= {RUN}
            THEN transform(filter({starts}, i -> {edge}), i -> int(shiftright(xxhash64(get(_pairs, i), get(_pairs, i + 2), get(_pairs, i + 3)), 32)))
            WHEN size(_words) > 0 THEN array(int(shiftright(xxhash64(_words), 32))) ELSE array() END"""
    )
    return df.withColumn(name, anchors).drop("_words", "_pairs")


def fingerprint(anchors: str) -> Column:
    """Anchors as text, eight hex digits each."""
    return F.array_join(F.transform(anchors, lambda a: F.right(F.concat(F.lit("0000000"), F.hex(a)), F.lit(8))), "")


def likeness(a: str, b: str) -> Column:
    """Share of the anchors of two texts that both have at matching places, from 0 to 1.

    Each shared anchor is displaced by some number of places, counted where it first stands in
    either text.  The largest set of shared anchors whose displacements differ by no more than
    the slack counts, so text moved as a whole still matches, and passages in another order don't.
    Two texts without anchors are alike.
    """
    # An anchor, the text it is from and its place there, in one number; sorted, equal anchors are neighbours.
    placed = f"""concat(transform({a}, (h, i) -> shiftleft(bigint(h), 32) + i),
                        transform({b}, (h, i) -> shiftleft(bigint(h), 32) + 2147483648 + i))"""
    firsts = "filter(x, (v, i) -> not shiftright(v, 31) <=> shiftright(get(x, i - 1), 31))"
    moved = "transform(y, (v, i) -> if(shiftright(v, 32) = shiftright(get(y, i - 1), 32), v - get(y, i - 1), null))"
    slack = f"(2 + greatest(size({a}), size({b})) div {SLACK})"
    # A window over the sorted displacements that grows but never shrinks ends as wide as the largest set.
    agreed = f"size(d) - aggregate(d, 0, (lo, v) -> lo + int(v - get(d, lo) > {slack}))"
    # Arrays of one element give names to what is used several times.
    shares = f"transform(array(sort_array(array_compact({moved}))), d -> ({agreed}) / (size(y) - size(d)))"
    found = f"transform(array(sort_array({placed})), x -> transform(array({firsts}), y -> {shares}[0])[0])[0]"
    return F.expr(f"CASE WHEN {a} = {b} THEN 1D WHEN size({a}) = 0 OR size({b}) = 0 THEN 0D ELSE {found} END").cast("double")


def with_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Rows (doc_id, text, guest) and the window in which each row's successor follows it.

    The order is descending doc_id, and the last row is followed by the first; rows that lack or
    share a doc_id are ordered by a hash of their text.  Rows are dealt into ranges of that order, and
    a doc_id with more rows than a range takes is spread over several.  The first row of each range is
    also sent to the range before it, as a guest at its end, so each window holds every successor
    it needs and texts move only once.
    """
    n = partitions(docs.sparkSession) * 4
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-1 << 63)).alias("id"), F.xxhash64("text").alias("hash"))
    ends = sorted(keyed.agg(F.percentile_approx("id", [i / n for i in range(1, n)], 100 * n)).first()[0] or [])

    def ends_below(bound: str) -> str:
        """How many ends lie below: steps of falling powers of two through the sorted ends."""
        steps = ", ".join(str(1 << k) for k in reversed(range(len(ends).bit_length())))
        return f"aggregate(array({steps}), 0, (at, step) -> if(coalesce(get(ends, at + step - 1) {bound} id, false), at + step, at))"

    if ends:
        table = F.split(F.lit(",".join(map(str, ends))), ",").cast("array<bigint>")
        keyed = keyed.withColumn("ends", table).withColumn("below", F.expr(ends_below("<")))
        # An id that is several ends at once fills as many ranges.
        share = f"(shiftright(hash, 33) + {1 << 30}) * ({ends_below('<=')} - below)"
        keyed = keyed.withColumn("range", F.expr(f"below + int(shiftright({share}, 31))")).drop("ends", "below")
    else:
        keyed = keyed.withColumn("range", F.lit(0))
    # One entry per range: its first row, and the range that comes before it.
    first = F.max(F.struct("id", "hash")).alias("first")
    heads = {r["range"]: r["first"] for r in keyed.groupBy("range").agg(first).collect()}
    order = sorted(heads, reverse=True)
    before = dict(zip(order, order[-1:] + order))

    def by_range(values: dict) -> Column:
        listed = ",".join(str(values.get(r, "")) for r in range(max(order, default=0) + 1))
        return F.get(F.split(F.lit(listed), ",").try_cast("array<bigint>"), F.col("range"))

    is_first = (F.col("id") == by_range({r: h.id for r, h in heads.items()})) & (
        F.col("hash") == by_range({r: h.hash for r, h in heads.items()})
    )
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    guest = F.when(is_first, F.struct(by_range(before).cast("int").alias("range"), F.lit(True).alias("guest")))
    placed = keyed.select("doc_id", "text", "id", "hash", F.inline(F.array_compact(F.array(own, guest))))
    return placed, Window.partitionBy("range").orderBy("guest", F.desc("id"), F.desc("hash"))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How fingerprints judge a half-replaced text and an unrelated one.

    Each text of ``docs`` (doc_id, text) is edited: the second half of its characters gives way
    to as many from the start of the next text, in descending doc_id order.  Returns doc_id,
    n_chars, the edited text's sha256, both fingerprints, and the likeness of the text's
    fingerprint to the edited one's and to the next document's.

    A null text counts as empty; rows without doc_id come last; rows that repeat a doc_id follow
    each other by a hash of their text; a single row is its own successor.  Other columns are ignored.
    """
    placed, window = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    half = F.expr("length(text) div 2")
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 2)"), F.substring("next", F.lit(1), half))
    rows = placed.withColumn("next", F.coalesce(F.lead("text").over(window), F.lit(""))).withColumn("edited", edited).drop("next")
    rows = with_anchors(with_anchors(rows, "text", "anchors"), "edited", "edited_anchors")
    rows = rows.withColumn("next_anchors", F.lead("anchors").over(window)).where("not guest")
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("anchors").alias("fingerprint"),
        fingerprint("edited_anchors").alias("edited_fingerprint"),
        likeness("anchors", "edited_anchors").alias("near_edited"),
        likeness("anchors", "next_anchors").alias("near_next"),
    )
