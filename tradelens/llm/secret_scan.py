"""Secrets in texts, by a ledger of what has been scanned.

A text is known by the SHA-256 of its content.  The ledger holds a row for each content scanned,
with the rules applied and what they found, so copies and old versions are never scanned again,
and a new or changed rule runs alone over what is there.  What the ledger knows of a content then
goes to every row that holds it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like; matches whose ``group`` is shorter than ``least`` are dropped.

    Raise ``version`` with every change, so that known contents are scanned again by this rule.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", 1, r"((?i:password|passwd|secret|token|api_?key))" + VALUE, group=2, least=12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("key_block", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]*PRIVATE KEY-----)?"),
)
LEDGER = {"blob": "binary", "rules": "array<string>", "found": "array<struct<rule: string, start: long, end: long>>"}
SPOTS = "array<struct<kind: int, gap: int, size: int, good: boolean>>"


def spots(text: Column, number: int, rule: Rule) -> Column:
    """The matches of a rule in order, each with the length of what lies between it and the one before."""
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    gaps = F.transform(F.split(text, rule.pattern), F.char_length)

    def spot(pair: Column) -> Column:
        kept = F.regexp_extract(pair["hit"], rule.pattern, rule.group) if rule.group else pair["hit"]
        good = F.char_length(kept) >= rule.least
        return F.struct(F.lit(number).alias("kind"), pair["gap"].alias("gap"), F.char_length(pair["hit"]).alias("size"), good.alias("good"))

    # What follows the last match is a gap without one.
    pairs = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"))
    return F.transform(F.filter(pairs, lambda pair: pair["hit"].isNotNull()), spot)


def applied(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of ``texts`` (blob, text, known: keys of the rules applied before)."""
    lacks = lambda rule: ~F.coalesce(F.array_contains("known", rule.key), F.lit(False))
    none = F.array().cast(SPOTS)
    found = [
        F.when(lacks(rule) & F.col("text").rlike(rule.pattern), spots(F.col("text"), i, rule)).otherwise(none) for i, rule in enumerate(rules)
    ]
    keys = F.array(*(F.when(lacks(rule), rule.key) for rule in rules))
    rows = texts.select("blob", F.array_compact(keys).alias("rules"), F.concat(*found).alias("spots")).where("size(rules) > 0")
    rows = rows.select("blob", "rules", F.posexplode_outer("spots").alias("at", "spot"))
    # Matches and gaps up to a match add up to where it ends.
    order = Window.partitionBy("blob", "spot.kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum(F.col("spot.gap").cast("long") + F.col("spot.size")).over(order))
    kinds = F.array(*(F.lit(rule.key) for rule in rules))
    place = F.struct(kinds[F.col("spot.kind")].alias("rule"), (F.col("end") - F.col("spot.size")).alias("start"), "end")
    return rows.groupBy("blob").agg(F.first("rules").alias("rules"), F.collect_list(F.when(F.col("spot.good"), place)).alias("found"))


def known(spark: SparkSession, ledger: str) -> DataFrame:
    """blob, rules and found of the ledger in the folder ``ledger``, one row per content; a new folder becomes an empty ledger."""
    nothing = spark.range(0).select(*(F.lit(None).cast(kind).alias(name) for name, kind in LEDGER.items()))
    nothing.write.mode("append").parquet(ledger)
    rows = spark.read.parquet(ledger).groupBy("blob")
    # Two scans at a time may both have met a content.
    return rows.agg(*(F.array_distinct(F.flatten(F.collect_list(name))).alias(name) for name in ("rules", "found")))


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """doc_id and secrets of each row of ``docs`` (doc_id, text), by ``rules``.

    ``secrets`` has kind, start and end of each match, counted in characters, the end exclusive, in
    order of start, then of ``rules``; matches of one rule don't overlap.  ``ledger`` is the folder
    of the ledger, shared by all executors and kept from one scan to the next.  Null texts count as
    empty.  Rows that lack or share a doc_id, such as versions of one document, each get their own
    secrets.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.unhex(F.sha2("text", 256)))
    before = known(docs.sparkSession, ledger).select("blob", F.col("rules").alias("known"))
    texts = rows.select("blob", "text").dropDuplicates(["blob"]).join(before, "blob", "left")
    applied(texts, rules).write.mode("append").parquet(ledger)

    keys = F.array(*(F.lit(rule.key) for rule in rules))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    placed = F.transform("found", lambda x: F.struct(x["start"].alias("start"), F.array_position(keys, x["rule"]).alias("rule"), x["end"].alias("end")))
    ordered = F.sort_array(F.filter(placed, lambda x: x["rule"] > 0))
    named = F.transform(ordered, lambda x: F.struct(F.element_at(kinds, x["rule"].cast("int")).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    found = known(docs.sparkSession, ledger).where("size(found) > 0").select("blob", named.alias("secrets"))
    none = F.array().cast("array<struct<kind: string, start: long, end: long>>")
    return rows.select("doc_id", "blob").join(found, "blob", "left").select("doc_id", F.coalesce("secrets", none).alias("secrets"))
