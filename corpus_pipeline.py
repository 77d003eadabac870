"""Training data from a corpus of documents, in five stages.

run(spark, folder) reads documents.parquet of an extract folder and applies STAGES in order.
Each stage takes (spark, docs, folder) and works on what the one before it kept, written as
Parquet and read again.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import bpe, mixing, quality, simhash, substrings
from tradelens.llm.queries import table, tokenizer_file
from tradelens.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that resampling towards the ones labelled good keeps."""
    return quality.keep_good(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of close SimHash fingerprints."""
    return simhash.keep_one(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 20 words that an earlier one has; those left empty go."""
    cut = substrings.without_repeats(docs).where("_n_removed < _n_words or _n_words = 0")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as a mix of its source takes it, to the nearest whole time."""
    return mixing.repeated_by_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and token ids, as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("mixing sources", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
