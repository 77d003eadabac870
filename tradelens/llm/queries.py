"""The operators applied to the tables of an extract folder, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import alignment, bpe, chat, mixing, neighbours, phrases, quality, secret_scan, simhash, substrings, syncmers, token_store
from tradelens.llm.staging import fresh_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids stand in a token store of all documents, with their checksum."""
    store = fresh_folder(spark, "tokens")
    token_store.write_tokens(table(spark, folder, "documents"), store, tokenizer_file("word_bpe_49k.json"), end_id=2)
    rows = token_store.read_tokens(spark, store)
    n_tokens = F.expr("octet_length(ids) div 4").alias("n_tokens")
    return rows.select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered text of every conversation that is no snapshot of a longer one."""
    return chat.render(chat.maximal_conversations(table(spark, folder, "conversations")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def syncmer_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they judge edited and unrelated texts."""
    return syncmers.edit_likeness(table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that appeared earlier."""
    docs = substrings.without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.col("_n_words").alias("n_words"), F.col("_n_removed").alias("n_removed")]
    return docs.select("doc_id", *counts, F.sha2("text", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    rows = bpe.decode(bpe.encode(table(spark, folder, "documents"), ranks), ranks)
    return rows.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mixing.words_taken(mixing.mix(table(spark, folder, "documents")))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that resampling towards those labelled good keeps, with their log weight."""
    return quality.good_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    docs = phrases.without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.col(f"_{name}").alias(name) for name in ("n_bytes", "n_removed", "n_spans")]
    return docs.select("doc_id", *counts, F.sha2("text", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the ids of two tokenizers line up in every document, and how usual its linked pairs are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    rows = alignment.align(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    rows = alignment.with_link_counts(rows.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"), *files)
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, by a ledger of its own."""
    rows = secret_scan.scan(table(spark, folder, "documents"), fresh_folder(spark, "scanned-texts"))
    base = ("assign", "access", "hex")
    counts = [F.size(F.expr(f"filter(secrets, x -> x.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in base]
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", *(x[f].cast("string") for f in ("kind", "start", "end")))), ",")
    first = F.filter("secrets", lambda x: x["kind"].isin(*base))
    return rows.select("doc_id", *counts, F.sha2(written(first), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
