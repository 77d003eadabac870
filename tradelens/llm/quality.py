"""A quality classifier by importance resampling.

Two bag-of-n-grams models are fitted: one of the documents labelled good, one of the whole
corpus.  A document weighs as much as its words are likelier under the first than under the
second, and the corpus is resampled without replacement in proportion to the weights: every
document's log weight gets Gumbel noise, and the highest stay.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.staging import staged

BUCKET_BITS = 18  # of the hashed n-grams
PRIOR = 1  # grams per bucket in use that the target model takes from the corpus
LENGTH = 100  # grams of the document to which log weights are scaled
UNDECIDED = 10  # grams that every document has besides its own, as likely under both models
LABELLED = 50_000  # labelled documents to fit on, about; the corpus model covers every document
BINS = 64  # per unit of the noisy log weight, in which the sample's limit is found
TOKEN = re.compile(r"\w+|[^\w\s]+")


def grams(text: str) -> np.ndarray:
    """Buckets of the words, marks and neighbouring pairs of a text; a word repeated is one pair of its own."""
    tokens = TOKEN.findall(text.lower())
    if not tokens:
        return np.zeros(0, dtype=np.int64)
    words = pd.util.hash_array(np.array(tokens, dtype=object), categorize=False)
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ words[1:]) * np.uint64(0xFF51AFD7ED558CCD)
    pairs[words[:-1] == words[1:]] = 1 << 63
    return (np.concatenate([words, pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def fit(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log ratio of the two models by bucket; ``good`` has the doc_id of the target documents, few enough to broadcast."""

    def counted(batches):
        counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                piece = batch.slice(lo, 256)
                found = [grams(t) for t in piece.column(0).to_pylist()]
                target = [g for g, is_good in zip(found, piece.column(1).to_pylist()) if is_good]
                for row, part in enumerate((found, target)):
                    if part:
                        counts[row] += np.bincount(np.concatenate(part), minlength=1 << BUCKET_BITS)
        used = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], names=["bucket", "corpus", "target"])

    marked = docs.join(F.broadcast(good.select("doc_id", F.lit(True).alias("good"))), "doc_id", "left")
    counts = marked.select("text", F.coalesce("good", F.lit(False)).alias("good")).mapInArrow(
        counted, "bucket long, corpus long, target long"
    )
    # At most one row per bucket.
    sums = counts.groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas()
    corpus, target = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    corpus[sums["bucket"]], target[sums["bucket"]] = sums["corpus"], sums["target"]
    share = corpus / max(corpus.sum(), 1)
    prior = max(PRIOR * np.count_nonzero(share), 1)
    fitted = (target + prior * share) / (target.sum() + prior)
    return np.log(np.divide(fitted, share, out=np.ones_like(share), where=share > 0)).astype(np.float32)


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id and log_weight: the mean log ratio of a document's grams, times LENGTH; 0 without grams.

    The UNDECIDED grams keep one rare word from deciding on a text of a few.
    """

    def scored(batches):
        for batch in batches:
            found = (grams(x.as_py()) for x in batch.column(1))
            weights = np.array([LENGTH * ratios[g].sum(dtype=float) / (len(g) + UNDECIDED) for g in found])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights)], names=["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, log_weight double")


def best_cut(labelled: pd.DataFrame) -> float:
    """The log weight that splits good from bad best, both classes counting alike, midway between its neighbours."""
    rows = labelled.sort_values("log_weight")
    good, weights = rows["good"].to_numpy(bool), rows["log_weight"].to_numpy()
    if good.all() or not good.any():
        return -np.inf
    right = np.cumsum(~good) / (~good).sum() - np.cumsum(good) / good.sum()
    last = np.append(weights[1:] > weights[:-1], True)
    at = int(np.argmax(np.where(last, right, -np.inf)))
    return float((weights[at] + weights[min(at + 1, len(weights) - 1)]) / 2)


def resampled(weights: DataFrame, k: int, seed: int = 11) -> DataFrame:
    """The ``k`` rows of highest log_weight plus Gumbel noise, and any in the same 1/64 as the last.

    The noise follows from the doc_id and ``seed``, so reruns agree.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    key = F.col("log_weight") - F.log(-F.log(uniform))
    noisy = weights.withColumn("key", F.floor(F.greatest(F.least(key, F.lit(1e3)), F.lit(-1e3)) * BINS))
    # At most 128,000 bins, whatever the corpus.
    bins = noisy.groupBy("key").count().toPandas().sort_values("key", ascending=False)
    reached = bins["key"][bins["count"].cumsum() >= k]
    limit = int(reached.iloc[0]) if len(reached) else -1000 * BINS
    return noisy.where(F.col("key") >= limit).select("doc_id", "log_weight")


def good_documents(docs: DataFrame, labels: DataFrame, most_labelled: int = LABELLED) -> DataFrame:
    """doc_id and log_weight of the documents that the resampling keeps.

    ``labels`` (doc_id, quality, toxic) names good documents: quality 1 and not toxic.  As many
    documents are drawn as lie above the log weight that best splits quality 1 from lower quality.
    That limit counts toxic documents of quality 1 as good: this classifier judges quality and does
    not catch toxic documents.
    About ``most_labelled`` labels are used, picked by a hash of doc_id.  Null or blank texts have
    log weight 0; a label with a null quality is ignored; without labels of both kinds every
    document stays.  Rows that repeat a doc_id or lack one are judged like any other.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = max(labels.count(), 1)
    some = labels.where("doc_id is not null and quality is not null").where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < most_labelled)
    some = some.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    # The limit is set on labels the models haven't seen.
    some = some.withColumn("fitted", F.pmod(F.xxhash64("doc_id", F.lit(0)), F.lit(2)) == 0)
    ratios = fit(docs, some.where("fitted and quality = 1 and toxic = 0"))
    weights = staged(log_weights(docs, ratios), "log-weights")
    judged = weights.join(F.broadcast(some.where("not fitted")), "doc_id").select("log_weight", (F.col("quality") == 1).alias("good"))
    cut = best_cut(judged.toPandas())
    return resampled(weights, weights.where(F.col("log_weight") >= F.lit(cut)).count())


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the resampling leaves out."""
    kept = good_documents(docs, labels).select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
