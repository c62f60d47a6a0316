"""Quality selection by importance resampling.

Two generative models are counted over hashed byte n-grams: one of texts known
to be of target quality, one of all raw text.  The logarithm of their ratio
says how much likelier a document is under the target.  Documents are then
drawn without replacement in proportion to that ratio: every document's log
weight gets repeatable Gumbel noise, and the ``k`` largest sums are the sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.sampling import labelled_documents, unit_hash
from blotter.llm.text import mix, slices, sum_per_document, text_bytes, with_text_columns
from blotter.session import materialize

#: Length of an n-gram in bytes, and log2 of the number of buckets it is hashed to.
ORDER, BUCKET_BITS = 5, 18
#: Text bytes hashed at once; every byte starts an n-gram and takes some thirty bytes of memory.
NGRAM_BYTES = 1 << 20
#: Weights are brought to a passage of this many bytes, so that length alone decides nothing.
PASSAGE = 200.0


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a string array and the offsets of each document's n-grams."""
    raw, offsets = text_bytes(texts)
    n = max(len(raw) - ORDER + 1, 0)
    key = np.zeros(n, np.uint64)
    for k in range(ORDER):
        key = (key << np.uint64(8)) | raw[k:n + k]
    buckets = (mix(key) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    counts = np.maximum(np.diff(offsets) - ORDER + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    index = np.arange(starts[-1]) + np.repeat(offsets[:-1] - starts[:-1], counts)
    return buckets[index], starts


def count_ngrams(documents: DataFrame) -> np.ndarray:
    """N-gram counts per bucket over the whole ``text`` column; tasks send one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for part in slices(batches, max_bytes=NGRAM_BYTES):
            total += np.bincount(ngram_buckets(part.column("text"))[0], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = (documents.select("text").mapInArrow(run, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(1 << BUCKET_BITS)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


@dataclass
class ImportanceModel:
    """Log ratio of target to raw probability per bucket, and the weight that target texts reach."""

    log_ratio: np.ndarray
    floor: float

    def log_weights(self, texts: pa.Array) -> np.ndarray:
        buckets, starts = ngram_buckets(texts)
        n = np.diff(starts)
        return sum_per_document(self.log_ratio[buckets], starts) * PASSAGE / (n + PASSAGE)


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 20_000,
        target_kept: float = 0.995, prior: float = 1e5) -> ImportanceModel:
    """Count the raw model over all documents, the target model over labelled good ones.

    At most about ``sample`` labelled documents are used.  A hash halves them:
    one half trains the target model, smoothed towards the raw one by
    ``prior`` n-grams, the other half sets ``floor``, the log weight that the
    share ``target_kept`` of good documents reaches.  Without good documents
    every weight is 0 and nothing lies below the floor.
    """
    good = labelled_documents(documents, labels, label, sample).filter("label = 1")
    half = unit_hash("doc_id", seed=1) < 0.5
    raw, target = count_ngrams(documents), count_ngrams(good.filter(half))
    raw_share = (raw + 0.5) / (raw + 0.5).sum()
    log_ratio = np.log((target + prior * raw_share) / (target.sum() + prior)) - np.log(raw_share)
    model = ImportanceModel(log_ratio.astype(np.float32).astype(float), -np.inf)
    held = score(good.filter(~half), model, carry=["doc_id"]).agg(
        F.percentile("log_weight", F.lit(1 - target_kept)).alias("low"),
        F.percentile("log_weight", F.lit(0.5)).alias("middle"), F.count("*").alias("n")).first()
    if held["n"]:
        # A small half says little about its own tail: leave room below it.
        room = (held["middle"] - held["low"]) / (4 + held["n"] * (1 - target_kept))
        model.floor = held["low"] - room
    return model


def score(documents: DataFrame, model: ImportanceModel, carry: Sequence[str] | None = None) -> DataFrame:
    """Add ``log_weight`` of every whole text; null, empty and very short texts weigh 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(documents, "log_weight double",
                             lambda texts: [shared.value.log_weights(texts)], carry, slice_bytes=NGRAM_BYTES)


def gumbel_key(key: str = "doc_id") -> Column:
    """Log weight plus Gumbel noise that depends on the document's id alone."""
    return F.col("log_weight") - F.log(-F.log(unit_hash(key, seed=7)))


def top_k_cutoff(scored: DataFrame, k: int, value: str = "gumbel_key") -> float:
    """The ``k``-th largest value, found by narrowing a histogram, without sorting the rows.

    Each round counts rows in 4,096 bins and goes on in the bin that holds the
    ``k``-th; rows equal to the cutoff belong to the sample together.
    """
    low, high, n = scored.agg(F.min(value), F.max(value), F.count(value)).first()
    if k <= 0 or not n:
        return float("inf")
    if k >= n:
        return low
    above = 0
    for _ in range(6):
        width = (high - low) / 4096
        if width <= 1e-12 * max(1.0, abs(high)):
            break
        inside = scored.filter((F.col(value) >= low) & (F.col(value) <= high))
        bins = (inside.groupBy(F.least(F.floor((F.col(value) - low) / width), F.lit(4095)).alias("bin"))
                .agg(F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for row in bins:
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
        if above + row["n"] == k:
            return low
    return low


def resample(documents: DataFrame, model: ImportanceModel, k: int | None = None,
             carry: Sequence[str] | None = None) -> DataFrame:
    """Add ``log_weight`` and ``sampled``: whether the document is among the ``k`` drawn ones.

    By default ``k`` is the number of documents whose weight reaches the
    model's floor, so that the sample is as large as the part of the corpus
    that reads like the target.  No text is shuffled: the cutoff is found on
    the weights alone, then applied where the texts are.
    """
    weights = score(documents, model, carry=["doc_id"]).withColumn("gumbel_key", gumbel_key())
    weights = materialize(weights.select("log_weight", "gumbel_key"), "document-weights")
    if k is None:
        k = weights.filter(F.col("log_weight") >= model.floor).count()
    cutoff = top_k_cutoff(weights, k)
    return (score(documents, model, carry)
            .withColumn("sampled", gumbel_key() >= F.lit(cutoff)))
