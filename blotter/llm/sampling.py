"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = 1 << 30


def unit_hash(*columns: Column | str, seed: int = 0) -> Column:
    """A repeatable pseudo-random number in [0, 1) for each distinct key."""
    return (F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(_UNIT)) + 0.5) / F.lit(float(_UNIT))


def crc_remainder(key: str, divisor: int) -> Column:
    """CRC-32 of the key's text, modulo ``divisor``; how training and held-out rows are told apart."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(divisor))


def bounded_sample(rows: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """All rows, or about ``size`` of them picked by a hash of ``key`` if there are more."""
    total = rows.count()
    return rows if total <= size else rows.filter(unit_hash(key, seed=seed) < size / total)


def labelled_documents(documents: DataFrame, labels: DataFrame, label: str, size: int,
                       seed: int = 0) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``size`` labelled documents at most.

    The sampled labels hold at most about ``size`` ids, so they are broadcast
    and no text is shuffled.  Rows without a label or an id are not used, nor
    those whose id has labels of both kinds.
    """
    known = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other"))
             .filter("label = _other").drop("_other"))
    picked = bounded_sample(known, "doc_id", size, seed)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
