"""Small row-level operators used throughout the analyses.

Each is a thin, declarative DataFrame transformation, so Catalyst folds it
into the surrounding plan (filters reach the scan where they can, projections
collapse).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename columns: ``{output_name: input_column}``."""
    return df.select(*[F.col(src).alias(out) for out, src in mapping.items()])


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a null -- or, for floating columns, NaN -- in any listed column."""
    return df.na.drop("any", subset=columns)


def require_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows whose listed columns are all non-null (NaN counts as present)."""
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def slice_by(df: DataFrame, **equals) -> DataFrame:
    """Keep rows equal to every given parameter (``slice_by(df, area=25, month=7)``)."""
    cond = None
    for c, v in equals.items():
        term = F.col(c) == F.lit(v)
        cond = term if cond is None else cond & term
    return df if cond is None else df.filter(cond)


def cap_rows(df: DataFrame, n: int | None, key: str | list[str]) -> DataFrame:
    """The ``n`` rows with the lowest ``key`` (all rows when ``n`` is None).

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``n`` best rows, so only ``n`` rows per partition are merged.
    """
    if n is None:
        return df
    keys = [key] if isinstance(key, str) else key
    return df.orderBy(*keys).limit(n)


def count_by(df: DataFrame, keys: list[str], output: str = "incidents") -> DataFrame:
    """Row count per key combination; null is a group of its own, empty groups are absent."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(output))


def in_small_parts(df: DataFrame, rows: int, key: str) -> DataFrame:
    """``df`` dealt anew by ``key`` to tasks of about ``rows`` rows if one of its tasks has more; else as it is."""
    sizes = df.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("largest"), F.sum("count").alias("all")).first()
    if (sizes["largest"] or 0) <= rows:
        return df
    return df.repartition(-(-sizes["all"] // rows), key)
