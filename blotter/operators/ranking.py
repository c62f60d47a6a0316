"""Exact top-k per group that never sorts a whole hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPREAD = 64


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank",
                    spread: int = DEFAULT_SPREAD, bucket_on: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), numbered 1..k in ``rank``.

    Two stages: rows are first ranked within (group, hash bucket of
    ``bucket_on``) and only each bucket's first ``k`` survive; the survivors
    -- at most ``k * spread`` per group -- are then ranked per group.  Every
    row of a group's global top ``k`` is in its own bucket's top ``k``, so the
    result is exact, and a group holding a large share of the rows is sorted
    by ``spread`` tasks instead of one.
    """
    cols = bucket_on or [c for c in df.columns if c not in group]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(spread))
    first = df.withColumn("_bucket", bucket)
    first = first.withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
    first = first.filter(F.col("_r") <= k).drop("_r", "_bucket")
    ranked = first.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col(rank) <= k)
