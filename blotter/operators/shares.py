"""Counts with their share of a total.

Shares are computed *after* aggregation: the window runs over the aggregated
rows (a few per group), never over raw rows, so it costs nothing at scale and
no hot key ever lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_share(counts: DataFrame, count_col: str = "incidents", within: list[str] | None = None,
               output: str = "share") -> DataFrame:
    """Add ``output`` = count / total of ``count_col`` within the ``within`` groups (all rows when empty)."""
    window = Window.partitionBy(*[F.col(c) for c in (within or [])])
    total = F.sum(count_col).over(window)
    return counts.withColumn(output, F.col(count_col).cast("double") / total.cast("double"))


def count_with_share(rows: DataFrame, keys: list[str], within: list[str] | None = None,
                     count_col: str = "incidents") -> DataFrame:
    """``groupBy(keys).count()`` plus the share of each count within ``within``."""
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    return with_share(counts, count_col, within)
