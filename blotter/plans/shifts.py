"""Months in which the level of an area's incidents changed for good.

An area's months are cut into spans so that the counts of each span follow one
level as closely as possible; every cut must pay for itself.  Months weigh as
much as their season brings incidents in the whole city, so a summer is no
shift.  Counting is one aggregation of the feed; the best cutting of an area's
few hundred months is then found exactly, area by area.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.frames import count_by
from blotter.operators.populations import dated_rows
from blotter.session import materialize
from blotter.sources.tables import Tables

FIRST_YEAR, LAST_YEAR = 2001, 2023
SHORTEST_SPAN = 12
CUT_PRICE = 10.0
SPANS = "area int, first_month date, last_month date, incidents long, level double, change double"


def best_spans(counts: np.ndarray, weights: np.ndarray, shortest: int = SHORTEST_SPAN, price: float = CUT_PRICE) -> list[tuple[int, int]]:
    """The spans (first month, month after the last) with the greatest sum of n ln(n / w), less ``price`` per cut.

    The best cutting up to a month ends in one span after the best cutting up
    to that span's start.
    """
    n, w = (np.concatenate([[0.0], np.cumsum(values)]) for values in (counts, weights))
    best, start = np.full(len(n), -np.inf), np.zeros(len(n), int)
    best[0] = price  # the first span needs no cut
    for end in range(shortest, len(n)):
        inside, weight = n[end] - n[:end - shortest + 1], w[end] - w[:end - shortest + 1]
        gain = np.where(inside > 0, inside * np.log(np.maximum(inside, 1) / np.maximum(weight, 1e-300)), 0.0)
        total = best[:end - shortest + 1] + gain - price
        start[end] = int(total.argmax())
        best[end] = total[start[end]]
    spans, end = [], len(counts)
    while end > 0:
        spans.append((int(start[end]), end))
        end = start[end]
    return spans[::-1]


def area_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of months at one level for every area, with the change against the span before."""
    rows = dated_rows(Tables(spark, tables_dir).incidents(), ["area", "year", "month"])
    rows = rows.filter(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    counts = materialize(count_by(rows, ["area", "year", "month"]), "monthly-counts")
    season = np.zeros(12)
    for r in counts.groupBy("month").agg(F.sum("incidents").alias("n")).collect():  # twelve rows
        season[r["month"] - 1] = r["n"]
    weights = np.tile(12 * season / max(season.sum(), 1), LAST_YEAR - FIRST_YEAR + 1)

    def cut(area: pd.DataFrame) -> pd.DataFrame:
        months = np.zeros(len(weights))
        np.add.at(months, (area["year"] - FIRST_YEAR) * 12 + area["month"] - 1, area["incidents"])
        first_days = pd.date_range(f"{FIRST_YEAR}-01-01", periods=len(weights), freq="MS").date
        spans = best_spans(months, weights)
        n = np.array([months[a:b].sum() for a, b in spans])
        level = n / np.array([weights[a:b].sum() for a, b in spans])
        change = [None, *(float(b / a) if a > 0 else None for a, b in zip(level, level[1:]))]
        return pd.DataFrame({"area": area["area"].iloc[0], "first_month": [first_days[a] for a, _ in spans],
                             "last_month": [first_days[b - 1] for _, b in spans], "incidents": n.astype(int), "level": level,
                             "change": pd.Series(change, dtype="object")})

    return counts.groupBy("area").applyInPandas(cut, SPANS)
