"""Near repeats, histories, forecasts, level shifts and saved models on made-up rows and by their laws."""

from __future__ import annotations

import datetime as dt
import math
import random
import shutil

import numpy as np
import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from blotter.operators import near_repeats
from blotter.operators.near_repeats import count_near_earlier
from blotter.plans import classify, curation, forecast, shifts
from blotter.sources.history import VersionHistory
from blotter.sources.tables import INCIDENT_COLUMNS, Tables

POINTS = "incident_id long, category string, event_time timestamp_ntz, latitude double, longitude double"
START = dt.datetime(2020, 2, 20)


def metres(a, b) -> float:
    la, lo, lb, lp = map(math.radians, (a[3], a[4], b[3], b[4]))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("lat,lon,crowd", [(41.8, -87.6, 32), (0.0, 0.0, 32), (-89.9995, 179.999, 32), (35.2643, 45.0, 3)])
def test_near_repeats_equal_all_pairs(spark, monkeypatch, lat, lon, crowd):
    monkeypatch.setattr(near_repeats, "CROWD", crowd)
    rng = random.Random(1)
    rows = []
    for i in range(500):  # crowded within 400 metres, so the circle cuts many spots
        step = 0.002
        rows.append((i, rng.choice("AB"), START + dt.timedelta(hours=rng.randrange(24 * 40)), lat + rng.random() * step,
                     lon + rng.random() * step / max(math.cos(math.radians(lat)), 1e-3)))
    rows += [(900, "A", START, lat, lon), (901, "A", START + dt.timedelta(days=14), lat, lon), (902, "A", START, lat, lon)]
    expected = []
    for a in rows:
        near = [b[2] for b in rows if b[1] == a[1] and dt.timedelta(0) < a[2] - b[2] <= dt.timedelta(days=14) and metres(a, b) <= 200]
        if near:
            expected.append((a[0], a[1], len(near), max(near)))
    found = count_near_earlier(spark.createDataFrame(rows, POINTS))
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_a_very_busy_place_is_counted_without_pairs(spark):
    """Sixty thousand incidents at one corner within two weeks would make 1.8 billion pairs."""
    n = 60_000
    rows = spark.range(n).select(F.col("id").alias("incident_id"), F.lit("A").alias("category"),
                                 (F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col("id") * 20).cast("decimal(18,6)"))).alias("event_time"),
                                 (F.lit(41.8) + (F.col("id") % 7) * 1e-5).alias("latitude"), F.lit(-87.6).alias("longitude"))
    found = count_near_earlier(rows)
    assert found.agg(F.count("*"), F.sum("near_earlier")).first() == (n - 1, n * (n - 1) // 2)


def test_incidents_are_sent_to_few_squares(spark):
    """Near repeats shuffle each incident about three times, wherever it happened."""
    n = 3000
    rows = spark.range(n).select(F.lit("A").alias("category"), (F.col("id") * 7919).alias("seconds"), F.lit(START).cast("timestamp_ntz").alias("event_time"),
                                 F.col("id").alias("incident_id"), *[c.alias(a) for a, c in near_repeats.position(
                                     F.lit(41.6) + F.rand(1) * 0.4, F.lit(-87.9) + F.rand(2) * 0.4).items()])
    asking, sent = near_repeats._squares(rows, rows, 200.0, 14 * near_repeats.DAY)
    assert asking.count() == n and n < sent.count() < 3.5 * n


def test_late_versions_take_their_place(spark, small, tmp_path):
    feed = Tables(spark, small).incidents()
    parts = [feed.filter(F.pmod(F.xxhash64("incident_id", "updated_on"), F.lit(3)) == k) for k in range(3)]
    whole = VersionHistory(spark, str(tmp_path / "whole"))
    whole.add(feed, "all")
    pieces = VersionHistory(spark, str(tmp_path / "pieces"))
    for k in (2, 0, 1, 0):  # out of order, one delivered again
        pieces.add(parts[k], f"part-{k}")
    expected = [tuple(r) for r in whole.versions().collect()]
    assert_same_rows([tuple(r) for r in pieces.versions().collect()], expected)
    plan = pieces.versions()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # the whole rows are shuffled once
    moment = F.lit(dt.datetime(2015, 6, 1)).cast("timestamp_ntz")
    then = curation.current_rows(feed.filter(F.col("updated_on") <= moment)).select(*INCIDENT_COLUMNS)
    assert_same_rows([tuple(r) for r in pieces.as_of(moment).collect()], [tuple(r) for r in then.collect()])


def test_forecasts_beat_last_year_and_see_no_later_rows(spark, medium):
    rows = forecast.area_month_forecast(spark, medium).collect()
    error = sum((r.forecast - r.actual) ** 2 for r in rows)
    assert error <= 0.8 * sum((r.previous - r.actual) ** 2 for r in rows)
    assert all(r.forecast >= 0 for r in rows) and len(rows) == 12 * len({r.area for r in rows})
    counts = spark.createDataFrame([(1, 2021, 5, 10), (1, 2022, 5, 12), (2, 2022, 6, 1)], "area int, year int, month int, incidents long")
    later = counts.union(spark.createDataFrame([(1, 2023, 5, 999), (3, 2023, 1, 999)], counts.schema))
    assert_same_rows(*[[tuple(r) for r in forecast.forecast_months(c, 2023).collect()] for c in (counts, later)])


def test_level_shifts_are_the_best_cutting():
    rng = np.random.default_rng(4)
    weights = 1 + 0.3 * np.sin(np.arange(40))
    for _ in range(20):
        level = np.repeat(rng.choice([0.0, 2.0, 9.0, 30.0], 4), 10)
        counts = rng.poisson(level * weights).astype(float)

        def gain(a: int, b: int) -> float:
            n = counts[a:b].sum()
            return n * math.log(n / weights[a:b].sum()) if n else 0.0

        every = [[0, *cuts, 40] for cuts in ([], *[[a] for a in range(12, 29)], *[[a, b] for a in range(12, 17) for b in range(a + 12, 29)])]
        best = max(sum(gain(a, b) for a, b in zip(c, c[1:])) - 10 * (len(c) - 2) for c in every)
        spans = shifts.best_spans(counts, weights)
        assert spans[0][0] == 0 and spans[-1][1] == 40 and all(b - a >= 12 for a, b in spans)
        assert abs(sum(gain(a, b) for a, b in spans) - 10 * (len(spans) - 1) - best) < 1e-6


def test_level_shifts_cover_every_month_and_incident(spark, small):
    spans = shifts.area_level_shifts(spark, small).orderBy("area", "first_month").collect()
    for before, after in zip(spans, spans[1:]):
        if before.area == after.area:
            assert (after.first_month - before.last_month).days == 30 or after.first_month > before.last_month
            assert after.change is None if before.level == 0 else abs(after.change - after.level / before.level) < 1e-9
        else:
            assert before.last_month == dt.date(2023, 12, 1) and after.first_month == dt.date(2001, 1, 1) and after.change is None
    dated = curation.with_event_fields(curation.current_rows(Tables(spark, small).incidents())).filter(curation.is_dated())
    assert sum(s.incidents for s in spans) == dated.filter("year BETWEEN 2001 AND 2023").count()


def test_the_saved_forest_is_loaded_not_fitted(spark, small, monkeypatch):
    first = classify.arrest_forest_scores_from_saved_model(spark, small).collect()
    monkeypatch.setattr(classify, "fit_forest", lambda features: pytest.fail("fitted again"))
    again = classify.arrest_forest_scores_from_saved_model(spark, small).collect()
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in first])
