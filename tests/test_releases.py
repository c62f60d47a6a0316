"""Releases of several tables, the table that follows complete downloads, and the nearest of many points."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from blotter.operators import nearest
from blotter.operators.nearest import nearest_value
from blotter.sources.mirror import IncidentMirror, changes_between, digests
from blotter.sources.releases import Releases
from blotter.sources.tables import INCIDENT_COLUMNS, INCIDENT_SCHEMA, Tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_readers_keep_the_last_complete_release(spark, tmp_path):
    releases = Releases(spark, str(tmp_path))
    with pytest.raises(LookupError):
        releases.read("a")
    releases.release(releases.prepare({"a": spark.range(3), "b": spark.range(4)}))
    unfinished = releases.prepare({"a": spark.range(5)})  # a run that stops here has released nothing
    assert (releases.read("a").count(), releases.read("b").count()) == (3, 4)
    releases.release(unfinished)
    assert releases.read("a").count() == 5


def test_the_mirror_equals_its_last_download(spark, small, tmp_path):
    feed = Tables(spark, small).incidents()
    export = feed.filter("incident_id % 7 <> 0").withColumn("latitude", F.when(F.col("incident_id") % 5 == 0, float("nan")).otherwise(F.col("latitude")))
    mirror = IncidentMirror(spark, str(tmp_path))
    assert mirror.current().count() == 0
    assert {r.change for r in mirror.sync(feed).collect()} == {"inserted"}
    changes = mirror.sync(export).groupBy("change").count().collect()
    withdrawn = feed.filter("incident_id % 7 = 0").select("incident_id").distinct().count()
    assert {r["change"]: r["count"] for r in changes}["deleted"] == withdrawn
    assert_same_rows(rows(mirror.current()), rows(export.dropDuplicates(["incident_id", "updated_on"]).withColumn(
        "last", F.expr("max(updated_on) OVER (PARTITION BY incident_id)")).filter("updated_on = last").select(*INCIDENT_COLUMNS)))
    assert mirror.sync(export.orderBy(F.rand(3))).count() == 0


def test_rows_are_compared_by_a_short_digest_of_all_columns(spark):
    then = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    base = {"incident_id": 1, "case_number": "A", "block": None, "latitude": 0.0, "longitude": float("nan"), "updated_on": then}
    # Made-up changes: each value replaces one of the row above.
    changed = [{}, {"latitude": -0.0}, {"case_number": "a"}, {"case_number": None}, {"case_number": "A "}, {"block": ""}, {"block": "null"},
               {"case_number": None, "block": "A"}, {"longitude": None}, {"latitude": 1e-300}, {"arrest": False}, {"updated_on": then.replace(microsecond=2)}]
    old = spark.createDataFrame([tuple((base | {"incident_id": k}).get(c) for c in INCIDENT_COLUMNS) for k in range(len(changed))], INCIDENT_SCHEMA)
    new = spark.createDataFrame([tuple((base | {"incident_id": k} | c).get(n) for n in INCIDENT_COLUMNS) for k, c in enumerate(changed)], INCIDENT_SCHEMA)
    assert sorted((r.incident_id, r.change) for r in changes_between(old, new).collect()) == [(k, "updated") for k in range(2, len(changed))]
    assert {len(r.old) for r in digests(old, "old").collect()} == {16}


def test_a_failed_download_leaves_the_mirror_as_it_was(spark, small, tmp_path):
    feed = Tables(spark, small).incidents()
    mirror = IncidentMirror(spark, str(tmp_path))
    mirror.sync(feed.limit(50))
    before = rows(mirror.current())
    broken = feed.withColumn("block", F.when(F.col("incident_id") % 2 == 0, F.raise_error(F.lit("unreadable"))).otherwise("x"))
    with pytest.raises(Exception, match="unreadable"):
        mirror.sync(broken)
    assert_same_rows(rows(mirror.current()), before)


def metres(a, b):
    la, lo, lb, lp = map(math.radians, (*a, *b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


@pytest.mark.parametrize("lat,lon", [(41.8, -87.6), (0.0, 179.99), (-89.995, 10.0)])
def test_nearest_value_equals_all_pairs(spark, lat, lon):
    rng = random.Random(2)

    def place(spread):
        east = lon + rng.random() * spread / max(math.cos(math.radians(lat)), 1e-3)
        return lat + rng.random() * spread, east if east <= 180 else east - 360

    points = [(*place(0.004), rng.randrange(5)) for _ in range(300)] + [(*place(0.05), rng.randrange(5)) for _ in range(30)]
    points += [(lat, lon, 1)] * 50 + [(lat, lon, 2)] + [(None, lon, 1), (lat, lon, None), (float("nan"), lon, 3)]
    asking = [place(0.05) for _ in range(150)] + [(lat, lon), (lat, lon), (None, None), points[0][:2]]
    expected = []
    for a in {a for a in asking if a[0] is not None}:
        near = [(metres(a, p[:2]), p[2]) for p in points if None not in p and p[0] == p[0]]
        least = min(near)[0]
        values = {v for d, v in near if d <= least + 5e-4}
        if least <= 1000 and len(values) == 1:
            expected.append((a, values.pop(), least))
    found = nearest_value(spark.createDataFrame(asking, "latitude double, longitude double"),
                          spark.createDataFrame(points, "latitude double, longitude double, area int"), "area", 1000.0)
    found = {(r.latitude, r.longitude): (r.area, r.distance) for r in found.collect()}
    assert len(expected) > 20 and set(found) == {a for a, _, _ in expected}
    for a, value, distance in expected:
        assert found[a][0] == value and found[a][1] == pytest.approx(distance, abs=1e-4)


def test_cells_are_single_numbers_that_give_their_places_back(spark):
    places = [(0, 0, 0), (-398_188, 398_187, -1), (5, -7, 398_187), (-1, -1, -398_188)]
    cells = spark.createDataFrame(places, "x long, y long, z long").withColumn("cell", nearest._number([F.col(a) for a in "xyz"]))
    assert sorted(rows(cells.select(*nearest._places("cell")))) == sorted(places)


def test_a_crowded_neighbourhood_is_not_paired_point_by_point(spark):
    """Thirty thousand asking points beside thirty thousand others would make 900 million pairs."""
    n = 30_000
    asking = spark.range(n).select((F.lit(41.8) + F.rand(1) * 0.004).alias("latitude"), (F.lit(-87.6) + F.rand(2) * 0.004).alias("longitude"))
    points = spark.range(n).select((F.lit(41.8) + F.rand(3) * 0.004).alias("latitude"), (F.lit(-87.6) + F.rand(4) * 0.004).alias("longitude"),
                                   F.lit(8).alias("area"))
    assert nearest_value(asking, points, "area", 1000.0).count() == n
