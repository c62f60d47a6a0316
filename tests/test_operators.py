"""Generic row operators and label columns on small made-up rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from blotter.functions.labels import binary_label, domestic_label, prediction_status
from blotter.operators.frames import cap_rows, count_by, drop_incomplete, project, require_present, slice_by
from blotter.operators.lookups import with_location_category, with_offence_categories, with_theft_tier
from blotter.operators.shares import count_with_share

NAN = float("nan")


@pytest.fixture(scope="module")
def df(spark):
    # Made-up rows: nulls, NaN, repeated keys.
    rows = [(1, 25, True, 41.8, "STREET"), (2, 25, None, NAN, "STREET "), (3, None, False, None, None),
            (4, 7, False, 41.9, "street"), (5, 25, True, 41.7, "STREET")]
    return spark.createDataFrame(rows, "id long, area int, flag boolean, lat double, place string")


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_project_renames(df):
    out = project(df, {"incident": "id", "community": "area"})
    assert out.columns == ["incident", "community"]


def test_drop_incomplete_drops_null_and_nan(df):
    assert ids(drop_incomplete(df, ["lat"])) == [1, 4, 5]


def test_require_present_keeps_nan(df):
    assert ids(require_present(df, ["lat"])) == [1, 2, 4, 5]
    assert ids(require_present(df, [])) == [1, 2, 3, 4, 5]


def test_slice_by_combines_with_and(df):
    assert ids(slice_by(df, area=25, flag=True)) == [1, 5]
    assert ids(slice_by(df, area=99)) == []


def test_cap_rows_takes_lowest_keys(df):
    assert [r.id for r in cap_rows(df, 2, "id").collect()] == [1, 2]
    assert cap_rows(df, None, "id").count() == 5


def test_count_by_keeps_null_group(df):
    assert {r.area: r.incidents for r in count_by(df, ["area"]).collect()} == {25: 3, 7: 1, None: 1}
    shares = {r.area: r.share for r in count_with_share(df, ["area"]).collect()}
    assert math.isclose(sum(shares.values()), 1.0)


def test_labels(df):
    out = df.select("id", binary_label("flag").alias("b"), domestic_label("flag").alias("d")).collect()
    got = {r.id: (r.b, r.d) for r in out}
    assert got[1] == (1.0, "Domestic") and got[2] == (0.0, "Non-domestic") and got[3] == (0.0, "Non-domestic")
    st = df.select(prediction_status(F.lit(1.0), F.lit(1.0)).alias("a"),
                   prediction_status(F.lit(0.0), F.lit(1.0)).alias("b")).first()
    assert (st.a, st.b) == (1, 0)


def test_lookups_are_exact_and_first_match(spark, df, small):
    from blotter.sources.tables import Tables
    t = Tables(spark, small)
    places = {r.id: r.location_category for r in with_location_category(
        df.withColumnRenamed("place", "location_description"), t.location_categories()).collect()}
    assert places == {1: "Street", 2: "Other", 3: "Other", 4: "Other", 5: "Street"}
    # Made-up offence and description values, including padded and lower-case spellings.
    rows = spark.createDataFrame([("THEFT", "OVER $500"), ("theft", "over $500"), (" THEFT", None), (None, "$500 AND UNDER")],
                                 "primary_type string, description string")
    out = with_theft_tier(with_offence_categories(rows, t.offence_categories()), t.theft_tiers()).collect()
    got = [(r.short_category, r.tier) for r in out]
    assert sorted(got, key=repr) == sorted([("PROPERTY", "HIGH ENTITY THEFT"), ("UNKNOWN", "NON THEFT CRIME"),
                                            ("UNKNOWN", "NON THEFT CRIME"), ("UNKNOWN", "LOW ENTITY THEFT")], key=repr)
