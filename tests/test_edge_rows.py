"""Hand-made rows pinning the semantics the analyses depend on.

All rows are made up for the test.  Each row is one incident; an extra exact
copy and an older revision check that only current rows count.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from blotter.plans import distributions
from blotter.plans.curation import quarantine_incident_reports
from blotter.sources.tables import INCIDENT_SCHEMA

# id, date_text, source_year, primary_type, description, location_description, arrest, domestic, district, area
ROWS = [
    (1, "01/15/2019 12:05:00 AM", 2019, "THEFT", "OVER $500", "STREET", True, False, 1, 1),
    (2, "01/20/2019 12:05:00 PM", 2019, "THEFT", "RETAIL THEFT", "TAXICAB", False, True, None, 1),
    (3, "01/31/2017 11:59:59 PM", 2017, "THEFT", None, "CONSTRUCTION SITE", False, None, 1, 1),
    (4, "not a date", 2014, "THEFT", "OVER $300", "STREET", False, False, 1, 1),
    (5, "07/04/2021 03:00:00 PM", 2021, "DECEPTIVE PRACTICE", "OVER $500", "BANK", None, False, 1, 1),
    (6, "01/01/2005 01:00:00 AM", 2005, "THEFT", "OVER $500", None, False, False, 1, 2),
    (7, "01/01/2022 01:00:00 AM", 2022, "THEFT", "OVER $500", "HOUSE", False, False, 1, 2),
    (8, "06/01/2010 09:00:00 AM", 2009, "THEFT", "OVER $500", "LIBRARY", True, False, 1, 2),
    (9, "01/02/2019 09:00:00 AM", 2019, "theft", "SIMPLE", "ALLEY", False, False, 1, 2),
    (10, "03/03/2019 09:00:00 AM", 2019, "THEFT", "OVER $500", "STREET", False, False, 1, None),
    (11, "03/03/2019 09:00:00 AM", 2019, "THEFT", "OVER $500", "STREET", False, False, 1, 0),
]


def _row(r, updated_on):
    i, date_text, year, ptype, desc, loc, arrest, domestic, district, area = r
    return (i, f"JX{i:07d}", date_text, "001XX W MADE UP ST", ptype, desc, loc, arrest, domestic,
            district, area, year, 41.8, -87.6, updated_on)


@pytest.fixture(scope="module")
def tables(spark, small, tmp_path_factory):
    root = tmp_path_factory.mktemp("edge")
    base = dt.datetime(2024, 3, 1)
    rows = [_row(r, base + dt.timedelta(hours=r[0])) for r in ROWS]
    rows.append(rows[0])  # an exact re-delivery
    # An older version of incident 9 that would count as a high-tier theft in area 1.
    rows.append(_row((9, "01/02/2019 09:00:00 AM", 2019, "THEFT", "OVER $500", "STREET", True, True, 1, 1),
                     base - dt.timedelta(days=30)))
    spark.createDataFrame(rows, INCIDENT_SCHEMA).coalesce(1).write.parquet(f"{root}/incident_reports.parquet")
    header = [None, "Resident count estimate", "Community area number"] + ["label"] * 8
    profile = [header,
               ["Community area", "First Area", "1"] + ["1000"] * 4 + ["20000"] * 4,
               ["Community area", "Second Area", "2"] + ["2000"] * 4 + ["50000"] * 4]
    cols = ["layer", "area_name", "geoid", "pop_2018_2022", "pop_2014_2018", "pop_2010_2014", "pop_2006_2010",
            "pci_2018_2022", "pci_2014_2018", "pci_2010_2014", "pci_2006_2010"]
    spark.createDataFrame(profile, ", ".join(f"{c} string" for c in cols)).coalesce(1) \
        .write.parquet(f"{root}/area_profiles.parquet")
    for lookup in ["offence_categories", "theft_tiers", "location_categories"]:
        spark.read.parquet(f"{small}/{lookup}.parquet").coalesce(1).write.parquet(f"{root}/{lookup}.parquet")
    return str(root)


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_incidents_per_year(spark, tables):
    got = [(r.year, r.incidents) for r in distributions.incidents_per_year(spark, tables).collect()]
    assert got == [(2005, 1), (2010, 1), (2017, 1), (2019, 4), (2022, 1)]


def test_category_mix_january(spark, tables):
    got = _as_dict(distributions.category_mix_by_month(spark, tables, month=1), "category", "incidents")
    assert got == {"PROPERTY": 5, "UNKNOWN": 1}


def test_month_outside_calendar_gives_nothing(spark, tables):
    assert distributions.category_mix_by_month(spark, tables, month=13).count() == 0


def test_domestic_split_keeps_null_group(spark, tables):
    got = _as_dict(distributions.domestic_split_by_area(spark, tables, area=1), "domestic", "incidents")
    assert got == {False: 3, True: 1, None: 1}


def test_theft_mix_non_theft_means_unlisted_theft(spark, tables):
    got = _as_dict(distributions.theft_mix_by_area(spark, tables, area=1), "tier", "incidents")
    assert got == {"HIGH ENTITY THEFT": 2, "LOW ENTITY THEFT": 1, "NON THEFT CRIME": 1}


@pytest.mark.parametrize("category,expected", [
    ("Street", {2019: 2}), ("Other", {2017: 1}), ("Transportation", {}), ("Commercial", {})])
def test_location_first_match_and_trailing_spaces(spark, tables, category, expected):
    df = distributions.location_trend_by_area(spark, tables, area=1, category=category)
    assert _as_dict(df, "year", "incidents") == expected


def test_domestic_labels_merge_false_and_null(spark, tables):
    got = {r.label: (r.incidents, r.area_name) for r in distributions.domestic_split_labelled(spark, tables, area=1).collect()}
    assert got == {"Domestic": (1, "First Area"), "Non-domestic": (4, "First Area")}


def test_quarantine_reasons(spark, tables):
    got = _as_dict(quarantine_incident_reports(spark, tables), "incident_id", "reason")
    assert got == {4: "date_unparseable", 5: "arrest_missing", 10: "area_missing"}


def _panel(df):
    return {(r.area, r.period): (r.rate, r.income) for r in df.collect()}


def test_event_hour_of_midnight_and_noon(spark, tables):
    hours = _as_dict(distributions.hour_of_day_profile(spark, tables), "hour", "incidents")
    assert hours[0] == 1 and hours[12] == 1 and hours[23] == 1
    assert not any(math.isnan(v) for v in hours.values())
