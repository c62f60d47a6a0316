"""Readers and writers keep text exactly: padding, commas, case, empty strings and nulls."""

from __future__ import annotations

import json

from conftest import assert_same_rows, dataset
from pyspark.sql import functions as F

from blotter.plans.profiles import typed_profile
from blotter.sources.csv import (
    read_area_profile_csv,
    read_incident_csv,
    write_area_profile_csv,
    write_incident_csv,
)
from blotter.sources.sinks import write_json_lines
from blotter.sources.tables import Tables


def test_incident_csv_round_trip(spark, tmp_path):
    feed = Tables(spark, dataset("odd")).incidents()
    write_incident_csv(feed, str(tmp_path / "csv"), null_value="\\N")
    back = read_incident_csv(spark, str(tmp_path / "csv"), null_value="\\N")
    assert back.schema == feed.schema
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in feed.collect()])


def test_profile_csv_round_trip_drops_description_row(spark, tmp_path, small):
    raw = Tables(spark, small).area_profiles()
    write_area_profile_csv(raw, str(tmp_path / "profile"))
    back = read_area_profile_csv(spark, str(tmp_path / "profile"))
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in raw.collect()])
    typed = typed_profile(back)
    assert typed.count() == raw.filter(F.col("layer").isNotNull()).count()


def test_json_lines_leave_out_nulls(spark, tmp_path):
    # Made-up rows for the test.
    df = spark.createDataFrame([(1, "A ,b", None), (2, None, 1.5)], "id long, text string, x double")
    write_json_lines(df, str(tmp_path / "json"))
    lines = sorted((json.loads(r.value) for r in spark.read.text(str(tmp_path / "json")).collect()),
                   key=lambda o: o["id"])
    assert lines == [{"id": 1, "text": "A ,b"}, {"id": 2, "x": 1.5}]
    assert all(file.endswith(".gz") for file in spark.read.text(str(tmp_path / "json")).inputFiles())
