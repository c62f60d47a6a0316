"""Column functions checked against independent Python computations."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re

import pytest
from pyspark.sql import functions as F
from blotter.functions.split import is_train, split_bucket
from blotter.functions.time import MONTH_NAMES, epoch_micros, month_name, parse_event_time
from blotter.operators.populations import with_event_fields
from blotter.sources.tables import Tables

# Made-up date texts covering the accepted layout and near misses.
TEXTS = [
    "01/15/2019 12:05:00 AM", "01/15/2019 12:05:00 PM", "12/31/2019 11:59:59 PM", "02/29/2020 01:00:00 AM",
    "02/29/2019 01:00:00 AM", "04/31/2020 01:00:00 AM", "00/10/2020 01:00:00 AM", "10/00/2020 01:00:00 AM",
    "10/10/2020 00:30:00 AM", "10/10/2020 13:00:00 PM", "10/10/2020 12:60:00 PM", "10/10/2020 12:00:60 PM",
    "10/10/2020 12:00:00 pm", "10/10/2020 12:00:00 AMX", " 10/10/2020 12:00:00 AM", "+1/10/2020 12:00:00 AM",
    "1/2/2015 1:05:00 PM", "2019-07-04 15:00:00", "2013-05-11T21:28:00", "not a date", "", None,
    "03/10/2019 02:30:00 AM",  # inside a daylight-saving gap in many zones
    "11/03/2019 01:30:00 AM",  # inside a repeated hour in many zones
]
STRICT = re.compile(r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)")


def python_parse(text):
    """Strict layout check, then the standard library parser (year 0 is not a real year)."""
    if text is None or not STRICT.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
    except ValueError:
        return None


def test_parse_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "date_text string")
    got = {r.date_text: r.t for r in df.select("date_text", parse_event_time("date_text").alias("t")).collect()}
    for text in TEXTS:
        assert got[text] == python_parse(text), text


def test_event_fields_agree_with_timestamp(spark):
    df = with_event_fields(spark.createDataFrame([(t,) for t in TEXTS], "date_text string"))
    for r in df.collect():
        expected = python_parse(r.date_text)
        assert r.event_time == expected
        if expected is None:
            assert (r.year, r.month, r.hour) == (None, None, None)
        else:
            assert (r.year, r.month, r.hour) == (expected.year, expected.month, expected.hour)


def test_month_names(spark):
    df = spark.range(0, 14).select(F.col("id").cast("int").alias("m"))
    got = {r.m: r.name for r in df.select("m", month_name("m").alias("name")).collect()}
    assert [got[m] for m in range(1, 13)] == MONTH_NAMES
    assert got[0] is None and got[13] is None


def test_split_matches_md5(spark, small):
    ids = Tables(spark, small).incidents().select("incident_id").distinct().limit(300)
    rows = ids.select("incident_id", split_bucket("incident_id").alias("b"), is_train("incident_id").alias("t")).collect()
    for r in rows:
        b = int(hashlib.md5(f"12345:{r.incident_id}".encode()).hexdigest()[:8], 16) % 100
        assert r.b == b and r.t == (b < 80)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_epoch_micros_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        stamps = [dt.datetime(2019, 3, 10, 2, 30), dt.datetime(2019, 11, 3, 1, 30, 0, 250)]
        df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
        got = [r.m for r in df.select(epoch_micros("t").alias("m")).collect()]
        epoch = dt.datetime(1970, 1, 1)
        assert got == [(s - epoch) // dt.timedelta(microseconds=1) for s in stamps]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_train_test_split_is_disjoint_and_complete(spark, small):
    from blotter.functions.split import train_test_split
    ids = Tables(spark, small).incidents().select("incident_id").distinct()
    train, test = train_test_split(ids.repartition(5))
    a = {r.incident_id for r in train.collect()}
    b = {r.incident_id for r in test.collect()}
    assert not a & b
    assert a | b == {r.incident_id for r in ids.collect()}
    again, _ = train_test_split(ids.repartition(2, "incident_id"))
    assert {r.incident_id for r in again.collect()} == a
