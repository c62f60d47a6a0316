"""Property-based checks: random inputs, one Spark job per generated batch."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from test_functions import python_parse

from blotter.functions.time import parse_event_time
from blotter.operators.versions import latest_versions
from blotter.sources.tables import INCIDENT_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

two = st.integers(min_value=0, max_value=99).map(lambda v: f"{v:02d}")
year = st.integers(min_value=0, max_value=9999).map(lambda v: f"{v:04d}")
noise = st.sampled_from(["", " ", "x", "0", "-", "/"])
date_text = st.one_of(
    st.builds(lambda m, d, y, h, mi, s, ap: f"{m}/{d}/{y} {h}:{mi}:{s} {ap}",
              two, two, year, two, two, two, st.sampled_from(["AM", "PM", "am", "XM"])),
    st.builds(lambda t, pre, post: pre + t + post,
              st.builds(lambda m, d, y, h: f"{m}/{d}/{y} {h}:00:00 PM", two, two, year, two), noise, noise),
    st.text(max_size=24),
)


@SETTINGS
@given(st.lists(date_text, min_size=1, max_size=200))
def test_parse_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, date_text string")
    got = {r.i: r.t for r in df.select("i", parse_event_time("date_text").alias("t")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == python_parse(text), text


version = st.tuples(st.integers(min_value=1, max_value=6),  # incident id
                    st.integers(min_value=0, max_value=5))  # publication hour


@SETTINGS
@given(st.lists(version, min_size=1, max_size=60), st.randoms())
def test_latest_version_wins_in_any_order(spark, versions, rnd):
    base = dt.datetime(2024, 1, 1)
    # Every column derives from (id, hour), so rows equal in both are copies, as the feed promises.
    rows = [(i, f"C{i}", None, None, None, f"v{h}", None, (i + h) % 2 == 0, None, None, i, 2020,
             None, None, base + dt.timedelta(hours=h)) for i, h in versions]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, INCIDENT_SCHEMA).repartition(3)
    got = {r.incident_id: r.description for r in latest_versions(df).collect()}
    expected = {}
    for i, h in versions:
        expected[i] = max(expected.get(i, -1), h)
    assert got == {i: f"v{h}" for i, h in expected.items()}
