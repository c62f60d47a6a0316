"""Streaming jobs: final results equal the batch jobs, across micro-batches and restarts."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F
from blotter.streaming import jobs

CHUNKS = 4


@pytest.fixture(scope="module")
def feed_dir(small, tmp_path_factory):
    """A dataset folder whose feed arrives as four files, in the table's row order."""
    root = tmp_path_factory.mktemp("stream-feed")
    for name in ["area_profiles", "offence_categories", "theft_tiers", "location_categories"]:
        shutil.copy(f"{small}/{name}.parquet", root / f"{name}.parquet")
    table = pq.read_table(f"{small}/incident_reports.parquet")
    step = -(-table.num_rows // CHUNKS)
    for i in range(CHUNKS):
        pq.write_table(table.slice(i * step, step), root / f"held-{i}.parquet")
    return root


def deliver(folder, upto):
    for i in range(upto):
        src = folder / f"held-{i}.parquet"
        dst = folder / f"incident_reports-{i:03d}.parquet"
        if not dst.exists():
            shutil.copy(src, dst)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_area_daily_counts(spark, small, feed_dir, tmp_path):
    folder = tmp_path / "feed"
    shutil.copytree(feed_dir, folder)
    deliver(folder, CHUNKS)
    got = rows(jobs.stream_area_daily_counts(spark, str(folder), workdir=str(tmp_path / "w"),
                                             max_files_per_trigger=2))
    from blotter.operators.populations import dated_rows
    from blotter.sources.tables import Tables
    dated = dated_rows(Tables(spark, small).incidents(), ["area", "event_time", "arrest"])
    expected = rows(dated.groupBy("area", F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if("arrest").alias("arrests")))
    assert_same_rows(got, expected)


def test_revision_can_remove_the_last_counted_incident(spark, small, tmp_path):
    import datetime

    import pyarrow.parquet as pq
    from blotter.sources.tables import INCIDENT_SCHEMA
    folder, work = tmp_path / "feed", str(tmp_path / "w")
    folder.mkdir()
    shutil.copy(f"{small}/theft_tiers.parquet", folder)

    def publish(day: int, offence: str) -> None:  # one made-up incident, revised later
        row = {f.name: None for f in INCIDENT_SCHEMA} | {
            "incident_id": 1, "primary_type": offence, "area": 25, "updated_on": datetime.datetime(2024, 1, day)}
        table = spark.createDataFrame([tuple(row.values())], INCIDENT_SCHEMA).toArrow()
        pq.write_table(table, folder / f"incident_reports_{day}.parquet")

    publish(1, "THEFT")
    assert [r.incidents for r in jobs.stream_theft_mix_all_areas(spark, str(folder), workdir=work).collect()] == [1]
    assert [r.incidents for r in jobs.stream_theft_mix_all_areas(spark, str(folder), workdir=work).collect()] == [1]
    publish(2, "ASSAULT")
    assert jobs.stream_theft_mix_all_areas(spark, str(folder), workdir=work).count() == 0
