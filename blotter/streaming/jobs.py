"""Streaming jobs: each reads the feed as a stream, keeps its result current with
checkpointed state, and returns the result after everything available has
arrived.

Every job takes an optional ``workdir``: the folder (on shared storage) that
holds its streaming checkpoint and output.  Running a job again with the same
``workdir`` resumes from the checkpoint without loss or double counting; by
default a fresh folder under ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.time import month_name
from blotter.operators.lookups import (
    HIGH_TIER,
    with_location_category,
    with_offence_categories,
    with_theft_tier,
)
from blotter.operators.populations import is_dated, with_event_fields
from blotter.operators.shares import with_share
from blotter.operators.versions import latest_versions
from blotter.plans.curation import (
    CURRENT_INCIDENT_VERSIONS_SQL,
    QUARANTINE_INCIDENT_REPORTS_SQL,
    write_outcomes,
)
from blotter.plans.distributions import (
    CATEGORY_MIX_ALL_MONTHS_SQL,
    DOMESTIC_SPLIT_ALL_AREAS_SQL,
    INCIDENTS_PER_YEAR_SQL,
    LOCATION_TREND_ALL_AREAS_SQL,
    THEFT_MIX_ALL_AREAS_SQL,
)
from blotter.plans.patterns import INCIDENT_SERIES_SQL, series
from blotter.plans.profiles import profile_periods, typed_profile
from blotter.plans.rates import THEFT_RATE_PANEL_SQL, rate_panel, roll_up_periods
from blotter.plans.sql import with_populations
from blotter.session import scratch_path
from blotter.sources.curated import IncidentStore
from blotter.sources.tables import INCIDENT_COLUMNS, Tables
from blotter.streaming.feed import incident_table_stream
from blotter.streaming.state import latest_logged, run_available


def _workdir(spark: SparkSession, workdir: str | None, purpose: str) -> str:
    return workdir.rstrip("/") if workdir else scratch_path(spark, purpose)


def _counting_stream(stream: DataFrame, counts: F.Column, columns: dict[str, F.Column], keys: list[str],
                     measures: dict[str, F.Column], workdir: str) -> DataFrame:
    """Count every incident once, in the group of its latest version.

    ``counts`` says whether a version counts at all, ``columns`` are the group
    keys and measure inputs of a version; ``measures`` are summed per key.
    """
    rows = stream.select("incident_id", "updated_on", F.coalesce(counts, F.lit(False)).alias("counts"),
                         *[c.alias(name) for name, c in columns.items()])
    current = latest_logged(rows, workdir).filter("counts")
    return current.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(n) for n, m in measures.items()])


def stream_current_versions(spark: SparkSession, tables_dir: str, workdir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the curated current-version table up to date from the streamed feed."""
    root = _workdir(spark, workdir, "stream-current")
    store = IncidentStore(spark, f"{root}/table")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, f"batch-{batch_id:012d}")

    run_available(incident_table_stream(spark, tables_dir, max_files_per_trigger), upsert, f"{root}/checkpoint")
    return store.current()


def stream_incidents_per_year(spark: SparkSession, tables_dir: str, workdir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Dated incidents per year, each incident counted once at its latest version."""
    root = _workdir(spark, workdir, "stream-per-year")
    stream = with_event_fields(incident_table_stream(spark, tables_dir, max_files_per_trigger))
    counts = _counting_stream(stream, is_dated(), {"year": F.col("year")}, ["year"], {"incidents": F.lit(1)}, root)
    return with_share(counts).orderBy("year")


def stream_category_mix_by_month(spark: SparkSession, tables_dir: str, workdir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Short category mix of every calendar month, maintained from the streamed feed."""
    t = Tables(spark, tables_dir)
    root = _workdir(spark, workdir, "stream-category-mix")
    stream = with_event_fields(incident_table_stream(spark, tables_dir, max_files_per_trigger))
    stream = with_offence_categories(stream, t.offence_categories(), short="category", long=None)
    counts = _counting_stream(stream, is_dated(), {"month": F.col("month"), "category": F.col("category")}, ["month", "category"],
                              {"incidents": F.lit(1)}, root)
    out = with_share(counts, within=["month"])
    return out.select("month", month_name("month").alias("month_name"), "category", "incidents", "share")


def stream_area_daily_counts(spark: SparkSession, tables_dir: str, workdir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Incidents and arrests per (area, event day) of the dated current rows, late reports included."""
    root = _workdir(spark, workdir, "stream-area-daily")
    stream = with_event_fields(incident_table_stream(spark, tables_dir, max_files_per_trigger))
    columns = {"area": F.col("area"), "day": F.to_date("event_time"), "arrest": F.col("arrest").cast("int")}
    measures = {"incidents": F.lit(1), "arrests": F.col("arrest")}
    return _counting_stream(stream, is_dated(), columns, ["area", "day"],
                            measures, root).select("area", "day", "incidents", "arrests")


def stream_domestic_split_all_areas(spark: SparkSession, tables_dir: str, workdir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Domestic flag counts for every area, maintained from the streamed feed.

    Every current row counts (a null area and a null flag are groups of their
    own), once, at its latest version.
    """
    root = _workdir(spark, workdir, "stream-domestic")
    stream = incident_table_stream(spark, tables_dir, max_files_per_trigger)
    counts = _counting_stream(stream, F.lit(True), {"area": F.col("area"), "domestic": F.col("domestic")}, ["area", "domestic"],
                              {"incidents": F.lit(1)}, root)
    return with_share(counts, within=["area"])


def stream_theft_mix_all_areas(spark: SparkSession, tables_dir: str, workdir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Theft tier counts for every area, maintained from the streamed feed.

    An incident counts while its latest version's offence type is exactly
    ``THEFT``; a revision to another type removes it.
    """
    t = Tables(spark, tables_dir)
    root = _workdir(spark, workdir, "stream-theft-mix")
    stream = with_theft_tier(incident_table_stream(spark, tables_dir, max_files_per_trigger), t.theft_tiers())
    counts = _counting_stream(stream, F.col("primary_type") == "THEFT", {"area": F.col("area"), "tier": F.col("tier")}, ["area", "tier"],
                              {"incidents": F.lit(1)}, root)
    return with_share(counts, within=["area"])


def stream_location_trend_all_areas(spark: SparkSession, tables_dir: str, workdir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Yearly dated counts for every (area, kind of place), maintained from the streamed feed."""
    t = Tables(spark, tables_dir)
    root = _workdir(spark, workdir, "stream-location-trend")
    stream = with_event_fields(incident_table_stream(spark, tables_dir, max_files_per_trigger))
    stream = with_location_category(stream, t.location_categories())
    keys = ["area", "location_category", "year"]
    counts = _counting_stream(stream, is_dated(), {k: F.col(k) for k in keys}, keys,
                              {"incidents": F.lit(1)}, root)
    return with_share(counts, within=["area", "location_category"])


def stream_theft_rate_panel(spark: SparkSession, tables_dir: str, workdir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """The high-value theft rate panel, maintained from the streamed feed against the fixed profile."""
    t = Tables(spark, tables_dir)
    root = _workdir(spark, workdir, "stream-theft-panel")
    stream = with_theft_tier(incident_table_stream(spark, tables_dir, max_files_per_trigger), t.theft_tiers())
    counts = (F.col("tier") == HIGH_TIER) & F.col("area").isNotNull()
    area_years = _counting_stream(stream, counts, {"area": F.col("area"), "source_year": F.col("source_year")}, ["area", "source_year"],
                                  {"incidents": F.lit(1)}, root)
    periods = profile_periods(typed_profile(t.area_profiles()))
    return rate_panel(roll_up_periods(area_years), periods)


def stream_incident_series(spark: SparkSession, tables_dir: str, workdir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Series of incidents that follow each other within a day, maintained from the streamed feed.

    Series are cut anew from the latest versions, so a late report can join two
    and a revision can split one.
    """
    root = _workdir(spark, workdir, "stream-series")
    stream = with_event_fields(incident_table_stream(spark, tables_dir, max_files_per_trigger))
    rows = stream.select("incident_id", "updated_on", is_dated().alias("counts"), "area", "primary_type", "event_time", "arrest")
    return series(latest_logged(rows, root).filter("counts"))


def stream_quarantine_reports(spark: SparkSession, tables_dir: str, workdir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Route streamed rows that dated analyses cannot use to a quarantine, the others on with all their columns.

    Both are written as partitions of ``outcome`` under ``workdir/routed``,
    each incident at its latest version.
    """
    root = _workdir(spark, workdir, "stream-quarantine")
    current = latest_logged(incident_table_stream(spark, tables_dir, max_files_per_trigger), root)
    return write_outcomes(current, f"{root}/routed")


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)
# A stream's final result equals the batch job over the whole table.

STREAM_CURRENT_VERSIONS_SQL = CURRENT_INCIDENT_VERSIONS_SQL
STREAM_INCIDENTS_PER_YEAR_SQL = INCIDENTS_PER_YEAR_SQL
STREAM_CATEGORY_MIX_BY_MONTH_SQL = CATEGORY_MIX_ALL_MONTHS_SQL
STREAM_QUARANTINE_REPORTS_SQL = QUARANTINE_INCIDENT_REPORTS_SQL
STREAM_THEFT_RATE_PANEL_SQL = THEFT_RATE_PANEL_SQL
STREAM_DOMESTIC_SPLIT_ALL_AREAS_SQL = DOMESTIC_SPLIT_ALL_AREAS_SQL
STREAM_THEFT_MIX_ALL_AREAS_SQL = THEFT_MIX_ALL_AREAS_SQL
STREAM_LOCATION_TREND_ALL_AREAS_SQL = LOCATION_TREND_ALL_AREAS_SQL
STREAM_INCIDENT_SERIES_SQL = INCIDENT_SERIES_SQL
STREAM_AREA_DAILY_COUNTS_SQL = with_populations("""
SELECT area, CAST(event_time AS DATE) AS day, count(*) AS incidents, count(*) FILTER (WHERE arrest) AS arrests
FROM dated GROUP BY 1, 2
""")
