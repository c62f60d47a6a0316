"""Curation jobs: ingest the raw feed, merge it to current rows, enrich,
quarantine unusable rows and export JSON lines.

The writing jobs put their tables under a fresh folder below the session's
``spark.checkpoint.dir`` (shared storage) unless the caller passes
``output``, and return a DataFrame that reads the written table back, so the
returned plan has no lineage to the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.labels import domestic_label
from blotter.functions.time import month_name
from blotter.operators.lookups import (
    with_area_name,
    with_location_category,
    with_offence_categories,
    with_theft_tier,
)
from blotter.operators.nearest import nearest_value
from blotter.operators.populations import (
    current_rows,
    is_dated,
    is_located,
    is_model_row,
    located_rows,
    with_event_fields,
)
from blotter.plans.profiles import typed_profile
from blotter.plans.sql import with_populations
from blotter.session import materialize, scratch_path
from blotter.sources.csv import read_incident_csv
from blotter.sources.curated import IncidentStore, read_written
from blotter.sources.history import VersionHistory
from blotter.sources.sinks import write_json_lines
from blotter.sources.tables import INCIDENT_COLUMNS, Tables

# Checks of a current row that keep it out of the dated rows, in reporting order:
# (reason, column that must be present).
QUARANTINE_CHECKS = [
    ("date_missing", "date_text"),
    ("area_missing", "area"),
    ("type_missing", "primary_type"),
    ("arrest_missing", "arrest"),
    ("date_unparseable", "event_time"),
]

SECOND_DELIVERY_FROM = "2024-01-01 00:00:00"


def _output(spark: SparkSession, output: str | None, purpose: str) -> str:
    return output.rstrip("/") if output else scratch_path(spark, purpose)


def ingest_incident_reports(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the curated feed: every input row, typed by name, plus parsed time fields.

    Nothing is dropped or de-duplicated.  Rows are sorted by area and event
    time within each task before writing (no shuffle), so Parquet row-group
    statistics let area and time filters skip data when the table is read.
    """
    path = _output(spark, output, "ingested-incidents")
    feed = with_event_fields(Tables(spark, tables_dir).incidents())
    feed.sortWithinPartitions("area", "event_time").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def current_incident_versions(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Upsert the whole feed into the curated store; one current row per incident."""
    store = IncidentStore(spark, _output(spark, output, "current-incidents"))
    store.apply(Tables(spark, tables_dir).incidents(), "full")
    return store.current()


def import_incident_csv(spark: SparkSession, export: str, output: str | None = None) -> DataFrame:
    """Load a CSV export of the feed into the curated store; one current row per incident."""
    store = IncidentStore(spark, _output(spark, output, "imported-incidents"))
    store.apply(read_incident_csv(spark, export), "export")
    return store.current()


def incremental_incident_merge(spark: SparkSession, tables_dir: str, output: str | None = None,
                               split_at: str = SECOND_DELIVERY_FROM) -> DataFrame:
    """Load the feed as two deliveries split by publication time and upsert the second."""
    feed = Tables(spark, tables_dir).incidents()
    store = IncidentStore(spark, _output(spark, output, "incident-merge"))
    cut = F.lit(split_at).cast("timestamp_ntz")
    store.apply(feed.filter(F.col("updated_on") < cut), "first")
    store.apply(feed.filter(F.col("updated_on") >= cut), "second")
    return store.current()


def incident_version_history(spark: SparkSession, tables_dir: str, output: str | None = None,
                             split_at: str = SECOND_DELIVERY_FROM) -> DataFrame:
    """Write every version of each incident with the time for which it was valid.

    The recent versions are stored first; the archive of earlier ones follows
    and takes its place before and between them.
    """
    path = _output(spark, output, "incident-history")
    feed = Tables(spark, tables_dir).incidents()
    store = VersionHistory(spark, f"{path}/versions")
    recent = F.col("updated_on") >= F.lit(split_at).cast("timestamp_ntz")
    store.add(feed.filter(recent), "recent")
    store.add(feed.filter(~recent), "archive")
    store.versions().write.mode("overwrite").parquet(f"{path}/history")
    return spark.read.parquet(f"{path}/history")


def enriched_rows(current: DataFrame, categories: DataFrame, tiers: DataFrame,
                  locations: DataFrame, profile: DataFrame) -> DataFrame:
    """Current rows with time fields, all labels, area name and population flags."""
    rows = with_event_fields(current)
    rows = with_offence_categories(rows, categories)
    rows = with_theft_tier(rows, tiers)
    rows = with_location_category(rows, locations)
    rows = with_area_name(rows, profile)
    return rows.select(
        "incident_id", "event_time", "year", "month", month_name("month").alias("month_name"), "hour",
        "short_category", "long_category", "tier", "location_category",
        domestic_label("domestic").alias("domestic_label"),
        "area_name",
        is_dated().alias("is_dated"), is_model_row().alias("is_model_row"))


def enrich_incidents(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write one enriched row per current incident, read once by downstream analyses."""
    t = Tables(spark, tables_dir)
    path = _output(spark, output, "enriched-incidents")
    rows = enriched_rows(current_rows(t.incidents()), t.offence_categories(), t.theft_tiers(),
                         t.location_categories(), typed_profile(t.area_profiles()))
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fill_missing_areas(spark: SparkSession, tables_dir: str, output: str | None = None, metres: float = 1000.0) -> DataFrame:
    """Give incidents without a valid area that of the nearest incident with one, if it is near enough.

    Writes all current rows with ``has_area``, ``assigned_area`` and ``distance``
    and returns those that have no area in the profile.  An incident between
    equally near ones of different areas gets none.
    """
    t = Tables(spark, tables_dir)
    path = _output(spark, output, "filled-areas")
    valid = typed_profile(t.area_profiles()).filter("area IS NOT NULL").select(F.col("area").alias("valid_area")).distinct()
    rows = current_rows(t.incidents()).join(valid, F.col("area") == F.col("valid_area"), "left")
    rows = materialize(rows.withColumn("has_area", F.col("valid_area").isNotNull()).drop("valid_area"), "current-incidents")
    asking = ~F.col("has_area") & is_located()
    found = nearest_value(rows.filter(asking), located_rows(rows.filter("has_area")), "area", metres)
    filled = rows.filter(asking).join(found.withColumnRenamed("area", "assigned_area"), ["latitude", "longitude"], "left")
    filled = filled.unionByName(rows.filter(~asking), allowMissingColumns=True)
    filled.select(*INCIDENT_COLUMNS, "has_area", "assigned_area", "distance").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).filter("NOT has_area").select("incident_id", "area", "assigned_area", "distance")


def quarantine_reason() -> F.Column:
    expr = None
    for name, column in QUARANTINE_CHECKS:
        failed = F.col(column).isNull()
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def classify_rows(current: DataFrame) -> DataFrame:
    """Current rows with event fields and ``reason`` (null for dated rows)."""
    return with_event_fields(current).withColumn("reason", quarantine_reason())


def write_outcomes(current: DataFrame, path: str) -> DataFrame:
    """Write current rows as partitions ``outcome=quarantine`` and ``outcome=dated``; return the quarantine."""
    rows = classify_rows(current)
    rows = rows.withColumn("outcome", F.when(F.col("reason").isNull(), "dated").otherwise("quarantine"))
    rows.write.mode("overwrite").partitionBy("outcome").parquet(path)
    # With a schema and the parent folder, a feed without one of the outcomes is read as well.
    written = read_written(current.sparkSession, path, rows.schema)
    return written.filter("outcome = 'quarantine'").select("incident_id", "updated_on", "date_text", "reason")


def quarantine_incident_reports(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Split current rows into a quarantine (with the first failing check) and the dated rows.

    Both tables are written by one job, as two partitions of ``outcome``
    (``outcome=quarantine`` and ``outcome=dated``), so the feed is scanned and
    merged once.  Returns the quarantine table.
    """
    path = _output(spark, output, "incident-quarantine")
    return write_outcomes(current_rows(Tables(spark, tables_dir).incidents()), path)


def export_incidents_json(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write current rows as a JSON-lines folder; returns (incident_id, json) read back from it."""
    path = _output(spark, output, "incidents-json")
    write_json_lines(current_rows(Tables(spark, tables_dir).incidents()), path, INCIDENT_COLUMNS)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.incident_id").cast("bigint").alias("incident_id"),
                        F.col("value").alias("json"))


CURRENT_INCIDENT_VERSIONS_SQL = with_populations("""
SELECT incident_id, case_number, date_text, block, primary_type, description, location_description,
       arrest, domestic, district, area, source_year, latitude, longitude, updated_on
FROM current_rows
""")

INCREMENTAL_INCIDENT_MERGE_SQL = CURRENT_INCIDENT_VERSIONS_SQL

INCIDENT_VERSION_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT * FROM incident_reports)
SELECT incident_id, CAST(row_number() OVER w AS INTEGER) AS version, updated_on AS valid_from,
       lead(updated_on) OVER w AS valid_to, lead(updated_on) OVER w IS NULL AS is_current,
       case_number, date_text, block, primary_type, description, location_description, arrest, domestic,
       district, area, source_year, latitude, longitude
FROM versions WINDOW w AS (PARTITION BY incident_id ORDER BY updated_on)
"""

INGEST_INCIDENT_REPORTS_SQL = r"""
SELECT *, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       CAST(hour(event_time) AS INTEGER) AS hour
FROM (
    SELECT *, CASE WHEN regexp_full_match(date_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
                   THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END AS event_time
    FROM incident_reports
)
"""

ENRICH_INCIDENTS_SQL = with_populations("""
SELECT t.incident_id, t.event_time, t.year, t.month,
       CASE WHEN t.month IS NOT NULL THEN strftime(make_date(2000, t.month, 1), '%B') END AS month_name,
       t.hour, coalesce(o.short_label, 'UNKNOWN') AS short_category,
       coalesce(o.long_label, 'UNKNOWN') AS long_category,
       coalesce(tr.tier, 'NON THEFT CRIME') AS tier,
       coalesce(p.category, 'Other') AS location_category,
       CASE WHEN t.domestic THEN 'Domestic' ELSE 'Non-domestic' END AS domestic_label,
       (SELECT min(area_name) FROM profile pr WHERE pr.area = t.area) AS area_name,
       (t.date_text IS NOT NULL AND t.area IS NOT NULL AND t.primary_type IS NOT NULL
        AND t.arrest IS NOT NULL AND t.event_time IS NOT NULL) AS is_dated,
       (t.date_text IS NOT NULL AND t.area IS NOT NULL AND t.primary_type IS NOT NULL
        AND t.arrest IS NOT NULL AND t.event_time IS NOT NULL AND t.district IS NOT NULL) AS is_model_row
FROM timed t
LEFT JOIN offence o ON o.primary_type = t.primary_type
LEFT JOIN tiers tr ON tr.description = t.description
LEFT JOIN places p ON p.location_description = t.location_description
""")

QUARANTINE_INCIDENT_REPORTS_SQL = with_populations("""
SELECT incident_id, updated_on, date_text,
       CASE WHEN date_text IS NULL THEN 'date_missing'
            WHEN area IS NULL THEN 'area_missing'
            WHEN primary_type IS NULL THEN 'type_missing'
            WHEN arrest IS NULL THEN 'arrest_missing'
            ELSE 'date_unparseable' END AS reason
FROM timed
WHERE date_text IS NULL OR area IS NULL OR primary_type IS NULL OR arrest IS NULL OR event_time IS NULL
""")

FILL_MISSING_AREAS_SQL = with_populations("""
, points AS (
    SELECT incident_id, area, radians(latitude) AS lat, radians(longitude) AS lon,
           area IS NOT NULL AND area IN (SELECT area FROM profile WHERE area IS NOT NULL) AS has_area,
           latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) AS located
    FROM current_rows
),
near AS (
    SELECT a.incident_id, b.area,
           2 * 6371000 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) AS distance
    FROM points a JOIN points b ON NOT a.has_area AND a.located AND b.has_area AND b.located
),
nearest AS (
    SELECT incident_id, min(area) AS area, min(distance) AS distance FROM (
        SELECT *, min(distance) OVER (PARTITION BY incident_id) AS least FROM near WHERE distance <= 1000)
    WHERE distance <= least + 0.0005 GROUP BY incident_id HAVING min(area) = max(area)
)
SELECT p.incident_id, p.area, n.area AS assigned_area, n.distance
FROM points p LEFT JOIN nearest n ON n.incident_id = p.incident_id WHERE NOT p.has_area
""")
