"""Feed quality, reconciliation and late-data sizing.

These jobs monitor deliveries: defects per check, revisions, population
sizes, lookup coverage, publication delays and distinct-value estimates.
Exact counts are single aggregations with partial (map-side) combining.
Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): small
groups stay in the sketch's exact coupon-list mode, large ones use at most
16 KB per group, and partial sketches are merged instead of shuffling values.
Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.time import epoch_micros
from blotter.operators.lookups import (
    HIGH_TIER,
    with_theft_tier,
)
from blotter.operators.populations import (
    current_rows,
    dated_rows,
    is_dated,
    is_located,
    is_model_row,
    with_event_fields,
)
from blotter.operators.versions import earliest_versions, latest_versions
from blotter.plans.sql import with_populations
from blotter.sources.tables import Tables

HLL_LG_K = 14  # 2^14 buckets: about 0.8% relative standard error
# Community areas are numbered 1 to 77; any other number names no area.
FIRST_AREA, LAST_AREA = 1, 77
QUANTILE_ACCURACY = 10_000


def _stack(row: DataFrame, names: list[str], label: str, value: str) -> DataFrame:
    """Turn a one-row frame of counts into (label, value) rows, in ``names`` order."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.selectExpr(f"stack({len(names)}, {pairs}) AS (`{label}`, `{value}`)")


def incident_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defect counts of the raw feed per check, with the feed's row count on every row.

    One pass: rows are first reduced to distinct ``(incident_id, updated_on)``
    versions with their copy counts (rows equal on that pair are equal in
    every column, so row checks can be evaluated once per version and
    weighted by copies), then to incidents, then to one row.
    """
    t = Tables(spark, tables_dir)
    offences = t.offence_categories().select(F.col("primary_type").alias("_known")).distinct()
    feed = with_event_fields(t.incidents())
    feed = feed.join(offences, feed.primary_type == F.col("_known"), "left")
    checks: dict[str, Column] = {
        "date_missing": F.col("date_text").isNull(),
        "date_unparseable": F.col("date_text").isNotNull() & F.col("event_time").isNull(),
        "area_missing": F.col("area").isNull(),
        "area_unknown": F.col("area").isNotNull() & ~F.col("area").between(FIRST_AREA, LAST_AREA),
        "type_unlisted": F.col("primary_type").isNotNull() & F.col("_known").isNull(),
        "coordinates_missing": ~is_located(),
        "year_mismatch": F.col("year").isNotNull() & F.col("source_year").isNotNull()
                         & (F.col("year") != F.col("source_year")),
    }
    versions = feed.groupBy("incident_id", "updated_on").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.max(c.cast("int")).alias(n) for n, c in checks.items()])
    incidents = versions.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("copies").alias("rows"),
        *[F.sum(F.col(n) * F.col("copies")).alias(n) for n in checks])
    totals = incidents.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("total"),
        (F.coalesce(F.sum("rows"), F.lit(0)) - F.coalesce(F.sum("versions"), F.lit(0))).alias("duplicate_row"),
        F.count_if(F.col("versions") > 1).alias("revised_incident"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in checks])
    names = ["duplicate_row", "revised_incident"] + list(checks)
    out = totals.select(*[F.col(n).cast("bigint").alias(n) for n in names],
                        F.col("total").cast("bigint").alias("total"))
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return out.selectExpr(f"stack({len(names)}, {pairs}) AS (`check`, failing)", "total")


def incident_revision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents with two or more distinct versions, and whether arrest or description changed."""
    feed = Tables(spark, tables_dir).incidents().select("incident_id", "updated_on", "arrest", "description")
    versions = feed.groupBy("incident_id", "updated_on").agg(
        F.first("arrest").alias("arrest"), F.first("description").alias("description"))
    per = versions.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("updated_on").alias("first_updated_on"), F.max("updated_on").alias("last_updated_on"),
        F.min_by(F.struct("arrest", "description"), "updated_on").alias("first"),
        F.max_by(F.struct("arrest", "description"), "updated_on").alias("last"))
    return per.filter(F.col("versions") >= 2).select(
        "incident_id", "versions", "first_updated_on", "last_updated_on",
        (~F.col("first.arrest").eqNullSafe(F.col("last.arrest"))).alias("arrest_changed"),
        (~F.col("first.description").eqNullSafe(F.col("last.description"))).alias("description_changed"))


def first_publications(feed: DataFrame, dated_only: bool = False) -> DataFrame:
    """First published version of each incident that has a parsed time (and is dated, if asked).

    Returns incident_id, updated_on, event_time and year.  The parse and the
    test run on the raw rows, before the merge, so the shuffle carries a
    timestamp and a flag instead of the date text; the test is applied to the
    version that wins.
    """
    inputs = ["date_text", "area", "primary_type", "arrest"] if dated_only else ["date_text"]
    raw = with_event_fields(feed.select("incident_id", "updated_on", *inputs))
    raw = raw.withColumn("_keep", is_dated() if dated_only else F.col("event_time").isNotNull())
    first = earliest_versions(raw.select("incident_id", "event_time", "year", "_keep", "updated_on"))
    return first.filter(F.col("_keep")).drop("_keep")


def late_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event year, incidents first published more than 30 and 365 days after the event."""
    first = first_publications(Tables(spark, tables_dir).incidents())
    return first.groupBy("year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("updated_on") > F.col("event_time") + F.expr("INTERVAL 30 DAYS")).alias("late_30d"),
        F.count_if(F.col("updated_on") > F.col("event_time") + F.expr("INTERVAL 365 DAYS")).alias("late_365d"))


def source_year_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated rows whose export year differs from the year of their date text."""
    dated = dated_rows(Tables(spark, tables_dir).incidents(), ["source_year", "year"])
    rows = dated.filter(F.col("source_year").isNotNull() & (F.col("source_year") != F.col("year")))
    return rows.select("incident_id", "source_year", "year",
                       (F.col("source_year") - F.col("year")).alias("difference"))


def unmapped_taxonomy_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values falling through each lookup to its default, with their current row counts."""
    t = Tables(spark, tables_dir)
    cur = current_rows(t.incidents(), ["primary_type", "description", "location_description"])

    def unmatched(rows: DataFrame, column: str, keys: DataFrame, lookup: str) -> DataFrame:
        known = keys.select(F.col(keys.columns[0]).alias("_known")).distinct()
        joined = rows.join(known, rows[column] == F.col("_known"), "left")
        return (joined.filter(F.col("_known").isNull())
                .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(lookup).alias("lookup"), "value", "rows"))

    offence = unmatched(cur, "primary_type", t.offence_categories().select("primary_type"), "offence")
    tier = unmatched(cur.filter(F.col("primary_type") == "THEFT"), "description",
                     t.theft_tiers().select("description"), "theft_tier")
    place = unmatched(cur, "location_description",
                      t.location_categories().select("location_description"), "location")
    return offence.unionByName(tier).unionByName(place)


def row_population_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the analysis populations, from the raw feed down to model rows.

    Each version's memberships are boolean flags computed on the raw rows;
    the merge then carries five flags per incident instead of eight columns.
    """
    t = Tables(spark, tables_dir)
    feed = t.incidents()
    raw = with_event_fields(feed.select(
        "incident_id", "updated_on", "date_text", "area", "primary_type", "arrest", "district", "description",
        "latitude", "longitude"))
    raw = with_theft_tier(raw, t.theft_tiers())
    flags = raw.select(
        "incident_id", is_dated().alias("dated"), is_model_row().alias("model"), is_located().alias("located"),
        (F.col("primary_type") == "THEFT").alias("theft"), (F.col("tier") == HIGH_TIER).alias("high_tier"),
        "updated_on")
    cur = latest_versions(flags)
    sizes = cur.agg(
        F.count(F.lit(1)).alias("current_rows"),
        F.count_if(F.col("dated")).alias("dated_rows"),
        F.count_if(F.col("model")).alias("model_rows"),
        F.count_if(F.col("located")).alias("located_rows"),
        F.count_if(F.col("theft")).alias("theft_rows"),
        F.count_if(F.col("high_tier")).alias("high_tier_rows"))
    names = ["current_rows", "dated_rows", "model_rows", "located_rows", "theft_rows", "high_tier_rows"]
    feed_rows = feed.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("feed_rows").alias("population"), "rows")
    return feed_rows.unionByName(_stack(sizes, names, "population", "rows"))


def area_point_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area: current incidents, located incidents and the spread of their points."""
    cur = current_rows(Tables(spark, tables_dir).incidents(), ["area", "latitude", "longitude"])
    cur = cur.filter(F.col("area").isNotNull())
    loc = is_located()
    lat = F.when(loc, F.col("latitude"))
    lon = F.when(loc, F.col("longitude"))
    return cur.groupBy("area").agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(loc).alias("located"),
        F.avg(lat).alias("mean_latitude"), F.avg(lon).alias("mean_longitude"),
        F.min(lat).alias("min_latitude"), F.max(lat).alias("max_latitude"),
        F.min(lon).alias("min_longitude"), F.max(lon).alias("max_longitude"))


def distinct_estimate(column: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``column`` in a group, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_distinct_blocks_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct exact block values per area (HLL sketch, about 0.8% standard error)."""
    cur = current_rows(Tables(spark, tables_dir).incidents(), ["area", "block"])
    cur = cur.filter(F.col("area").isNotNull() & F.col("block").isNotNull())
    return cur.groupBy("area").agg(
        distinct_estimate("block").alias("distinct_blocks"))


def approx_distinct_cases_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and estimated distinct case numbers per export year over the raw feed."""
    feed = Tables(spark, tables_dir).incidents()
    return feed.groupBy("source_year").agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_estimate("case_number").alias("distinct_cases"))


def approx_report_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile publication delay (hours) per event year."""
    first = first_publications(Tables(spark, tables_dir).incidents(), dated_only=True)
    delay = (epoch_micros("updated_on") - epoch_micros("event_time")) / F.lit(3.6e9)
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = first.groupBy("year").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select("year", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


INCIDENT_QUALITY_SUMMARY_SQL = r"""
WITH feed AS (
    SELECT r.*, CASE WHEN regexp_full_match(date_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
                     THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END AS event_time,
           o.primary_type IS NOT NULL AS known_type
    FROM incident_reports r
    LEFT JOIN (SELECT DISTINCT primary_type FROM offence_categories) o ON o.primary_type = r.primary_type
), n AS (SELECT count(*) AS total FROM feed)
SELECT c.check, c.failing, n.total FROM n, (
    SELECT 'duplicate_row' AS check, (SELECT count(*) FROM feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incident_reports)) AS failing
    UNION ALL SELECT 'revised_incident', (SELECT count(*) FROM (SELECT incident_id FROM incident_reports GROUP BY 1 HAVING count(DISTINCT updated_on) > 1))
    UNION ALL SELECT 'date_missing', count(*) FILTER (WHERE date_text IS NULL) FROM feed
    UNION ALL SELECT 'date_unparseable', count(*) FILTER (WHERE date_text IS NOT NULL AND event_time IS NULL) FROM feed
    UNION ALL SELECT 'area_missing', count(*) FILTER (WHERE area IS NULL) FROM feed
    UNION ALL SELECT 'area_unknown', count(*) FILTER (WHERE area IS NOT NULL AND (area < 1 OR area > 77)) FROM feed
    UNION ALL SELECT 'type_unlisted', count(*) FILTER (WHERE primary_type IS NOT NULL AND NOT known_type) FROM feed
    UNION ALL SELECT 'coordinates_missing', count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude)) FROM feed
    UNION ALL SELECT 'year_mismatch', count(*) FILTER (WHERE event_time IS NOT NULL AND source_year IS NOT NULL AND year(event_time) <> source_year) FROM feed
) c
"""

INCIDENT_REVISION_AUDIT_SQL = r"""
WITH v AS (SELECT DISTINCT incident_id, updated_on, arrest, description FROM incident_reports),
f AS (
    SELECT incident_id, count(*) AS versions, min(updated_on) AS first_updated_on,
           max(updated_on) AS last_updated_on,
           arg_min({'a': arrest, 'd': description}, updated_on) AS first_v,
           arg_max({'a': arrest, 'd': description}, updated_on) AS last_v
    FROM v GROUP BY incident_id HAVING count(*) >= 2
)
SELECT incident_id, versions, first_updated_on, last_updated_on,
       first_v.a IS DISTINCT FROM last_v.a AS arrest_changed,
       first_v.d IS DISTINCT FROM last_v.d AS description_changed
FROM f
"""

_FIRST_VERSIONS_SQL = r"""
WITH first_rows AS (
    SELECT * FROM incident_reports
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on ASC) = 1
), first_timed AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
                   THEN try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') END AS event_time
    FROM first_rows
)
"""

LATE_REPORT_COUNTS_SQL = _FIRST_VERSIONS_SQL + """
SELECT CAST(year(event_time) AS INTEGER) AS year, count(*) AS incidents,
       count(*) FILTER (WHERE updated_on > event_time + INTERVAL 30 DAY) AS late_30d,
       count(*) FILTER (WHERE updated_on > event_time + INTERVAL 365 DAY) AS late_365d
FROM first_timed WHERE event_time IS NOT NULL GROUP BY 1
"""

SOURCE_YEAR_MISMATCH_SQL = with_populations("""
SELECT incident_id, source_year, year, source_year - year AS difference
FROM dated WHERE source_year IS NOT NULL AND source_year <> year
""")

UNMAPPED_TAXONOMY_VALUES_SQL = with_populations("""
SELECT 'offence' AS lookup, primary_type AS value, count(*) AS rows FROM current_rows c
WHERE NOT EXISTS (SELECT 1 FROM offence_categories o WHERE o.primary_type = c.primary_type) GROUP BY 2
UNION ALL
SELECT 'theft_tier', description, count(*) FROM current_rows c
WHERE primary_type = 'THEFT' AND NOT EXISTS (SELECT 1 FROM theft_tiers t WHERE t.description = c.description)
GROUP BY 2
UNION ALL
SELECT 'location', location_description, count(*) FROM current_rows c
WHERE NOT EXISTS (SELECT 1 FROM location_categories l WHERE l.location_description = c.location_description)
GROUP BY 2
""")

ROW_POPULATION_COUNTS_SQL = with_populations("""
SELECT 'feed_rows' AS population, (SELECT count(*) FROM incident_reports) AS rows
UNION ALL SELECT 'current_rows', (SELECT count(*) FROM current_rows)
UNION ALL SELECT 'dated_rows', (SELECT count(*) FROM dated)
UNION ALL SELECT 'model_rows', (SELECT count(*) FROM model)
UNION ALL SELECT 'located_rows', (SELECT count(*) FROM current_rows WHERE latitude IS NOT NULL
          AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude))
UNION ALL SELECT 'theft_rows', (SELECT count(*) FROM current_rows WHERE primary_type = 'THEFT')
UNION ALL SELECT 'high_tier_rows', (SELECT count(*) FROM current_rows c JOIN tiers t
          ON t.description = c.description WHERE t.tier = 'HIGH ENTITY THEFT')
""")

AREA_POINT_SUMMARY_SQL = with_populations("""
, located AS (
    SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude)
              AND NOT isnan(longitude) AS ok
    FROM current_rows WHERE area IS NOT NULL
)
SELECT area, count(*) AS incidents, count(*) FILTER (WHERE ok) AS located,
       avg(latitude) FILTER (WHERE ok) AS mean_latitude, avg(longitude) FILTER (WHERE ok) AS mean_longitude,
       min(latitude) FILTER (WHERE ok) AS min_latitude, max(latitude) FILTER (WHERE ok) AS max_latitude,
       min(longitude) FILTER (WHERE ok) AS min_longitude, max(longitude) FILTER (WHERE ok) AS max_longitude
FROM located GROUP BY area
""")
