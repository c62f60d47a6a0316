"""Counting analyses for the dashboard: distributions by year, month, area,
offence category, theft tier and kind of place, with shares.

Every job is one scan of the feed (only the columns it needs), one version
merge (partial aggregation on ``incident_id``), broadcast lookups of checked
size, and one small aggregation; shares and ranks are computed over the
aggregated rows.  Parameter filters (area, month, place) run on current rows,
after the merge: a revision may move an incident between areas or change its
date, so filtering versions before the merge would count stale versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.labels import domestic_label
from blotter.functions.time import month_name
from blotter.operators.frames import slice_by
from blotter.operators.lookups import (
    with_area_name,
    with_location_category,
    with_offence_categories,
    with_theft_tier,
)
from blotter.operators.populations import current_rows, dated_rows, model_rows
from blotter.operators.ranking import top_k_per_group
from blotter.operators.shares import count_with_share, with_share
from blotter.plans.profiles import typed_profile
from blotter.plans.sql import with_populations
from blotter.sources.tables import Tables

# ---------------------------------------------------------------- building blocks


def per_year(dated: DataFrame) -> DataFrame:
    """Dated rows per parsed year with each year's share, ascending by year."""
    return count_with_share(dated, ["year"]).orderBy("year")


def category_mix(dated: DataFrame, categories: DataFrame) -> DataFrame:
    """Per (month, short category) counts with the share within each month."""
    rows = with_offence_categories(dated, categories, short="category", long=None)
    out = count_with_share(rows, ["month", "category"], within=["month"])
    return out.select("month", month_name("month").alias("month_name"), "category", "incidents", "share")


def domestic_by_area(current: DataFrame) -> DataFrame:
    return count_with_share(current, ["area", "domestic"], within=["area"])


def theft_tiers_by_area(current: DataFrame, tiers: DataFrame) -> DataFrame:
    thefts = current.filter(F.col("primary_type") == "THEFT")
    return count_with_share(with_theft_tier(thefts, tiers), ["area", "tier"], within=["area"])


def location_trend(dated: DataFrame, locations: DataFrame) -> DataFrame:
    rows = with_location_category(dated, locations)
    return count_with_share(rows, ["area", "location_category", "year"],
                            within=["area", "location_category"])


# ---------------------------------------------------------------- jobs


def incidents_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated incidents per year of their date text, with shares, ascending by year."""
    t = Tables(spark, tables_dir)
    return per_year(dated_rows(t.incidents(), ["year"]))


def category_mix_by_month(spark: SparkSession, tables_dir: str, month: int = 7) -> DataFrame:
    """Dated incidents of one calendar month (all years) per short offence category."""
    t = Tables(spark, tables_dir)
    rows = slice_by(dated_rows(t.incidents(), ["month", "primary_type"]), month=int(month))
    rows = with_offence_categories(rows, t.offence_categories(), short="category", long=None)
    return count_with_share(rows, ["category"])


def domestic_split_by_area(spark: SparkSession, tables_dir: str, area: int = 25) -> DataFrame:
    """Current incidents of one area by domestic flag; a null flag is its own group."""
    t = Tables(spark, tables_dir)
    rows = slice_by(current_rows(t.incidents(), ["area", "domestic"]), area=int(area))
    return count_with_share(rows, ["domestic"])


def theft_mix_by_area(spark: SparkSession, tables_dir: str, area: int = 25) -> DataFrame:
    """Thefts (primary type exactly ``THEFT``) of one area by value tier.

    ``NON THEFT CRIME`` here means a theft whose description is unlisted or null.
    """
    t = Tables(spark, tables_dir)
    rows = slice_by(current_rows(t.incidents(), ["area", "primary_type", "description"]),
                    area=int(area), primary_type="THEFT")
    return count_with_share(with_theft_tier(rows, t.theft_tiers()), ["tier"])


def location_trend_by_area(spark: SparkSession, tables_dir: str, area: int = 25,
                           category: str = "Street") -> DataFrame:
    """Yearly dated incidents of one area at one kind of place, ascending by year."""
    t = Tables(spark, tables_dir)
    rows = slice_by(dated_rows(t.incidents(), ["area", "year", "location_description"]), area=int(area))
    rows = slice_by(with_location_category(rows, t.location_categories()), location_category=category)
    return count_with_share(rows, ["year"]).orderBy("year")


def domestic_split_labelled(spark: SparkSession, tables_dir: str, area: int = 25) -> DataFrame:
    """Domestic split of one area with display labels and the area's name."""
    t = Tables(spark, tables_dir)
    rows = slice_by(current_rows(t.incidents(), ["area", "domestic"]), area=int(area))
    rows = rows.withColumn("label", domestic_label("domestic"))
    counts = count_with_share(rows, ["label", "area"])
    named = with_area_name(counts, typed_profile(t.area_profiles()))
    return named.select("label", "area", "area_name", "incidents", "share")


def category_mix_all_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short category mix for every calendar month, with English month names."""
    t = Tables(spark, tables_dir)
    return category_mix(dated_rows(t.incidents(), ["month", "primary_type"]), t.offence_categories())


def domestic_split_all_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domestic flag counts for every area (null area and null flag are groups)."""
    t = Tables(spark, tables_dir)
    return domestic_by_area(current_rows(t.incidents(), ["area", "domestic"]))


def theft_mix_all_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Theft tier counts for every area (a null area is a group)."""
    t = Tables(spark, tables_dir)
    cur = current_rows(t.incidents(), ["area", "primary_type", "description"])
    return theft_tiers_by_area(cur, t.theft_tiers())


def location_trend_all_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly dated counts for every (area, kind of place)."""
    t = Tables(spark, tables_dir)
    return location_trend(dated_rows(t.incidents(), ["area", "year", "location_description"]),
                          t.location_categories())


def month_of_year_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated incidents per calendar month across all years, with names and shares."""
    t = Tables(spark, tables_dir)
    out = count_with_share(dated_rows(t.incidents(), ["month"]), ["month"])
    return out.select("month", month_name("month").alias("month_name"), "incidents", "share").orderBy("month")


def hour_of_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated incidents per hour of day (0-23) with shares and arrest rates."""
    t = Tables(spark, tables_dir)
    counts = (dated_rows(t.incidents(), ["hour", "arrest"]).groupBy("hour")
              .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("arrest")).alias("arrests")))
    out = with_share(counts)
    return out.select("hour", "incidents", "share",
                      (F.col("arrests") / F.col("incidents")).alias("arrest_rate")).orderBy("hour")


def incidents_per_year_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly dated counts per long offence category with the share of the year."""
    t = Tables(spark, tables_dir)
    rows = with_offence_categories(dated_rows(t.incidents(), ["year", "primary_type"]), t.offence_categories(),
                                   short=None, long="category")
    return count_with_share(rows, ["year", "category"], within=["year"])


def _arrest_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("arrest")).alias("arrests"))
            .withColumn("arrest_rate", F.col("arrests") / F.col("incidents")))


def arrest_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest rate of dated incidents per long offence category."""
    t = Tables(spark, tables_dir)
    rows = with_offence_categories(dated_rows(t.incidents(), ["primary_type", "arrest"]), t.offence_categories(),
                                   short=None, long="category")
    return _arrest_counts(rows, ["category"])


def arrest_rate_by_area_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest rate of dated incidents per (area, parsed year)."""
    t = Tables(spark, tables_dir)
    return _arrest_counts(dated_rows(t.incidents(), ["area", "year", "arrest"]), ["area", "year"])


def arrest_rate_by_location_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrest rate of dated incidents per kind of place (``Other`` for unlisted or missing places)."""
    t = Tables(spark, tables_dir)
    rows = with_location_category(dated_rows(t.incidents(), ["location_description", "arrest"]),
                                  t.location_categories())
    return _arrest_counts(rows, ["location_category"])


def domestic_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed year: domestic, not domestic and unknown counts, and the domestic share of known flags."""
    t = Tables(spark, tables_dir)
    out = (dated_rows(t.incidents(), ["year", "domestic"]).groupBy("year")
           .agg(F.count(F.lit(1)).alias("incidents"),
                F.count_if(F.col("domestic")).alias("domestic"),
                F.count_if(~F.col("domestic")).alias("not_domestic"),
                F.count_if(F.col("domestic").isNull()).alias("unknown")))
    known = F.col("domestic") + F.col("not_domestic")
    return out.withColumn("domestic_share", F.when(known > 0, F.col("domestic") / known))


def year_over_year_change_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated incidents per (area, year) against the same area's previous calendar year.

    The previous year is found by an equi-join of the aggregate on
    ``(area, year - 1)`` rather than ``lag``, so a gap year counts as zero.
    Both sides are aggregates (a few rows per area), so the join is cheap.
    """
    t = Tables(spark, tables_dir)
    counts = dated_rows(t.incidents(), ["area", "year"]).groupBy("area", "year").agg(F.count(F.lit(1)).alias("incidents"))
    prev = counts.select(F.col("area").alias("p_area"), (F.col("year") + 1).alias("p_year"),
                         F.col("incidents").alias("previous"))
    out = counts.join(prev, (counts.area == prev.p_area) & (counts.year == prev.p_year), "left")
    previous = F.coalesce(F.col("previous"), F.lit(0)).cast("bigint")
    return out.select(
        "area", "year", "incidents", previous.alias("previous"),
        (F.col("incidents") - previous).alias("change"),
        F.when(previous != 0, (F.col("incidents") - previous) / previous).alias("change_ratio"))


def district_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly counts and arrests of model rows per police district."""
    t = Tables(spark, tables_dir)
    return (model_rows(t.incidents(), ["district", "year", "arrest"]).groupBy("district", "year")
            .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("arrest")).alias("arrests")))


def incident_count_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated counts for all 16 groupings of (year, area, short category, location category).

    Rows are first counted at the finest grain (one aggregation with partial
    combining), and only those counts -- at most years x areas x categories x
    places rows, independent of the feed's size -- go through ``cube``'s
    16-fold expansion, so no raw row is ever copied 16 times.
    """
    t = Tables(spark, tables_dir)
    dims = ["year", "area", "category", "location_category"]
    rows = with_offence_categories(dated_rows(t.incidents(), ["year", "area", "primary_type", "location_description"]),
                                   t.offence_categories(), short="category", long=None)
    rows = with_location_category(rows, t.location_categories())
    finest = rows.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"))
    cube = finest.cube(*dims).agg(F.sum("n").cast("bigint").alias("incidents"),
                                  F.grouping_id(*dims).alias("_gid"))
    # grouping_id puts the first dimension in the highest bit; the level puts it in the lowest.
    gid = F.col("_gid")
    level = sum((F.shiftright(gid, 3 - i) % 2) * (1 << i) for i in range(4))
    return cube.select(*dims, level.cast("int").alias("level"), "incidents")


def top_location_descriptions(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` most frequent exact place descriptions per area.

    Counts are aggregated first (partial aggregation absorbs hot areas), then
    ranked with an exact two-stage top-k, so an area with very many distinct
    descriptions is never sorted in a single task.
    """
    t = Tables(spark, tables_dir)
    rows = current_rows(t.incidents(), ["area", "location_description"]).filter(
        F.col("area").isNotNull() & F.col("location_description").isNotNull())
    counts = rows.groupBy("area", "location_description").agg(F.count(F.lit(1)).alias("incidents"))
    ranked = top_k_per_group(counts, ["area"], [F.desc("incidents"), F.asc("location_description")], top,
                             bucket_on=["location_description"])
    return ranked.select("area", F.col("rank").cast("int"), "location_description", "incidents")


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)

INCIDENTS_PER_YEAR_SQL = with_populations("""
SELECT year, count(*) AS incidents, count(*) / sum(count(*)) OVER () AS share
FROM dated GROUP BY year ORDER BY year
""")

CATEGORY_MIX_BY_MONTH_SQL = with_populations("""
SELECT coalesce(o.short_label, 'UNKNOWN') AS category, count(*) AS incidents,
       count(*) / sum(count(*)) OVER () AS share
FROM dated d LEFT JOIN offence o ON o.primary_type = d.primary_type
WHERE d.month = 7 GROUP BY 1
""")

DOMESTIC_SPLIT_BY_AREA_SQL = with_populations("""
SELECT domestic, count(*) AS incidents, count(*) / sum(count(*)) OVER () AS share
FROM current_rows WHERE area = 25 GROUP BY domestic
""")

THEFT_MIX_BY_AREA_SQL = with_populations("""
SELECT coalesce(t.tier, 'NON THEFT CRIME') AS tier, count(*) AS incidents,
       count(*) / sum(count(*)) OVER () AS share
FROM current_rows c LEFT JOIN tiers t ON t.description = c.description
WHERE c.area = 25 AND c.primary_type = 'THEFT' GROUP BY 1
""")

LOCATION_TREND_BY_AREA_SQL = with_populations("""
SELECT year, count(*) AS incidents, count(*) / sum(count(*)) OVER () AS share
FROM dated d LEFT JOIN places p ON p.location_description = d.location_description
WHERE d.area = 25 AND coalesce(p.category, 'Other') = 'Street'
GROUP BY year ORDER BY year
""")

DOMESTIC_SPLIT_LABELLED_SQL = with_populations("""
SELECT CASE WHEN c.domestic THEN 'Domestic' ELSE 'Non-domestic' END AS label, c.area,
       (SELECT min(area_name) FROM profile p WHERE p.area = c.area) AS area_name,
       count(*) AS incidents, count(*) / sum(count(*)) OVER () AS share
FROM current_rows c WHERE c.area = 25 GROUP BY 1, 2
""")

CATEGORY_MIX_ALL_MONTHS_SQL = with_populations("""
SELECT d.month, strftime(make_date(2000, d.month, 1), '%B') AS month_name,
       coalesce(o.short_label, 'UNKNOWN') AS category, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY d.month) AS share
FROM dated d LEFT JOIN offence o ON o.primary_type = d.primary_type
GROUP BY 1, 2, 3
""")

DOMESTIC_SPLIT_ALL_AREAS_SQL = with_populations("""
SELECT area, domestic, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY area) AS share
FROM current_rows GROUP BY area, domestic
""")

THEFT_MIX_ALL_AREAS_SQL = with_populations("""
SELECT c.area, coalesce(t.tier, 'NON THEFT CRIME') AS tier, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY c.area) AS share
FROM current_rows c LEFT JOIN tiers t ON t.description = c.description
WHERE c.primary_type = 'THEFT' GROUP BY 1, 2
""")

LOCATION_TREND_ALL_AREAS_SQL = with_populations("""
SELECT d.area, coalesce(p.category, 'Other') AS location_category, d.year, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY d.area, coalesce(p.category, 'Other')) AS share
FROM dated d LEFT JOIN places p ON p.location_description = d.location_description
GROUP BY 1, 2, 3
""")

MONTH_OF_YEAR_PROFILE_SQL = with_populations("""
SELECT month, strftime(make_date(2000, month, 1), '%B') AS month_name, count(*) AS incidents,
       count(*) / sum(count(*)) OVER () AS share
FROM dated GROUP BY 1, 2 ORDER BY 1
""")

HOUR_OF_DAY_PROFILE_SQL = with_populations("""
SELECT hour, count(*) AS incidents, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (WHERE arrest) / count(*) AS arrest_rate
FROM dated GROUP BY hour ORDER BY hour
""")

INCIDENTS_PER_YEAR_BY_CATEGORY_SQL = with_populations("""
SELECT d.year, coalesce(o.long_label, 'UNKNOWN') AS category, count(*) AS incidents,
       count(*) / sum(count(*)) OVER (PARTITION BY d.year) AS share
FROM dated d LEFT JOIN offence o ON o.primary_type = d.primary_type
GROUP BY 1, 2
""")

ARREST_RATE_BY_CATEGORY_SQL = with_populations("""
SELECT coalesce(o.long_label, 'UNKNOWN') AS category, count(*) AS incidents,
       count(*) FILTER (WHERE d.arrest) AS arrests,
       count(*) FILTER (WHERE d.arrest) / count(*) AS arrest_rate
FROM dated d LEFT JOIN offence o ON o.primary_type = d.primary_type
GROUP BY 1
""")

ARREST_RATE_BY_AREA_YEAR_SQL = with_populations("""
SELECT area, year, count(*) AS incidents, count(*) FILTER (WHERE arrest) AS arrests,
       count(*) FILTER (WHERE arrest) / count(*) AS arrest_rate
FROM dated GROUP BY area, year
""")

ARREST_RATE_BY_LOCATION_CATEGORY_SQL = with_populations("""
SELECT coalesce(p.category, 'Other') AS location_category, count(*) AS incidents,
       count(*) FILTER (WHERE d.arrest) AS arrests,
       count(*) FILTER (WHERE d.arrest) / count(*) AS arrest_rate
FROM dated d LEFT JOIN places p ON p.location_description = d.location_description
GROUP BY 1
""")

DOMESTIC_SHARE_BY_YEAR_SQL = with_populations("""
SELECT year, count(*) AS incidents,
       count(*) FILTER (WHERE domestic) AS domestic,
       count(*) FILTER (WHERE NOT domestic) AS not_domestic,
       count(*) FILTER (WHERE domestic IS NULL) AS unknown,
       CASE WHEN count(domestic) > 0
            THEN count(*) FILTER (WHERE domestic) / count(domestic) END AS domestic_share
FROM dated GROUP BY year
""")

YEAR_OVER_YEAR_CHANGE_BY_AREA_SQL = with_populations("""
, counts AS (SELECT area, year, count(*) AS incidents FROM dated GROUP BY area, year)
SELECT c.area, c.year, c.incidents, coalesce(p.incidents, 0) AS previous,
       c.incidents - coalesce(p.incidents, 0) AS change,
       CASE WHEN coalesce(p.incidents, 0) <> 0
            THEN (c.incidents - p.incidents) / p.incidents END AS change_ratio
FROM counts c LEFT JOIN counts p ON p.area = c.area AND p.year = c.year - 1
""")

DISTRICT_YEAR_COUNTS_SQL = with_populations("""
SELECT district, year, count(*) AS incidents, count(*) FILTER (WHERE arrest) AS arrests
FROM model GROUP BY district, year
""")

INCIDENT_COUNT_CUBE_SQL = with_populations("""
SELECT d.year, d.area, coalesce(o.short_label, 'UNKNOWN') AS category,
       coalesce(p.category, 'Other') AS location_category,
       CAST(GROUPING(d.year) + 2 * GROUPING(d.area)
            + 4 * GROUPING(coalesce(o.short_label, 'UNKNOWN'))
            + 8 * GROUPING(coalesce(p.category, 'Other')) AS INTEGER) AS level,
       count(*) AS incidents
FROM dated d
LEFT JOIN offence o ON o.primary_type = d.primary_type
LEFT JOIN places p ON p.location_description = d.location_description
GROUP BY CUBE (d.year, d.area, coalesce(o.short_label, 'UNKNOWN'), coalesce(p.category, 'Other'))
""")

TOP_LOCATION_DESCRIPTIONS_SQL = with_populations("""
, counts AS (
    SELECT area, location_description, count(*) AS incidents FROM current_rows
    WHERE area IS NOT NULL AND location_description IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY incidents DESC,
                                 location_description ASC) AS rank
    FROM counts
)
SELECT area, CAST(rank AS INTEGER) AS rank, location_description, incidents FROM ranked WHERE rank <= 5
""")
