"""What counts to expect: forecasts per area and month, and years whose late reports are still to come.

Monthly forecasts: the expected count of an area and month is a product: the area's level in
recent years, the calendar month's share of a year, and the yearly growth of the
whole city.  Counts of one area and month are small and noisy, so only the level
is the area's own; season and growth are learned from all areas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.populations import dated_rows, with_event_fields
from blotter.operators.versions import earliest_versions
from blotter.session import materialize
from blotter.sources.tables import Tables

FORECAST_YEAR = 2023
#: A year weighs this much of the one after it in an area's level.
FADING = 0.75
#: Growth is learned from this many years.
TREND_YEARS = 8


def forecast_months(counts: DataFrame, target: int) -> DataFrame:
    """``area``, ``month``, ``forecast`` for every area seen before ``target`` and all twelve months.

    ``counts`` has ``area``, ``year``, ``month`` and ``incidents``; only years
    before ``target`` are read.
    """
    past = counts.filter(F.col("year") < target)
    years = past.groupBy("year").agg(F.sum("incidents").alias("incidents"))
    first, slope = years.agg(F.min("year"), F.regr_slope(
        F.when(F.col("year") >= target - TREND_YEARS, F.log("incidents")), F.col("year").cast("double"))).first()
    growth = F.lit(float(slope or 0.0))
    # An area's years as they would count at the target year's level of the city, recent ones first.
    lag = F.lit(target) - F.col("year")
    weights = sum(FADING ** n for n in range(1, target - (first or target) + 1)) or 1.0
    level = past.groupBy("area").agg(
        (F.sum(F.col("incidents") * F.exp(growth * lag) * F.pow(F.lit(FADING), lag)) / weights).alias("level"))
    season = past.groupBy("month").agg(F.sum("incidents").alias("in_month"))
    total = past.agg(F.sum("incidents")).first()[0] or 1
    months = level.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return months.join(season, "month", "left").select(
        "area", "month", (F.col("level") * F.coalesce("in_month", F.lit(0)) / total).alias("forecast"))


def area_month_forecast(spark: SparkSession, tables_dir: str, target: int = FORECAST_YEAR) -> DataFrame:
    """Forecast per area and month of a year, next to what happened then and the year before."""
    rows = dated_rows(Tables(spark, tables_dir).incidents(), ["area", "year", "month"])
    counts = materialize(rows.groupBy("area", "year", "month").agg(F.count("*").alias("incidents")), "monthly-counts")
    known = counts.filter(F.col("year").isin(target, target - 1)).groupBy("area", "month").agg(
        F.sum(F.when(F.col("year") == target, F.col("incidents"))).alias("actual"),
        F.sum(F.when(F.col("year") < target, F.col("incidents"))).alias("previous"))
    return forecast_months(counts, target).join(known, ["area", "month"], "left").select(
        "area", "month", "forecast", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("actual", "previous")])


def expected_incidents_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents reported per year and how many there will be once late reports are in.

    Chain ladder: how much the count of earlier years grew from the k-th year
    after to the next tells what recent years still miss.  Each incident counts
    by its first version; the last year of publication counts only once it is over.
    """
    feed = Tables(spark, tables_dir).incidents().select("incident_id", "date_text", "updated_on")
    newest = feed.agg(F.year(F.max("updated_on"))).first()[0]
    last = (newest or 1) - 1
    published = F.year("updated_on")
    first = with_event_fields(earliest_versions(feed)).filter((F.col("year") <= last) & (published <= last))
    triangle = materialize(first.groupBy("year", F.greatest(published - F.col("year"), F.lit(0)).alias("lag"))
                           .agg(F.count("*").alias("incidents")), "reporting-triangle")
    oldest = triangle.agg(F.min("year")).first()[0] or last

    def steps(low, high):  # nothing where the range is empty
        return F.when(low <= high, F.sequence(low, high))

    known = triangle.withColumn("k", F.explode(steps(F.lit(1), F.lit(last) - F.col("year"))))
    below = F.sum(F.when(F.col("lag") < F.col("k"), F.col("incidents")))
    growth = known.groupBy("k").agg((F.sum(F.when(F.col("lag") <= F.col("k"), F.col("incidents"))) / below).alias("factor"))
    years = triangle.groupBy("year").agg(F.sum("incidents").alias("reported"))
    to_come = years.withColumn("k", F.explode_outer(steps(F.lit(last + 1) - F.col("year"), F.lit(last - oldest))))
    expected = F.col("reported") * F.col("growth")
    return (to_come.join(growth, "k", "left").groupBy("year", "reported").agg(F.product(F.coalesce("factor", F.lit(1.0))).alias("growth"))
            .select("year", "reported", expected.alias("expected"), (expected - F.col("reported")).alias("missing")))


EXPECTED_INCIDENTS_PER_YEAR_SQL = r"""
WITH firsts AS (
    SELECT *, CASE WHEN regexp_full_match(date_text, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
                   THEN year(try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p')) END AS y
    FROM incident_reports QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY updated_on) = 1
), newest AS (SELECT max(year(updated_on)) - 1 AS l FROM incident_reports),
triangle AS (
    SELECT CAST(y AS INTEGER) AS year, greatest(year(updated_on) - y, 0) AS lag, count(*) AS n
    FROM firsts, newest WHERE y <= l AND year(updated_on) <= l GROUP BY 1, 2
), ks AS (SELECT unnest(range(1, 200)) AS k),
factors AS (
    SELECT k, CASE WHEN coalesce(sum(n) FILTER (WHERE lag < k), 0) = 0 THEN 1
                   ELSE sum(n) FILTER (WHERE lag <= k) / sum(n) FILTER (WHERE lag < k) END AS f
    FROM ks, triangle, newest WHERE year <= l - k GROUP BY k
), years AS (SELECT year, CAST(sum(n) AS BIGINT) AS reported FROM triangle GROUP BY 1),
grown AS (
    SELECT year, reported, coalesce((SELECT product(f) FROM factors, newest WHERE k > l - y.year
                                     AND k <= l - (SELECT min(year) FROM years)), 1) AS g FROM years y
)
SELECT year, reported, reported * g AS expected, reported * g - reported AS missing FROM grown
"""
