"""Exact-match lookups of labels from small dimension tables.

Every lookup is a left join of the fact rows against a lookup table reduced
to one row per key, followed by a default for unmatched and null keys.
Matching is byte-exact: case, padding and Unicode form all count.

Whether the lookup is broadcast is left to Spark, which knows the size of its
file: a small one goes to every task, which makes the join immune to skew on the
fact side, and one that has grown is joined by shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(lookup: DataFrame, key: str, value: str, order: str | None = None) -> DataFrame:
    """Reduce a lookup to one row per key: the lowest ``order`` wins (any row when no order)."""
    if order is None:
        return lookup.groupBy(key).agg(F.min(value).alias(value))
    return lookup.groupBy(key).agg(F.min_by(value, order).alias(value))


def lookup_label(df: DataFrame, column: str, lookup: DataFrame, key: str, label: str,
                 output: str, default: str | None) -> DataFrame:
    """Add ``output`` = lookup ``label`` for an exact match of ``column``, else ``default``."""
    side = lookup.select(F.col(key).alias("_lk_key"), F.col(label).alias("_lk_label"))
    joined = df.join(side, df[column] == F.col("_lk_key"), "left")
    value = F.col("_lk_label") if default is None else F.coalesce(F.col("_lk_label"), F.lit(default))
    return joined.withColumn(output, value).drop("_lk_key", "_lk_label")


UNKNOWN_CATEGORY = "UNKNOWN"
NON_THEFT = "NON THEFT CRIME"
HIGH_TIER = "HIGH ENTITY THEFT"
LOW_TIER = "LOW ENTITY THEFT"
OTHER_LOCATION = "Other"


def with_offence_categories(df: DataFrame, categories: DataFrame, column: str = "primary_type",
                            short: str | None = "short_category",
                            long: str | None = "long_category") -> DataFrame:
    """Add short and/or long offence category labels (``UNKNOWN`` when unmatched or null)."""
    labels = categories.groupBy("primary_type").agg(
        F.min("short_label").alias("short_label"), F.min("long_label").alias("long_label"))
    cols = []
    if short:
        cols.append(F.col("short_label").alias("_oc_short"))
    if long:
        cols.append(F.col("long_label").alias("_oc_long"))
    side = labels.select(F.col("primary_type").alias("_oc_key"), *cols)
    joined = df.join(side, df[column] == F.col("_oc_key"), "left")
    if short:
        joined = joined.withColumn(short, F.coalesce(F.col("_oc_short"), F.lit(UNKNOWN_CATEGORY)))
    if long:
        joined = joined.withColumn(long, F.coalesce(F.col("_oc_long"), F.lit(UNKNOWN_CATEGORY)))
    return joined.drop("_oc_key", "_oc_short", "_oc_long")


def with_theft_tier(df: DataFrame, tiers: DataFrame, column: str = "description",
                    output: str = "tier") -> DataFrame:
    """Add the theft value tier of a sub-type description (``NON THEFT CRIME`` when unlisted or null)."""
    return lookup_label(df, column, first_per_key(tiers, "description", "tier"),
                        "description", "tier", output, NON_THEFT)


def with_location_category(df: DataFrame, locations: DataFrame, column: str = "location_description",
                           output: str = "location_category") -> DataFrame:
    """Add the place category; the entry with the lowest position wins, ``Other`` when unmatched."""
    first = first_per_key(locations, "location_description", "category", order="position")
    return lookup_label(df, column, first, "location_description", "category", output, OTHER_LOCATION)


def with_area_name(df: DataFrame, profile: DataFrame, column: str = "area",
                   output: str = "area_name") -> DataFrame:
    """Add the area's name from the typed profile (null when the area has no profile row)."""
    names = profile.groupBy("area").agg(F.min("area_name").alias("area_name"))
    return lookup_label(df, column, names, "area", "area_name", output, None)
