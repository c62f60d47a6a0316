"""Typed access to the incident feed, the area profile and the three lookups.

All readers select columns *by name* and cast them to a fixed type, so a file
with extra, reordered or differently typed columns still yields the same
schema.  Parquet scans keep column pruning and filter pushdown because the
casts are plain projections over the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fifteen columns of one delivered version of an incident, in table order.
INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("block", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("arrest", T.BooleanType()),
        T.StructField("domestic", T.BooleanType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("area", T.IntegerType()),
        T.StructField("source_year", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("updated_on", T.TimestampNTZType()),
    ]
)
INCIDENT_COLUMNS = [f.name for f in INCIDENT_SCHEMA.fields]

# The area profile as delivered: every column is text, the first row describes the columns.
PROFILE_TEXT_COLUMNS = [
    "layer",
    "area_name",
    "geoid",
    "pop_2018_2022",
    "pop_2014_2018",
    "pop_2010_2014",
    "pop_2006_2010",
    "pci_2018_2022",
    "pci_2014_2018",
    "pci_2010_2014",
    "pci_2006_2010",
]

# Census windows of the profile, newest first, as they appear in column names.
CENSUS_WINDOWS = ["2018_2022", "2014_2018", "2010_2014", "2006_2010"]


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types."""
    cols: list[Column] = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.try_cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_incident_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw incident feed (Parquet) with the fixed fifteen-column schema."""
    return _typed(spark.read.parquet(path), INCIDENT_SCHEMA)


def read_area_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read the area profile as delivered, every column as text (description row kept)."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in PROFILE_TEXT_COLUMNS])


@dataclass(frozen=True)
class Tables:
    """The input tables of one dataset, found by name inside one folder.

    ``tables_dir`` holds ``incident_reports.parquet``, ``area_profiles.parquet``,
    ``offence_categories.parquet``, ``theft_tiers.parquet`` and
    ``location_categories.parquet``.
    """

    spark: SparkSession
    tables_dir: str

    def path(self, name: str) -> str:
        return f"{self.tables_dir.rstrip('/')}/{name}.parquet"

    def incidents(self) -> DataFrame:
        return read_incident_reports(self.spark, self.path("incident_reports"))

    def area_profiles(self) -> DataFrame:
        return read_area_profiles(self.spark, self.path("area_profiles"))

    def offence_categories(self) -> DataFrame:
        return self.spark.read.parquet(self.path("offence_categories")).select(
            F.col("primary_type").cast("string"),
            F.col("short_label").cast("string"),
            F.col("long_label").cast("string"),
        )

    def theft_tiers(self) -> DataFrame:
        return self.spark.read.parquet(self.path("theft_tiers")).select(
            F.col("description").cast("string"), F.col("tier").cast("string")
        )

    def location_categories(self) -> DataFrame:
        return self.spark.read.parquet(self.path("location_categories")).select(
            F.col("position").cast("int"),
            F.col("location_description").cast("string"),
            F.col("category").cast("string"),
        )
