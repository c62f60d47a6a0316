"""Every published version of each incident, with the time for which it was valid.

Versions are stored by delivery, each once.  When one was replaced is not
stored but read off its successor, so a version that arrives late takes its
place between those already there, and the order of deliveries does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.curated import read_written
from blotter.sources.tables import INCIDENT_COLUMNS, INCIDENT_SCHEMA

VERSION_KEY = ["incident_id", "updated_on"]


class VersionHistory:
    """Append-only table of incident versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def add(self, delivery: DataFrame, name: str) -> None:
        """Store the versions of one delivery; the same name again replaces that delivery."""
        versions = delivery.select(*INCIDENT_COLUMNS).dropDuplicates(VERSION_KEY)
        versions.write.mode("overwrite").parquet(f"{self.root}/delivery={name}")

    def versions(self) -> DataFrame:
        """Every version once, numbered from 1 per incident, with ``valid_from``, ``valid_to`` and ``is_current``.

        A version is valid from its publication to that of the next one;
        ``valid_to`` of the latest is null.
        """
        order = Window.partitionBy("incident_id").orderBy("updated_on")
        # Versions that came with several deliveries lie side by side in this order, so one shuffle does for all.
        repeated = (F.row_number().over(order) > 1) & F.lag("updated_on").over(order).eqNullSafe(F.col("updated_on"))
        stored = read_written(self.spark, self.root, INCIDENT_SCHEMA).withColumn("repeated", repeated).filter("NOT repeated")
        following = F.lead("updated_on").over(order)
        others = [c for c in INCIDENT_COLUMNS if c not in VERSION_KEY]
        return stored.select("incident_id", F.row_number().over(order).alias("version"), F.col("updated_on").alias("valid_from"),
                             following.alias("valid_to"), following.isNull().alias("is_current"), *others)

    def as_of(self, moment: Column) -> DataFrame:
        """The incidents as they were known at a moment: one row each, as the feed up to then gives."""
        known = self.versions().filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
        return known.withColumnRenamed("valid_from", "updated_on").select(*INCIDENT_COLUMNS)
