"""A stored copy of the incident table that follows complete downloads of its source.

Deliveries of the feed only add and revise incidents.  A complete download also
tells which ones the source has withdrawn: those that it no longer holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from blotter.operators.versions import latest_versions
from blotter.sources.releases import Releases
from blotter.sources.tables import INCIDENT_COLUMNS, INCIDENT_SCHEMA

TABLE = "incidents"


def digests(table: DataFrame, side: str) -> DataFrame:
    """``incident_id``, its ``updated_on`` and 128 bits of a digest over all columns, named after ``side``.

    Null differs from every value, and both zeros are one.
    """
    values = [(F.col(f.name) + F.lit(0.0)).alias(f.name) if f.dataType == DoubleType() else F.col(f.name) for f in INCIDENT_SCHEMA]
    text = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return table.select("incident_id", F.col("updated_on").alias(f"{side}_updated_on"), F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias(side))


def changes_between(stored: DataFrame, export: DataFrame) -> DataFrame:
    """What turns one incident table into another: ``incident_id``, ``change``, ``old_updated_on``, ``new_updated_on``.

    Both hold one row per incident.  ``change`` is ``inserted``, ``deleted`` or
    ``updated``, the last where any column differs; null equals null, NaN equals NaN.
    Rows are brought together by a digest of their columns, not whole.
    """
    old, new = digests(stored, "old"), digests(export, "new")
    same = (F.col("old") == F.col("new")) & F.col("old_updated_on").eqNullSafe(F.col("new_updated_on"))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(~same, "updated")
    return (old.join(new, "incident_id", "full").withColumn("change", change).filter("change IS NOT NULL")
            .select("incident_id", "change", "old_updated_on", "new_updated_on"))


class IncidentMirror:
    """The incident table under ``root``, replaced as a whole by each complete download."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.releases = Releases(spark, root)

    def current(self) -> DataFrame:
        """The stored table, one row per incident; empty before the first download."""
        if self.releases.latest() is None:
            return self.spark.createDataFrame([], INCIDENT_SCHEMA)
        return self.releases.read(TABLE)

    def sync(self, export: DataFrame) -> DataFrame:
        """Make the stored table equal to a complete download and return the changes this makes.

        Of several versions of an incident in the download, the latest counts.
        """
        before = self.current()
        path = self.releases.prepare({TABLE: latest_versions(export.select(*INCIDENT_COLUMNS))})
        changes_between(before, self.spark.read.parquet(f"{path}/{TABLE}")).write.parquet(f"{path}/changes")
        self.releases.release(path)
        return self.spark.read.parquet(f"{path}/changes")
