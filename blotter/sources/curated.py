"""The curated table of current incident versions: one Parquet folder per delivery.

Each delivery is merged to one row per incident and written to
``root/delivery=<name>`` with ``overwrite``, so applying it again changes
nothing, and an interrupted one is completed by applying it again.  Reading
merges the folders with the same "latest ``updated_on`` wins" rule, whatever
the order in which deliveries came; a table of one delivery is read as it is.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blotter.operators.versions import latest_versions
from blotter.sources.tables import INCIDENT_COLUMNS, INCIDENT_SCHEMA


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table under ``path``, empty if nothing was ever written there.

    Any other failure to read is raised: an unreadable table is not an empty one.
    """
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class IncidentStore:
    """Upsert-by-``incident_id`` table of current incident rows under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def apply(self, delivery: DataFrame, name: str) -> None:
        """Upsert one delivery (any rows of the feed) under a stable delivery name."""
        merged = latest_versions(delivery.select(*INCIDENT_COLUMNS))
        merged.write.mode("overwrite").parquet(f"{self.root}/delivery={name}")

    def current(self) -> DataFrame:
        """One row per incident: the latest version over all deliveries."""
        stored = read_written(self.spark, self.root, INCIDENT_SCHEMA)
        deliveries = {file.rsplit("/", 2)[-2] for file in stored.inputFiles()}
        return stored if len(deliveries) <= 1 else latest_versions(stored)
