"""Tables that are released together: readers see the last complete release, never a mixture.

A release is written to a folder of its own and listed once all its tables are
complete, by one small file.  A run that stops part-way therefore leaves the
former release in place.  Former releases stay readable for those who still
read them; expire them with the storage's own rules.  One writer at a time.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources.curated import read_written

RELEASE = T.StructType([T.StructField("path", T.StringType()), T.StructField("released_at", T.TimestampNTZType())])


class Releases:
    """The releases under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def prepare(self, tables: dict[str, DataFrame]) -> str:
        """Write the tables of a new release, unseen by readers, and return its path."""
        path = f"{self.root}/tables/{uuid.uuid4().hex}"
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")
        return path

    def release(self, path: str) -> None:
        """Show a prepared release to readers, in place of the former one."""
        row = (path, datetime.now(timezone.utc).replace(tzinfo=None))
        self.spark.createDataFrame([row], RELEASE).coalesce(1).write.mode("append").parquet(f"{self.root}/releases")

    def latest(self) -> str | None:
        """Path of the last release, if there is one."""
        listed = read_written(self.spark, f"{self.root}/releases", RELEASE)
        return listed.agg(F.max_by("path", "released_at").alias("path")).first()["path"]

    def read(self, name: str) -> DataFrame:
        """A table of the last release."""
        path = self.latest()
        if path is None:
            raise LookupError(f"nothing was released under {self.root}")
        return self.spark.read.parquet(f"{path}/{name}")
