"""The incident feed as a stream of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sources.tables import INCIDENT_SCHEMA


def read_incident_stream(spark: SparkSession, path: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the incident files under ``path`` (a folder, or a glob such as ``.../incident_reports*.parquet``).

    Files are taken oldest first; ``max_files_per_trigger`` bounds the size of
    one micro-batch.
    """
    reader = spark.readStream.schema(INCIDENT_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def incident_table_stream(spark: SparkSession, tables_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a dataset folder's feed: ``incident_reports*.parquet``, each a file or a folder of files.

    The table may be one file, a folder written by Spark, or one file per
    delivery (``incident_reports-000.parquet``, ...); new deliveries are
    picked up by later triggers.
    """
    return read_incident_stream(spark, f"{tables_dir.rstrip('/')}/incident_reports*.parquet", max_files_per_trigger)
