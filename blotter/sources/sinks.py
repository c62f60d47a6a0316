"""Distributed writers for analysis results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_records(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One JSON object per row (column ``value``); null fields are left out."""
    return df.select(F.to_json(F.struct(*(columns or df.columns))).alias("value"))


def write_json_lines(df: DataFrame, path: str, columns: list[str] | None = None, compression: str = "gzip") -> None:
    """Write rows as a JSON-lines folder, one object per line, written in parallel by every task.

    Names and keys repeat in every line, so files are compressed; ``compression="none"`` writes plain text.
    """
    json_records(df, columns).write.mode("overwrite").text(path, compression=compression)
