"""Streaming helpers: a log of what each micro-batch brought, and running a stream to its end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from blotter.operators.versions import latest_versions
from blotter.sources.curated import read_written


def run_available(stream_df: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a stream over everything available now, then stop (restartable from ``checkpoint``)."""
    query = (stream_df.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_logged(stream: DataFrame, workdir: str) -> DataFrame:
    """Run the stream and return the latest version of every incident it ever brought.

    Every micro-batch is merged per incident and written under its batch id,
    so a trigger costs the size of its batch and a replayed batch rewrites the
    same rows.  ``stream`` has ``incident_id``, ``updated_on`` and the narrow
    typed columns that the result needs.
    """
    log, schema = f"{workdir}/log", T.StructType(stream.schema.fields)

    def record(batch: DataFrame, batch_id: int) -> None:
        latest_versions(batch).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")

    run_available(stream, record, f"{workdir}/checkpoint")
    return latest_versions(read_written(stream.sparkSession, log, schema))
