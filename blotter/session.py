"""Session helpers: where durable scratch data lives, and how to pick it.

Jobs that cut lineage, keep streaming state or stage intermediate tables write
under the folder the cluster names in ``spark.checkpoint.dir`` (shared storage
such as HDFS or an object store).  Where that is unset they use the session's
warehouse, which is shared as well; never a machine's temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``, else one in the warehouse."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_intermediate").rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and return a DataFrame reading it.

    Used before iterative work (model fitting, several scoring passes) so the
    raw feed is scanned and merged once, later passes read a narrow columnar
    table, and a lost executor re-reads files instead of recomputing the
    lineage from the raw feed.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
