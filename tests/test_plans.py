"""Physical plan shape: pruned scans, map-side merging, checked broadcasts, no Python in batch jobs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from blotter.plans import classify, distributions
from blotter.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(distributions.incidents_per_year(spark, small))
    scan = [line for line in text.split("\n") if "FileScan parquet" in line and "incident_reports" in line][0]
    schema = scan.split("ReadSchema: ")[1]
    for unused in ["block", "case_number", "latitude", "description", "district"]:
        assert unused not in schema


def test_merge_is_partially_aggregated_before_shuffle(spark, small):
    text = plan(distributions.incidents_per_year(spark, small))
    assert "partial_max_by" in text


def test_lookups_are_broadcast(spark, small):
    text = plan(distributions.category_mix_all_months(spark, small))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_a_lookup_beyond_the_threshold_is_not_broadcast(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        text = plan(distributions.category_mix_all_months(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" not in text and "SortMergeJoin" in text


def test_delivery_split_is_pushed_to_scan(spark, small):
    feed = Tables(spark, small).incidents()
    text = plan(feed.filter(F.col("updated_on") < F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")))
    assert "PushedFilters: [IsNotNull(updated_on), LessThan(updated_on" in text


def test_forest_is_fitted_in_small_parts(spark, small, monkeypatch):
    features = classify.staged_feature_rows(Tables(spark, small))
    parts = []
    monkeypatch.setattr(classify, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(classify, "forest_pipeline", lambda: SimpleNamespace(fit=parts.append))
    classify.fit_forest(features)
    sizes = [r["count"] for r in parts[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == features.filter("is_train").count() > 1000 and max(sizes) < 2 * 100
