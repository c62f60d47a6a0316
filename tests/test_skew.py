"""Hot keys: one incident's copies hold a third of the feed, one incident has hundreds
of revisions and one area dominates.  Results must stay exact."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from blotter.sources.tables import INCIDENT_COLUMNS, Tables


@pytest.fixture(scope="module")
def hot_tables(spark, small, tmp_path_factory):
    root = tmp_path_factory.mktemp("hot")
    for name in ["area_profiles", "offence_categories", "theft_tiers", "location_categories"]:
        shutil.copy(f"{small}/{name}.parquet", root / f"{name}.parquet")
    feed = Tables(spark, small).incidents()
    n = feed.count()
    first = feed.orderBy("incident_id", "updated_on").limit(1)
    # Re-deliveries of one row: with the older area-25 versions below doubling the feed, n + 200
    # copies make this one incident more than a third of all rows.
    copies = first.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(n + 200)))).select(*INCIDENT_COLUMNS)
    # Hundreds of later revisions of one incident, moving it between areas and arrest states.
    base = dt.datetime(2024, 6, 1)
    revisions = (first.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(300))))
                 .withColumn("updated_on", (F.lit(base) + F.make_dt_interval(F.lit(0), F.col("k").cast("int")))
                             .cast("timestamp_ntz"))
                 .withColumn("area", F.when(F.col("k") % 2 == 0, 25).otherwise(3))
                 .withColumn("arrest", F.col("k") % 3 == 0)
                 .select(*INCIDENT_COLUMNS))
    # One area holding a large share: every incident's copy moved to area 25 in an older version.
    old_area = (feed.withColumn("updated_on", F.col("updated_on") - F.expr("INTERVAL 1 DAYS"))
                .withColumn("area", F.lit(25)).select(*INCIDENT_COLUMNS))
    hot = feed.unionByName(copies).unionByName(revisions).unionByName(old_area)
    hot.repartition(6).write.parquet(str(root / "incident_reports.parquet"))
    return str(root)


def test_hot_feed_shape(spark, hot_tables, small):
    feed = Tables(spark, hot_tables).incidents()
    top = feed.groupBy("incident_id").count().orderBy(F.desc("count")).first()
    assert top["count"] * 3 >= feed.count()
