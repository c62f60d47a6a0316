"""Publishing the tables that the dashboard shows, all from one state of the feed.

The feed is merged once and written as a narrow table of current rows; every
published table is computed from that, so their figures agree even while new
deliveries arrive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.populations import current_rows, dated_from_current, is_model_row, located_rows
from blotter.plans import classify, distributions, rates, regression, spatial
from blotter.session import checkpoint_root, materialize
from blotter.sources.releases import Releases
from blotter.sources.tables import Tables

SHOWN_COLUMNS = ["date_text", "primary_type", "description", "location_description", "arrest", "domestic", "district", "area",
                 "source_year", "latitude", "longitude"]


def dashboard_tables(current: DataFrame, t: Tables) -> dict[str, DataFrame]:
    """The eight published tables by name, from current rows and the lookups of ``t``."""
    dated = dated_from_current(current)
    points = located_rows(current).select("incident_id", "latitude", "longitude")
    features = materialize(classify.features_of(dated.filter(is_model_row()), t.offence_categories()), "arrest-features")
    scored, _ = classify.scores_of(features)
    return {
        "incidents_per_year": distributions.per_year(dated),
        "category_mix_all_months": distributions.category_mix(dated, t.offence_categories()),
        "domestic_split_all_areas": distributions.domestic_by_area(current),
        "theft_mix_all_areas": distributions.theft_tiers_by_area(current, t.theft_tiers()),
        "location_trend_all_areas": distributions.location_trend(dated, t.location_categories()),
        "income_regression": regression.fitted_points(rates.theft_panel_of(current, t)),
        "spatial_clusters": spatial.clusters_of(points)[0],
        "arrest_forest_points": located_rows(classify.prediction_rows(scored)),
    }


def manifest_of(written: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``rows`` and ``incidents`` of tables: the sum of that column, null where there is none."""
    def line(name: str, table: DataFrame) -> DataFrame:
        incidents = F.coalesce(F.sum("incidents"), F.lit(0)) if "incidents" in table.columns else F.lit(None)
        return table.agg(F.count("*").alias("rows"), incidents.cast("long").alias("incidents")).select(
            F.lit(name).alias("table_name"), "rows", "incidents")
    return reduce(DataFrame.union, [line(*item) for item in written.items()])


def publish_dashboard_tables(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Release all dashboard tables with a manifest, in place of the former release; returns the manifest.

    Readers open them with ``Releases(spark, output).read(table_name)``.
    ``output`` is by default the folder ``dashboard`` below the session's
    checkpoint folder.
    """
    t = Tables(spark, tables_dir)
    releases = Releases(spark, output or f"{checkpoint_root(spark)}/dashboard")
    current = materialize(current_rows(t.incidents(), SHOWN_COLUMNS), "current-incidents")
    tables = dashboard_tables(current, t)
    path = releases.prepare(tables)
    manifest = manifest_of({name: spark.read.parquet(f"{path}/{name}") for name in tables})
    manifest.coalesce(1).write.parquet(f"{path}/manifest")
    releases.release(path)
    return spark.read.parquet(f"{path}/manifest")
