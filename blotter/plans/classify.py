"""Arrest classification: predict whether an incident led to an arrest from its
area, month and long offence category.

Model rows are merged, labelled and split once, then written as a narrow
Parquet table under the checkpoint root (:func:`blotter.session.materialize`),
so every fitting and scoring pass reads that table instead of re-merging the
feed.  The split is a hash of ``incident_id`` (seed 12345, 80% train), so it is
identical under any partitioning.  Models are MLlib pipelines
(``StringIndexer`` -> ``VectorAssembler`` -> classifier); fitting and scoring
are distributed, and the category index is fitted on training rows only, an
unseen category taking the next index.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.geo import map_cell
from blotter.functions.labels import binary_label, prediction_status
from blotter.functions.split import DEFAULT_SEED, is_train
from blotter.operators.lookups import with_offence_categories
from blotter.operators.frames import cap_rows, in_small_parts, require_present
from blotter.operators.metrics import confusion_counts, roc_auc
from blotter.operators.populations import model_rows
from blotter.plans.sql import with_populations
from blotter.session import checkpoint_root, materialize, scratch_path
from blotter.sources.curated import read_written
from blotter.sources.tables import Tables

log = logging.getLogger(__name__)

FEATURES = ["area", "month", "category_index"]
FEATURE_NAMES = ["area", "month", "category"]
FOREST_TREES = 3
FOREST_DEPTH = 5
FOREST_BINS = 32
FOREST_SEED = DEFAULT_SEED
#: Fitting a forest holds training rows in memory by task, in ten times the room they have in a file.
ROWS_PER_TASK = 500_000
LOGISTIC_ITERATIONS = 100
SAMPLE_ROWS = 500

SAVED_FOREST = T.StructType([T.StructField("tables_dir", T.StringType()), T.StructField("path", T.StringType()),
                             T.StructField("saved_at", T.TimestampNTZType())])


def feature_rows(t: Tables, seed: int = DEFAULT_SEED) -> DataFrame:
    """Model rows with area, month, long category, arrest, label, split flag and coordinates."""
    rows = model_rows(t.incidents(), ["area", "month", "primary_type", "arrest", "latitude", "longitude"])
    return features_of(rows, t.offence_categories(), seed)


def features_of(model: DataFrame, categories: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    rows = with_offence_categories(model, categories, short=None, long="category")
    return rows.select(
        "incident_id", "area", "month", "category", "arrest",
        binary_label("arrest").alias("label"),
        is_train("incident_id", seed).alias("is_train"), "latitude", "longitude")


def staged_feature_rows(t: Tables) -> DataFrame:
    return materialize(feature_rows(t), "arrest-features")


def _indexer() -> StringIndexer:
    return StringIndexer(inputCol="category", outputCol="category_index",
                         stringOrderType="frequencyDesc", handleInvalid="keep")


def forest_pipeline(seed: int = FOREST_SEED) -> Pipeline:
    # On a 0/1 label variance ranks splits as Gini impurity does, and leaves keep their arrest rates.
    forest = RandomForestRegressor(labelCol="label", featuresCol="features", numTrees=FOREST_TREES,
                                    maxDepth=FOREST_DEPTH, maxBins=FOREST_BINS, impurity="variance",
                                    featureSubsetStrategy="all", seed=seed)
    return Pipeline(stages=[_indexer(), VectorAssembler(inputCols=FEATURES, outputCol="features"), forest])


def logistic_pipeline() -> Pipeline:
    logistic = LogisticRegression(labelCol="label", featuresCol="features", maxIter=LOGISTIC_ITERATIONS,
                                  regParam=0.0, elasticNetParam=0.0, fitIntercept=True, family="binomial")
    return Pipeline(stages=[_indexer(), VectorAssembler(inputCols=FEATURES, outputCol="features"), logistic])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted pipeline; add ``probability`` of arrest and ``prediction`` = probability > 0.5."""
    scored = model.transform(rows)
    probability = vector_to_array("probability")[1] if "probability" in scored.columns else F.col("prediction")
    scored = (scored.withColumn("_p", probability)
                    .drop("features", "rawPrediction", "prediction", "probability"))
    return (scored.withColumnRenamed("_p", "probability")
                  .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))


def fit_forest(features: DataFrame) -> PipelineModel:
    training = features.filter(F.col("is_train")).select("incident_id", "area", "month", "category", "label")
    return forest_pipeline().fit(in_small_parts(training, ROWS_PER_TASK, "incident_id"))


def fit_logistic(features: DataFrame) -> PipelineModel:
    return logistic_pipeline().fit(features.filter(F.col("is_train")))


def forest_test_scores(t: Tables) -> tuple[DataFrame, PipelineModel]:
    return scores_of(staged_feature_rows(t))


def scores_of(features: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Test rows scored by a forest fitted on the training rows."""
    model = fit_forest(features)
    scored = score(model, features.filter(~F.col("is_train")))
    return scored, model


def with_status(scored: DataFrame) -> DataFrame:
    return scored.withColumn("status", prediction_status("label", "prediction"))


def prediction_rows(scored: DataFrame) -> DataFrame:
    return with_status(scored).select("incident_id", "category", "arrest", "label", "prediction",
                                      "probability", "latitude", "longitude", "status")


# ---------------------------------------------------------------- jobs


def arrest_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows prepared for the arrest classifiers, with the seeded train/test flag."""
    return feature_rows(Tables(spark, tables_dir))


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long categories numbered by descending training frequency (ties by category text)."""
    train = feature_rows(Tables(spark, tables_dir)).filter(F.col("is_train"))
    counts = train.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    # One row per category: the ranking window spans a handful of rows.
    order = Window.orderBy(F.desc("rows"), F.asc("category"))
    return counts.withColumn("category_index", (F.row_number().over(order) - 1).cast("int"))


def arrest_forest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the three-tree forest on training rows and score every test row."""
    scored, _ = forest_test_scores(Tables(spark, tables_dir))
    log.info("arrest forest: test AUC %s", roc_auc(scored))
    return prediction_rows(scored)


def arrest_logistic_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the unregularised logistic regression on training rows and score every test row."""
    features = staged_feature_rows(Tables(spark, tables_dir))
    scored = score(fit_logistic(features), features.filter(~F.col("is_train")))
    return scored.select("incident_id", "area", "month", "category", "arrest", "prediction", "probability")


def arrest_model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact test ROC AUC of both classifiers, with test-set sizes."""
    features = staged_feature_rows(Tables(spark, tables_dir))
    test = features.filter(~F.col("is_train"))
    sizes = test.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("arrest")).alias("positives"))
    aucs = {
        "forest": roc_auc(score(fit_forest(features), test)),
        "logistic": roc_auc(score(fit_logistic(features), test)),
    }
    values = ", ".join(f"'{m}', CAST({'NULL' if a is None else repr(a)} AS DOUBLE)" for m, a in aucs.items())
    return sizes.selectExpr("test_rows", "positives", f"stack(2, {values}) AS (model, auc)") \
        .select("model", "test_rows", "positives", "auc")


def forest_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity-based importance of area, month and category in the fitted forest."""
    features = staged_feature_rows(Tables(spark, tables_dir))
    forest = fit_forest(features).stages[-1]
    weights = forest.featureImportances.toArray().tolist()
    # Three numbers from the fitted model, attached to the training-set size they came from.
    values = ", ".join(f"'{n}', CAST({w!r} AS DOUBLE)" for n, w in zip(FEATURE_NAMES, weights))
    base = features.filter(F.col("is_train")).agg(F.count(F.lit(1)).alias("_n"))
    return base.selectExpr(f"stack({len(FEATURE_NAMES)}, {values}) AS (feature, importance)")


def arrest_prediction_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest predictions per (long category, prediction) on the test rows."""
    scored, _ = forest_test_scores(Tables(spark, tables_dir))
    return scored.groupBy("category", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def arrest_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six confusion counts of the forest over the whole test set."""
    scored, _ = forest_test_scores(Tables(spark, tables_dir))
    return confusion_counts(scored)


def baseline_scores(features: DataFrame) -> DataFrame:
    """Score test rows by their category's training arrest rate (overall rate for unseen categories)."""
    train = features.filter(F.col("is_train"))
    rates = train.groupBy("category").agg(F.avg("label").alias("_rate"))
    overall = train.agg(F.avg("label").alias("r")).first()["r"]  # one number
    test = features.filter(~F.col("is_train"))
    test = test.join(rates, "category", "left")
    s = F.coalesce(F.col("_rate"), F.lit(overall).cast("double"))
    return test.withColumn("probability", s).withColumn("prediction", F.when(s > 0.5, 1.0).otherwise(0.0))


def arrest_rate_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category training arrest rate as a score: exact AUC and confusion counts on the test rows."""
    scored = baseline_scores(staged_feature_rows(Tables(spark, tables_dir)))
    auc = roc_auc(scored)
    l, p = F.col("label"), F.col("prediction")
    return scored.agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("arrest")).alias("positives"),
        F.lit(auc).cast("double").alias("auc"),
        F.count_if((l == 1.0) & (p == 1.0)).alias("true_positive"),
        F.count_if((l == 0.0) & (p == 0.0)).alias("true_negative"),
        F.count_if((l == 0.0) & (p == 1.0)).alias("false_positive"),
        F.count_if((l == 1.0) & (p == 0.0)).alias("false_negative"))


def _saved_forests(spark: SparkSession) -> str:
    """The table that lists saved forests, at a place that training and scoring jobs know."""
    return f"{checkpoint_root(spark)}/arrest-forests"


def saved_forest(spark: SparkSession, tables_dir: str) -> str | None:
    """Path of the newest forest saved for a dataset folder, if there is one."""
    listed = read_written(spark, _saved_forests(spark), SAVED_FOREST).filter(F.col("tables_dir") == tables_dir)
    newest = listed.agg(F.max_by("path", "saved_at").alias("path")).first()
    return newest["path"]


def train_arrest_forest_model(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Fit the forest once and save the pipeline; returns test scores from the reloaded model.

    Scoring jobs load the saved ``PipelineModel`` instead of refitting.  Every
    model gets a folder of its own and is listed once it is complete, so nobody
    reads half of one.
    """
    path = output.rstrip("/") if output else scratch_path(spark, "arrest-forest-model")
    features = staged_feature_rows(Tables(spark, tables_dir))
    fit_forest(features).write().overwrite().save(path)
    row = (tables_dir, path, datetime.now(timezone.utc).replace(tzinfo=None))
    spark.createDataFrame([row], SAVED_FOREST).coalesce(1).write.mode("append").parquet(_saved_forests(spark))
    scored = score(PipelineModel.load(path), features.filter(~F.col("is_train")))
    return with_status(scored).select("incident_id", "category", "label", "prediction", "probability",
                                      "status", F.lit(path).alias("model_path"))


def arrest_forest_scores_from_saved_model(spark: SparkSession, tables_dir: str,
                                          model_path: str | None = None) -> DataFrame:
    """Score every test row with the saved forest, the newest one unless a path names another.

    Only where none is saved for this dataset yet, one is trained first.
    """
    path = model_path or saved_forest(spark, tables_dir)
    if path is None:
        train_arrest_forest_model(spark, tables_dir)
        path = saved_forest(spark, tables_dir)
    test = feature_rows(Tables(spark, tables_dir)).filter(~F.col("is_train"))
    return score(PipelineModel.load(path), test).select(
        "incident_id", "area", "month", "category", "arrest", "label", "prediction", "probability", "latitude", "longitude")


def arrest_forest_sample(spark: SparkSession, tables_dir: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """The located test predictions with the lowest incident ids (a top-k report)."""
    scored = arrest_forest_predictions(spark, tables_dir)
    located = require_present(scored, ["latitude", "longitude"])
    return cap_rows(located, rows, "incident_id").select(
        "incident_id", "category", "arrest", "label", "prediction", "longitude", "latitude")


def classification_map_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located test points per street-zoom map cell, separately for correct and wrong forest predictions."""
    scored = with_status(forest_test_scores(Tables(spark, tables_dir))[0])
    located = scored.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                            & ~F.isnan("latitude") & ~F.isnan("longitude"))
    cx, cy = map_cell("latitude", "longitude")
    return (located.withColumn("outcome", F.when(F.col("status") == 1, "correct").otherwise("wrong"))
            .groupBy("outcome", cx.alias("cell_x"), cy.alias("cell_y"))
            .agg(F.count(F.lit(1)).alias("points"), F.avg("latitude").alias("mean_latitude"),
                 F.avg("longitude").alias("mean_longitude")))


# ---------------------------------------------------------------- the same results stated in SQL (DuckDB)

_FEATURES_CTE = """
, features AS (
    SELECT m.incident_id, m.area, m.month, coalesce(o.long_label, 'UNKNOWN') AS category, m.arrest,
           CASE WHEN m.arrest THEN 1.0 ELSE 0.0 END AS label,
           CAST(('0x' || substr(md5('12345:' || CAST(m.incident_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80
               AS is_train,
           m.latitude, m.longitude
    FROM model m LEFT JOIN offence o ON o.primary_type = m.primary_type
)
"""

ARREST_FEATURE_ROWS_SQL = with_populations(_FEATURES_CTE + "SELECT * FROM features")

CATEGORY_INDEX_SQL = with_populations(_FEATURES_CTE + """
SELECT category, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category ASC) - 1 AS INTEGER) AS category_index
FROM features WHERE is_train GROUP BY category
""")

ARREST_RATE_BASELINE_SQL = with_populations(_FEATURES_CTE + """
, rates AS (SELECT category, avg(label) AS rate FROM features WHERE is_train GROUP BY category)
, overall AS (SELECT avg(label) AS rate FROM features WHERE is_train)
, scored AS (
    SELECT f.label, f.arrest, coalesce(r.rate, (SELECT rate FROM overall)) AS s
    FROM features f LEFT JOIN rates r ON r.category = f.category WHERE NOT f.is_train
)
, by_score AS (
    SELECT s, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM scored GROUP BY s
)
, ranked AS (
    SELECT s, pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS neg_below
    FROM by_score
)
SELECT (SELECT count(*) FROM scored) AS test_rows,
       (SELECT count(*) FILTER (WHERE arrest) FROM scored) AS positives,
       (SELECT sum(pos * (neg_below + 0.5 * neg)) FROM ranked)
           / ((SELECT sum(pos) FROM ranked) * (SELECT sum(neg) FROM ranked)) AS auc,
       (SELECT count(*) FILTER (WHERE label = 1 AND s > 0.5) FROM scored) AS true_positive,
       (SELECT count(*) FILTER (WHERE label = 0 AND NOT s > 0.5) FROM scored) AS true_negative,
       (SELECT count(*) FILTER (WHERE label = 0 AND s > 0.5) FROM scored) AS false_positive,
       (SELECT count(*) FILTER (WHERE label = 1 AND NOT s > 0.5) FROM scored) AS false_negative
""")
