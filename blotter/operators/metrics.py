"""Quality figures of scored rows, computed as distributed aggregations.

* :func:`roc_auc` -- exact area under the ROC curve, ties counting one half.
  It uses MLlib's ``BinaryClassificationEvaluator`` with ``numBins=0``: the
  scores are sorted by a distributed sort and the curve is integrated from
  per-partition cumulative counts, so no bucketing approximates the result
  and no partition needs all rows.
* :func:`confusion_counts` -- the six confusion figures, always six rows.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONFUSION_METRICS = ["True Positive", "True Negative", "False Positive", "False Negative",
                     "Correct Predictions", "Wrong Predictions"]


def roc_auc(scored: DataFrame, score: str = "probability", label: str = "label") -> float | None:
    """Exact ROC AUC of ``score`` against a 0/1 ``label``; None without both classes."""
    rows = scored.select(F.col(score).cast("double").alias("s"), F.col(label).cast("double").alias("l"))
    counts = rows.agg(F.count_if(F.col("l") == 1.0).alias("p"), F.count_if(F.col("l") == 0.0).alias("n")).first()
    if not counts or counts["p"] == 0 or counts["n"] == 0:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="l",
                                              metricName="areaUnderROC", numBins=0)
    return float(evaluator.evaluate(rows))


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(metric, rows) for the six confusion figures; a figure with no rows reports 0."""
    l, p = F.col(label), F.col(prediction)
    counts = scored.agg(
        F.count_if((l == 1.0) & (p == 1.0)).alias("tp"), F.count_if((l == 0.0) & (p == 0.0)).alias("tn"),
        F.count_if((l == 0.0) & (p == 1.0)).alias("fp"), F.count_if((l == 1.0) & (p == 0.0)).alias("fn"))
    counts = counts.select("tp", "tn", "fp", "fn", (F.col("tp") + F.col("tn")).alias("ok"),
                           (F.col("fp") + F.col("fn")).alias("bad"))
    cols = ["tp", "tn", "fp", "fn", "ok", "bad"]
    pairs = ", ".join(f"'{m}', `{c}`" for m, c in zip(CONFUSION_METRICS, cols))
    return counts.selectExpr(f"stack(6, {pairs}) AS (metric, rows)")
