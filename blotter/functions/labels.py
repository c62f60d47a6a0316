"""Label columns for models and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOMESTIC = "Domestic"
NON_DOMESTIC = "Non-domestic"


def binary_label(flag: Column | str) -> Column:
    """1.0 for true; 0.0 for false or null (a model target)."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c, 1.0).otherwise(0.0)


def domestic_label(flag: Column | str) -> Column:
    """``Domestic`` for true; ``Non-domestic`` for false or null."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c, DOMESTIC).otherwise(NON_DOMESTIC)


def prediction_status(label: Column | str, prediction: Column | str) -> Column:
    """1 when the prediction equals the label, else 0."""
    lab = F.col(label) if isinstance(label, str) else label
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    return (pred == lab).cast("int")
