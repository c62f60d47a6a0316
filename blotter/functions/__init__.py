"""Column expressions shared by the analyses (all built-in, JVM-side)."""
from blotter.functions.labels import binary_label, domestic_label, prediction_status
from blotter.functions.split import is_train, split_bucket
from blotter.functions.time import (
    DATE_TEXT_PATTERN,
    MONTH_NAMES,
    epoch_micros,
    month_name,
    parse_event_time,
    parse_time_fields,
    with_time_fields,
)

__all__ = [
    "DATE_TEXT_PATTERN",
    "MONTH_NAMES",
    "binary_label",
    "domestic_label",
    "epoch_micros",
    "is_train",
    "month_name",
    "parse_event_time",
    "parse_time_fields",
    "prediction_status",
    "split_bucket",
    "with_time_fields",
]
