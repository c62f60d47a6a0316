"""Merging a feed of incident versions into one row per incident.

The feed delivers every published version of an incident, out of order and
with exact re-deliveries.  Rows equal in ``(incident_id, updated_on)`` are
equal in every column, so "the row with the greatest ``updated_on``" is well
defined.

The merge is a ``groupBy(key)`` with ``max_by(struct(...), updated_on)``.
That aggregate is planned with a partial (map-side) step, so a burst of
copies of one incident collapses to one row per map task *before* the
shuffle: a single hot incident cannot overload one reducer.  No window
function over the raw rows is used for the same reason.

Because "latest version wins" is associative, commutative and idempotent, the
merge of any split of the feed, merged again, equals the merge of the whole
feed.  Incremental upserts and streaming rely on that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _pick(df: DataFrame, key: str, order: str, latest: bool) -> DataFrame:
    rest = [c for c in df.columns if c != key]
    picker = F.max_by if latest else F.min_by
    if all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in rest):
        # Buffers of fixed width are aggregated by hash; a struct would be sorted.
        return df.groupBy(key).agg(*[picker(c, order).alias(c) for c in rest])
    row = F.struct(*[F.col(c) for c in rest])
    return (df.groupBy(key)
              .agg(picker(row, F.col(order)).alias("_v"))
              .select(key, *[F.col(f"_v.{c}").alias(c) for c in rest]))


def latest_versions(df: DataFrame, key: str = "incident_id", order: str = "updated_on") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Select the columns you need *before* calling this, so the scan reads only
    those columns; the choice of row depends on ``order`` alone.
    """
    return _pick(df, key, order, latest=True)


def earliest_versions(df: DataFrame, key: str = "incident_id", order: str = "updated_on") -> DataFrame:
    """One row per key: the row with the smallest ``order`` value (first publication)."""
    return _pick(df, key, order, latest=False)
