"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that ``left_id``, ``right_id`` links lead to.

    Every round each node takes the least label among its neighbours and then
    its label's own label, so long chains close in few rounds.  Labels are
    written between rounds.  Nodes without a link to another are left out.
    """
    ends = [F.struct(F.col(a).alias("node"), F.col(b).alias("near")) for a, b in (("left_id", "right_id"), ("right_id", "left_id"))]
    edges = materialize(links.filter("left_id != right_id").select(F.inline(F.array(*ends))).distinct(), "links")
    labels = materialize(edges.groupBy("node").agg(F.least("node", F.min("near")).alias("component")), "components")
    while True:
        near = (edges.join(labels.select(F.col("node").alias("near"), "component"), "near")
                .groupBy("node").agg(F.min("component").alias("found")))
        spread = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "found").alias("component"))
        jumps = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        moved = materialize(spread.join(jumps, "component", "left").select(
            "node", "old", F.least("component", F.coalesce("next", "component")).alias("component")), "components")
        labels = moved.select("node", "component")
        if moved.filter("old != component").isEmpty():
            return labels
