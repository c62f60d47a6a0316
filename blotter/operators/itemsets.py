"""Sets of items that occur together in many baskets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import materialize


def frequent_sets(baskets: DataFrame, least: float, largest: int = 4) -> DataFrame:
    """``items`` and ``baskets`` of every set of 2 to ``largest`` items that at least ``least`` baskets hold.

    ``baskets`` has ``items``, a sorted array without repeats, and ``baskets``,
    how many baskets hold exactly these; equal baskets are thus counted, not
    repeated.  Sets grow by one item a round, and only frequent ones grow, as
    no set is in more baskets than a part of it.
    """
    growing = baskets.select("baskets", F.lit(None).cast(baskets.schema["items"].dataType).alias("items"), F.col("items").alias("more"))
    found = []
    for size in range(1, largest + 1):
        larger = growing.select("baskets", "items", "more", F.explode("more").alias("next")).select(
            "baskets", F.concat(F.coalesce("items", F.array().cast(baskets.schema["items"].dataType)), F.array("next")).alias("items"),
            F.filter("more", lambda item: item > F.col("next")).alias("more"))
        counted = larger.groupBy("items").agg(F.sum("baskets").alias("baskets")).filter(F.col("baskets") >= least)
        frequent = materialize(counted, "frequent-sets")
        if size > 1:
            found.append(frequent)
        growing = larger.join(frequent.select("items"), "items", "left_semi")
    return reduce(DataFrame.union, found)
