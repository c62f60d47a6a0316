"""Placement of rows in shards by a hierarchical weighted hash tree.

Shards sit in racks and racks in regions.  A row draws a number for every
region from a hash of its key and the region's name, scaled by the region's
weight; the smallest draw wins.  It then draws among the racks of that region
and among the shards of that rack.  The weight of a rack or region is that of
its shards together.

A draw depends on one node alone, so a changed weight moves rows only into or
out of the regions, racks and shards whose weight changed.  A new shard that
opens its own region takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.sampling import unit_hash
from blotter.session import materialize


@dataclass(frozen=True, order=True)
class Shard:
    """A place for rows; a shard of weight 2 gets twice the rows of one of weight 1, at weight 0 none."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def grid(shards: int, per_rack: int = 2, racks: int = 2) -> list[Shard]:
    """Equal shards numbered from 0, filling one rack and one region after another."""
    return [Shard(f"region-{n // (per_rack * racks)}", f"rack-{n // per_rack}", n) for n in range(shards)]


def _node(name: str, weight: float, below: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), below.alias("below"))


def _level(nodes: Iterable[tuple[str, float, Column]]) -> Column:
    return F.array(*[_node(*node) for node in nodes if node[1] > 0])


def _tree(shards: Iterable[Shard]) -> Column:
    """Regions, racks and shards as nested arrays of (name, weight, below)."""
    regions = []
    for region, inside in groupby(sorted(shards), key=lambda s: s.region):
        racks = []
        for rack, members in groupby(inside, key=lambda s: s.rack):
            members = list(members)
            leaves = _level((f"{region}/{rack}/{s.number}", s.weight, F.lit(s.number)) for s in members)
            racks.append((f"{region}/{rack}", sum(s.weight for s in members), leaves))
        regions.append((region, sum(weight for _, weight, _ in racks), _level(racks)))
    return _level(regions)


def _descend(nodes: Column, key: Column) -> Column:
    """What lies below the node with the smallest weighted draw."""
    draws = F.transform(nodes, lambda node: F.struct(
        (-F.log(unit_hash(key, node["name"])) / node["weight"]).alias("draw"), node["below"].alias("below")))
    return F.array_min(draws)["below"]


def shard_of(key: Column | str, shards: Iterable[Shard]) -> Column:
    """The number of the shard that holds rows with this key; rows without a key share one shard.

    Null if no shard has a weight.
    """
    shards = [s for s in shards if s.weight > 0]
    if not shards:
        return F.lit(None).cast("int")
    key = F.col(key) if isinstance(key, str) else key
    return _descend(_descend(_descend(_tree(shards), key), key), key)


def number_slots(placed: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in the order in which they are stored.

    Rows are written with the task that wrote them.  Each task's share of a
    shard is numbered on its own and starts where the shares of earlier tasks
    end, so no task sorts a whole shard, however large.
    """
    stored = materialize(placed.withColumn("_at", F.monotonically_increasing_id()), "placed-rows")
    stored = stored.withColumn("_task", F.shiftright("_at", 33))
    share = [shard, "_task"]
    before = Window.partitionBy(shard).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy(*share).agg(F.count("*").alias("_rows"))
              .select(F.col(shard).alias("_shard"), F.col("_task").alias("_start_task"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    ranked = stored.withColumn("_rank", F.row_number().over(Window.partitionBy(*share).orderBy("_at")))
    joined = ranked.join(starts, ranked[shard].eqNullSafe(starts["_shard"]) & (F.col("_task") == F.col("_start_task")))
    return joined.select(*[F.col(c) for c in placed.columns if c != slot],
                         (F.col("_start") + F.col("_rank") - 1).alias(slot))
