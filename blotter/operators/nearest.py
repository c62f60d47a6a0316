"""The nearest of many points, found by descending a grid.

Cells of about a kilometre within reach of an asking point come first.  The
sides of a cell tell how near and how far its points can be; only cells
that may hold the nearest point are opened, and their quarters looked at in the
same way.  Points are compared in the smallest cells alone, so a crowded
neighbourhood is passed over without reading its points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.near_repeats import AXES, chord, ground_distance, position
from blotter.session import materialize

#: Sides of the cells in metres, each four times the next.
SIDES = (1024, 256, 64, 16)
#: More than the smallest cells along an axis, through the whole earth.
PLACES = 2 ** 21
#: Points whose distances differ by less than this many metres are equally near.
EQUAL = 5e-4


def _number(places: list[Column]) -> Column:
    """One number for the cell at these places along the axes."""
    x, y, z = (p + PLACES // 2 for p in places)
    return (x * PLACES + y) * PLACES + z


def _places(cell: str) -> list[Column]:
    """The places along the axes that a cell's number stands for."""
    return [F.shiftright(cell, bits) % PLACES - PLACES // 2 for bits in (42, 21, 0)]


def _squares(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def _may_be_nearest(asked: DataFrame, side: int, reach: float) -> DataFrame:
    """Drop the cells that are out of reach, or wholly farther away than some other cell.

    Positions go from shuffle to shuffle in degrees only.
    """
    at = list(position("latitude", "longitude").values())
    low = [place * side for place in _places("cell")]
    least = _squares([F.greatest(b - a, a - b - side, F.lit(0.0)) for a, b in zip(at, low)])
    most = _squares([F.greatest(a - b, b + side - a) for a, b in zip(at, low)])
    asked = asked.select("latitude", "longitude", "cell", least.alias("least"), most.alias("most")).filter(F.col("least") <= reach + EQUAL)
    farthest = F.min("most").over(Window.partitionBy("latitude", "longitude"))
    return asked.withColumn("farthest", farthest).filter(F.col("least") <= F.col("farthest") + EQUAL).select("latitude", "longitude", "cell")


def nearest_value(asking: DataFrame, points: DataFrame, value: str, metres: float) -> DataFrame:
    """The ``value`` of the nearest of ``points``, for every position in ``asking`` that has one within ``metres``.

    Both tables have ``latitude`` and ``longitude`` in degrees; rows without
    either take no part, nor do points without a value.  Returns one row per
    distinct position with ``value`` and ``distance`` in metres on the ground.
    Positions whose nearest points are equally near but differ in value are left out.
    """
    axes = {a: c for a, c in position("latitude", "longitude").items()}
    on_earth = ~F.isnan("x") & ~F.isnan("y") & ~F.isnan("z")
    # Any number of rows at one position are one point: the smallest and the largest value tell whether they agree.
    points = (points.filter(F.col(value).isNotNull()).groupBy("latitude", "longitude")
              .agg(F.min(value).alias("first"), F.max(value).alias("last"))
              .select("first", "last", *[c.alias(a) for a, c in axes.items()]).filter(on_earth))
    points = materialize(points.withColumn("cell", _number([F.floor(F.col(a) / SIDES[-1]) for a in AXES])), "points")
    asking = asking.select("latitude", "longitude").distinct().withColumns(axes).filter(on_earth)

    reach = chord(metres)
    for a in AXES:
        around = F.sequence(F.floor((F.col(a) - reach) / SIDES[0]), F.floor((F.col(a) + reach) / SIDES[0]))
        asking = asking.withColumn(f"cell_{a}", F.explode(around))
    asking = asking.withColumn("parent", _number([F.col(f"cell_{a}") for a in AXES]))
    # Each level is made of the next smaller cells, not of the points.
    levels = [materialize(points.select("cell").distinct(), "cells")]
    for larger, side in zip(SIDES[-2::-1], SIDES[:0:-1]):
        parent = _number([F.floor(place * side / larger) for place in _places("cell")])
        levels[-1] = levels[-1].withColumn("parent", parent)
        levels.append(levels[-1].select(F.col("parent").alias("cell")).distinct())
    levels[-1] = levels[-1].withColumn("parent", F.col("cell"))
    asking = asking.select("latitude", "longitude", "parent")
    for cells, side in zip(reversed(levels), SIDES):
        asking = _may_be_nearest(asking.join(cells, "parent"), side, reach).withColumnRenamed("cell", "parent")
    asking = asking.withColumns(axes)

    apart = _squares([F.col(f"asking.{a}") - F.col(f"points.{a}") for a in AXES])
    found = (asking.alias("asking").join(points.alias("points"), F.col("parent") == F.col("points.cell"))
             .select("latitude", "longitude", "first", "last", apart.alias("apart")).filter(F.col("apart") <= reach))
    nearest = F.min("apart").over(Window.partitionBy("latitude", "longitude"))
    return (found.withColumn("nearest", nearest).filter(F.col("apart") <= F.col("nearest") + EQUAL)
            .groupBy("latitude", "longitude")
            .agg(F.min("first").alias(value), F.max("last").alias("last"), ground_distance(F.min("nearest")).alias("distance"))
            .filter(F.col(value) == F.col("last")).drop("last"))
