"""Counting events that happen close to earlier ones, in space and time.

Points are set in space (metres from the centre of the earth), so the distance
between two of them needs no trigonometry and nothing special happens at the
date line or the poles.

Where events are sparse, each is compared with those of the squares and periods
around it.  Points within ``SPOT`` metres of each other and one time span form a
spot, and spots with ``CROWD`` events or more are treated as one: most lie wholly
within an event's radius or wholly outside it, as their bounding boxes tell.  Their
events are then counted by a running total over time, and only those of spots
that the circle cuts have their points compared.  A place where a very large
number of events happens is therefore counted, not paired with itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.time import epoch_micros
from blotter.session import materialize

EARTH_RADIUS = 6_371_000.0
AXES = ("x", "y", "z")
#: Side of a spot in metres, and of the cells in which spots look for each other, in spots.
SPOT, CELL = 25, 32
#: Events that make a spot crowded.
CROWD = 32
#: Least side in metres of the squares in which sparse events look for each other, and a power of two above their number along an axis.
SQUARE, SQUARES = 800, 2 ** 14
DAY = 86_400


def position(lat: Column | str, lon: Column | str) -> dict[str, Column]:
    """``x``, ``y`` and ``z`` in metres of a point given in degrees."""
    lat, lon = F.radians(lat), F.radians(lon)
    return {"x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS, "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS,
            "z": F.sin(lat) * EARTH_RADIUS}


def chord(metres: float) -> float:
    """The straight distance between points that are ``metres`` apart on the ground."""
    return 2 * EARTH_RADIUS * math.sin(metres / (2 * EARTH_RADIUS))


def ground_distance(straight: Column) -> Column:
    """Metres on the ground between points at a straight distance."""
    return F.asin(F.least(straight / (2 * EARTH_RADIUS), F.lit(1.0))) * (2 * EARTH_RADIUS)


def _square_sum(parts: list[Column]) -> Column:
    return sum((p * p for p in parts[1:]), parts[0] * parts[0])


def _spot(length: int) -> Column:
    return F.struct("category", F.floor(F.col("seconds") / length).alias("span"), *[F.floor(F.col(a) / SPOT).alias(a) for a in AXES])


def _squares(placed: DataFrame, others: DataFrame, reach: float, length: int) -> tuple[DataFrame, DataFrame]:
    """``placed`` with the ``place`` that each event is in, and ``others`` with every place that they can reach.

    A place is a period and a square of the surface, as seen along the axis on
    which a point is farthest out.
    """
    side, period = max(4 * reach, SQUARE), 4 * length
    across = {"u": F.when(F.col("axis") == 0, F.col("y")).otherwise(F.col("x")),
              "v": F.when(F.col("axis") == 2, F.col("y")).otherwise(F.col("z"))}
    square = (F.col("axis") * SQUARES + F.col("u") + SQUARES // 2) * SQUARES + F.col("v") + SQUARES // 2
    place = (F.col("period") * (4 * SQUARES * SQUARES) + square).alias("place")
    farthest = F.greatest(*[F.abs(a) for a in AXES])

    own = F.when(F.abs("x") == farthest, 0).when(F.abs("y") == farthest, 1).otherwise(2)
    asking = (placed.withColumn("axis", own).withColumns({c: F.floor(across[c] / side) for c in across})
              .withColumn("period", F.floor(F.col("seconds") / period))
              .select("category", place, "incident_id", "seconds", *AXES))
    seen = F.array(*[F.when(F.abs(a) + 2 * reach >= farthest, k) for k, a in enumerate(AXES)])
    sent = others.withColumn("axis", F.explode(seen)).filter("axis IS NOT NULL")
    for c in across:
        sent = sent.withColumn(c, F.explode(F.sequence(F.floor((across[c] - reach) / side), F.floor((across[c] + reach) / side))))
    sent = sent.withColumn("period", F.explode(F.sequence(F.floor(F.col("seconds") / period), F.floor((F.col("seconds") + length) / period))))
    sent = sent.select("category", place, F.col("seconds").alias("other_seconds"), F.col("event_time").alias("other_time"),
                       *[F.col(a).alias(f"other_{a}") for a in AXES])
    return asking, sent


def _near_earlier(reach: float, length: int) -> Column:
    apart = _square_sum([F.col(a) - F.col(f"other_{a}") for a in AXES])
    return ((F.col("other_seconds") < F.col("seconds")) & (F.col("other_seconds") >= F.col("seconds") - length)
            & (apart <= reach * reach))


def _count_sparse(placed: DataFrame, others: DataFrame, reach: float, length: int) -> DataFrame:
    """``incident_id``, ``category``, ``n``, ``last``: the near earlier ones among ``others``, compared one by one."""
    asking, sent = _squares(placed, others, reach, length)
    return (asking.join(sent, ["category", "place"]).filter(_near_earlier(reach, length))
            .groupBy("incident_id", "category").agg(F.count("*").alias("n"), F.max("other_time").alias("last")))


def _spots(events: DataFrame, side: str) -> DataFrame:
    """The spots of ``events`` under the name ``side``, with the bounding boxes of their points."""
    return events.groupBy(F.col("spot").alias(side)).agg(
        *[f(a).alias(f"{side}_{name}_{a}") for a in AXES for name, f in (("low", F.min), ("high", F.max))])


def _count_crowds(placed: DataFrame, crowds: DataFrame, reach: float, length: int) -> DataFrame:
    """``incident_id``, ``category``, ``n``, ``last``: the near earlier ones among the events of crowded spots."""
    # Crowded spots are sent to all cells that they reach, in their own time span and the next.
    around = _spots(crowds, "near").withColumn("category", F.col("near.category"))
    around = around.withColumn("span", F.explode(F.array(F.col("near.span"), F.col("near.span") + 1)))
    for a in AXES:
        ends = [F.floor((F.col(f"near_low_{a}") - reach) / (SPOT * CELL)), F.floor((F.col(f"near_high_{a}") + reach) / (SPOT * CELL))]
        around = around.withColumn(f"cell_{a}", F.explode(F.sequence(*ends)))
    around = materialize(around, "crowded-spots")
    cell = ["category", "span", *[f"cell_{a}" for a in AXES]]
    located = {"span": F.col("spot.span"), **{f"cell_{a}": F.floor(F.col(f"spot.{a}") / CELL) for a in AXES}}
    asking = placed.withColumn("spot", _spot(length)).withColumns(located).join(around.select(*cell).distinct(), cell, "left_semi")
    asking = materialize(asking.select("spot", "incident_id", "category", "seconds", *AXES), "incidents-near-crowds")

    spots = _spots(asking, "at").withColumns({"category": F.col("at.category"), "span": F.col("at.span")})
    spots = spots.withColumns({f"cell_{a}": F.floor(F.col(f"at.{a}") / CELL) for a in AXES})
    gaps = [F.greatest(F.col(f"at_low_{a}") - F.col(f"near_high_{a}"), F.col(f"near_low_{a}") - F.col(f"at_high_{a}"), F.lit(0.0)) for a in AXES]
    ends = [F.greatest(F.col(f"at_high_{a}") - F.col(f"near_low_{a}"), F.col(f"near_high_{a}") - F.col(f"at_low_{a}")) for a in AXES]
    in_reach = materialize(spots.join(around, cell).filter(_square_sum(gaps) <= reach * reach)
                           .select("at", "near", (_square_sum(ends) <= reach * reach).alias("whole")), "spots-in-reach")

    # Spots wholly within reach (a crowded spot itself is one): count their events.
    events = crowds.groupBy(F.col("spot").alias("near"), "seconds", "event_time").agg(F.count("*").alias("events"))
    reached = (in_reach.filter("whole").join(events, "near").groupBy("at", "seconds", "event_time")
               .agg(F.sum("events").alias("events")).withColumnRenamed("at", "spot"))
    # An event counts from the second after it to the end of the period, so a running total tells how many count.
    changes = F.array(*[F.struct(at.alias("seconds"), n.alias("n"), last.alias("last"), F.lit(False).alias("asked")) for at, n, last in (
        (F.col("seconds") + 1, F.col("events"), F.col("event_time")), (F.col("seconds") + length + 1, -F.col("events"), F.lit(None)))])
    asked = (asking.join(in_reach.filter("whole").select(F.col("at").alias("spot")).distinct(), "spot", "left_semi")
             .select("spot", "seconds", F.lit(0).cast("long").alias("n"), F.lit(None).cast("timestamp_ntz").alias("last"), F.lit(True).alias("asked"))
             .distinct())
    so_far = Window.partitionBy("spot").orderBy("seconds").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (reached.select("spot", F.inline(changes)).unionByName(asked)
               .withColumns({"n": F.sum("n").over(so_far), "last": F.max("last").over(so_far)}).filter("asked AND n > 0").drop("asked"))
    whole = asking.join(counted, ["spot", "seconds"]).select("incident_id", "category", "n", "last")

    # Spots that the circle cuts: compare points.
    other = crowds.select(F.col("spot").alias("near"), F.col("seconds").alias("other_seconds"), F.col("event_time").alias("other_time"),
                          *[F.col(a).alias(f"other_{a}") for a in AXES])
    cut = (in_reach.filter("NOT whole").withColumnRenamed("at", "spot").join(asking, "spot").join(other, "near")
           .filter(_near_earlier(reach, length))
           .groupBy("incident_id", "category").agg(F.count("*").alias("n"), F.max("other_time").alias("last")))
    return whole.union(cut)


def count_near_earlier(rows: DataFrame, metres: float = 200.0, days: int = 14) -> DataFrame:
    """Rows that follow others of their category close by: ``incident_id``, ``category``, ``near_earlier``, ``last_earlier_time``.

    ``rows`` has ``incident_id``, ``category``, ``event_time``, ``latitude`` and
    ``longitude``, none null.  Another row counts if it is earlier by more than
    zero and at most ``days`` days and at most ``metres`` away on the ground.
    """
    reach, length = chord(metres), days * DAY
    seconds = F.floor(epoch_micros("event_time") / 1_000_000)
    placed = materialize(rows.select("incident_id", "category", "event_time", seconds.alias("seconds"),
                                     *[c.alias(a) for a, c in position("latitude", "longitude").items()]), "placed-incidents")
    # Spots are told apart by a hash here: should two share one, both count as crowded.
    marked = placed.withColumn("mark", F.xxhash64(_spot(length)))
    crowded = materialize(marked.groupBy("mark").agg(F.count("*").alias("n")).filter(F.col("n") >= CROWD).select("mark"), "crowded-marks")
    if crowded.isEmpty():
        found = _count_sparse(placed, placed, reach, length)
    else:
        crowds = marked.join(crowded, "mark", "left_semi").withColumn("spot", _spot(length))
        crowds = materialize(crowds.select("spot", "seconds", "event_time", *AXES), "crowded-incidents")
        found = _count_sparse(placed, marked.join(crowded, "mark", "left_anti"), reach, length).union(
            _count_crowds(placed, crowds, reach, length))
    return found.groupBy("incident_id", "category").agg(F.sum("n").alias("near_earlier"), F.max("last").alias("last_earlier_time"))
