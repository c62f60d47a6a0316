"""Where, when and in what company incidents gather: near repeats, hot cells, crowded places, series, joint types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geo import map_cell
from blotter.operators.components import connected_components
from blotter.operators.frames import drop_incomplete, project
from blotter.operators.itemsets import frequent_sets
from blotter.operators.lookups import with_offence_categories
from blotter.operators.near_repeats import count_near_earlier
from blotter.operators.populations import dated_rows
from blotter.plans.spatial import located_points
from blotter.plans.sql import with_populations
from blotter.session import materialize
from blotter.sources.tables import Tables

#: A cell whose score exceeds this is hot: 5 in 200 would by chance.
HOT_SCORE = 1.96


def near_repeat_incidents(spark: SparkSession, tables_dir: str, metres: float = 200.0, days: int = 14) -> DataFrame:
    """Incidents that follow others of their short category close by within two weeks."""
    t = Tables(spark, tables_dir)
    rows = dated_rows(t.incidents(), ["primary_type", "event_time", "latitude", "longitude"])
    rows = drop_incomplete(rows, ["latitude", "longitude"])
    rows = with_offence_categories(rows, t.offence_categories(), short="category", long=None)
    return count_near_earlier(rows, metres, days)


NEAR_REPEAT_INCIDENTS_SQL = with_populations("""
, pts AS (
    SELECT d.incident_id, coalesce(o.short_label, 'UNKNOWN') AS category, d.event_time,
           radians(d.latitude) AS lat, radians(d.longitude) AS lon
    FROM dated d LEFT JOIN offence o ON o.primary_type = d.primary_type
    WHERE d.latitude IS NOT NULL AND d.longitude IS NOT NULL AND NOT isnan(d.latitude) AND NOT isnan(d.longitude)
)
SELECT a.incident_id, a.category, count(*) AS near_earlier, max(b.event_time) AS last_earlier_time
FROM pts a JOIN pts b ON a.category = b.category AND b.event_time < a.event_time
     AND b.event_time >= a.event_time - INTERVAL 14 DAY
WHERE 2 * 6371000 * asin(least(1, sqrt(pow(sin((a.lat - b.lat) / 2), 2)
      + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)))) <= 200
GROUP BY 1, 2
""")


def score_cells(cells: DataFrame) -> DataFrame:
    """Getis-Ord Gi* of counted cells (``cell_x``, ``cell_y``, ``points``) over each cell and its eight neighbours.

    Every cell sends its count to the nine cells around it, so neighbours are
    never joined.  Cells without points take no part.
    """
    n, mean, deviation = cells.agg(F.count("*"), F.avg("points"), F.stddev_pop("points")).first()
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    sent = cells.withColumn("step", F.explode(steps)).select(
        (F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y"), "points",
        ((F.col("step.x") == 0) & (F.col("step.y") == 0)).alias("own"))
    around = sent.groupBy("cell_x", "cell_y").agg(
        F.max(F.when(F.col("own"), F.col("points"))).alias("points"), F.sum("points").alias("neighbourhood_points"),
        F.count("*").alias("k")).filter("points IS NOT NULL")
    k = F.col("k").cast("double")
    divisor = F.lit(deviation) * F.sqrt((k * n - k * k) / max(n - 1, 1))
    score = F.when(divisor > 0, (F.col("neighbourhood_points") - k * F.lit(mean)) / divisor)
    return around.select("cell_x", "cell_y", "points", "neighbourhood_points", score.alias("score"),
                         F.coalesce(score > HOT_SCORE, F.lit(False)).alias("is_hotspot"))


def cell_counts(points: DataFrame) -> DataFrame:
    """Points per street-zoom map cell, written once."""
    x, y = map_cell("latitude", "longitude")
    return materialize(points.groupBy(x.alias("cell_x"), y.alias("cell_y")).agg(F.count("*").alias("points")), "cell-counts")


def hotspot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells with their score against chance, given the cells around them."""
    return score_cells(cell_counts(located_points(Tables(spark, tables_dir))))


CELLS_SQL = """
, pts AS (
    SELECT incident_id, latitude, longitude,
           CAST(floor(256.0 * pow(2, 13) * (longitude + 180.0) / 360.0 / 45.0) AS BIGINT) AS cell_x,
           CAST(floor(256.0 * pow(2, 13) * (1.0 - asinh(tan(radians(latitude))) / pi()) / 2.0 / 45.0) AS BIGINT) AS cell_y
    FROM current_rows
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
), cells AS (SELECT cell_x, cell_y, count(*) AS points FROM pts GROUP BY 1, 2)
"""

HOTSPOT_CELLS_SQL = with_populations(CELLS_SQL + """
, world AS (SELECT count(*) AS n, avg(points) AS m, stddev_pop(points) AS s FROM cells)
, around AS (
    SELECT a.cell_x, a.cell_y, a.points, CAST(sum(b.points) AS BIGINT) AS t, count(*) AS k
    FROM cells a JOIN cells b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
    GROUP BY 1, 2, 3
), scored AS (
    SELECT *, CASE WHEN n > 1 AND s > 0 AND n > k
                   THEN (t - m * k) / (s * sqrt((n * k - k * k) / (n - 1))) END AS score
    FROM around, world
)
SELECT cell_x, cell_y, points, t AS neighbourhood_points, score, coalesce(score > 1.96, false) AS is_hotspot FROM scored
""")


def dense_clusters(cells: DataFrame, times_mean: float = 3.0) -> DataFrame:
    """``cell_x``, ``cell_y`` and ``cluster`` of cells with over ``times_mean`` times the mean number of points.

    Dense cells that touch at a side or corner share a cluster, named by the
    lowest ``first_id`` in it.
    """
    mean = cells.agg(F.avg("points")).first()[0] or 0.0
    dense = cells.filter(F.col("points") > times_mean * mean).select("cell_x", "cell_y", "first_id")
    # Half of the neighbours will do: the other half sees the link from its side.
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in ((1, 0), (1, 1), (0, 1), (-1, 1))])
    beside = dense.withColumn("step", F.explode(steps)).select(
        (F.col("cell_x") + F.col("step.x")).alias("cell_x"), (F.col("cell_y") + F.col("step.y")).alias("cell_y"),
        F.col("first_id").alias("left_id"))
    others = project(dense, {"cell_x": "cell_x", "cell_y": "cell_y", "right_id": "first_id"})
    links = beside.join(others, ["cell_x", "cell_y"]).select("left_id", "right_id")
    joined = dense.join(connected_components(links).withColumnRenamed("node", "first_id"), "first_id", "left")
    return joined.select("cell_x", "cell_y", F.coalesce("component", "first_id").alias("cluster"))


def density_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located incident with the crowded place that it belongs to, if any."""
    x, y = map_cell("latitude", "longitude")
    points = materialize(located_points(Tables(spark, tables_dir)).withColumns({"cell_x": x, "cell_y": y}), "points-in-cells")
    cells = materialize(points.groupBy("cell_x", "cell_y").agg(F.count("*").alias("points"), F.min("incident_id").alias("first_id")),
                        "cell-counts")
    clusters = materialize(dense_clusters(cells), "dense-cells")
    sizes = clusters.join(cells, ["cell_x", "cell_y"]).groupBy("cluster").agg(F.sum("points").alias("cluster_points"))
    return (points.join(clusters.join(sizes, "cluster"), ["cell_x", "cell_y"], "left")
            .select("incident_id", "latitude", "longitude", "cluster", "cluster_points"))


DENSITY_CLUSTERS_SQL = with_populations(CELLS_SQL + """
, dense AS (
    SELECT cell_x, cell_y, min(incident_id) AS id, count(*) AS points FROM pts GROUP BY 1, 2
    HAVING count(*) > 3 * (SELECT avg(points) FROM cells)
), reached AS (
    WITH RECURSIVE walk AS (
        SELECT cell_x, cell_y, id FROM dense
        UNION
        SELECT d.cell_x, d.cell_y, w.id FROM walk w JOIN dense d ON abs(d.cell_x - w.cell_x) <= 1 AND abs(d.cell_y - w.cell_y) <= 1
    ) SELECT cell_x, cell_y, min(id) AS cluster FROM walk GROUP BY 1, 2
), sizes AS (
    SELECT cluster, CAST(sum(points) AS BIGINT) AS cluster_points FROM reached JOIN dense USING (cell_x, cell_y) GROUP BY 1
)
SELECT p.incident_id, p.latitude, p.longitude, r.cluster, s.cluster_points
FROM pts p LEFT JOIN reached r USING (cell_x, cell_y) LEFT JOIN sizes s USING (cluster)
""")


def series(rows: DataFrame, hours: int = 24) -> DataFrame:
    """Runs of at least two incidents of one area and offence type without a gap of more than ``hours`` (24 or more).

    ``rows`` has ``area``, ``primary_type``, ``event_time`` and ``arrest``.
    Incidents of one calendar day always belong together, so days are counted
    first and runs are made of days: however many incidents a type has, its
    window holds one row a day.
    """
    if hours < 24:
        raise ValueError("incidents of one day must belong together")
    days = rows.groupBy("area", "primary_type", F.to_date("event_time").alias("day")).agg(
        F.min("event_time").alias("started"), F.max("event_time").alias("ended"), F.count("*").alias("incidents"),
        F.count_if("arrest").alias("arrests"))
    order = Window.partitionBy("area", "primary_type").orderBy("day")
    begins = F.col("started") > F.lag("ended").over(order) + F.make_dt_interval(hours=F.lit(hours))
    numbered = days.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int")).withColumn("run", F.sum("begins").over(order))
    return (numbered.groupBy("area", "primary_type", "run").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("incidents").alias("incidents"),
        F.sum("arrests").alias("arrests")).filter("incidents > 1").drop("run"))


def incident_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series of incidents of one type in one area that follow each other within a day."""
    return series(dated_rows(Tables(spark, tables_dir).incidents(), ["area", "primary_type", "event_time", "arrest"]))


INCIDENT_SERIES_SQL = with_populations("""
, gaps AS (
    SELECT *, event_time > lag(event_time) OVER w + INTERVAL 24 HOUR AS begins FROM dated
    WINDOW w AS (PARTITION BY area, primary_type ORDER BY event_time, incident_id)
), runs AS (
    SELECT *, sum(CASE WHEN begins THEN 1 ELSE 0 END)
              OVER (PARTITION BY area, primary_type ORDER BY event_time, incident_id) AS run FROM gaps
)
SELECT area, primary_type, min(event_time) AS started, max(event_time) AS ended, count(*) AS incidents,
       count(*) FILTER (WHERE arrest) AS arrests
FROM runs GROUP BY area, primary_type, run HAVING count(*) > 1
""")

#: Sets of offence types are listed if at least one in this many shared place-months holds them.
RARENESS = 1000


def offence_types_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of two to four offence types found on the same block in the same month, and how that compares with chance."""
    rows = dated_rows(Tables(spark, tables_dir).incidents(), ["block", "primary_type", "year", "month"]).filter("block IS NOT NULL")
    places = rows.groupBy("block", "year", "month").agg(F.array_sort(F.collect_set("primary_type")).alias("items"))
    baskets = materialize(places.groupBy("items").agg(F.count("*").alias("baskets")), "type-sets")
    every, shared = baskets.agg(F.sum("baskets"), F.sum(F.when(F.size("items") > 1, F.col("baskets")))).first()
    found = frequent_sets(baskets.filter(F.size("items") > 1), (shared or 0) / RARENESS)
    single = baskets.select(F.explode("items").alias("item"), "baskets").groupBy("item").agg((F.sum("baskets") / every).alias("chance"))
    by_chance = (found.select("items", "baskets", F.explode("items").alias("item")).join(single, "item")
                 .groupBy("items", "baskets").agg(F.product("chance").alias("chance")))
    return by_chance.select(F.array_join("items", " + ").alias("types"), F.size("items").alias("size"), F.col("baskets").alias("place_months"),
                            (F.col("baskets") / shared).alias("share"), (F.col("baskets") / every / F.col("chance")).alias("lift"))


OFFENCE_TYPES_TOGETHER_SQL = with_populations("""
, found AS (SELECT DISTINCT block, year, month, primary_type AS t FROM dated WHERE block IS NOT NULL),
block_months AS (SELECT block, year, month, count(*) AS types FROM found GROUP BY ALL),
totals AS (SELECT count(*) AS m, count(*) FILTER (WHERE types > 1) AS n FROM block_months),
single AS (SELECT t, count(*) / (SELECT m FROM totals) AS chance FROM found GROUP BY t),
two AS (SELECT a.block, a.year, a.month, a.t AS t1, b.t AS t2 FROM found a JOIN found b USING (block, year, month) WHERE a.t < b.t),
three AS (SELECT a.*, b.t AS t3 FROM two a JOIN found b USING (block, year, month) WHERE a.t2 < b.t),
four AS (SELECT a.*, b.t AS t4 FROM three a JOIN found b USING (block, year, month) WHERE a.t3 < b.t),
sets AS (
    SELECT [t1, t2] AS items, count(*) AS c FROM two GROUP BY 1 UNION ALL
    SELECT [t1, t2, t3], count(*) FROM three GROUP BY 1 UNION ALL SELECT [t1, t2, t3, t4], count(*) FROM four GROUP BY 1
), chances AS (
    SELECT items, c, product(chance) AS chance FROM (SELECT items, c, unnest(items) AS t FROM sets) JOIN single USING (t) GROUP BY 1, 2
)
SELECT array_to_string(items, ' + ') AS types, CAST(len(items) AS INTEGER) AS size, c AS place_months, c / n AS share,
       c / m / chance AS lift
FROM chances, totals WHERE c * 1000 >= n
""")
