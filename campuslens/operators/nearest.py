"""Exact nearest neighbours within groups, without comparing all pairs of a group.

Points lie on an integer grid.  Around every point a box of a power-of-two width that
holds enough others gives an upper bound of the distance to its k-th neighbour.  The
point is then compared only with those in grid cells that reach into that distance.
Equal points search once, and at most k + 1 of them are offered to others.

Tables of points are small as files but many times larger in memory, so they are joined
by merging and never sent whole to the driver and every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from campuslens.session import new_run_dir, written

#: Coordinates are at least 0 and below 2 ** TOP_LEVEL.
TOP_LEVEL = 14
#: Points of a box that bound the distance to the k-th neighbour: more give a closer bound.
BOX_SAMPLE = 32


def _cell(point: Column, level: Column) -> Column:
    return F.transform(point, lambda x: F.floor(x / F.pow(F.lit(2), level)).cast("int"))


def _squared_distance(a: Column, b: Column) -> Column:
    squares = F.zip_with(a, b, lambda x, y: ((x - y) * (x - y)).cast("long"))
    return F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: total + x)


def _search_radius(points: DataFrame, k: int, run: str) -> DataFrame:
    """Adds ``r2``, a squared distance that holds k others, or the largest possible one."""
    sample = max(BOX_SAMPLE, k + 1)
    levels = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL)))).withColumn(
        "box", _cell(F.col("point"), F.col("level")))
    box = ["group", "level", "box"]
    first = F.row_number().over(Window.partitionBy(*box).orderBy("point"))
    # Every point stands for itself and for its equals, of which it keeps k + 1.
    boxes = written(levels.withColumn("nth", first).filter(F.col("nth") <= sample).groupBy(*box).agg(
        F.flatten(F.collect_list(F.expr("transform(ids, i -> point)"))).alias("inside")).filter(
        F.size("inside") > k), f"{run}/boxes")
    # The smallest box is found by its key, so that each point meets the points of one box only.
    smallest = levels.select("group", "point", "level", "box").join(
        boxes.select(*box).hint("merge"), box).groupBy("group", "point").agg(
        F.min(F.struct("level", "box")).alias("in")).select("group", "point", "in.*").join(boxes.hint("merge"), box)
    distances = F.array_sort(F.transform("inside", lambda p: _squared_distance(F.col("point"), p)))
    bounds = smallest.select("group", "point", F.element_at(distances, k + 1).alias("r2"))
    everything = F.lit(4 ** (TOP_LEVEL + 1)).cast("long")
    return points.join(bounds.hint("merge"), ["group", "point"], "left").withColumn("r2", F.coalesce("r2", everything))


def nearest_in_group(rows: DataFrame, group: list[str], point: list[str], id_col: str, k: int) -> DataFrame:
    """(id, rang, peer, distance2): the k nearest other rows of each row's group.

    ``point`` names integer columns from 0 to 2 ** 14 - 1; ``distance2`` is the squared
    distance.  Ties go to the smaller id.  A group of k rows or fewer gives all its other
    rows, and a row alone in its group gives none.  Rows must have different ids and no
    NULL in the point; NULL is a group of its own.
    """
    run = new_run_dir(rows.sparkSession, "nearest_in_group")
    rows = written(rows.select(F.col(id_col).alias("id"), F.struct(*group).alias("group"),
                               F.array(*[F.col(c).cast("int") for c in point]).alias("point")), f"{run}/rows")
    nth = F.row_number().over(Window.partitionBy("group", "point").orderBy("id"))
    points = written(rows.withColumn("nth", nth).filter(F.col("nth") <= k + 1).groupBy("group", "point").agg(
        F.array_sort(F.collect_list("id")).alias("ids")), f"{run}/points")

    # The search uses cells at least as wide as the radius, so three in each direction suffice.
    level = F.least(F.ceil(F.log2(F.greatest(F.col("r2"), F.lit(1))) / 2), F.lit(TOP_LEVEL)).cast("int")
    search = written(_search_radius(points, k, run).select("group", "point", "r2", level.alias("level")), f"{run}/search")
    near = search.withColumns({"left": F.col("r2"), "box": F.array().cast("array<int>")})
    width, radius = F.pow(F.lit(2), "level"), F.ceil(F.sqrt("r2"))
    for n in range(len(point)):
        x = F.col("point")[n]
        last = F.floor(F.lit(2 ** TOP_LEVEL - 1) / width)
        cells = F.sequence(F.greatest(F.floor((x - radius) / width), F.lit(0)),
                           F.least(F.floor((x + radius) / width), last))
        gap = F.greatest(F.col("at") * width - x, x - (F.col("at") + 1) * width + 1, F.lit(0)).cast("long")
        near = near.withColumn("at", F.explode(cells)).withColumn("left", F.col("left") - gap * gap).filter(
            F.col("left") >= 0).withColumn("box", F.concat("box", F.array(F.col("at").cast("int")))).drop("at")
    used = F.broadcast(search.select("level").distinct())  # one row for each level at most
    others = points.crossJoin(used).select(
        "group", "level", _cell(F.col("point"), F.col("level")).alias("box"), F.col("point").alias("other"), "ids")
    found = near.join(others.hint("merge"), ["group", "level", "box"]).withColumn(
        "distance2", _squared_distance(F.col("point"), F.col("other"))).filter(F.col("distance2") <= F.col("r2"))
    # One more than k, since a row does not count itself.
    place = F.row_number().over(Window.partitionBy("group", "point").orderBy("distance2", "peer"))
    best = found.select("group", "point", "distance2", F.explode("ids").alias("peer")).withColumn(
        "nth", place).filter(F.col("nth") <= k + 1).groupBy("group", "point").agg(
        F.array_sort(F.collect_list(F.struct("distance2", "peer"))).alias("peers"))
    mine = rows.join(best.hint("merge"), ["group", "point"]).select("id", F.posexplode(
        F.slice(F.filter("peers", lambda p: p["peer"] != F.col("id")), 1, k)))
    return mine.select("id", (F.col("pos") + 1).alias("rang"), F.col("col.peer").alias("peer"),
                       F.col("col.distance2").alias("distance2"))
