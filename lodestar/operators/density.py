"""Density clusters of plane points (DBSCAN), exact, by cells instead of pairs.

Cells are so small that all points of one cell are neighbours.  A cell with enough points holds
only core points, which need no counting; points of other cells are few and are compared with
the cells around them.  Core points of a cell share a cluster, so clusters are components of
cells.  Whether two cells touch is decided from the boxes around their core points: those that
are surely near or surely apart are settled, the others are split in four and looked at again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialise
from .graph import connected_components

BOX = ["x0", "x1", "y0", "y1"]


def _around(cells: DataFrame) -> DataFrame:
    """``cells`` with every cell (nx, ny) that can hold a point within the radius.

    The result is 25 times as large as Spark expects, so it is never to be broadcast.
    """
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(-2, 3) for j in range(-2, 3)])
    return (cells.withColumn("_s", F.explode(steps)).withColumn("nx", F.col("cx") + F.col("_s.i"))
            .withColumn("ny", F.col("cy") + F.col("_s.j")).drop("_s").hint("merge"))


def _gap(low: str, high: str, far: bool) -> Column:
    """Distance between two intervals along one axis: the least, or (``far``) the greatest."""
    a0, a1, b0, b1 = (F.col(f"{side}.{end}") for side in ("a", "b") for end in (low, high))
    return F.greatest(b1 - a0, a1 - b0) if far else F.greatest(F.lit(0.0), b0 - a1, a0 - b1)


def _boxes(cores: DataFrame, side: float, level: int) -> DataFrame:
    """(cell, part, box): boxes around the core points of each cell, cut into 2**level by 2**level parts."""
    scale = 2 ** level / side
    part = F.struct(F.floor(F.col("x") * scale).alias("i"), F.floor(F.col("y") * scale).alias("j"))
    return (cores.groupBy("cell", part.alias("part"))
            .agg(F.struct(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")).alias("box")))


def _touching(cores: DataFrame, radius: float, side: float) -> DataFrame:
    """(src, dst): pairs of cells with core points at most ``radius`` apart."""
    cells = cores.select("cell", "cx", "cy").distinct()
    near = (_around(cells).select("cell", F.col("nx").alias("cx"), F.col("ny").alias("cy"))
            .join(cells.withColumnRenamed("cell", "other"), ["cx", "cy"]).filter("cell < other").select("cell", "other"))
    links, open_pairs, level = None, near, 0
    while True:
        boxes = _boxes(cores, side, level)
        if level:
            up = F.struct(F.shiftright("part.i", 1).alias("i"), F.shiftright("part.j", 1).alias("j"))
            boxes = boxes.withColumn("up", up)
        left = boxes.select("cell", F.col("box").alias("a"), F.col("part").alias("a_part"), *([F.col("up").alias("a_up")] if level else []))
        right = boxes.select(F.col("cell").alias("other"), F.col("box").alias("b"), F.col("part").alias("b_part"),
                             *([F.col("up").alias("b_up")] if level else []))
        pairs = open_pairs.join(left, ["cell"] + ["a_up"] * bool(level)).join(right, ["other"] + ["b_up"] * bool(level))
        least, most = (_gap("x0", "x1", far) ** 2 + _gap("y0", "y1", far) ** 2 for far in (False, True))
        looked = materialise(pairs.filter(least <= radius * radius)
                             .select("cell", "other", "a_part", "b_part", (most <= radius * radius).alias("sure")))
        found = looked.filter("sure").select("cell", "other").distinct()
        links = found if links is None else links.unionByName(found)
        # Boxes of a single place are always settled, so this ends.
        open_pairs = (looked.join(found, ["cell", "other"], "left_anti")
                      .select("cell", "other", F.col("a_part").alias("a_up"), F.col("b_part").alias("b_up")))
        if open_pairs.isEmpty():
            return links.select(F.col("cell").alias("src"), F.col("other").alias("dst"))
        level += 1


def density_clusters(points: DataFrame, radius: float, fewest: int) -> DataFrame:
    """Return (point_id, cluster, core) for every row of ``points`` (point_id, x, y; one row for each id).

    A point is core if at least ``fewest`` points, itself included, lie within ``radius``.  A cluster is named by its
    smallest core point.  Other points join the nearest core point within the radius (the smaller id on ties); the rest
    is noise, with a null cluster.
    """
    side = radius / math.sqrt(2) * (1 - 1e-9)
    placed = points.select("point_id", "x", "y", F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy"))
    sizes = placed.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"))
    placed = materialise(placed.join(sizes, ["cx", "cy"]))
    distance = (F.col("x") - F.col("px")) ** 2 + (F.col("y") - F.col("py")) ** 2

    def compared(few: DataFrame, others: DataFrame) -> DataFrame:
        near = others.select(F.col("point_id").alias("other"), F.col("x").alias("px"), F.col("y").alias("py"), F.col("cx").alias("nx"), F.col("cy").alias("ny"))
        return _around(few).join(near, ["nx", "ny"]).withColumn("distance", distance).filter(F.col("distance") <= radius * radius)

    few = placed.filter(F.col("n") < fewest)
    counted = compared(few, placed).groupBy("point_id").agg((F.count(F.lit(1)) >= fewest).alias("core"))
    judged = materialise(placed.join(counted, "point_id", "left").withColumn("core", F.coalesce("core", F.lit(True))))
    cores = judged.filter("core")
    names = cores.groupBy("cx", "cy").agg(F.min("point_id").alias("cell"))
    cores = materialise(cores.join(names, ["cx", "cy"]).select("point_id", "x", "y", "cx", "cy", "cell"))
    labels = connected_components(_touching(cores, radius, side))
    clusters = materialise(cores.join(labels.select(F.col("id").alias("cell"), "label"), "cell", "left")
                           .select("point_id", F.coalesce("label", "cell").alias("cluster")))
    nearest = (compared(judged.filter("NOT core"), cores).groupBy("point_id").agg(F.min(F.struct("distance", "other")).alias("nearest"))
               .select("point_id", F.col("nearest.other").alias("other")))
    joined = nearest.join(clusters.withColumnRenamed("point_id", "other"), "other").select("point_id", "cluster")
    return judged.select("point_id", "core").join(clusters.unionByName(joined), "point_id", "left").select("point_id", "cluster", "core")
