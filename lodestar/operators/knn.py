"""Exact k-nearest-neighbour search in the plane with a packed tree of bounding boxes.

Training points are sorted along a space-filling curve and cut into leaves of equal
size, so leaves are small where points are dense and wide where they are sparse.
Groups of leaves form the nodes of the level above.  Queries are packed into blocks in
the same way, and every block walks down the tree: a node stays while it may hold a
point closer than the farthest corner of some node with at least k points.  Each level
is an equi-join on the node; a distance is only computed in the leaves that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialise
from .joins import spread
from .ranking import global_row_number

LEAF_SIZE = 16
FANOUT = 32
LEAVES_NEAR = 8  # about so many leaves are searched for one place
# Levels of the tree with at most this many nodes (of 56 bytes) are broadcast.
BROADCAST_NODES = 100_000
NO_NEIGHBOURS = "array<struct<d2:double,tid:bigint,label:string>>"


def _curve(frame: list[list[float]]) -> Column:
    """Position of (x, y) on a Z-shaped curve through ``frame``; places outside count as its border."""
    code = F.lit(0).cast("long")
    for shift, (name, (low, high)) in enumerate(zip(("x", "y"), frame)):
        cell = (F.col(name) - low) / ((high - low) or 1.0) * float(2 ** 31)
        bits = F.greatest(F.lit(0.0), F.least(F.lit(2.0 ** 31 - 1), cell)).cast("long")
        # Put a zero before every bit.
        for step, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                           (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, step)).bitwiseAND(F.lit(mask))
        code = code.bitwiseOR(F.shiftleft(bits, shift))
    return code


def _packed(places: DataFrame, frame: list[list[float]], size: int, name: str, tie: list[str]) -> DataFrame:
    """Add ``name``: the number of the run of ``size`` neighbouring places that each place belongs to."""
    numbered = global_row_number(places.withColumn("_curve", _curve(frame)), ["_curve", "x", "y", *tie], "_row")
    return materialise(numbered.withColumn(name, F.floor((F.col("_row") - 1) / size)).drop("_curve", "_row"))


def _boxes(places: DataFrame, group: str) -> DataFrame:
    return places.groupBy(group).agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
                                     F.max("y").alias("y1"), F.count(F.lit(1)).alias("n"))


def _tree(leaves: DataFrame, count: int) -> list[tuple[DataFrame, int]]:
    """(nodes, number of nodes) of every level, from the leaves up to one of at most ``FANOUT`` nodes."""
    levels = [(leaves, count)]
    while count > FANOUT:
        leaves = leaves.groupBy(F.floor(F.col("node") / FANOUT).alias("node")).agg(
            F.min("x0").alias("x0"), F.max("x1").alias("x1"), F.min("y0").alias("y0"), F.max("y1").alias("y1"),
            F.sum("n").alias("n"))
        count = -(-count // FANOUT)
        levels.append((leaves, count))
    return levels


def _promising(pairs: DataFrame, owner: list[str], k: int, low: tuple[str, str], high: tuple[str, str]) -> DataFrame:
    """Pairs of a query area (``low`` to ``high``) and a node that may hold one of the k nearest points of the area."""
    near = far = F.lit(0.0)
    for a, b, start, end in zip(low, high, ("x0", "y0"), ("x1", "y1")):
        gap = F.greatest(F.col(start) - F.col(b), F.col(a) - F.col(end), F.lit(0.0))
        reach = F.greatest(F.col(end) - F.col(a), F.col(b) - F.col(start))
        near, far = near + gap * gap, far + reach * reach
    bound = F.min(F.when(F.col("n") >= k, far)).over(Window.partitionBy(*owner))
    return pairs.withColumn("_bound", bound).filter(F.col("_bound").isNull() | (near <= F.col("_bound"))).drop("_bound")


def nearest(train: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(qid, neighbours): the k nearest training points of every query.

    ``train``: (tid, x, y, label) and ``queries``: (qid, x, y), with finite coordinates.  ``neighbours`` is an
    array of struct(d2, tid, label) ordered by distance, then smaller tid; it has fewer than k entries only if
    there are fewer training points.
    """
    # Of the points at one place, only the k with the smallest ids can be among the nearest.
    same_place = Window.partitionBy("x", "y").orderBy("tid")
    points = (train.select("tid", "x", "y", "label").withColumn("_copy", F.row_number().over(same_place))
              .filter(F.col("_copy") <= k).drop("_copy"))
    frame = train.approxQuantile(["x", "y"], [0.01, 0.99], 0.005)
    if not frame[0]:
        return queries.select("qid", F.array().cast(NO_NEIGHBOURS).alias("neighbours"))
    # The frame leaves room around the bulk of the points; a few far ones don't coarsen the curve.
    frame = [[2 * low - high, 2 * high - low] for low, high in frame]
    points = _packed(points, frame, max(LEAF_SIZE, k), "node", ["tid"])
    leaves = materialise(_boxes(points, "node"))
    levels = _tree(leaves, leaves.count())

    places = _packed(queries.select("x", "y").distinct(), frame, LEAF_SIZE, "block", [])
    blocks = _boxes(places, "block").select("block", F.col("x0").alias("left"), F.col("x1").alias("right"),
                                            F.col("y0").alias("bottom"), F.col("y1").alias("top"))
    # Every block starts from the few nodes at the top.
    top = [F.struct(*[F.lit(value).alias(name) for name, value in node.asDict().items()]) for node in levels[-1][0].collect()]
    kept = _promising(blocks.select("*", F.inline(F.array(*top))), ["block"], k, ("left", "bottom"), ("right", "top"))
    for nodes, count in reversed(levels[:-1]):
        nodes = nodes.withColumn("_parent", F.floor(F.col("node") / FANOUT))
        parents = kept.select("block", "left", "right", "bottom", "top", F.col("node").alias("_parent"))
        pairs = parents.join(F.broadcast(nodes) if count <= BROADCAST_NODES else nodes, "_parent").drop("_parent")
        kept = _promising(pairs, ["block"], k, ("left", "bottom"), ("right", "top"))

    pairs = places.join(kept.drop("left", "right", "bottom", "top"), "block")
    pairs = _promising(pairs, ["block", "x", "y"], k, ("x", "y"), ("x", "y")).select("x", "y", "node")
    # Each leaf gives its own k nearest points, so only these are shuffled and sorted.
    members = points.groupBy("node").agg(F.collect_list(F.struct("x", "y", "tid", "label")).alias("members"))

    def measured(point: Column) -> Column:
        dx, dy = F.col("x") - point["x"], F.col("y") - point["y"]
        return F.struct((dx * dx + dy * dy).alias("d2"), point["tid"].alias("tid"), point["label"].alias("label"))

    def closest(found: Column) -> Column:
        return F.slice(F.array_sort(found), 1, k)

    found = pairs.join(members, "node").select("x", "y", closest(F.transform("members", measured)).alias("near"))
    best = (spread(found, places.count() * LEAVES_NEAR, "x", "y").groupBy("x", "y")
            .agg(closest(F.flatten(F.collect_list("near"))).alias("neighbours")))
    return queries.select("qid", "x", "y").join(best, ["x", "y"]).select("qid", "neighbours")


def majority_label(neighbours: DataFrame) -> DataFrame:
    """(qid, label, votes): most frequent label among the neighbours; ties to the label
    whose nearest member is closer, then the smaller label."""
    each = neighbours.select("qid", F.explode("neighbours").alias("c"))
    per_label = each.groupBy("qid", F.col("c.label").alias("label")).agg(
        F.count(F.lit(1)).alias("votes"), F.min("c.d2").alias("nearest"))
    best = per_label.groupBy("qid").agg(F.min(F.struct((-F.col("votes")).alias("nv"), "nearest", "label")).alias("b"))
    return best.select("qid", F.col("b.label").alias("label"), (-F.col("b.nv")).cast("int").alias("votes"))
