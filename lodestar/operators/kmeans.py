"""Lloyd's k-means with fixed seeding, one pass over the data per round.

The k centres are the only state: they travel inside the plan as literal
arrays (k * d numbers, bounded by the caller's k), every point is assigned with
built-in array expressions, and the new centres come back as k * d partial sums
from a map-side-combined aggregation.  The points are written once and scanned
once per round; nothing per-point reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialise


@dataclass
class KMeansResult:
    assignments: DataFrame            # (id, cluster, dist2) from the last assignment
    centres: list[list[float]]        # after the last move
    sizes: list[int]                  # points per cluster in the last assignment
    sse: list[float]                  # within-cluster sum of squares per round
    last_sse_per_cluster: list[float] = field(default_factory=list)


# Up to this many dimensions the distance is written out term by term, which whole-stage
# code generation compiles; longer vectors use array functions (interpreted, but one
# expression however long the vector is).
UNROLL_DIMS = 8


def _dist2(vec: Column, centre: list[float]) -> Column:
    if len(centre) <= UNROLL_DIMS:
        total = None
        for d, v in enumerate(centre):
            term = (vec[d] - F.lit(float(v))) * (vec[d] - F.lit(float(v)))
            total = term if total is None else total + term
        return total
    c = F.array(*[F.lit(float(v)) for v in centre])
    return F.aggregate(F.zip_with(vec, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)


def assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """(id, cluster, dist2): nearest centre by Euclidean distance, ties to the lowest cluster."""
    options = F.array(*[F.struct(_dist2(F.col("vec"), c).alias("d2"), F.lit(i).alias("cluster"))
                        for i, c in enumerate(centres)])
    best = F.array_min(options)
    return points.select("id", "vec", best["cluster"].alias("cluster"), best["d2"].alias("dist2"))


def lloyd(points: DataFrame, initial: list[list[float]], rounds: int) -> KMeansResult:
    """Run exactly ``rounds`` rounds of assign-then-move; empty clusters keep their centre.

    ``points``: (id, vec array<double>).
    """
    data = materialise(points.select("id", "vec"))
    centres = [list(map(float, c)) for c in initial]
    k, dim = len(centres), len(centres[0])
    history: list[float] = []
    sizes = [0] * k
    per_cluster = [0.0] * k
    assigned = None
    for _ in range(rounds):
        assigned = assign(data, centres)
        # One map-side-combined aggregation per round: k rows of (size, sse, per-dimension sums).
        stats = assigned.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), F.sum("dist2").alias("sse"),
            F.array(*[F.sum(F.col("vec")[d]) for d in range(dim)]).alias("s"))
        sizes = [0] * k
        per_cluster = [0.0] * k
        moved = [list(c) for c in centres]
        for row in stats.collect():
            c = row["cluster"]
            sizes[c] = row["n"]
            per_cluster[c] = row["sse"]
            moved[c] = [v / row["n"] for v in row["s"]]
        history.append(float(sum(per_cluster)))
        centres = moved
    final = assigned.select("id", "cluster", "dist2")
    return KMeansResult(final, centres, sizes, history, per_cluster)
