"""Iterative graph algorithms over edge DataFrames.

Every round is a join of the (static) edge table with the current vertex state
followed by an aggregation by destination, so each round costs one shuffle of
edge-sized data and the vertex state never leaves the executors.  The state is
checkpointed into the session's checkpoint folder every round, which cuts the
lineage (plans stay the same size however many rounds run) and lets a lost
executor be replaced without replaying earlier rounds.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, materialise
from .joins import spread
from .ranking import global_row_number
from .triangles import count_closed


class NotConverged(RuntimeError):
    """Raised when an iterative job hits its round limit before reaching a fixed point."""


CHECKPOINT_EVERY = 5


def _cut(df: DataFrame, step: int = 0, every: int = 1) -> DataFrame:
    """Materialise iteration state.

    A reliable checkpoint replaces the plan by a leaf, so round plans stay small.
    Loops whose state is read twice per round must cut every round (otherwise the
    plan doubles each round); a loop reading it once may cut every few rounds and
    cache in between.

    A checkpoint keeps the size that Spark expects of its plan, and a join expects the
    product of its inputs.  Over the rounds that number would grow to millions of digits
    and fill the driver's memory, so the checkpoint is taken from a cached copy, whose
    size is known.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if step % every:
        return cached
    checkpoint_dir(df.sparkSession)
    cached.count()
    kept = cached.select("*").checkpoint(eager=True)
    cached.unpersist()
    return kept


def _static(df: DataFrame, key: str | None = None) -> DataFrame:
    """Checkpoint a table reused every round (optionally hash partitioned by ``key``)."""
    if key is not None:
        df = df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def symmetric(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every undirected edge, without self-loops or repeats."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).filter(F.col("src") != F.col("dst"))
    return e.union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _neighbours(edges: DataFrame) -> DataFrame:
    """``symmetric(edges)``, written once and dealt by ``dst`` to as many tasks as its size asks for.

    A round sends the vertex state to these tasks; the edges themselves stay where they are.
    """
    known = materialise(edges.select("src", "dst").filter(F.col("src") != F.col("dst")))
    both = known.union(known.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return materialise(spread(both, 2 * known.count(), "dst").distinct())


def normalise_out_weights(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Divide each edge weight by the total weight leaving its source."""
    totals = edges.groupBy("src").agg(F.sum(weight).alias("_out"))
    return edges.join(totals, "src").withColumn(weight, F.col(weight) / F.col("_out")).drop("_out")


def pagerank(edges: DataFrame, vertices: DataFrame, rounds: int, damping: float = 0.85) -> DataFrame:
    """Synchronous PageRank for a fixed number of rounds.

    ``edges``: (src, dst, weight) with each source's weights summing to one.
    ``vertices``: (id, group); the graph of each group is ranked on its own, with
    teleport (1 - damping) / N_group and start 1 / N_group.  Use a constant group
    to rank the whole graph.  Returns (id, group, score).

    The edges are hash partitioned by source and cached once, so a round is one
    co-partitioned join with the scores plus one aggregation by destination.
    """
    sizes = vertices.groupBy("group").agg(F.count(F.lit(1)).alias("_n"))
    members = vertices.join(sizes, "group")
    base = _cut(members.select("id", (F.lit(1.0 - damping) / F.col("_n")).alias("teleport"),
                               F.lit(0.0).alias("_c")))
    state = members.select("id", (F.lit(1.0) / F.col("_n")).alias("score"))
    links = _static(edges.select("src", "dst", "weight"), "src")
    cached: list[DataFrame] = []
    for rnd in range(1, rounds + 1):
        flow = (links.join(state.select(F.col("id").alias("src"), "score"), "src")
                .select(F.col("dst").alias("id"), F.lit(None).cast("double").alias("teleport"),
                        (F.col("score") * F.col("weight")).alias("_c")))
        summed = base.unionByName(flow).groupBy("id").agg(F.max("teleport").alias("teleport"),
                                                          F.sum("_c").alias("_in"))
        state = _cut(summed.select("id", (F.col("teleport") + F.lit(damping) * F.col("_in")).alias("score")), rnd,
                     CHECKPOINT_EVERY)
        if rnd % CHECKPOINT_EVERY == 0:
            # The checkpoint now holds the state; the rounds cached since the last one are no longer read.
            for df in cached:
                df.unpersist()
            cached = []
        else:
            cached.append(state)
    return state.join(vertices, "id").select("id", "group", "score")


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label each vertex on an edge with the smallest vertex id of its component.

    Rounds alternate min-label propagation over the edges with pointer jumping
    (a vertex adopts its label's label), which roughly halves distances per round.
    Raises ``NotConverged`` instead of returning a partial labelling.
    """
    links = _neighbours(edges)
    labels = _cut(links.groupBy("dst").agg(F.min("src").alias("_m"))
                  .select(F.col("dst").alias("id"), F.least("_m", "dst").alias("label")))
    for rnd in range(1, max_rounds + 1):
        pulled = (links.join(labels.select(F.col("id").alias("dst"), F.col("label").alias("_l")), "dst")
                  .groupBy("src").agg(F.min("_l").alias("_m")).withColumnRenamed("src", "id"))
        spread = (labels.join(pulled, "id", "left")
                  .select("id", F.least("label", F.coalesce("_m", "label")).alias("hop"), F.col("label").alias("old")))
        jumped = (spread.join(spread.select(F.col("id").alias("hop"), F.col("hop").alias("_j")), "hop", "left")
                  .select("id", F.least("hop", F.coalesce("_j", "hop")).alias("label"), "old"))
        jumped = _cut(jumped)
        changed = jumped.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("id", "label")
        if changed == 0:
            return labels
    raise NotConverged(f"connected components did not converge in {max_rounds} rounds")


def label_propagation(edges: DataFrame, vertices: DataFrame, max_rounds: int = 30,
                      digits: int = 12) -> DataFrame:
    """Weighted synchronous label propagation.

    Each round every vertex takes the label with the largest total in-edge weight
    from neighbours carrying it (sums rounded to ``digits`` places, so float noise
    cannot split a tie), ties to the smallest label.  Stops after a round without
    change or after ``max_rounds``.  ``vertices``: (id); returns (id, label).
    """
    links = _static(edges.select("src", "dst", "weight"), "src")
    labels = _cut(vertices.select("id", F.col("id").alias("label")))
    for rnd in range(1, max_rounds + 1):
        votes = (links.join(labels.select(F.col("id").alias("src"), "label"), "src")
                 .groupBy("dst", "label").agg(F.round(F.sum("weight"), digits).alias("w")))
        best = (votes.groupBy("dst")
                .agg(F.max(F.struct(F.col("w"), (-F.col("label")).alias("neg"))).alias("_b"))
                .select(F.col("dst").alias("id"), (-F.col("_b.neg")).alias("_new")))
        nxt = (labels.join(best, "id", "left")
               .select("id", F.coalesce("_new", "label").alias("label"), F.col("label").alias("old")))
        nxt = _cut(nxt)
        changed = nxt.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = nxt.select("id", "label")
        if changed == 0:
            break
    return labels


def bfs_hops(edges: DataFrame, sources: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Least hop count from the nearest source, over undirected ``edges`` (src, dst).

    ``sources``: (id).  Returns (id, source, hops) for every reachable vertex.
    """
    links = _static(symmetric(edges), "src")
    visited = _cut(sources.select("id", F.col("id").alias("source"), F.lit(0).alias("hops")))
    frontier = visited
    for hop in range(1, max_rounds + 1):
        reached = (frontier.join(links, frontier["id"] == links["src"])
                   .select(F.col("dst").alias("id"), "source")
                   .groupBy("id").agg(F.min("source").alias("source")))
        fresh = reached.join(visited.select("id"), "id", "left_anti").withColumn("hops", F.lit(hop))
        fresh = _cut(fresh)
        if fresh.limit(1).count() == 0:
            return visited
        visited = _cut(visited.unionByName(fresh))
        frontier = fresh
    raise NotConverged(f"breadth-first search did not finish in {max_rounds} rounds")


def triangle_count(edges: DataFrame) -> DataFrame:
    """Number of undirected triangles, each counted once.

    Vertices are numbered by (degree, id) and edges lead from the smaller number to
    the larger; a vertex then has at most sqrt(2m) out-neighbours.  Every triangle
    u < v < w is closed at exactly one edge, u -> v, by a common out-neighbour w.
    """
    und = _static(edges.filter(F.col("src") != F.col("dst"))
                  .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    number = und.count()
    if number == 0:
        return und.agg(F.count(F.lit(1)).alias("triangles"))
    degree = und.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("deg"))
    ranks = materialise(global_row_number(degree, ["deg", "id"], "_n").select("id", F.col("_n").cast("int").alias("n")))
    ends = (und.join(ranks.select(F.col("id").alias("src"), F.col("n").alias("a")), "src")
            .join(ranks.select(F.col("id").alias("dst"), F.col("n").alias("b")), "dst"))
    lists = (ends.groupBy(F.least("a", "b").alias("id"))
             .agg(F.sort_array(F.collect_list(F.greatest("a", "b"))).alias("out")))
    return count_closed(materialise(lists), number).agg(F.coalesce(F.sum("t"), F.lit(0)).cast("long").alias("triangles"))


def core_numbers(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(id, core) for every vertex on an edge: the largest k such that it belongs to a set whose members each have at
    least k neighbours in the set.

    Every vertex starts from its degree and then takes, round after round, the largest h for which h of its neighbours
    still have at least h, until nothing changes.  Neighbours are counted by value before they meet, so a vertex with
    many neighbours costs no more than its own number of different values.  Numbers never rise, so nothing has changed
    if their sum has not; that is looked at every few rounds, which run as one job and send nothing to the driver.
    Raises ``NotConverged`` rather than return numbers that are not final.
    """
    links = _neighbours(edges)
    state = _cut(links.groupBy("dst").agg(F.count(F.lit(1)).alias("core")).withColumnRenamed("dst", "id"))
    total = state.agg(F.sum("core")).first()[0]
    upward = Window.partitionBy("src").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    for rnd in range(1, max_rounds + 1):
        values = state.select(F.col("id").alias("dst"), F.col("core").alias("value")).hint("shuffle_hash")
        counted = links.join(values, "dst").groupBy("src", "value").agg(F.count(F.lit(1)).alias("n"))
        state = (counted.withColumn("_atleast", F.sum("n").over(upward)).groupBy(F.col("src").alias("id"))
                 .agg(F.max(F.least("value", "_atleast")).alias("core")))
        if rnd % CHECKPOINT_EVERY and rnd < max_rounds:
            continue
        state = _cut(state)
        before, total = total, state.agg(F.sum("core")).first()[0]
        if total == before:
            return state
    raise NotConverged(f"core numbers did not settle in {max_rounds} rounds")
