"""Mix sources to target weights under a limit on repetition.

Every source is wanted in proportion to its weight, but no text is repeated more than
``epochs`` times.  Sources that would exceed their limit are clamped there, and what they
leave is shared among the others by weight until nobody exceeds the limit.  A source taken
2.3 times gives every document twice and a seeded choice of documents once more, whose
words add up to the missing 0.3.  Of the last of them only some words may be missing: they are
counted, but the mix itself takes that document whole or not at all, whichever is nearer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialise
from .cuts import find_cuts, position

WEIGHTS = (5.0, 2.0, 1.0)  # by the sources' code-point order, repeating
SHARE = 1.5  # words of the mix for each word of the input
EPOCHS = 2
SEED = 17
WORD = r"[^\x20\x09-\x0D]+"


def water_fill(sizes: list[int], weights: list[float], budget: float, epochs: float = EPOCHS) -> list[float]:
    """Share ``budget`` by weight, no one getting more than ``epochs`` times its size.

    If even all limits together stay under the budget, everyone gets its limit.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, w in enumerate(weights) if w > 0]
    left = float(budget)
    while open_:
        level = left / sum(weights[i] for i in open_)
        over = [i for i in open_ if level * weights[i] >= epochs * sizes[i]]
        if not over:
            for i in open_:
                targets[i] = level * weights[i]
            break
        for i in over:
            targets[i] = float(epochs * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in over]
    return targets


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_table(sized: DataFrame, weights: tuple[float, ...], share: float, epochs: int) -> DataFrame:
    """One row for each source: its size, its target and which documents give one more repetition."""
    # One row for each source, of which a corpus has a short, curated list.
    totals = {r["group"]: r["n"] for r in sized.groupBy("group").agg(F.sum("weight").alias("n")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in names]
    targets = water_fill(sizes, [weights[i % len(weights)] for i in range(len(names))], share * sum(sizes), epochs)
    whole = [int(t // n) if n else 0 for t, n in zip(targets, sizes)]
    cuts = find_cuts(sized, [(s, round(t) - w * n) for s, t, w, n in zip(names, targets, whole, sizes)])
    rows = [(c.group, n, t, w, c.low, c.high, int((c.wanted - c.below) // max(c.rows, 1)))
            for c, n, t, w in zip(cuts, sizes, targets, whole)]
    return sized.sparkSession.createDataFrame(
        rows, "_source string, _source_size long, _target double, _whole int, _low long, _high long, _part long")


def _plan(sized: DataFrame, table: DataFrame, source: str, place: str, size: str) -> DataFrame:
    """Add to each row its source's entry, ``_copies`` and the words ``_more`` of a last, partial repetition."""
    joined = sized.join(F.broadcast(table), F.col(source).eqNullSafe(F.col("_source")))
    return (joined.withColumn("_copies", F.col("_whole") + (F.col(place) < F.col("_low")).cast("int"))
            .withColumn("_more", F.when((F.col(place) >= F.col("_low")) & (F.col(place) < F.col("_high")),
                                        F.least("_part", size)).otherwise(F.lit(0))))


def _place(seed: int) -> Column:
    return position(F.lit(seed), F.col("doc_id"), F.col("text"))


def mixture(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, epochs: int = EPOCHS,
            seed: int = SEED) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``size`` and ``taken`` count words; ``source_size`` and ``target`` are those of the row's source.  A null
    source is a source of its own, the last in order; null texts have no words.  The choice depends only on
    ``seed``, ``doc_id`` and the text, so reruns agree.
    """
    sized = materialise(docs.select("doc_id", F.col("source").alias("group"), _place(seed).alias("position"),
                                    _words(F.col("text")).alias("weight")))
    table = _source_table(sized, weights, share, epochs)
    return _plan(sized, table, "group", "position", "weight").select(
        "doc_id", F.col("weight").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), (F.col("_copies") * F.col("weight") + F.col("_more")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                    epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix repeats it, unchanged.

    The last document that a source needs only in part is repeated once more if at least half of its words are missing.
    Rows without words follow the others by chance; null texts stay null.
    """
    sized = materialise(docs.select(F.col("source").alias("group"), _place(seed).alias("position"),
                                    _words(F.col("text")).alias("weight")))
    table = _source_table(sized, weights, share, epochs)
    planned = _plan(docs.withColumn("_place", _place(seed)).withColumn("_size", _words(F.col("text"))), table, "source", "_place", "_size")
    more = ((F.col("_more") > 0) & (2 * F.col("_more") >= F.col("_size"))).cast("int")
    repeated = planned.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies") + more)))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
