"""Find benchmark items inside documents.

Documents are compared with an item over windows of the item's own length.  A window has to
share a five-word shingle with the benchmark to be alike at all, so windows are laid where
such shingles line up.  Each window gets a SimHash.  Fingerprints within ``RADIUS`` bits of
an item's agree on at least one of ``RADIUS + 1`` blocks, which are joined; the candidates
within the radius are then verified by the exact similarity of their shingle counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import bounded_broadcast
from ..session import materialise

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Fingerprints of windows as alike as SIMILARITY differ by about 10 bits, with a deviation of 3.
RADIUS = 20
BROADCAST_ROWS = 500_000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often an inner function reads it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def shingle_hashes(text: Column) -> Column:
    """Hashes of the five-word shingles of a text, lower-cased, in order; none below five words or for null."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x09-\x0D\x20]+"), "")
    return bind(F.transform(words, lambda w: F.xxhash64(w)), lambda w: F.when(
        F.size(w) >= SHINGLE_WORDS, F.transform(F.sequence(F.lit(1), F.size(w) - SHINGLE_WORDS + 1), lambda i: F.xxhash64(
            *[F.element_at(w, i + k) for k in range(SHINGLE_WORDS)]))).otherwise(F.array().cast("array<bigint>")))


def simhash(shingles: Column) -> Column:
    """64-bit SimHash of an array of hashes: each bit is set if it is set in more than half of them."""
    def count(hashes: Column, bit: int) -> Column:
        return F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, F.lit(bit)))

    def fingerprint(hashes: Column) -> Column:
        fp = F.lit(0).cast("long")
        for bit in range(64):
            value = F.lit((1 << bit) - ((1 << 64) if bit == 63 else 0))
            fp = fp.bitwiseOR(F.when(2 * count(hashes, bit) > F.size(hashes), value).otherwise(F.lit(0).cast("long")))
        return fp

    return bind(shingles, fingerprint)


def blocks(fp: Column) -> Column:
    """The bits of a fingerprint cut into ``RADIUS + 1`` numbered blocks."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(i).alias("no"), F.shiftrightunsigned(fp, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of two arrays: shared over united occurrences."""
    shared = F.aggregate(F.array_intersect(left, right), F.lit(0), lambda n, s: n + F.least(
        F.size(F.filter(left, lambda x: x == s)), F.size(F.filter(right, lambda x: x == s))))
    return shared / (F.size(left) + F.size(right) - shared)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text")


def _windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc_id, version, windows): the places of item-sized windows that share a shingle with the benchmark."""
    known = (items.select("_item", F.size("_s").alias("length"), F.posexplode("_s").alias("offset", "shingle"))
             .groupBy("_item", "length", "shingle").agg(F.min("offset").alias("offset"))
             .select("shingle", "length", "offset").distinct())
    placed = docs.select("doc_id", "version", F.posexplode(shingle_hashes(F.col("text"))).alias("place", "shingle"))
    return (placed.join(bounded_broadcast(known, BROADCAST_ROWS), "shingle")
            .select("doc_id", "version", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("first"), "length").distinct()
            .groupBy("doc_id", "version").agg(F.collect_list(F.struct("first", "length")).alias("windows")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Return (doc_id, item_id, similarity, first_word, n_words): documents that hold a benchmark item.

    One row for each document and item with its most similar window, from word ``first_word`` (0 is the first).
    Case and white space do not matter.  Items under five words are too short to tell from ordinary speech and
    match nothing, as do null texts.  Rows that repeat a document give one result.
    """
    keyed = _keyed(docs)
    items = materialise(benchmark.select("item_id", F.xxhash64("text").alias("_item"), shingle_hashes(F.col("text")).alias("_s"))
                        .filter(F.size("_s") > 0).distinct().withColumn("item_fp", simhash(F.col("_s"))))
    windows = materialise(_windows(keyed, items))
    found = keyed.join(bounded_broadcast(windows.withColumnRenamed("doc_id", "_doc").withColumnRenamed("version", "_version"),
                                         BROADCAST_ROWS),
                       F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version")))
    cut = (found.withColumn("_s", shingle_hashes(F.col("text"))).select("doc_id", "version", "_s", F.explode("windows").alias("w"))
           .select("doc_id", "version", F.col("w.first").alias("first"), F.col("w.length").alias("length"),
                   F.slice("_s", F.col("w.first") + 1, F.col("w.length")).alias("window")))
    prints = materialise(cut.withColumn("fp", simhash(F.col("window"))))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS
    by_block = items.select("item_id", "item_fp", F.col("_s").alias("item"), F.size("_s").alias("length"), F.explode(blocks(F.col("item_fp"))).alias("block"))
    pairs = (prints.withColumn("block", F.explode(blocks(F.col("fp"))))
             .join(bounded_broadcast(by_block, BROADCAST_ROWS), ["length", "block"]).filter(near)
             .dropDuplicates(["doc_id", "version", "first", "length", "item_id"]))
    return (pairs.withColumn("similarity", similarity(F.col("window"), F.col("item"))).filter(F.col("similarity") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("first")).alias("back"), "length")).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"),
                    (F.col("best.length") + SHINGLE_WORDS - 1).alias("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns stay."""
    found = materialise(find_contamination(docs, benchmark, threshold).select(F.col("doc_id").alias("_found")).distinct())
    return docs.join(bounded_broadcast(found, BROADCAST_ROWS), F.col("doc_id").eqNullSafe(F.col("_found")), "left_anti")
