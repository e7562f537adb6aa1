"""Near-duplicate documents by SimHash, found with tables of distances to reference fingerprints.

Fingerprints that differ in at most ``MAX_BITS`` bits must agree on some parts of their
bits.  A fingerprint's table holds, for each part, its Hamming distances to many reference
fingerprints on that part.  Two fingerprints meet if all their distances on enough parts
are equal.  Of those that meet, pairs are dropped whose distances to some whole reference
differ by more than the limit, and only the survivors are compared bit by bit.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import materialise
from .textbytes import mix

SHINGLE_WORDS = 3
MAX_BITS = 3
REFERENCES = np.random.Generator(np.random.PCG64(64)).integers(0, 1 << 64, 24, dtype=np.uint64)
# Parts of the 64 bits, and how many of them must agree.  With 3 bits to differ, all but 3 parts agree.
COARSE_PARTS, FINE_PARTS = 6, 16
# Groups with more fingerprints are dealt out again by the fine parts, which leave at most 2**12 in a group.
GROUP_LIMIT = 4096


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of ``text`` (A-Z lower-cased); 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1], 42) for a, b in zip(starts, ends[size - 1:] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, version, fp) for every row; ``version`` is a hash of the text, ``fp`` holds the 64 bits as a signed long."""

    def run(batches):
        for batch in batches:
            fps = np.array([simhash(t.as_py(), size) for t in batch.column(2)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(1), pa.array(fps)],
                                             names=["doc_id", "version", "fp"])

    return docs.select("doc_id", _version().alias("version"), "text").mapInArrow(run, "doc_id long, version long, fp long")


def _version():
    return F.xxhash64(F.coalesce("text", F.lit("")))


def part_masks(parts: int) -> np.ndarray:
    edges = [64 * i // parts for i in range(parts + 1)]
    return np.array([((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])], np.uint64)


def distance_table(fps: np.ndarray, parts: int) -> np.ndarray:
    """Hamming distance of each fingerprint to each reference on each part: (fingerprint, part, reference)."""
    return np.bitwise_count((fps[:, None, None] ^ REFERENCES[None, None, :]) & part_masks(parts)[None, :, None])


def meeting_keys(fps: np.ndarray, parts: int) -> np.ndarray:
    """One key for each choice of parts that may agree, hashed from the distances on those parts."""
    table = distance_table(fps, parts)
    weights = mix(np.arange(1, len(REFERENCES) + 1, dtype=np.uint64))
    each = mix((table.astype(np.uint64) * weights).sum(2, dtype=np.uint64) + np.arange(parts, dtype=np.uint64))
    choices = np.array(list(combinations(range(parts), parts - MAX_BITS)))
    keys = np.zeros((len(fps), len(choices)), np.uint64)
    for column in choices.T:
        keys += each[:, column]
    return mix(keys + np.arange(len(choices), dtype=np.uint64))


def _meet(fps: DataFrame, parts: int) -> DataFrame:
    """(key, fp): every fingerprint under each of its keys."""

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 2000):
                values = batch.column(0).slice(at, 2000).to_numpy(zero_copy_only=False).view(np.uint64)
                keys = meeting_keys(values, parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(values, keys.shape[1]).view(np.int64))],
                    names=["key", "fp"])

    return fps.select("fp").mapInArrow(run, "key long, fp long")


def linked_groups(fps: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint of a group, the index of the first one it is linked to through the group."""
    table = distance_table(fps, 1)[:, 0, :].astype(np.int8)
    left, right = [], []
    for a in range(0, len(fps), 256):
        rows, columns = np.nonzero(np.abs(table[a:a + 256, None, 0] - table[None, :, 0]) <= max_bits)
        rows += a
        keep = rows < columns
        rows, columns = rows[keep], columns[keep]
        for reference in range(1, table.shape[1]):
            near = np.abs(table[rows, reference] - table[columns, reference]) <= max_bits
            rows, columns = rows[near], columns[near]
        close = np.bitwise_count(fps[rows] ^ fps[columns]) <= max_bits
        left.append(rows[close].astype(np.int32))
        right.append(columns[close].astype(np.int32))
    rows, columns = np.concatenate(left), np.concatenate(right)
    label = np.arange(len(fps))
    while True:
        before = label.copy()
        np.minimum.at(label, rows, before[columns])
        np.minimum.at(label, columns, before[rows])
        label = np.minimum(label, label[label])
        if (label == before).all():
            return label


def _links(keyed: DataFrame) -> DataFrame:
    """(src, dst) links that connect the fingerprints of each group as all its pairs would."""

    def run(batches):
        for batch in batches:
            found = [np.zeros((0, 2), np.uint64)]
            for group in batch.column(0):
                fps = group.values.to_numpy(zero_copy_only=False).view(np.uint64)
                if len(fps) == 2:
                    label = np.array([0, int(np.bitwise_count(fps[0] ^ fps[1]) > MAX_BITS)])
                else:
                    label = linked_groups(fps)
                own = np.flatnonzero(label != np.arange(len(fps)))
                found.append(np.stack([fps[own], fps[label[own]]], 1))
            pairs = np.concatenate(found).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())],
                                             names=["src", "dst"])

    return (keyed.groupBy("key").agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1)
            .select("fps").mapInArrow(run, "src long, dst long"))


def _linked(prints: DataFrame, group_limit: int) -> DataFrame:
    """(fp, first, label) for every fingerprint: its smallest ``doc_id``, and a label that linked fingerprints share."""
    distinct = prints.select("fp").distinct()
    keyed = _meet(distinct, COARSE_PARTS)
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = materialise(keyed.join(sizes, "key"))
    links = _links(shared.filter(F.col("n") <= group_limit))
    crowded = shared.filter(F.col("n") > group_limit).select("fp").distinct()
    if not crowded.isEmpty():
        links = links.unionByName(_links(_meet(crowded, FINE_PARTS)))
    groups = connected_components(links.distinct())
    return (prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
            .join(groups.select(F.col("id").alias("fp"), "label"), "fp", "left")
            .select("fp", "first", F.coalesce("label", "fp").alias("label")))


def near_duplicate_classes(docs: DataFrame, size: int = SHINGLE_WORDS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``MAX_BITS`` bits; ``component_id`` is the
    smallest ``doc_id`` reachable over links.  Null and empty texts have fingerprint zero and are linked like any
    other.  Repeated rows stay; a component whose ids are all null has a null ``component_id``.
    """
    prints = materialise(fingerprints(docs, size))
    smallest = _linked(prints, group_limit)
    component = smallest.groupBy("label").agg(F.min("first").alias("component_id"))
    classes = smallest.join(component, "label").select("fp", "component_id")
    return (prints.join(classes, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Keep one document of each near-duplicate component, with all its columns.

    It is the one with the smallest ``doc_id``, rows without an id coming last, and of several texts with that id the
    one with the smallest hash.  Of repeated rows one is kept.  Null and empty texts are copies of each other.
    """
    prints = materialise(fingerprints(docs, size))
    order = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "version")
    keep = (prints.join(_linked(prints, group_limit).select("fp", "label"), "fp").groupBy("label").agg(F.min(order).alias("k"))
            .select(F.col("k.doc_id").alias("_id"), F.col("k.version").alias("_version")))
    rows = docs.withColumn("_key", _version())
    kept = rows.join(keep, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_version")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_key"]).drop("_key")
