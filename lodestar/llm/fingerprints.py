"""Order-independent document fingerprints that can be updated in place.

A text is a multiset of paragraphs (its lines).  Every paragraph is hashed to a wide
vector, and the fingerprint is the sum of those vectors, each lane modulo 2**32.  So
the order of paragraphs does not matter, and a paragraph can be inserted or deleted by
adding or subtracting its own fingerprint.  A paragraph's vector adds up +1/-1 lanes
drawn for each of its three-word shingles and once for the whole paragraph, which makes
the angle between two fingerprints an estimate of how much text they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .textbytes import hash_runs, mix, pieces, words

LANES = 128
# Hashed items are spread over their lanes in blocks of this many, 16 MB each.
BLOCK_ITEMS = 131_072
NEWLINE = 10


def lane_sums(items: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the +1/-1 lanes of hashed items over consecutive runs that begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(items)))
    sums = np.repeat(-sizes[:, None].astype(np.int32), LANES, axis=1)
    for first in range(0, len(items), BLOCK_ITEMS):
        block = items[first:first + BLOCK_ITEMS]
        bits = np.unpackbits(np.stack([block, mix(block + np.uint64(1))], axis=1).view(np.uint8), axis=1)
        i, j = np.searchsorted(starts, first, "right") - 1, np.searchsorted(starts, first + len(block), "left")
        sums[i:j] += 2 * np.add.reduceat(bits, np.maximum(starts[i:j] - first, 0), axis=0, dtype=np.int32)
    return sums


def text_vectors(texts: pa.Array) -> np.ndarray:
    """The fingerprint of every text as a row of 32-bit lanes; null counts as empty."""
    found = []
    for _, data, offsets in pieces(texts):
        # Paragraphs end at line feeds and at the end of their text.
        breaks = np.flatnonzero(data == NEWLINE)
        row = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
        starts = np.concatenate([offsets[:-1], breaks + 1])
        ends = np.concatenate([offsets[1:], breaks])
        starts, ends, row = starts[np.lexsort((starts, row))], ends[np.lexsort((ends, row))], np.sort(row)
        a, b = words(data, offsets)
        paragraph = np.searchsorted(starts, a, "right") - 1
        whole, each = hash_runs(data, (starts, ends), (a, b))
        inside = paragraph[2:] == paragraph[:-2]
        shingles = mix(each[:-2] * np.uint64(3) + mix(each[1:-1] * np.uint64(5) + mix(each[2:])))[inside]
        items = np.concatenate([whole, shingles])
        owner = np.concatenate([row, row[paragraph[:-2][inside]]])
        order = np.argsort(owner, kind="stable")
        found.append(lane_sums(items[order], np.searchsorted(owner[order], np.arange(len(offsets) - 1))))
    return np.concatenate(found) if found else np.zeros((0, LANES), np.int32)


def encode(vectors: np.ndarray) -> list[str]:
    """Fingerprints as lowercase hexadecimal strings, eight digits a lane."""
    return [v.tobytes().hex() for v in vectors.astype(">i4")]


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">i4").astype(np.int32)


def insert(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint after whole paragraphs are added to the text."""
    return encode((decode(fingerprint) + text_vectors(pa.array([paragraphs])))[:1])[0]


def delete(fingerprint: str, paragraphs: str) -> str:
    """The fingerprint after whole paragraphs are removed from the text."""
    return encode((decode(fingerprint) - text_vectors(pa.array([paragraphs])))[:1])[0]


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles (0 to 1) of fingerprints given as rows; equal ones give exactly 1."""
    a, b = left.astype(np.float64), right.astype(np.float64)
    norm = (a * a).sum(1) + (b * b).sum(1)
    return np.clip(np.where(norm == 0, 1.0, 2 * (a * b).sum(1) / np.where(norm == 0, 1, norm)), 0.0, 1.0)


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name`` (replacing a column of that name).  Null counts as empty."""
    rest = [c for c in docs.columns if c != name]
    kept = docs.select(*rest)
    schema = kept.withColumn(name, F.lit("")).schema

    def add(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(encode(text_vectors(column)), pa.string())],
                                             names=[*rest, name])

    return kept.mapInArrow(add, schema)


def spliced(text: str, other: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of ``other``."""
    third = len(text) // 3
    return text[:len(text) - third] + other[:third]


def with_following(docs: DataFrame) -> DataFrame:
    """Deal documents out in descending ``doc_id`` order, so that each task also holds what follows its last one.

    Returns (doc_id, text, _key, _tie, _part, _guest).  Partition borders come from id quantiles; the first
    document of each part is sent to the part before it as well, marked as a guest (the first part's to the
    last part).  Texts are shuffled once.  Rows without an id come last; rows of one id are ordered by text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(-2**63)).cast("long").alias("_key"))
    ids = rows.select((-F.col("_key").cast("double")).alias("_order"))
    cuts = sorted(set(ids.approxQuantile("_order", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    borders = [-float("inf"), *cuts, float("inf")]
    rows = Bucketizer(splits=borders if len(borders) > 2 else [-float("inf"), 0.0, float("inf")],
                      inputCol="_order", outputCol="_part").transform(
        rows.withColumn("_order", -F.col("_key").cast("double"))).drop("_order")
    rows = rows.withColumn("_part", F.col("_part").cast("int")).withColumn("_tie", F.xxhash64("text"))
    # One row for each part: its first document.
    firsts = {r["_part"]: r["first"] for r in
              rows.groupBy("_part").agg(F.max(F.struct("_key", "_tie")).alias("first")).collect()}
    order = sorted(firsts)
    before = {p: order[i - 1] for i, p in enumerate(order)}
    table = docs.sparkSession.createDataFrame(
        [(p, firsts[p]["_key"], firsts[p]["_tie"], before[p]) for p in order],
        "_part int, _first_key long, _first_tie long, _before int")
    host = F.when((F.col("_key") == F.col("_first_key")) & (F.col("_tie") == F.col("_first_tie")), F.col("_before"))
    placed = rows.join(F.broadcast(table), "_part").withColumn(
        "_place", F.explode(F.array_compact(F.array(F.struct(F.col("_part").alias("p"), F.lit(False).alias("g")),
                                                    F.when(host.isNotNull(), F.struct(host.alias("p"), F.lit(True).alias("g")))))))
    return (placed.select("doc_id", "text", "_key", "_tie", F.col("_place.p").alias("_part"), F.col("_place.g").alias("_guest"))
            .repartitionById(max(1, len(borders)), "_part")
            .sortWithinPartitions("_part", "_guest", F.desc("_key"), F.desc("_tie")))


EDITED_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare the two.

    The edit replaces the last third of the text by the start of the next document (descending ``doc_id``; the
    last one is followed by the first).  One row per input row: ``n_chars`` counts code points, ``near_edited``
    and ``near_next`` are the likeness to the edited text and to the next document.  Null texts count as empty,
    a single document follows itself, and further columns of ``docs`` are ignored.
    """

    def compare(ids: list, texts: list, following: list) -> pa.RecordBatch:
        edited = [spliced(a, b) for a, b in zip(texts, following)]
        own, changed = text_vectors(pa.array(texts, pa.string())), text_vectors(pa.array(edited, pa.string()))
        # The next document is mostly the next row, whose vector is known.
        after = np.concatenate([own[1:], own[-1:]])
        other = [i for i in range(len(texts)) if i + 1 == len(texts) or following[i] is not texts[i + 1]]
        after[other] = text_vectors(pa.array([following[i] for i in other], pa.string()))
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array(encode(own)), pa.array(encode(changed)),
            pa.array(likeness(own, changed)), pa.array(likeness(own, after))],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def run(batches) -> Iterator[pa.RecordBatch]:
        ids, texts, following, size, waiting = [], [], [], 0, False
        for batch in batches:
            for doc_id, text, guest in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if waiting:
                    following.append(text)
                    waiting = False
                    if size > 4_000_000:
                        yield compare(ids, texts, following)
                        ids, texts, following, size = [], [], [], 0
                if not guest:
                    ids.append(doc_id)
                    texts.append(text)
                    size += len(text)
                    waiting = True
        if ids:
            yield compare(ids, texts, following)

    return with_following(docs).select("doc_id", "text", "_guest").mapInArrow(run, EDITED_SCHEMA)
