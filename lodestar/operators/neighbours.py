"""Most similar vectors by an inverted file: every vector is compared only with the lists most like it.

Vectors are dealt to lists around centres learned from a bounded sample.  The sample also shows
how many lists a search must visit to find the wanted share of the true neighbours.  Lists are
cut into blocks, so a list of many alike vectors is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialise

SAMPLE = 20_000  # vectors that centres and the number of visits are learned from
MOST_LISTS = 1024
BLOCK = 8192
RECALL = 0.96
PLACED = "list int, block int, asks boolean, id long, vec binary"
FOUND = "id long, neighbour long, similarity double"


def learn_lists(sample: np.ndarray, lists: int, k: int, recall: float) -> tuple[np.ndarray, int]:
    """Centres of ``lists`` lists for unit vectors, and how many of them a search must visit."""
    random = np.random.default_rng(1)
    centres = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(8):
        home = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-30), centres).astype(np.float32)
    home = (sample @ centres.T).argmax(1)
    asked = random.choice(len(sample), min(500, len(sample)), replace=False)
    likeness = sample[asked] @ sample.T
    likeness[np.arange(len(asked)), asked] = -2
    wanted = home[np.argpartition(-likeness, min(k, len(sample) - 1) - 1, axis=1)[:, :k]]
    order = np.argsort(np.argsort(-(sample[asked] @ centres.T), axis=1), axis=1)
    visits = int(np.quantile(np.take_along_axis(order, wanted, axis=1), recall)) + 1
    return centres, visits


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)


def _placed(vectors: DataFrame, centres: np.ndarray, visits: int, blocks: list[int]) -> DataFrame:
    """Every vector once as a member of a block of its own list, and as a question to all blocks of the lists it visits."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                ids, vecs = batch.column(0).slice(at, 500), batch.column(1).slice(at, 500)
                order = np.argsort(-(_matrix(vecs) @ centres.T), axis=1, kind="stable")
                owner, where, number, asks = [], [], [], []
                for row, (key, lists) in enumerate(zip(ids.to_pylist(), order.tolist())):
                    home = lists[0]
                    places = [(home, key % blocks[home], False)] + [(x, b, True) for x in lists[:visits] for b in range(blocks[x])]
                    owner += [row] * len(places)
                    where += [p[0] for p in places]
                    number += [p[1] for p in places]
                    asks += [p[2] for p in places]
                yield pa.RecordBatch.from_arrays([pa.array(where, pa.int32()), pa.array(number, pa.int32()), pa.array(asks),
                                                  ids.take(pa.array(owner)), vecs.take(pa.array(owner))], names=["list", "block", "asks", "id", "vec"])

    return vectors.mapInArrow(run, PLACED)


def _answers(placed: DataFrame, k: int) -> DataFrame:
    """The ``k`` best members of each block for every question to it."""

    def best(ids: np.ndarray, members: np.ndarray, questions: list) -> pa.RecordBatch:
        asked = np.array([q[0] for q in questions])
        likeness = np.frombuffer(b"".join(q[1] for q in questions), np.float32).reshape(len(questions), -1) @ members.T
        likeness[asked[:, None] == ids[None, :]] = -9
        top = np.argpartition(-likeness, min(k, len(ids)) - 1, axis=1)[:, :k]
        value = np.take_along_axis(likeness, top, axis=1)
        real = value > -5
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(asked, real.sum(1))), pa.array(ids[top][real]),
                                           pa.array(np.clip(value[real], -1, 1).astype(np.float64))], names=["id", "neighbour", "similarity"])

    def run(batches) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        for _, block in groupby(rows(), key=lambda r: r[:2]):
            ids, vecs, matrix, questions = [], [], None, []
            for _, _, asks, key, vec in block:
                if not asks:  # members come first
                    ids.append(key)
                    vecs.append(vec)
                    continue
                if not ids:
                    continue
                if matrix is None:
                    matrix = np.frombuffer(b"".join(vecs), np.float32).reshape(len(ids), -1)
                questions.append((key, vec))
                if len(questions) == 500:
                    yield best(np.array(ids), matrix, questions)
                    questions = []
            if questions:
                yield best(np.array(ids), matrix, questions)

    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "list", "block").sortWithinPartitions("list", "block", "asks").mapInArrow(run, FOUND)


def similar_vectors(vectors: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """Return (id, rank, neighbour, similarity): the ``k`` vectors of greatest cosine for every vector.

    ``vectors``: (id, vec) with distinct ids and vectors of one length that are not all zero.  At least about ``recall``
    of the neighbours are true ones; where vectors have little structure this takes visits to most lists.  With fewer
    than ``k`` others, all are returned.
    """
    def pack(batches):
        for batch in batches:
            lists = np.array(batch.column(1).to_pylist(), np.float64).reshape(len(batch), -1)
            unit = (lists / np.linalg.norm(lists / np.abs(lists).max(1, keepdims=True), axis=1, keepdims=True)
                    / np.abs(lists).max(1, keepdims=True)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array([v.tobytes() for v in unit], pa.binary())], names=["id", "vec"])

    units = materialise(vectors.select("id", "vec").mapInArrow(pack, "id long, vec binary"))
    number = units.count()
    if number < 2:
        return units.sparkSession.createDataFrame([], "id long, rank int, neighbour long, similarity double")
    sample = units.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    matrix = np.frombuffer(b"".join(r["vec"] for r in sample), np.float32).reshape(len(sample), -1)
    lists = max(1, min(MOST_LISTS, int(number ** 0.5), len(sample) // 10))
    centres, visits = learn_lists(matrix, lists, k, recall)
    homes = np.bincount((matrix @ centres.T).argmax(1), minlength=lists)
    blocks = [1 + int(n * number / len(sample)) // BLOCK for n in homes]
    found = _answers(_placed(units, centres, visits, blocks), k)
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "neighbour")
    best = materialise(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))
    # A vector whose lists hold too few others looks through all lists.
    enough = best.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min(k, number - 1))
    short = units.join(enough, "id", "left_anti")
    if not short.isEmpty():
        members = _placed(units, centres, 0, blocks)
        asking = _placed(short, centres, lists, blocks).filter("asks")
        again = _answers(members.unionByName(asking), k).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        best = best.join(enough, "id", "left_semi").unionByName(again)
    return best.select("id", "rank", "neighbour", "similarity")
