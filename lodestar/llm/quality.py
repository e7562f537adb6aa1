"""Document quality from a linear-chain conditional random field over lines.

Each line of a text is good or bad.  Its state depends on its own features, those of the
lines before and after it, and the states next to it.  Forward-backward sums give the
probability that a line is good, and a document's score is their mean, weighted by line
length.  Only documents are labelled, so in training every line takes its document's label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Documents to learn from: the labelled ones that come first in hash order, leaving out those with more lines.
TRAIN_DOCUMENTS = 4000
TRAIN_LINES = 1000
ROUNDS = 300
PENALTY = 1e-4
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
PLAIN_MARKS = b".,;:?'\"-()"
WHITE = b" \t\n\r\x0b\x0c"
FEATURES = 12


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """(features, bytes) of every line; an empty text is one empty line."""
    seen: set[bytes] = set()
    rows, sizes = [], []
    for line in (text or "").encode().split(b"\n"):
        words = line.split()
        n, size = len(words), len(line)
        ink = len(line.translate(None, WHITE))
        letters = ink - len(line.translate(None, WHITE + LETTERS))
        rest = line.translate(None, WHITE + LETTERS + DIGITS)
        odd = len(rest.translate(None, PLAIN_MARKS))
        per_ink, per_word = 1 / max(ink, 1), 1 / max(n, 1)
        rows.append((
            min(np.log1p(n), 6) / 6, min(ink * per_word, 20) / 20, len(set(words)) * per_word * min(n, 20) / 20,
            letters * per_ink, (size - len(line.translate(None, UPPER))) * per_ink,
            (size - len(line.translate(None, DIGITS))) * per_ink, (len(rest) - odd) * per_ink, min(5 * odd * per_ink, 1),
            sum(map(bytes.__eq__, words[1:], words)) * per_word, line in seen, n == 0, n < 4))
        sizes.append(size)
        seen.add(line)
    return np.array(rows, np.float32), np.maximum(np.array(sizes, np.float64), 1)


def with_neighbours(features: np.ndarray) -> np.ndarray:
    """Add the features of the previous and next line, zero beyond the ends, and a constant."""
    around = np.zeros((len(features) + 2, features.shape[1]), np.float64)
    around[1:-1] = features
    return np.concatenate([around[1:-1], around[:-2], around[2:], np.ones((len(features), 1))], axis=1)


@dataclass
class LineField:
    """Weights of the field: ``emission`` scores the good state of a line, ``transition[a, b]`` a change from a to b."""

    emission: np.ndarray
    transition: np.ndarray

    def marginals(self, inputs: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
        """Probability that each line is good, and the expected number of each transition, over all documents."""
        lengths = np.array([len(x) for x in inputs])
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        good = np.concatenate([inputs[i] for i in order]) @ self.emission
        state = np.stack([np.zeros(len(good)), good], 1)
        active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")  # documents that have a line t
        forward, backward = state.copy(), np.zeros_like(state)
        for t in range(1, lengths[0]):
            at = starts[:active[t]] + t
            forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + self.transition, axis=1)
        for t in range(lengths[0] - 2, -1, -1):
            at = starts[:active[t + 1]] + t
            backward[at] = np.logaddexp.reduce((state[at + 1] + backward[at + 1])[:, None, :] + self.transition, axis=2)
        total = np.repeat(np.logaddexp.reduce(forward[starts + lengths - 1], axis=1), lengths)
        probability = np.exp(forward[:, 1] + backward[:, 1] - total)
        inner = np.ones(len(good), bool)
        inner[starts] = False
        to = np.flatnonzero(inner)
        pairs = np.exp(forward[to - 1][:, :, None] + self.transition + (state[to] + backward[to])[:, None, :] - total[to, None, None])
        result: list[np.ndarray] = [probability] * len(inputs)
        for i, a, n in zip(order, starts, lengths):
            result[i] = probability[a:a + n]
        return result, pairs.sum(0)


def train(texts: list[np.ndarray], labels: list[int], rounds: int = ROUNDS) -> LineField:
    """Fit the field by gradient ascent (Adam) on the likelihood of the line states."""
    field = LineField(np.zeros(3 * FEATURES + 1), np.zeros((2, 2)))
    if not texts:
        return field
    inputs = [with_neighbours(t) for t in texts]
    lines = sum(map(len, inputs))
    wanted = sum(x.sum(0) for x, y in zip(inputs, labels) if y == 1) + np.zeros(3 * FEATURES + 1)
    seen = np.diag([sum(len(x) - 1 for x, y in zip(inputs, labels) if y == k) for k in (0, 1)])
    stacked = np.concatenate(inputs)
    weights = np.zeros(3 * FEATURES + 5)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        field = LineField(weights[:-4], weights[-4:].reshape(2, 2))
        probability, changes = field.marginals(inputs)
        slope = np.concatenate([wanted - np.concatenate(probability) @ stacked, (seen - changes).ravel()]) / lines - PENALTY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(weights[:-4], weights[-4:].reshape(2, 2))


def document_scores(field: LineField, texts: list[str | None]) -> np.ndarray:
    """Length-weighted share of good lines of each text, from 0 to 1."""
    lines = [line_features(t) for t in texts]
    good, _ = field.marginals([with_neighbours(f) for f, _ in lines])
    return np.clip(np.round([float(g @ n / n.sum()) for g, (_, n) in zip(good, lines)], 9), 0, 1)


def is_held_out(doc_id: str = "doc_id"):
    """Documents kept out of training: those whose id, as text, has a CRC-32 of 1 modulo 3.  A null id is not one."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCUMENTS) -> LineField:
    """Learn from at most ``limit`` labelled documents of ``labels`` (doc_id, quality) that are not held out.

    Labels other than 0 and 1 are ignored; of several labels of one document the largest counts.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
              .groupBy("doc_id").agg(F.max("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    def features(batches):
        for batch in batches:
            found = [(y, line_features(t)[0]) for t, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            found = [(y, f.tobytes()) for y, f in found if len(f) <= TRAIN_LINES]
            yield pa.RecordBatch.from_arrays([pa.array([y for y, _ in found], pa.int32()), pa.array([f for _, f in found], pa.binary())],
                                             names=["quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("quality").cast("int"))
            .mapInArrow(features, "quality int, features binary").collect())
    rows.sort(key=lambda r: bytes(r["features"]))
    return train([np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows], [r["quality"] for r in rows])


def quality_scores(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCUMENTS) -> DataFrame:
    """Return (doc_id, held_out, score, predicted) for every row of ``docs``.

    ``score`` (0 to 1) is the length-weighted share of good lines, ``predicted`` is 1 from 0.5.  Scores depend on
    the text alone.  Null texts count as empty; without any labels every score is 0.5.
    """
    field = fit(docs, labels, limit)

    def score(batches):
        for batch in batches:
            for at in range(0, len(batch), 1000):
                value = document_scores(field, batch.column(2).slice(at, 1000).to_pylist())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, 1000), batch.column(1).slice(at, 1000), pa.array(value),
                    pa.array((value >= 0.5).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), is_held_out().alias("held_out"), "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")


def keep_good(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCUMENTS) -> DataFrame:
    """The rows of ``docs`` that the field predicts to be good, with all their columns."""
    field = fit(docs, labels, limit)

    def keep(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            for at in range(0, len(batch), 1000):
                yield batch.slice(at, 1000).filter(pa.array(document_scores(field, texts[at:at + 1000]) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
