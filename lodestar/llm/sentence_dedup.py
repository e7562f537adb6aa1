"""Remove passages that repeat earlier text, found by hashing runs of sentences and runs of words.

A run of sentences starts at every sentence and takes in the next ones until it holds at
least three sentences and twelve words.  A passage can also be copied from the middle of a
sentence, or have no end marks at all.  So runs of ``PASSAGE_WORDS`` words start at places
that the words themselves decide, wherever the passage stands: any ``LONGEST_SENTENCE``
words in a row hold such a place, so any 48 words in a row that two texts share hold a run.

Runs that occur more than once in the corpus keep their first occurrence (smallest
``doc_id``, then position); every word covered by another occurrence is removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .textbytes import SliceHasher, mix, pieces, words

RUN_SENTENCES = 3
RUN_WORDS = 12
PASSAGE_WORDS = 32
# Text without end marks is cut into sentences of this many words.
LONGEST_SENTENCE = 16
PIECE_BYTES = 500_000
LAST = 2**63 - 1  # stands for a missing doc_id, which comes after all others
STOPS = np.isin(np.arange(256), list(b".!?"))


class Sentences:
    """The words of one piece of texts (``begin``, ``end``, ``row``) and the first word of every sentence.

    Sentences end after a word that ends in ``.``, ``!`` or ``?``, at line feeds and after ``LONGEST_SENTENCE`` words.
    ``marked`` tells which words start a sentence for another reason than its length.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.begin, self.end = a, b = words(data, offsets)
        self.row = np.searchsorted(offsets, a, "right") - 1
        lines = np.concatenate([[0], np.cumsum(data == 10)])
        self.marked = np.ones(len(a), bool)
        self.marked[1:] = STOPS[data[b[:-1] - 1]] | (lines[a[1:]] != lines[b[:-1]]) | (self.row[1:] != self.row[:-1])
        number = np.arange(len(a))
        since = number - np.maximum.accumulate(np.where(self.marked, number, 0))
        self.first = np.flatnonzero(since % LONGEST_SENTENCE == 0)


def _sliding(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``choose`` (minimum or maximum) over every ``LONGEST_SENTENCE`` values in a row."""
    width = 1
    while width < LONGEST_SENTENCE:
        step = min(width, LONGEST_SENTENCE - width)
        values = choose(values[:-step], values[step:])
        width += step
    return values


def passage_starts(found: Sentences, hasher: SliceHasher) -> np.ndarray:
    """Words where runs of words start: those after end marks, and the smallest hash of any stretch without one."""
    border = np.zeros(LONGEST_SENTENCE - 1, np.uint64)
    rank = np.where(found.marked, np.uint64(0), hasher.slices(found.begin, found.end))
    smallest = _sliding(np.minimum, np.concatenate([border, rank, border]))
    return np.flatnonzero(_sliding(np.maximum, smallest) == rank)


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64(text).alias("version"),
                       text.alias("text"))


def repeats_other(run: np.ndarray, doc: np.ndarray, version: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which runs repeat one of an earlier document among those given, and so cannot be the first of their kind."""
    order = np.lexsort((first, version, doc, run))
    place = np.arange(len(order))
    head = order[np.maximum.accumulate(np.where(np.diff(run[order], prepend=~run[order[:1]]) != 0, place, 0))]
    found = np.zeros(len(order), bool)
    found[order] = (doc[order] != doc[head]) | (version[order] != version[head])
    return found


def repeatable_runs(docs: DataFrame) -> DataFrame:
    """(doc, version, run, first, size, repeated): the hash, first word and word count of every run of every document.

    Runs already seen to repeat another document of the same piece are marked ``repeated`` and have a hash of their own,
    so a run that is common all over the corpus does not gather in one task.  Columns that neighbouring rows share stand
    side by side, which makes the shuffled rows compress better.
    """

    def run(batches):
        for batch in batches:
            for start, data, offsets in pieces(batch.column(2), PIECE_BYTES):
                found, hasher = Sentences(data, offsets), SliceHasher(data)
                n = len(found.row)
                borders = np.append(found.first, n)
                after = np.maximum(np.arange(len(found.first)) + RUN_SENTENCES, np.searchsorted(borders, found.first + RUN_WORDS))
                whole = after < len(borders)
                first, last = found.first[whole], borders[after[whole]] - 1
                # Where a sentence starts by its marks, a run of sentences that is no longer does for the run of words.
                size = last - first + 1
                starts = np.zeros(n, bool)
                starts[passage_starts(found, hasher)] = True
                starts[first[(size == PASSAGE_WORDS) | found.marked[first] & (size < PASSAGE_WORDS)]] = False
                starts = np.flatnonzero(starts[:max(0, n - PASSAGE_WORDS + 1)])
                first, last = np.concatenate([first, starts]), np.concatenate([last, starts + PASSAGE_WORDS - 1])
                inside = found.row[first] == found.row[last]
                first, last = first[inside], last[inside]
                row = found.row[first]
                before = np.searchsorted(found.row, row)
                doc, version = (batch.column(i).to_numpy()[row + start] for i in range(2))
                runs = hasher.slices(found.begin[first], found.end[last])
                repeated = repeats_other(runs, doc, version, first)
                runs[repeated] = mix(runs[repeated] + mix((doc ^ version)[repeated].view(np.uint64) + first[repeated].astype(np.uint64)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc), pa.array(version), pa.array(runs.view(np.int64)), pa.array((first - before).astype(np.int32)),
                    pa.array((last - first + 1).astype(np.int32)), pa.array(repeated)],
                    names=["doc", "version", "run", "first", "size", "repeated"])

    return _keyed(docs).mapInArrow(run, "doc long, version long, run long, first int, size int, repeated boolean")


def remove_repeated_sentences(docs: DataFrame) -> DataFrame:
    """Return (doc_id, n_sentences, n_removed, text) for every row of ``docs``; ``text`` is what is left.

    Words are removed with the white space after them; ``n_removed`` counts the sentences that lost any.  Null and
    empty texts stay empty.  Rows that repeat a document (same id and text) count as that document and give the same
    result.  Other columns are ignored.
    """
    place = F.struct("doc", "version", "first")
    kept = F.first(place).over(Window.partitionBy("run").orderBy("doc", "version", "first"))
    runs = repeatable_runs(docs).withColumn("kept", kept).filter(F.col("repeated") | (place != F.col("kept")))
    # An occurrence that overlaps the kept one loses only what lies behind it.
    own = ~F.col("repeated") & (F.col("doc") == F.col("kept.doc")) & (F.col("version") == F.col("kept.version"))
    begin = F.when(own, F.greatest(F.col("first"), F.col("kept.first") + F.col("size"))).otherwise(F.col("first"))
    covered = (runs.select("doc", "version", F.struct(begin.alias("first"), (F.col("first") + F.col("size")).alias("end")).alias("span"))
               .groupBy("doc", "version").agg(F.collect_set("span").alias("covered")))

    def strip(batches):
        for batch in batches:
            counts, removed, kept = [], [], []
            spans = batch.column(2).to_pylist()
            for start, data, offsets in pieces(batch.column(1), PIECE_BYTES):
                found = Sentences(data, offsets)
                rows = np.arange(len(offsets))
                borders, heads = np.searchsorted(found.row, rows), np.searchsorted(found.row[found.first], rows)
                for i in range(len(offsets) - 1):
                    text, lost = data[offsets[i]:offsets[i + 1]], 0
                    if spans[start + i]:
                        own = found.begin[borders[i]:borders[i + 1]]
                        gone = np.zeros(len(own) + 1, np.int64)
                        for s in spans[start + i]:
                            gone[s["first"]] += 1
                            gone[s["end"]] -= 1
                        gone = np.cumsum(gone)[:-1] > 0
                        lost = int(np.logical_or.reduceat(gone, found.first[heads[i]:heads[i + 1]] - borders[i]).sum())
                        edges = np.concatenate([own, offsets[i + 1:i + 2]]) - offsets[i]
                        text = text[np.concatenate([np.ones(edges[0], bool), np.repeat(~gone, np.diff(edges))])]
                    counts.append(int(heads[i + 1] - heads[i]))
                    removed.append(lost)
                    kept.append(text.tobytes().decode())
            ids = batch.column(0)
            yield pa.RecordBatch.from_arrays([ids, pa.array(counts, pa.int32()), pa.array(removed, pa.int32()),
                                              pa.array(kept, pa.string())],
                                             names=["doc_id", "n_sentences", "n_removed", "text"])

    return (_keyed(docs).join(covered, ["doc", "version"], "left")
            .select(F.when(F.col("doc") != LAST, F.col("doc")).alias("doc_id"), "text", "covered")
            .mapInArrow(strip, "doc_id long, n_sentences int, n_removed int, text string"))
