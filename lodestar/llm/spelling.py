"""Group spelling variants: words that differ in one letter, and the common form behind each rare one.

Words one edit apart have almost the same letters.  Code points fall into a few groups, and a
word is filed in a trie under its counts of each group, one level for each group.  One edit
adds at most one letter to a group and takes at most one from another.  So a depth-first
search with a surplus and a deficit of one each reaches every candidate, and the words at its
leaves are compared letter by letter.

One edit also leaves the first or the second half of a word unchanged.  Words that share a
half meet in one task, each half in a trie of its own, so no task holds the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialise

SHORTEST = 6
FEWEST = 5
DOMINANCE = 5
GROUPS = 8
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of Latin letters of every text, with A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def group_counts(word: str) -> list[int]:
    """How many letters of ``word`` fall into each group."""
    counts = [0] * GROUPS
    for letter in word:
        counts[ord(letter) % GROUPS] += 1
    return counts


class CountTrie:
    """Words by their letter-group counts, one level for each group; the last level holds the words."""

    def __init__(self) -> None:
        self.root: dict = {}

    def add(self, word: str, counts: list[int]) -> None:
        node = self.root
        for count in counts[:-1]:
            node = node.setdefault(count, {})
        node.setdefault(counts[-1], []).append(word)

    def candidates(self, counts: list[int]) -> Iterator[str]:
        """Words with at most one letter more in one group and one letter less in another."""
        waiting = [(self.root, 0, 1, 1)]
        while waiting:
            node, level, surplus, deficit = waiting.pop()
            if level == GROUPS:
                yield from node
                continue
            count = counts[level]
            if count in node:
                waiting.append((node[count], level + 1, surplus, deficit))
            if surplus and count + 1 in node:
                waiting.append((node[count + 1], level + 1, 0, deficit))
            if deficit and count - 1 in node:
                waiting.append((node[count - 1], level + 1, surplus, 0))


def near_words(words: list[str], shorter: int, front: bool) -> Iterator[tuple[str, str]]:
    """All ordered pairs of ``words`` one edit apart of which the shorter has ``shorter`` letters.

    Pairs that share the first half are left to the group of that half, unless this is it (``front``).
    """
    half = shorter // 2
    trie = CountTrie()
    vectors = [group_counts(w) for w in words]
    for word, counts in zip(words, vectors):
        trie.add(word, counts)
    for word, counts in zip(words, vectors):
        for other in trie.candidates(counts):
            if (min(len(word), len(other)) == shorter and (front or word[:half] != other[:half])
                    and one_edit_apart(word, other)):
                yield word, other


def _halves(word: Column) -> Column:
    """The groups a word belongs to: for each length of the shorter word of a pair, its first and its second half."""
    length = F.length(word)

    def half(shorter: Column, front: bool) -> Column:
        first = F.floor(shorter / 2).cast("int")
        part = F.substring(word, F.lit(1), first) if front else F.right(word, shorter - first)
        return F.struct(shorter.alias("length"), F.lit(front).alias("front"), part.alias("part"))

    return F.array(*[half(shorter, front) for shorter in (length, length - 1) for front in (True, False)])


def near_word_pairs(counted: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all ordered pairs of distinct words of ``counted`` (word, n) one edit apart."""
    placed = counted.select("word", "n", F.explode(_halves(F.col("word"))).alias("half"))

    def run(batches):
        def rows():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns))

        found = []
        for (length, front, _), members in groupby(rows(), key=lambda r: r[:3]):
            sizes = {word: n for *_, word, n in members}
            if len(sizes) > 1:
                for word, near in near_words(list(sizes), length, front):
                    found.append((word, sizes[word], near, sizes[near]))
                    if len(found) == 10_000:
                        yield pairs_batch(found)
                        found = []
        yield pairs_batch(found)

    tasks = int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.select("half.*", "word", "n").repartition(tasks, "length", "front", "part")
            .sortWithinPartitions("length", "front", "part").mapInArrow(run, "word string, n long, near string, near_n long"))


def pairs_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64()] * 2)],
                                      names=["word", "n", "near", "near_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends.  Every pass doubles the steps that are behind each row."""
    roots = materialise(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialise(roots.join(further, "root", "left"))
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.filter("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(words: DataFrame, shortest: int = SHORTEST, fewest: int = FEWEST) -> DataFrame:
    """Return (word, n, n_near, form, form_n, root) for every distinct word of ``words`` that is long and common enough.

    ``words`` holds one row (word) for each occurrence; null words are ignored.  Words of fewer than ``shortest`` code
    points (at least 2) or ``fewest`` occurrences are left out.  ``n_near`` counts the other words one edit away.  The
    most frequent of them (the first in code-point order on ties) is the word's ``form`` if it occurs at least
    ``DOMINANCE`` times as often.  ``root`` is the end of the chain of forms, the word itself where it has none.
    """
    counted = materialise(words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                          .filter(F.col("n") >= fewest))
    # The smallest (-count, word) is the most frequent near word.
    best = (near_word_pairs(counted).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")))
    known = materialise(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(-F.col("best.rank") >= DOMINANCE * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n"))).alias("f")))
    roots = _roots(known.filter("f IS NOT NULL").select("word", "f.form"))
    return known.join(roots, "word", "left").select("word", "n", "n_near", "f.form", "f.form_n",
                                                    F.coalesce("root", "word").alias("root"))
