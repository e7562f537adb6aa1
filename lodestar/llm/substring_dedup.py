"""Remove every byte covered by a long string that occurs elsewhere, exactly.

Any two equal strings of ``LENGTH`` bytes have the same smallest-hashed short string inside
them, their anchor.  Strings are grouped by anchor, so only groups with an anchor that
occurs more than once need a closer look.  Neighbouring strings of one anchor form a
stretch of text.  Stretches with equal bytes are settled by counting.  The others of a group
meet in one task, which sorts their suffixes and compares neighbours in that order.

The suffix sort has two stages.  Only suffixes smaller than their successor are sorted
directly.  The rest follow by scanning the first-byte buckets in order: every suffix passes
its place on to the one that starts a byte earlier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_counted_keys
from ..session import materialise
from .textbytes import SliceHasher, pieces

LENGTH = 400
ANCHOR = 48
# Stretches of one anchor that are sorted in one task; more are settled by hashing each of their strings.
GROUP_LIMIT = 4000
SORT_BYTES = 1_000_000
# Texts are anchored in pieces of about this many bytes, which takes about a hundred times as much memory.
PIECE_BYTES = 250_000


def anchored_stretches(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR):
    """(row, anchor hash, stretch hash, first, last): the starts of all ``length``-byte strings, grouped by anchor."""
    hasher = SliceHasher(data)
    grams = hasher.windows(anchor)
    span = length - anchor + 1
    n = len(grams) - span + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 5
    # Smallest hash in every window of ``span`` short strings, the leftmost one on ties: minima over fixed blocks,
    # from both block ends, meet in each window.
    tagged = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(grams) // span) * span, np.iinfo(np.uint64).max)
    padded[:len(grams)] = tagged
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    at = (np.minimum(behind[:n], ahead[span - 1:span - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    valid = np.arange(n) + length <= offsets[1:][row]
    starts = np.flatnonzero(valid)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 5
    new = np.ones(len(starts), bool)
    new[1:] = (at[starts[1:]] != at[starts[:-1]]) | (np.diff(starts) != 1)
    first = starts[new]
    last = np.append(starts[np.flatnonzero(new)[1:] - 1], starts[-1])
    place = at[first]
    stretch = hasher.slices(first, last + length) + (place - first).astype(np.uint64)
    return row[first], grams[place], stretch, first - offsets[row[first]], last - offsets[row[first]]


def suffix_order(data: bytes, depth: int = LENGTH) -> np.ndarray:
    """Positions of ``data`` in the order of their suffixes, exact for the first ``depth`` bytes."""
    text = np.frombuffer(data, np.uint8)
    n = len(text)
    # A suffix is smaller than its successor if the next different byte is larger; the end counts as smallest.
    change = np.flatnonzero(text[1:] != text[:-1])
    upward = np.zeros(n, bool)
    if len(change):
        following = np.searchsorted(change, np.arange(change[-1] + 1))
        upward[:change[-1] + 1] = (text[change + 1] > text[change])[following]
    # First stage: sort the upward suffixes, by eight bytes at once and where those tie by all the others.
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    direct = np.flatnonzero(upward)
    key = np.zeros(len(direct), np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[direct + i]
    order = np.argsort(key, kind="stable")
    direct, key = direct[order], key[order]
    edges = np.flatnonzero(np.diff(key, prepend=key[:1] ^ np.uint64(1)) != 0) if len(key) else np.zeros(0, int)
    ends = np.append(edges[1:], len(key))
    for a, b in zip(edges[ends - edges > 1].tolist(), ends[ends - edges > 1].tolist()):
        direct[a:b] = sorted(direct[a:b].tolist(), key=lambda i: data[i + 8:i + depth])
    # Second stage: scan the buckets of first bytes in ascending order.
    borders = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    result = []
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(wave):
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[text[wave] == byte]
        bucket = np.concatenate([*bucket, direct[borders[byte]:borders[byte + 1]]])
        result.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        if len(before):
            target = text[before]
            grouped = np.argsort(target, kind="stable")
            values, cuts = np.unique(target[grouped], return_index=True)
            for value, part in zip(values, np.split(before[grouped], cuts[1:])):
                waiting[value].append(part)
    return np.concatenate(result)


def repeated_starts(stretches: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each stretch, which of its ``length``-byte strings also occur elsewhere in the stretches."""
    data = b"".join(stretches)
    offsets = np.cumsum([0, *map(len, stretches)])
    owned = np.zeros(len(data), bool)
    for a, b in zip(offsets[:-1], offsets[1:]):
        owned[a:b - length + 1] = True
    order = suffix_order(data, length)
    order = order[owned[order]]
    # Neighbours with a common prefix of the whole length; the hash only spares comparing different ones.
    prefix = SliceHasher(np.frombuffer(data, np.uint8)).slices(order, order + length)
    same = prefix[1:] == prefix[:-1]
    for i in np.flatnonzero(same):
        a, b = order[i], order[i + 1]
        same[i] = data[a:a + length] == data[b:b + length]
    found = np.zeros(len(data), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return [found[a:b - length + 1] for a, b in zip(offsets[:-1], offsets[1:])]


def ranges(flags: np.ndarray) -> list[tuple[int, int]]:
    """First and last index of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return [(int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2])]


RANGE = "array<struct<first:int,last:int>>"
RANGE_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
                       F.xxhash64(text).alias("version"), text.alias("text"))


def overlapping_pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes skipped in it, bytes, row offsets), where every ``LENGTH``-byte string starts in one piece.

    A text of more than ``size`` bytes is cut into pieces that overlap by ``LENGTH`` - 1 bytes.
    """
    for row, data, offsets in pieces(column, size):
        if len(offsets) > 2 or len(data) <= size:
            yield row, 0, data, offsets
            continue
        for skipped in range(0, len(data), size):
            part = data[skipped:skipped + size + LENGTH - 1]
            yield row, skipped, part, np.array([0, len(part)])


def _stretches(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            for start, skipped, data, offsets in overlapping_pieces(batch.column(2)):
                row, anchor, stretch, first, last = anchored_stretches(data, offsets)
                owner = pa.array(row + start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)), batch.column(0).take(owner),
                     batch.column(1).take(owner), pa.array((first + skipped).astype(np.int32)),
                     pa.array((last + skipped).astype(np.int32))],
                    names=["anchor", "stretch", "doc", "version", "first", "last"])

    return docs.mapInArrow(run, "anchor long, stretch long, doc long, version long, first int, last int")


def _contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(anchor, stretch, bytes) of the wanted (anchor, stretch, doc, version, first, last)."""
    lists = wanted.groupBy("doc", "version").agg(F.collect_list(F.struct("anchor", "stretch", "first", "last")).alias("wanted"))

    def run(batches):
        for batch in batches:
            for text, items in zip(batch.column(0), batch.column(1)):
                data = text.as_py().encode()
                items = items.as_py()
                yield pa.RecordBatch.from_arrays([
                    pa.array([s["anchor"] for s in items], pa.int64()), pa.array([s["stretch"] for s in items], pa.int64()),
                    pa.array([data[s["first"]:s["last"] + LENGTH] for s in items], pa.binary())],
                    names=["anchor", "stretch", "bytes"])

    return (docs.join(lists, ["doc", "version"]).select("text", "wanted")
            .mapInArrow(run, "anchor long, stretch long, bytes binary"))


def _sorted_groups(contents: DataFrame) -> DataFrame:
    """(anchor, stretch, found): the repeated strings of each stretch, by suffix sort within its anchor's group."""

    def settle(keys: list, stretches: list) -> pa.RecordBatch:
        found = [[{"first": a, "last": b} for a, b in ranges(f)] for f in repeated_starts(stretches)]
        return pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                                           pa.array(found, RANGE_TYPE)], names=["anchor", "stretch", "found"])

    def run(batches) -> Iterator[pa.RecordBatch]:
        keys, stretches, size = [], [], 0
        for batch in batches:
            for anchor, stretch, content in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SORT_BYTES and anchor != keys[-1][0]:
                    yield settle(keys, stretches)
                    keys, stretches, size = [], [], 0
                keys.append((anchor, stretch))
                stretches.append(content)
                size += len(content)
        if keys:
            yield settle(keys, stretches)

    tasks = int(contents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (contents.repartition(tasks, "anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, f"anchor long, stretch long, found {RANGE}"))


def _hashed_groups(contents: DataFrame) -> DataFrame:
    """The same for groups of any size: count the hash of every string."""

    def run(batches):
        for batch in batches:
            for anchor, stretch, content in zip(*(c.to_pylist() for c in batch.columns)):
                strings = SliceHasher(np.frombuffer(content, np.uint8)).windows(LENGTH).view(np.int64)
                n = len(strings)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, anchor)), pa.array(np.full(n, stretch)), pa.array(np.arange(n, dtype=np.int32)),
                    pa.array(strings)], names=["anchor", "stretch", "first", "string"])

    strings = contents.mapInArrow(run, "anchor long, stretch long, first int, string long")
    repeated = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("string")
    return (strings.join(repeated, "string").groupBy("anchor", "stretch")
            .agg(F.collect_list(F.struct("first", F.col("first").alias("last"))).alias("found")))


def remove_repeated_substrings(docs: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Return (doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of ``docs``.

    Texts are UTF-8 bytes.  A byte is removed if a string of ``LENGTH`` bytes that covers it also starts anywhere
    else, in the same or another row; overlapping occurrences count, and all strings are judged on the input.
    ``n_spans`` counts the removed runs, and ``kept_sha256`` is the hash of the remaining bytes.  Null texts count
    as empty, repeated rows as copies of each other.
    """
    keyed = _keyed(docs)
    stretches = materialise(_stretches(keyed))
    groups = materialise(stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min("stretch") == F.max("stretch")).alias("alike"))
                         .filter("n > 1"))
    repeated = materialise(join_counted_keys(stretches, groups, ["anchor"]).drop("n"))
    mixed = repeated.filter(~F.col("alike"))
    place = F.struct("doc", "version", "first", "last")
    contents = mixed.groupBy("anchor", "stretch").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("p"))
    sizes = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    contents = materialise(contents.join(sizes, "anchor").select("anchor", "stretch", "copies", "n", "p.*"))
    found = _sorted_groups(_contents(keyed, contents.filter(F.col("n") <= group_limit)))
    crowded = contents.filter(F.col("n") > group_limit)
    if not crowded.isEmpty():
        found = found.unionByName(_hashed_groups(_contents(keyed, crowded)))
    whole = F.array(F.struct("first", "last"))
    settled = materialise(contents.select("anchor", "stretch", "copies").join(found, ["anchor", "stretch"], "left"))
    single = (join_counted_keys(mixed, settled, ["anchor", "stretch"], "copies")
              .select("doc", "version", F.when(F.col("copies") > 1, whole).otherwise(F.transform("found", lambda r: F.struct(
                  (r["first"] + F.col("first")).alias("first"), (r["last"] + F.col("first")).alias("last")))).alias("covered")))
    covered = (repeated.filter("alike").select("doc", "version", whole.alias("covered")).unionByName(single)
               .groupBy("doc", "version").agg(F.flatten(F.collect_list("covered")).alias("covered")))

    def strip(batches):
        for batch in batches:
            out = []
            for doc_id, text, starts in zip(*(c.to_pylist() for c in batch.columns)):
                data, digest, at, removed, spans = text.encode(), hashlib.sha256(), 0, 0, 0
                for first, last in sorted((s["first"], s["last"]) for s in starts or ()):
                    if first > at or not spans:
                        digest.update(data[at:first])
                        spans, at = spans + 1, first
                    end = max(at, last + LENGTH)
                    removed, at = removed + end - at, end
                digest.update(data[at:])
                out.append((doc_id, len(data), removed, spans, digest.hexdigest()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 4, pa.string()))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (keyed.join(covered, ["doc", "version"], "left")
            .select(F.when(F.col("doc") != 2**63 - 1, F.col("doc")).alias("doc_id"), "text", "covered")
            .mapInArrow(strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
