"""Pack tokenized documents into training sequences of one length with little padding.

Every document is tokenized and closed with an end token.  Full windows are cut from the
front of long documents; what is left over is packed best-fit decreasing: longest first, each
into the open window with the least room that still holds it.  A segment tree over the
amounts of free room finds that window.  Windows that stay too empty are cut anew, the last
ones to a power of two, which needs no padding.

Tokenizing and packing happen in the task that reads the documents, for a bounded number of
tokens at a time, so nothing is shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame

WINDOW = 4096
END_TOKEN = 2
# Tokens that a task packs together; a longer document makes a group of its own.
GROUP_TOKENS = 4_000_000
SLICE_BYTES = 1_000_000
REMEMBERED = 1_000_000  # words whose tokens a worker keeps at a time
ID = np.dtype("<u4")


class WordTokenizer:
    """Token ids of whole texts for a vocabulary whose tokens never reach across white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian 32-bit integers, without added tokens."""
        data, parts, at = text.encode(), [], 0
        while at < len(data):
            cut = data.find(b" ", at + SLICE_BYTES)
            cut = len(data) if cut < 0 else cut
            words = data[at:cut].split()
            try:
                parts.append(b"".join(map(self.known.__getitem__, words)))
            except KeyError:
                self._learn(words)
                parts.append(b"".join(map(self.known.__getitem__, words)))
            at = cut
        return b"".join(parts)

    def _learn(self, words: list[bytes]) -> None:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({w for w in words if w not in self.known})
        found = self.library.encode_batch([w.decode() for w in new], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, ID).tobytes()) for w, e in zip(new, found))


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


class RoomTree:
    """How many open windows have each amount of free room, with a search for the tightest one that is enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def tightest(self, need: int) -> int | None:
        """The least room of at least ``need`` that an open window has."""
        node = self.leaves + need
        if self.counts[node]:
            return need
        while node > 1:
            if not node & 1 and self.counts[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.counts[2 * node])
                return node - self.leaves
            node >>= 1
        return None


class Piece(NamedTuple):
    """``length`` tokens of document ``doc`` from token ``start``."""

    doc: int
    start: int
    length: int


def best_fit(pieces: list[Piece], window: int) -> list[list[Piece]]:
    """Windows that hold ``pieces`` (none longer than ``window``), packed best-fit decreasing."""
    tree, windows = RoomTree(window), []
    by_room: list[list[int]] = [[] for _ in range(window + 1)]
    for piece in sorted(pieces, key=lambda p: -p.length):
        room = tree.tightest(piece.length)
        if room is None:
            number, room = len(windows), window
            windows.append([piece])
        else:
            tree.add(room, -1)
            number = by_room[room].pop()
            windows[number].append(piece)
        room -= piece.length
        by_room[room].append(number)
        tree.add(room, 1)
    return windows


def cut(pieces: list[Piece], sizes: Iterator[int]) -> list[list[Piece]]:
    """Lay ``pieces`` end to end and cut them into windows of the given sizes."""
    windows, room = [], 0
    for doc, start, length in pieces:
        while length:
            if not room:
                room = next(sizes)
                windows.append([])
            taken = min(length, room)
            windows[-1].append(Piece(doc, start, taken))
            start, length, room = start + taken, length - taken, room - taken
    return windows


def pack(lengths: list[int], window: int = WINDOW) -> list[list[Piece]]:
    """Windows of at most ``window`` tokens (a power of two) that together hold every token of every document once.

    No window needs more than 1/64 of its size as padding; one whose size is a power of two needs none.
    """
    windows, rest = [], []
    for doc, length in enumerate(lengths):
        whole = length - length % window
        windows += [[Piece(doc, start, window)] for start in range(0, whole, window)]
        if length > whole:
            rest.append(Piece(doc, whole, length - whole))
    loose = []
    for pieces in best_fit(rest, window):
        size = sum(p.length for p in pieces)
        if size >= window - window // 64 or size.bit_count() == 1:
            windows.append(pieces)
        else:
            loose += pieces
    left = sum(p.length for p in loose)
    powers = (1 << bit for bit in range(left.bit_length(), -1, -1) if left % window >> bit & 1)
    return windows + cut(loose, chain([window] * (left // window), powers))


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_token: int = END_TOKEN) -> DataFrame:
    """Return (doc_id, start, ids, doc_tokens, sequence_id, offset): every piece of every document and its place.

    ``tokenizer_file`` is a ``tokenizers`` vocabulary whose tokens never hold white space; it is sent to the
    executors.  ``ids`` are the piece's token ids as little-endian 32-bit integers, ``start`` is the number of its
    document's tokens before it, and ``offset`` the number of tokens before it in its sequence.  A null or empty text
    is one end token.  Repeated rows are packed like different documents.  Other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rstrip("/").rsplit("/", 1)[-1]
    end = np.array([end_token], ID).tobytes()

    def run(batches) -> Iterator[pa.RecordBatch]:
        tool, sequence = tokenizer(SparkFiles.get(name)), TaskContext.get().partitionId() << 40
        keys, texts, size = [], [], 0

        def placed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows, held = [], 0
            for pieces in pack([len(t) // 4 for t in texts], window):
                offset = 0
                for doc, start, length in pieces:
                    rows.append((keys[doc], start, texts[doc][4 * start:4 * (start + length)], len(texts[doc]) // 4,
                                 sequence, offset))
                    offset += length
                sequence, held = sequence + 1, held + offset
                if held > GROUP_TOKENS // 8:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                keys.append(key.as_py())
                texts.append(tool.ids(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size > GROUP_TOKENS:
                    yield from placed()
                    keys, texts, size = [], [], 0
        yield from placed()

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def batch_of(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
