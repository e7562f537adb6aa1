"""Exact subword token counts without running the tokenizer on every word.

A text is split where no vocabulary entry can reach across, and each distinct stretch
is tokenized once per worker.  Tokenizing is done for many stretches together: their
symbols lie in one ragged array, and every pass finds the lowest-ranked adjacent pair of
each stretch and merges it there.  What is left when no pair can merge are the tokens.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

SPACE = "▁"  # how the vocabulary writes a space
NO_PAIR = np.iinfo(np.int32).max
REMEMBERED = 1_000_000  # stretches whose counts a worker keeps at a time


class PairMerger:
    """The merge table of a sentencepiece BPE vocabulary as arrays."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = {model.id_to_piece(i): model.get_score(i) for i in range(len(model))
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the vocabulary has entries that reach across words")
        self.pieces = pieces
        names = sorted(set(pieces) | {c for p in pieces for c in p})
        self.ids = {p: i for i, p in enumerate(names)}
        self.size = len(names) + 1  # the last id stands for any other character
        ranks = {s: i for i, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        table = sorted((self.ids[p[:k]] * self.size + self.ids[p[k:]], ranks[pieces[p]], self.ids[p])
                       for p in pieces for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids)
        self.keys, self.ranks, self.merged = (np.array(x, t) for x, t in zip(zip(*table), (np.int64, np.int32, np.int32)))
        # A character outside the vocabulary becomes one token for each of its bytes and merges with nothing.
        self.characters = np.full(0x110000, self.size - 1, np.int32)
        self.bytes_more = np.repeat(np.array([0, 1, 2, 3], np.int8), [0x80, 0x780, 0xF800, 0x100000])
        for name in names:
            if len(name) == 1:
                self.characters[ord(name)] = self.ids[name]
                self.bytes_more[ord(name)] *= name not in pieces
        self.known: dict[str, int] = {}

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of each pair; ``NO_PAIR`` where the vocabulary has none."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR), self.merged[at]

    def count(self, stretches: list[str]) -> np.ndarray:
        """Number of tokens of each (non-empty) stretch."""
        owner = np.repeat(np.arange(len(stretches)), [len(s) for s in stretches])
        code_points = np.frombuffer("".join(stretches).encode("utf-32-le"), np.uint32)
        symbols = self.characters[code_points]
        extra = np.bincount(owner, self.bytes_more[code_points], len(stretches)).astype(np.int64)
        left = np.zeros(len(stretches), np.int64)
        rank, merged = self._pairs(symbols, owner)
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            done = best == NO_PAIR
            if done.any():
                left[owner[starts[done]]] = sizes[done]
                keep = np.repeat(~done, sizes)
                symbols, owner, rank, merged = symbols[keep], owner[keep], rank[keep], merged[keep]
                continue
            hit = np.flatnonzero(rank == np.repeat(best, sizes))
            hit = self._together(hit, symbols, owner, rank, merged)
            symbols[hit] = merged[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            touched = np.zeros(len(symbols), bool)
            touched[hit] = True
            before = hit - 1
            before[before >= 0] -= ~keep[before[before >= 0]]
            touched[before[before >= 0]] = True
            symbols, owner, rank, merged, touched = (x[keep] for x in (symbols, owner, rank, merged, touched))
            at = np.flatnonzero(touched)
            rank[at], merged[at] = self._pairs_at(at, symbols, owner)
        return left + extra

    def _pairs(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._pairs_at(np.arange(len(symbols)), symbols, owner)

    def _pairs_at(self, at: np.ndarray, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after = np.minimum(at + 1, len(symbols) - 1)
        rank, merged = self.look_up(symbols[at], symbols[after])
        return np.where((after > at) & (owner[after] == owner[at]), rank, NO_PAIR).astype(np.int32), merged

    def _together(self, hit: np.ndarray, symbols: np.ndarray, owner: np.ndarray, rank: np.ndarray,
                  merged: np.ndarray) -> np.ndarray:
        """The hits that can merge in one pass with the result of merging them one by one from the left.

        Of overlapping hits every second one goes.  The others wait once a merge has created a pair that would
        come before them; the first hit of a stretch never waits.
        """
        at = np.arange(len(hit))
        run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-9) > 1, at, 0))
        hit = hit[(at - run) % 2 == 0]
        first = np.diff(owner[hit], prepend=-1) != 0
        if first.all():
            return hit
        result, limit = merged[hit], rank[hit]
        right, _ = self.look_up(result, symbols[np.minimum(hit + 2, len(symbols) - 1)])
        left, _ = self.look_up(symbols[np.maximum(hit - 1, 0)], result)
        both, _ = self.look_up(np.roll(result, 1), result)
        both[np.diff(hit, prepend=-9) != 2] = NO_PAIR
        urgent = np.minimum(np.minimum(left, right), both) <= limit
        blocked = np.cumsum(np.concatenate([[False], urgent[:-1]]) & ~first)
        return hit[blocked == np.repeat(blocked[first], np.diff(np.append(np.flatnonzero(first), len(hit))))]

    def tokens(self, texts: list[str | None]) -> list[int]:
        """Token count of every text, as the tokenizer library gives it without added tokens."""
        split = [stretches(t) for t in texts]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        new = list({s for parts in split for s in parts if s not in known})
        new.sort(key=len)
        at = 0
        while at < len(new):  # long stretches are merged in small groups
            group = new[at:at + max(1, min(100_000, 2_000_000 // len(new[min(at + 100_000, len(new)) - 1])))]
            known.update(zip(group, self.count([SPACE + s if s[0] != SPACE else s for s in group]).tolist()))
            at += len(group)
        return [sum(map(known.__getitem__, parts)) for parts in split]


SPACED = re.compile(f"{SPACE}+[^{SPACE}]*")


def stretches(text: str | None) -> list[str]:
    """Split a text before each run of spaces; a stretch after one single space is given without it."""
    if not text:
        return []
    if SPACE in text:
        text = text.replace(SPACE, " ")
    parts = text.split(" ")
    if "" not in parts:
        return parts
    return [s[1:] if len(s) > 1 and s[1] != SPACE else s for s in SPACED.findall(SPACE + text.replace(" ", SPACE))]


@lru_cache(maxsize=2)
def merger(model_file: str) -> PairMerger:
    return PairMerger(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``model_file`` is a sentencepiece BPE model with byte fallback; it is sent to the executors.  Null texts
    count as empty and have no tokens.  ``over_limit`` marks texts of more than ``limit`` tokens.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rsplit("/", 1)[-1]

    def count(batches):
        tool = merger(SparkFiles.get(name))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                ids, texts = batch.column(0).slice(at, 1000), batch.column(1).slice(at, 1000).to_pylist()
                n = np.array(tool.tokens(texts), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [ids.cast(pa.int64()), pa.array([len((t or "").encode()) for t in texts], pa.int64()), pa.array(n),
                     pa.array(n > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
