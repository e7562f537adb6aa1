"""Packing: every token once, little padding, the library's own ids, odd rows."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from lodestar.llm.packing import RoomTree, pack, pack_documents

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_tightest_room_equals_a_search_of_all_rooms():
    random.seed(1)
    tree, rooms = RoomTree(50), []
    for _ in range(500):
        need = random.randint(0, 50)
        want = min((r for r in rooms if r >= need), default=None)
        assert tree.tightest(need) == want
        if want is not None and random.random() < 0.5:
            rooms.remove(want)
            tree.add(want, -1)
        else:
            rooms.append(need)
            tree.add(need, 1)


@pytest.mark.parametrize("lengths", [[], [1], [64], [65, 1], [33] * 40, [1000, 3, 64, 63, 1], list(range(1, 200))])
def test_every_token_lies_in_one_window(lengths):
    seen = defaultdict(list)
    for pieces in pack(lengths, 64):
        size = sum(p.length for p in pieces)
        assert size in (1, 2, 4, 8, 16, 32) or 63 <= size <= 64
        for p in pieces:
            seen[p.doc] += range(p.start, p.start + p.length)
    assert {d: sorted(t) for d, t in seen.items()} == {d: list(range(n)) for d, n in enumerate(lengths)}


def test_short_documents_stay_whole_when_they_fit():
    assert len([p for w in pack([40, 24, 50, 14, 64], 64) for p in w]) == 5


def test_packed_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    texts = ["", None, "It's  A\tTest ẍ ̈y <|endoftext|> é\x1cz", "word " * 9000, "x" * 5000,
             "same text", "same text", "\n \n", "数据 12,5 ΑΣ ß"]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(2)
    found, sequences = defaultdict(dict), defaultdict(list)
    for r in pack_documents(docs, VOCABULARY).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        found[r["doc_id"]][r["start"]] = ids
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
    for i, text in enumerate(texts):
        got = [x for _, part in sorted(found[i if i else None].items()) for x in part]
        assert got == library.encode(text or "", add_special_tokens=False).ids + [2]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 4096
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0
