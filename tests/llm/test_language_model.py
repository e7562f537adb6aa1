"""The language model gives probabilities, and the same ones however the texts are dealt out."""

import random

import numpy as np
import pyarrow as pa

from lodestar.llm.language_model import BYTE_SYMBOLS, LEADS, SYMBOLS, Words, group_shares, learn, score_texts
from lodestar.llm.textbytes import pieces


def _texts(count):
    own = random.Random(11)
    stems = ["".join(own.choices("abcde", k=own.randint(1, 5))) for _ in range(300)]
    return [" ".join(own.choice(stems) + own.choice(["", "", ".", "é"]) for _ in range(60)) for _ in range(count)]


def test_group_shares_equal_those_of_words_spelled_at_random(spark):
    model, _ = learn(spark.createDataFrame(list(enumerate(_texts(60))), "doc_id long, text string"))
    letters, byte = 10.0**model.letters.astype(float), 10.0**model.byte
    shares = group_shares(letters, byte)
    assert abs(shares.sum() - 1) < 1e-6
    own, spelled = random.Random(2), []
    tables: dict[int, list[float]] = {}
    each = [[(b, p) for b, p in enumerate(byte * (BYTE_SYMBOLS == s)) if p] for s in range(SYMBOLS)]
    while len(spelled) < 20_000:
        context, word = 0, []
        while True:
            symbol = own.choices(range(SYMBOLS), tables.setdefault(context, letters[context].tolist()))[0]
            if not symbol:
                break
            word.append(own.choices(*zip(*each[symbol]))[0])
            context = (context * SYMBOLS + symbol) % SYMBOLS**3
        if word and not set(word) & set(b" \t\n\x0b\x0c\r"):
            spelled.append(bytes(word))
    _, data, offsets = next(pieces(pa.array([b" ".join(spelled)], pa.binary())))
    drawn = np.bincount(Words(data, offsets).lead, minlength=LEADS) / len(spelled)
    assert np.abs(shares - drawn).max() < 0.015


def test_scores_do_not_depend_on_partitions(spark):
    docs = spark.createDataFrame([*enumerate(_texts(80)), (None, None), (200, "")], "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in score_texts(docs.repartition(n)).collect()} for n in (1, 7))
    assert one.keys() == many.keys() and all(abs(one[k] - many[k]) < 1e-3 for k in one)
