"""Score texts with a small causal self-attention language model, trained with numpy.

A text becomes one subword id for each word: common words have ids of their own, any other
word the id of its ending, which tells much about language and grammar.  The attention model
predicts each id from the ones before it.  The rest of the word follows from counts: its
share among the words of its id, with a part kept for new words, which a letter model spells.

Attention reads windows of ``WINDOW`` ids that overlap by half, and scores the second half of
each, so every word is scored once with at least half a window of context.

The letter model's share of a group of endings is added up exactly, so the probabilities of all
possible words come to at most one.

Counts and attention weights learn from all words of all training texts.  For the weights, the
windows are dealt into parts whose number follows from the data alone, each part is trained on
in one task, and the parts' weights are averaged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialise
from .textbytes import SliceHasher, mix, pieces, words

WINDOW = 32
HALF = WINDOW // 2
WIDTH = 16
OWN_IDS = 96  # the most common words
LEADS = 64  # groups of word endings; frequent and other words have an id each
IDS = OWN_IDS + 2 * LEADS + 2
END, START = IDS - 2, IDS - 1  # after and before a text
FREQUENT = 200_000  # words whose counts every task holds; the others are joined
ROUNDS = 2
STEP_WINDOWS = 256
SCORE_WINDOWS = 128  # computed at once, so that their arrays stay in the processor's cache
MOST_STEPS, LEAST_STEPS = 2000, 80
PART_WINDOWS = 250_000  # trained on in one task
SEEN_OFTEN = 3  # words seen less often share their ids with new words
DISCOUNT = 0.7  # taken from the count of each such word for new ones
SYMBOLS = 48  # letters that the letter model tells apart
ORDER = 3  # letters before that it looks at


def _lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


# Letter-model symbol of every byte: 1 to 26 are a to z, higher ones the rest by remainder; 0 is a border.
BYTE_SYMBOLS = np.array([b - 96 if 97 <= b <= 122 else 27 + b % (SYMBOLS - 27) for b in range(256)])


class Words:
    """The words of one piece of texts: hash, row, group of endings and place of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = _lower(data)
        self.begin, self.end = words(self.data, offsets)
        self.row = np.searchsorted(offsets, self.begin, "right") - 1
        self.hash = SliceHasher(self.data).slices(self.begin, self.end).view(np.int64)
        # The last two letters, before a mark that may follow.
        last = self.data[self.end - 1]
        stem = self.end - ((last < 97) & (self.end - self.begin > 1))
        ending = self.data[stem - 1].astype(np.uint64) * np.uint64(256) + self.data[np.maximum(stem - 2, self.begin)]
        self.lead = (mix(ending) % np.uint64(LEADS)).astype(np.int32)

    def letters(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(owner, context, symbol, byte) of every letter of the chosen words and the border after them."""
        size = self.end[chosen] - self.begin[chosen] + 1
        owner = np.repeat(np.arange(len(chosen)), size)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        at = self.begin[chosen][owner] + inner
        codes = BYTE_SYMBOLS[self.data]
        ends = at == self.end[chosen][owner]
        at = np.minimum(at, len(codes) - 1)
        context = np.zeros(len(at), np.int64)
        for back in range(ORDER, 0, -1):
            context = context * SYMBOLS + np.where(inner >= back, codes[at - back + (ends & (self.end[chosen][owner] == len(codes)))], 0)
        return owner, context, np.where(ends, 0, codes[at]), self.data[at]


class Attention:
    """One causal self-attention layer over subword ids, with a softmax over the next id."""

    SHAPES = {"embedding": (IDS, WIDTH), "place": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
              "value": (WIDTH, WIDTH), "output": (WIDTH, IDS), "bias": (1, IDS)}
    SIZE = sum(a * b for a, b in SHAPES.values())
    # The scored half of a window sees the first half and what precedes it in the second.
    MASK = np.where(np.arange(WINDOW)[None, :] <= np.arange(HALF, WINDOW)[:, None], 1, 0).astype(np.float32)
    LARGEST = np.float32(60)  # scores are kept within this size, so that their exponentials stay finite

    def __init__(self, weights: np.ndarray):
        self.weights = weights.astype(np.float32)
        at = 0
        for name, (a, b) in self.SHAPES.items():
            setattr(self, name, self.weights[at:at + a * b].reshape(a, b))
            at += a * b

    def attend(self, ids: np.ndarray):
        """Scores (before the softmax) of the next id, at every place of the second half of each window."""
        # One product over all places is much faster than one for each window.
        times = lambda x, weights: (x.reshape(-1, x.shape[-1]) @ weights).reshape(*x.shape[:-1], -1)
        inputs = self.embedding.take(ids, 0) + self.place
        late = np.ascontiguousarray(inputs[:, HALF:])
        key, value, query = times(inputs, self.key), times(inputs, self.value), times(late, self.query)
        query /= np.float32(WIDTH**0.5)
        scores = query @ np.ascontiguousarray(key.transpose(0, 2, 1))
        scores = np.exp(np.clip(scores, -self.LARGEST, self.LARGEST, out=scores), out=scores)
        scores *= self.MASK
        scores /= times(scores, np.ones((WINDOW, 1), np.float32))
        hidden = late + scores @ value
        logits = times(hidden, self.output)
        logits += self.bias
        return np.clip(logits, -self.LARGEST, self.LARGEST, out=logits), (inputs, late, key, value, query, scores, hidden)

    def log_probability(self, ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log-probability (natural) of the target at every place of the second half of each window."""
        logits, _ = self.attend(ids)
        chosen = np.take_along_axis(logits, targets[:, :, None], 2)[:, :, 0]
        np.exp(logits, out=logits)
        return chosen - np.log(logits.reshape(-1, IDS) @ np.ones(IDS, np.float32)).reshape(chosen.shape)

    def slope(self, ids: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Gradient of the summed log-probability of ``targets`` (-1 is left out) by the weights."""
        flat = lambda x: x.reshape(-1, x.shape[-1])
        # Adds up rows by id; much faster than np.add.at.
        by_id = lambda at, x: np.bincount((at[:, None] * WIDTH + np.arange(WIDTH)).ravel(), x.ravel(), IDS * WIDTH).reshape(IDS, WIDTH)
        logits, (inputs, late, key, value, query, scores, hidden) = self.attend(ids)
        odds = flat(np.exp(logits, out=logits))
        valid = targets.ravel() >= 0
        target = np.maximum(targets.ravel(), 0)
        # The wide array of odds is only multiplied, never divided by its sums.
        share = (valid / (odds @ np.ones(IDS, np.float32))).astype(np.float32)
        wanted = valid[:, None].astype(np.float32)
        d_output = by_id(target, flat(hidden) * wanted).T - (flat(hidden) * share[:, None]).T @ odds
        d_bias = np.bincount(target, valid, IDS) - share @ odds
        d_hidden = (self.output.T[target] * wanted - (odds @ self.output.T) * share[:, None]).reshape(hidden.shape)
        d_value = scores.transpose(0, 2, 1) @ d_hidden
        d_scores = d_hidden @ value.transpose(0, 2, 1)
        d_scores = scores * (d_scores - (d_scores * scores).sum(-1, keepdims=True))
        d_query, d_key = d_scores @ key / np.float32(WIDTH**0.5), d_scores.transpose(0, 2, 1) @ query
        d_inputs = d_key @ self.key.T + d_value @ self.value.T
        d_inputs[:, HALF:] += d_hidden + d_query @ self.query.T
        return np.concatenate([x.ravel() for x in (
            by_id(ids.ravel(), flat(d_inputs)), d_inputs.sum(0), flat(late).T @ flat(d_query), flat(inputs).T @ flat(d_key),
            flat(inputs).T @ flat(d_value), d_output, d_bias)])


def climb(weights: np.ndarray, windows: np.ndarray, rate: float = 0.01) -> np.ndarray:
    """Train with Adam on windows (WINDOW inputs and the next id; -1 is no id), small sets several times over.

    Each step takes windows from all over the set, so that none follows a single long text.
    """
    weights = weights.copy()
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    batches = -(-len(windows) // STEP_WINDOWS)
    for step in range(1, max(LEAST_STEPS, batches) + 1):
        batch = windows[step % batches::batches].astype(np.int64)
        ids, targets, attention = np.where(batch[:, :-1] < 0, START, batch[:, :-1]), batch[:, HALF + 1:], Attention(weights)
        slope = sum(attention.slope(ids[a:a + SCORE_WINDOWS], targets[a:a + SCORE_WINDOWS]) for a in range(0, len(ids), SCORE_WINDOWS))
        slope /= np.count_nonzero(targets >= 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def windows_of(ids: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over the id sequence of every row, and the number of windows of each row.

    A window holds WINDOW inputs and the id after them; START stands before a text, -1 after it.  The last result
    is the flat place, among all windows' scored halves, where each id is predicted.
    """
    size = np.bincount(row, minlength=rows)
    count = -(-size // HALF)
    length = HALF + 1 + count * HALF
    begin = np.cumsum(length) - length
    line = np.full(int(length.sum()), -1, np.int16)
    line[(begin[:, None] + np.arange(HALF + 1)).ravel()] = START
    inner = np.arange(len(ids)) - np.repeat(np.cumsum(size) - size, size)
    line[begin[row] + HALF + 1 + inner] = ids
    first = np.cumsum(count) - count
    owner = np.repeat(np.arange(rows), count)
    at = begin[owner] + (np.arange(len(owner)) - first[owner]) * HALF
    return line[at[:, None] + np.arange(WINDOW + 1)], count, first[row] * HALF + inner


def group_shares(table: np.ndarray, byte: np.ndarray) -> np.ndarray:
    """The probability that a word spelled by the letter model belongs to each group of endings.

    ``table`` holds the probability of each symbol after each context, ``byte`` that of each byte among those of its
    symbol.  Contexts are followed letter by letter until no words go on, which adds up how words end.
    """
    going, ends = np.zeros(len(table)), np.zeros(len(table))
    going[0] = 1.0
    for _ in range(2000):
        ends += going * table[:, 0]
        step = (going[:, None] * table).reshape(SYMBOLS, -1, SYMBOLS)
        step[:, :, 0] = 0
        going = step.sum(0).ravel()
        if going.sum() < 1e-6:
            break
    ends[0] = 0  # a word has letters
    ends = (ends / ends.sum()).reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    mark = np.arange(256) < 97
    last, before = np.arange(256)[:, None], np.arange(256)[None, :]
    both = byte[:, None] * byte[None, :]

    def pairs(two: np.ndarray) -> np.ndarray:
        """Probability of each (last, second last) byte where ``two`` gives it for symbols; a single byte stands twice."""
        found = two[BYTE_SYMBOLS[before], BYTE_SYMBOLS[last]] * both
        found[np.arange(256), np.arange(256)] += two[0, BYTE_SYMBOLS] * byte
        return found

    plain = pairs(ends.sum(0))
    single = ends[0, 0, BYTE_SYMBOLS] * byte
    plain[mark] = 0
    plain[np.arange(256), np.arange(256)] += np.where(mark, single, 0)
    marked = ends * np.bincount(BYTE_SYMBOLS, byte * mark, SYMBOLS)
    marked[:, 0] = 0  # a mark alone is no ending to be left out
    total = plain + pairs(marked.sum(2))
    group = mix(last.astype(np.uint64) * np.uint64(256) + before.astype(np.uint64)) % np.uint64(LEADS)
    return np.maximum(np.bincount(group.ravel().astype(np.int64), total.ravel(), LEADS), 1e-12)


class TextModel:
    """Counts of frequent words, the letter model and attention weights, as one object sent to the tasks."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, leads: np.ndarray, letters: np.ndarray, bytes_: np.ndarray,
                 groups: np.ndarray, words_: int, distinct: int, texts: int):
        self.texts = texts
        self.training_tokens = words_ + texts
        self.log_total = float(np.log10(self.training_tokens + distinct + (texts > 0) + 1))
        rank = np.argsort(np.argsort(-counts, kind="stable"), kind="stable")
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], counts[order]
        self.id = np.where(rank < OWN_IDS, rank, OWN_IDS + leads)[order].astype(np.int16)
        mass = np.bincount(self.id, self.counts, IDS)
        self.within = np.log10(self.counts / mass[self.id])
        # What is left of each group without the frequent words: tokens and distinct words.
        tokens = np.maximum(groups[:, 0] - np.bincount(leads, counts, LEADS), 0) + 1
        types = np.maximum(groups[:, 1] - np.bincount(leads, minlength=LEADS), 0) + 1
        self.mass = np.log10(tokens)
        # Longer contexts fall back on shorter ones.
        table = np.full((1, SYMBOLS), 1 / SYMBOLS, np.float32)
        for order in range(ORDER + 1):
            seen = letters.reshape(-1, SYMBOLS**order, SYMBOLS).sum(0)
            table = np.tile(table, (len(seen) // len(table), 1)) * 3 + seen
            table /= table.sum(1, keepdims=True)
        self.letters = np.log10(table)
        # Bytes of one symbol share its probability by how common they are.
        each = bytes_ + 0.1
        each[65:91] = 0
        with np.errstate(divide="ignore"):
            self.byte = np.log10(each / np.bincount(BYTE_SYMBOLS, each)[BYTE_SYMBOLS])
        self.new = np.log10(DISCOUNT * types / tokens) - np.log10(group_shares(table, 10.0**self.byte))
        start = np.random.Generator(np.random.PCG64(7)).normal(0, 0.15, Attention.SIZE)
        mass[OWN_IDS + LEADS:END] = tokens
        mass[END] = texts
        start[-IDS:] = np.log((mass + 1) / (mass + 1).sum())
        self.attention = start

    def look_up(self, found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(is frequent, place in the table, id) of every word."""
        if not len(self.hashes):
            return np.zeros(len(found.hash), bool), np.zeros(len(found.hash), int), OWN_IDS + LEADS + found.lead
        at = np.minimum(np.searchsorted(self.hashes, found.hash), len(self.hashes) - 1)
        known = self.hashes[at] == found.hash
        return known, at, np.where(known, self.id[at], OWN_IDS + LEADS + found.lead)

    def spelling(self, found: Words, rare: np.ndarray) -> np.ndarray:
        """log10 probability of rare words, given their ids, if they are new."""
        owner, context, symbol, byte = found.letters(rare)
        each = self.letters[context, symbol] + np.where(symbol > 0, self.byte[byte], 0)
        return np.bincount(owner, each, len(rare)) + self.new[found.lead[rare]]

    def sequence(self, ids: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """(id, row) of all words in order, each row followed by its end."""
        row = np.concatenate([row, np.arange(rows)])
        order = np.argsort(row, kind="stable")
        return np.concatenate([ids, np.full(rows, END)])[order], row[order]

    def score(self, found: Words, rows: int) -> dict[str, np.ndarray]:
        """Per row: tokens, frequent tokens, and their part of both scores; and which words are rare."""
        known, at, word_ids = self.look_up(found)
        ids, row = self.sequence(word_ids, found.row, rows)
        windows, _, place = windows_of(ids, row, rows)
        attention = Attention(self.attention)
        each = np.empty((len(windows), HALF), np.float32)
        for a in range(0, len(windows), SCORE_WINDOWS):
            batch = windows[a:a + SCORE_WINDOWS].astype(np.int64)
            each[a:a + SCORE_WINDOWS] = attention.log_probability(
                np.where(batch[:, :-1] < 0, START, batch[:, :-1]), np.maximum(batch[:, HALF + 1:], 0))
        rare = np.flatnonzero(~known)
        frequent, at = found.row[known], at[known]
        score = np.bincount(row, each.ravel()[place], rows) / np.log(10) + np.bincount(frequent, self.within[at], rows)
        return {"tokens": np.bincount(row, minlength=rows), "known": np.bincount(frequent, minlength=rows) + (self.texts > 0),
                "base": np.bincount(frequent, np.log10(self.counts[at] + 1), rows) + np.log10(self.texts + 1), "score": score, "rare": rare}


def is_held_out() -> Column:
    """Documents kept out of training: those whose id, as text, has a CRC-32 of 2 modulo 7.  A null id is not one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))


def count_words(texts: DataFrame) -> DataFrame:
    """(kind, key, lead, n) over the column ``text``: word hashes (kind 0), letters by context (1) and bytes (2)."""
    names = ["kind", "key", "lead", "n"]

    def rows(kind: int, key: np.ndarray, lead: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(key), kind, np.int32)), pa.array(key.astype(np.int64)),
                                           pa.array(lead.astype(np.int32)), pa.array(n.astype(np.int64))], names=names)

    def run(batches):
        letters, singles = np.zeros(SYMBOLS**(ORDER + 1), np.int64), np.zeros(256, np.int64)
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                found = Words(data, offsets)
                key, first, n = np.unique(found.hash, return_index=True, return_counts=True)
                # Letters count for words that stand once in their text, however texts are dealt out.
                order = np.lexsort((found.hash, found.row))
                new = np.append(np.diff(found.hash[order]) != 0, True) | np.append(np.diff(found.row[order]) != 0, True)
                once = order[new & np.append(True, new[:-1])]
                _, context, symbol, byte = found.letters(once)
                np.add.at(letters, context * SYMBOLS + symbol, 1)
                singles += np.bincount(byte[symbol > 0], minlength=256)
                yield rows(0, key, found.lead[first], n)
        key = np.flatnonzero(letters)
        yield rows(1, key, np.zeros(len(key)), letters[key])
        yield rows(2, np.arange(256), np.zeros(256), singles)

    return (texts.select("text").mapInArrow(run, "kind int, key long, lead int, n long")
            .groupBy("kind", "key").agg(F.min("lead").alias("lead"), F.sum("n").alias("n")))


def learn(training: DataFrame, frequent: int = FREQUENT) -> tuple[TextModel, DataFrame]:
    """Learn a model from the column ``text`` of all rows; also return the counts of all words (key, n).

    Further columns only tell equal texts apart, so that they are dealt to different tasks.
    """
    counted = materialise(count_words(training))
    vocabulary = counted.filter("kind = 0")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    groups = np.zeros((LEADS, 2))
    for lead, *sums in vocabulary.groupBy("lead").agg(F.sum("n"), F.count(F.lit(1))).collect():
        groups[lead] = sums
    top = vocabulary.filter(F.col("n") >= SEEN_OFTEN).orderBy(F.desc("n"), "key").limit(frequent).select("key", "n", "lead").toArrow()
    # The letter tables have a fixed size.
    spelled = {k: counted.filter(F.col("kind") == k).select("key", "n").toArrow() for k in (1, 2)}
    letters, bytes_ = np.zeros(SYMBOLS**(ORDER + 1), np.float32), np.zeros(256)
    letters[spelled[1]["key"].to_numpy()] = spelled[1]["n"].to_numpy()
    bytes_[spelled[2]["key"].to_numpy()] = spelled[2]["n"].to_numpy()
    model = TextModel(*(top[c].to_numpy() for c in ("key", "n", "lead")), letters, bytes_, groups, total, distinct, training.count())
    if model.texts:
        train_attention(model, training)
    return model, vocabulary.select("key", "n")


def train_attention(model: TextModel, training: DataFrame) -> None:
    """Fit the attention weights on all windows of all texts."""
    shared = training.sparkSession.sparkContext.broadcast(model)

    def cut(batches):
        for batch in batches:
            for start, data, offsets in pieces(batch.column(1)):
                found, rows = Words(data, offsets), len(offsets) - 1
                windows, count, _ = windows_of(*shared.value.sequence(shared.value.look_up(found)[2], found.row, rows), rows)
                edges = np.cumsum(np.append(0, count)).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, rows), pa.array(count.astype(np.int64)),
                     pa.array([windows[i:j].tobytes() for i, j in zip(edges, edges[1:])], pa.binary())], names=["key", "n", "windows"])

    keyed = training.select(F.xxhash64(*training.columns).alias("key"), "text")
    # A text has a window for every HALF words.
    parts = 1 + int(model.training_tokens / HALF) // PART_WINDOWS
    windows = materialise(keyed.mapInArrow(cut, "key long, n long, windows binary").repartition(parts, "key")
                          .sortWithinPartitions("key").select("windows"))
    for _ in range(ROUNDS):
        weights = model.attention

        def run(batches, weights=weights):
            waiting, held, result, seen = [], 0, weights, 0

            def step():
                every = np.concatenate(waiting)
                return climb(result, every), seen + len(every)

            for batch in batches:
                for some in batch.column(0):
                    waiting.append(np.frombuffer(some.as_py(), np.int16).reshape(-1, WINDOW + 1))
                    held += len(waiting[-1])
                    if held >= STEP_WINDOWS * MOST_STEPS:
                        (result, seen), waiting, held = step(), [], 0
            if waiting:
                result, seen = step()
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([result.tolist()], pa.list_(pa.float64()))],
                                                 names=["seen", "weights"])

        trained = (windows.mapInArrow(run, "seen long, weights array<double>").select("seen", F.posexplode("weights"))
                   .groupBy("pos").agg((F.sum(F.col("col") * F.col("seen")) / F.sum("seen")).alias("w")).toArrow())
        model.attention = trained["w"].to_numpy()[np.argsort(trained["pos"].to_numpy())]


def score_texts(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Return (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Tokens are the words, with A-Z lower-cased, and one end for each text.  ``n_known`` counts those seen in
    training, ``base_score`` is the text's log10 probability by add-one word counts, ``score`` by the model, which
    learns from all documents that are not held out.  Null texts count as empty; repeated rows stay.
    """
    rows = docs.select("doc_id", is_held_out().alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    model, counts = learn(rows.filter(~F.col("held_out")).select("doc_id", "text"), frequent)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = ("row long, doc_id long, held_out boolean, tokens long, known long, base double, score double, key long, n long, "
              "mass double, spelled double")

    def run(batches):
        for batch in batches:
            for start, data, offsets in pieces(batch.column(3)):
                found, size = Words(data, offsets), len(offsets) - 1
                own = shared.value.score(found, size)
                row, doc_id, held_out = (batch.column(i).slice(start, size) for i in range(3))
                rare = own["rare"]
                order = np.lexsort((found.hash[rare], found.row[rare]))
                where, key = found.row[rare][order], found.hash[rare][order]
                first = np.flatnonzero((np.diff(where, prepend=-1) != 0) | (np.diff(key, prepend=key[:1]) != 0))
                n = np.diff(np.append(first, len(key)))
                each = rare[order[first]]
                none = pa.nulls
                yield pa.RecordBatch.from_arrays(
                    [row, doc_id, held_out, *(pa.array(own[c]) for c in ("tokens", "known", "base", "score")),
                      *(none(size, t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names=names)
                k = len(n)
                yield pa.RecordBatch.from_arrays(
                    [row.take(pa.array(where[first])), none(k, pa.int64()), none(k, pa.bool_()), none(k, pa.int64()), none(k, pa.int64()),
                     none(k, pa.float64()), none(k, pa.float64()), pa.array(key[first]), pa.array(n),
                     pa.array(shared.value.mass[found.lead[each]]), pa.array(shared.value.spelling(found, each))], names=names)

    names = [c.split()[0] for c in schema.split(", ")]
    scored = materialise(rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "held_out", "text")
                         .mapInArrow(run, schema))
    times = F.col("times")
    seen = F.log10(F.col("n") - DISCOUNT) - F.col("mass")
    rare = (scored.filter("key is not null").select("row", "key", F.col("n").alias("times"), "mass", "spelled").join(counts, "key", "left")
            .groupBy("row").agg(F.sum(F.when(F.col("n") > 0, times).otherwise(0)).alias("more"),
                                F.sum(times * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("part"),
                                F.sum(times * F.coalesce(seen, "spelled")).alias("rest")))
    return (scored.filter("key is null").join(rare, "row", "left").select(
        "doc_id", "held_out", F.col("tokens").alias("n_tokens"), (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.training_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("part", F.lit(0.0)) - F.col("tokens") * model.log_total).alias("base_score"),
        (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score")))
