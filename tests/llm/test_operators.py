"""Corpus operators against brute-force versions on small, made-up texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lodestar.llm import substring_dedup
from lodestar.llm.decontamination import drop_contaminated, find_contamination
from lodestar.llm.fingerprints import compare_with_edits, delete, encode, insert, text_vectors
from lodestar.llm.language_model import score_texts
from lodestar.llm.mixing import mixed_documents, mixture, water_fill
from lodestar.llm.quality import keep_good, quality_scores
from lodestar.llm.sentence_dedup import remove_repeated_sentences
from lodestar.llm.sharding import shard_slots, sharded_documents
from lodestar.llm.simhash_dedup import drop_near_duplicates, near_duplicate_classes, simhash
from lodestar.llm.token_counts import PairMerger, count_tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, position int, weight int, n int"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("aeiorstnlk", k=rng.randint(2, 9))) for _ in range(400)]


def prose(n, seed):
    own = random.Random(seed)
    return " ".join(w + own.choice(["", "", "", "", ".", "\n"]) for w in own.choices(VOCABULARY, k=n))


PASSAGE = prose(90, "passage")
TEXTS = [prose(150, i) for i in range(12)] + [PASSAGE + ". " + prose(60, "a"), prose(60, "b") + ".\n" + PASSAGE + ". " + prose(30, "c"),
                                             None, "", " \n\t", "é" * 500, "ha " * 3000, prose(150, 3), prose(150, 3) + " more", "one"]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, a shared passage, nulls, empty and repetitive ones, a repeated row and clashing columns."""
    rows = [(i, t, "en", None if i == 4 else f"s{i % 3}", len(t or ""), "x", i, None, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[2], (None, TEXTS[5], None, "s1", None, None, None, None, None)], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i < 16), 0) for i in range(22)] + [(None, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int")


def test_fingerprints(docs, empty):
    rows = sorted(((r.doc_id if r.doc_id is not None else -1, r.text or "") for r in docs.collect()), key=lambda r: -r[0])
    got = {r.doc_id if r.doc_id is not None else -1: r for r in compare_with_edits(docs).collect()}
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        if doc_id == 2:  # repeated, so followed by itself once
            continue
        k = len(text) // 3
        edited = text[:len(text) - k] + following[:k]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[3].fingerprint == got[19].fingerprint != got[20].fingerprint
    assert got[0].near_edited > 0.4 > got[0].near_next
    assert compare_with_edits(empty).count() == 0


def test_fingerprints_ignore_order_and_follow_updates():
    import pyarrow as pa
    one, two, both = encode(text_vectors(pa.array(["a b c d\ne f", "e f\na b c d", "a b c d\ne f\nnew line here"])))
    assert one == two and insert(one, "new line here") == both and delete(both, "new line here") == one


@pytest.mark.parametrize("limit", [4096, 2])
def test_near_duplicates(docs, limit):
    rows = near_duplicate_classes(docs, group_limit=limit).collect()
    assert len(rows) == docs.count()
    prints = {r.doc_id: simhash(r.text) for r in docs.collect()}
    group = {i: i for i in prints if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == group
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in rows)


def test_quality(docs, labels, empty):
    rows = quality_scores(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert keep_good(docs, labels).columns == docs.columns and keep_good(empty, labels).count() == 0


def test_language_model(docs, empty):
    import math
    import zlib
    words = [(r.doc_id, [*(r.text or "").lower().split(), None]) for r in docs.collect()]
    counts = Counter(w for i, ws in words if i is None or zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    want = {i: (len(ws), sum(w in counts for w in ws), sum(math.log10(counts[w] + 1) - total for w in ws)) for i, ws in words}
    for frequent in (200_000, 5):
        rows = score_texts(docs, frequent).collect()
        assert len(rows) == len(words)
        for r in rows:
            assert (r.n_tokens, r.n_known, pytest.approx(r.base_score)) == want[r.doc_id] and r.score < 0
    assert score_texts(empty).count() == 0


def test_language_model_learns_from_whole_texts(spark):
    """Every part of a long text has words and an order of its own, so no single part teaches the others."""
    text = " ".join(" ".join(VOCABULARY[i:i + 5] * 40) for i in range(0, 90, 5))
    row = score_texts(spark.createDataFrame([(0, text)], "doc_id long, text string")).first()
    assert not row.held_out and row.score / row.n_tokens > -1


def test_mixture(docs, empty):
    assert water_fill([10, 100, 100], [5, 2, 1], 150, 2) == [20, pytest.approx(260 / 3), pytest.approx(130 / 3)]
    rows = mixture(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - target[s]) <= 3 for s in target)
    mixed = mixed_documents(docs)
    assert mixed.schema == docs.schema
    given, copies, words = {tuple(r) for r in docs.collect()}, mixed.collect(), Counter()
    for r in copies:
        words[r.source] += len((r.text or "").split())
    # Every text is whole, and each source ends within half a document of its target.
    assert {tuple(r) for r in copies} <= given
    longest = max(len((r.text or "").split()) for r in docs.collect())
    assert all(abs(words[s] - target[s]) <= longest / 2 + 1 for s in target)
    assert mixture(empty).count() == mixed_documents(empty).count() == 0


def test_decontamination(docs, spark, empty):
    items = spark.createDataFrame([(1, PASSAGE), (2, prose(40, "absent")), (3, "too short"), (4, None), (5, TEXTS[0][:200].upper())],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()}
    assert found == {(12, 1), (13, 1), (0, 5)}
    assert drop_contaminated(docs, items).count() == docs.count() - 3
    assert find_contamination(empty, items).count() == 0 and find_contamination(docs, items.limit(0)).count() == 0


def test_repeated_sentences(docs, empty):
    rows = {r.doc_id: r for r in remove_repeated_sentences(docs).collect()}
    assert rows[12].n_removed == 0 and rows[12].text == TEXTS[12]
    assert rows[13].n_removed > 0 and len(rows[13].text) < len(TEXTS[13]) - 0.8 * len(PASSAGE)
    assert rows[3].n_removed == 0 and len(rows[19].text) < 100
    assert rows[14].text == rows[15].text == "" and rows[0].text == TEXTS[0]
    assert remove_repeated_sentences(empty).count() == 0


def test_repeated_passages_at_any_offset(spark):
    """Passages of 51 words, pasted between any two words, with and without end marks."""
    own, texts = random.Random(9), []
    for i in range(300):
        host = [" ".join(own.choices(VOCABULARY, k=200)) if i % 2 else prose(200, f"host {i} {j}") for j in range(2)]
        words, other = host[0].split(" "), host[1].split(" ")
        a, b = own.randrange(len(words) - 50), own.randrange(len(other))
        texts += [host[0], " ".join(other[:b] + words[a:a + 51] + other[b:])]
    rows = {r.doc_id: r for r in remove_repeated_sentences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i in range(0, len(texts), 2):
        assert rows[i].text == texts[i] and rows[i].n_removed == 0
        assert len(texts[i + 1].split()) - 60 <= len(rows[i + 1].text.split()) <= len(texts[i + 1].split()) - 12


def test_repeated_words_keep_one_run(spark):
    row = remove_repeated_sentences(spark.createDataFrame([(1, "ha " * 3000)], "doc_id long, text string")).first()
    assert row.text == "ha " * 32


@pytest.mark.parametrize("limit", [4000, 1])
def test_repeated_substrings(docs, empty, limit):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    n = substring_dedup.LENGTH
    counts = Counter(b[i:i + n] for _, b in texts for i in range(len(b) - n + 1))
    want = []
    for doc_id, b in texts:
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - n + 1):
            if counts[b[i:i + n]] > 1:
                gone[i:i + n] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want.append((doc_id, len(b), len(b) - len(kept), int((gone[:-1] < gone[1:]).sum() + gone[0]), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, substring_dedup.remove_repeated_substrings(docs, limit).collect()), key=str) == sorted(want, key=str)
    assert substring_dedup.remove_repeated_substrings(empty).count() == 0


def test_pieces_of_long_texts_hold_every_string_once():
    text = np.frombuffer(prose(3000, "long").encode(), np.uint8)

    def starts(size):
        found = []
        for row, skipped, data, offsets in substring_dedup.overlapping_pieces(pa.array([text.tobytes(), b"short"], pa.binary()), size):
            own, anchor, _, first, last = substring_dedup.anchored_stretches(data, offsets)
            found += [(r + row, a, i + skipped) for r, a, f, l in zip(own.tolist(), anchor.tolist(), first, last) for i in range(f, l + 1)]
        return found

    assert starts(1000) == starts(10**6) and len(starts(1000)) == len(text) - substring_dedup.LENGTH + 1


def test_suffix_order():
    for seed in range(60):
        text = "".join(random.Random(seed).choices("abé", k=80)).encode()
        suffixes = [text[i:] for i in substring_dedup.suffix_order(text)]
        assert suffixes == sorted(suffixes)


def test_token_counts(docs, empty):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own = SentencePieceProcessor(model_file=path), PairMerger(path)
    odd = ["".join(random.Random(i).choices("aaeht  \n<s>é中▁=", k=i % 70)) for i in range(2000)] + ["the" * 5000 + "a" * 5000]
    assert own.tokens(odd) == [len(library.encode(t)) for t in odd]
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = count_tokens(docs, path).collect()
    assert all((r.n_bytes, r.n_tokens) == (len(texts[r.doc_id].encode()), len(library.encode(texts[r.doc_id]))) for r in rows)
    assert len(rows) == docs.count() and count_tokens(empty, path).count() == 0


def test_shards(docs, empty):
    rows = shard_slots(docs, 4).collect()
    assert len(rows) == docs.count()
    by_crc, slots = {}, {}
    for r in rows:
        assert by_crc.setdefault(r.text_crc32, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharded_documents(docs, 4).columns == [*docs.columns, "shard"]
    assert shard_slots(empty).count() == sharded_documents(empty).count() == 0


def test_pipeline_filters(docs, empty):
    assert drop_near_duplicates(docs).columns == docs.columns
    kept = [r.doc_id for r in drop_near_duplicates(docs).collect()]
    assert 3 in kept and 19 not in kept and kept.count(2) == 1 and drop_near_duplicates(empty).count() == 0


def test_one_document_stays_of_each_near_duplicate_group(spark):
    long = prose(400, "near")
    rows = [(None, long), (None, long), (7, long + " more"), (7, prose(300, "other")), (7, prose(300, "other")), (None, "single text")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[2], rows[3], rows[5]])


def test_runs_hash_alike_in_pieces(monkeypatch):
    from lodestar.llm import fingerprints, textbytes

    text = "one two\n\n" + "long" * 40 + " é x\n" + "a b c " * 30
    data = np.frombuffer(text.encode(), np.uint8)
    start, end = textbytes.words(data, np.array([0, len(data)]))
    whole = textbytes.SliceHasher(data).slices(start, end)
    texts = pa.array([text, None, "", "a b c", text])
    vectors = text_vectors(texts)
    monkeypatch.setattr(textbytes, "PIECE_BYTES", 7)
    monkeypatch.setattr(fingerprints, "BLOCK_ITEMS", 5)
    assert (textbytes.hash_runs(data, (start, end))[0] == whole).all()
    assert (text_vectors(texts) == vectors).all()
