"""Spelling variants against all pairs of a small vocabulary; misspelt words are made up for the test."""

import random

from lodestar.llm.spelling import letter_runs, near_words, one_edit_apart, spelling_variants


def edits(word, letters):
    """Every string one edit away."""
    found = {word[:i] + word[i + 1:] for i in range(len(word))}
    found |= {word[:i] + c + word[i + 1:] for i in range(len(word)) for c in letters}
    found |= {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return found - {word}


def expected(occurrences):
    counts = {}
    for w in occurrences:
        if w is not None and len(w) >= 6:
            counts[w] = counts.get(w, 0) + 1
    counts = {w: n for w, n in counts.items() if n >= 5}
    letters = set("".join(counts))
    rows, forms = {}, {}
    for w, n in counts.items():
        near = sorted(edits(w, letters) & counts.keys(), key=lambda x: (-counts[x], x))
        forms[w] = near[0] if near and counts[near[0]] >= 5 * n else None
        rows[w] = (n, len(near))
    result = set()
    for w, (n, n_near) in rows.items():
        root = w
        while forms[root]:
            root = forms[root]
        result.add((w, n, n_near, forms[w], counts.get(forms[w]), root))
    return result


def test_one_edit():
    random.seed(3)
    words = ["".join(random.choices("ab", k=random.randint(1, 5))) for _ in range(60)]
    for a in words:
        assert {b for b in words if one_edit_apart(a, b)} == edits(a, "ab") & set(words)
    pairs = [p for shorter in range(6) for p in near_words(sorted(set(words)), shorter, True)]
    assert len(pairs) == len(set(pairs)) and set(pairs) == {(a, b) for a in words for b in edits(a, "ab") & set(words)}


def test_variants_equal_brute_force(spark):
    random.seed(5)
    occurrences = [None, "", "short"] * 5
    for base in ["abcabc", "straße", "aaaaaaa", "naïveté", "letters"]:
        word, n = base, 700
        while n >= 3:
            occurrences += [word] * n
            for variant in random.sample(sorted(edits(word, "abcé")), 6):
                occurrences += [variant] * random.choice([4, 5, 6, n // 5])
            word, n = random.choice(sorted(edits(word, "abcé"))), n // 6
    frame = spark.createDataFrame([(w, 1) for w in occurrences], "word string, n int")
    got = spelling_variants(frame).collect()
    want = expected(occurrences)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(w[3] and w[5] != w[3] for w in want)
    assert spelling_variants(frame.limit(0)).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Élan vital's 2x×y"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [(1, "Élan"), (1, "vital"), (1, "s"), (1, "x×y")]
