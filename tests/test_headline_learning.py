import math
import os
from collections import Counter, defaultdict

import pytest
import regex

from lodestar.plans import headline_learning, news
from lodestar.sources.tables import read_table


def _entropy(counts):
    total = sum(counts.values())
    return -sum(n / total * math.log(n / total) for n in counts.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_words_equal_direct_counts(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    latest = {}
    for r in read_table(spark, base, "stock_news").collect():
        if r["news_id"] not in latest or r["crawled_at"] > latest[r["news_id"]]["crawled_at"]:
            latest[r["news_id"]] = r
    counts, totals, before, after = Counter(), Counter(), defaultdict(Counter), defaultdict(Counter)
    for r in latest.values():
        for run in regex.findall(r"\p{Han}+", r["headline"] or ""):
            for i in range(len(run)):
                for j in range(i + 1, min(i + 4, len(run)) + 1):
                    word = run[i:j]
                    counts[word] += 1
                    totals[j - i] += 1
                    before[word][run[i - 1:i] if i else ""] += 1
                    after[word][run[j:j + 1]] += 1
    known = {r["word"].strip() for r in read_table(spark, base, "lexicon").collect() if r["word"]}
    p = lambda s: counts[s] / totals[len(s)]
    want = {}
    for word, n in counts.items():
        if len(word) > 1 and n >= 5 and word not in known:
            row = (min(math.log(p(word) / (p(word[:i]) * p(word[i:]))) for i in range(1, len(word))), _entropy(before[word]), _entropy(after[word]))
            if min(row) >= 1:
                want[word] = (n, *row)
    got = {r["word"]: tuple(r)[1:] for r in headline_learning.lexicon_new_words(spark, base).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[w] == pytest.approx(want[w]) for w in want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cross_validation_equals_direct_counts(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    labels = {}
    for r in read_table(spark, base, "headline_labels").collect():
        if r["label"] in (-1, 0, 1):
            labels[r["news_id"]] = max(labels.get(r["news_id"], (r["labeled_at"], r["label"])), (r["labeled_at"], r["label"]))
    rows = [(r["news_id"], labels[r["news_id"]][1], r["label"], r["words"]) for r in news.segmented(spark, base).collect() if r["news_id"] in labels]
    want = Counter(("lexicon", actual, scored) for _, actual, scored, _ in rows)
    for fold in range(5):
        texts, terms = Counter(), defaultdict(Counter)
        for news_id, actual, _, words in rows:
            if news_id % 5 != fold:
                texts[actual] += 1
                terms[actual].update(words)
        vocabulary = set().union(*terms.values())
        for news_id, actual, _, words in rows:
            if news_id % 5 == fold:
                score = {c: math.log(n / sum(texts.values())) + sum(
                    math.log((terms[c][w] + 1) / (sum(terms[c].values()) + len(vocabulary))) for w in words if w in vocabulary)
                    for c, n in texts.items()}
                want["bayes", actual, min(c for c in score if score[c] >= max(score.values()) - 1e-9) if score else 0] += 1
    got = {tuple(r)[:3]: r["articles"] for r in headline_learning.sentiment_cross_validation(spark, base).collect()}
    assert len(got) == 18 and sum(got.values()) == 2 * len(rows) > 0
    assert {k: n for k, n in got.items() if n} == dict(want)
