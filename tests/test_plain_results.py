"""Jobs over the small copy of the tables against plain Python over the same rows."""

import math
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest

from lodestar.plans import news, novel, roles

WHITE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0                　"


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def table(base):
    def read(name, columns="*"):
        return duckdb.connect().execute(f"SELECT {columns} FROM read_parquet('{base}/{name}.parquet')").fetchall()
    return read


@pytest.fixture(scope="module")
def articles(spark, base, table):
    """news_id: (code or None, headline, published_at, tokens, score) of the latest crawl of every article."""
    listed = {r[0] for r in table("listed_stocks", "stock_code")}
    latest = {}
    for row in table("stock_news", "news_id, stock_code, headline, published_at, crawled_at"):
        if row[0] not in latest or row[4] > latest[row[0]][4]:
            latest[row[0]] = row
    tokens = {r["news_id"]: r["tokens"] for r in news.headline_segmentation(spark, base).collect()}
    scores = {r["news_id"]: r["score"] for r in news.headline_lexicon_sentiment(spark, base).collect()}
    found = {}
    for i, code, headline, published, _ in latest.values():
        code = re.sub("^(SH|SZ|BJ)", "", (code or "").strip(WHITE), flags=re.I)
        found[i] = (code if code in listed and re.fullmatch("[0-9]{6}", code) else None, headline, published, tokens.get(i, []), scores.get(i, 0))
    return found


@pytest.fixture(scope="module")
def telling(table):
    stops = {w.strip(WHITE) for w, stop in table("lexicon", "word, is_stop") if stop}
    return lambda tokens: [t for t in tokens if t not in stops]


def test_headline_words(spark, base, articles, telling, table):
    words = {i: telling(a[3]) for i, a in articles.items() if a[1] is not None}
    within = Counter(w for ws in words.values() for w in set(ws))
    want = {(i, w): (n, n * math.log(len(words) / within[w])) for i, ws in words.items() for w, n in Counter(ws).items()}
    got = {(r["news_id"], r["word"]): (r["tf"], pytest.approx(r["weight"], abs=1e-9)) for r in news.headline_tfidf(spark, base).collect()}
    assert got == want
    counts = Counter(w for ws in words.values() for w in ws if len(w) > 1 and not re.fullmatch("[0-9]+", w))
    top = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:100]
    rows = sorted(news.headline_top_words(spark, base).collect(), key=lambda r: r["rank"])
    assert [(r["word"], r["n"], r["articles"], r["rank"]) for r in rows] == [(w, n, within[w], k + 1) for k, (w, n) in enumerate(top)]
    labels = defaultdict(list)
    for i, label, at in table("headline_labels", "news_id, label, labeled_at"):
        if i in articles:
            labels[i].append((at, label))
    examples = {r["news_id"]: (r["label"], r["agreement"], r["tokens"]) for r in news.headline_training_set(spark, base).collect()}
    assert examples == {i: (max(ls)[1], len({v for _, v in ls}) == 1, telling(articles[i][3])) for i, ls in labels.items()}


def test_sentiment_reports(spark, base, articles, table):
    days, months = defaultdict(list), defaultdict(list)
    industry = {c: i for c, i in table("listed_stocks", "stock_code, industry")}
    for code, headline, published, _, score in articles.values():
        if code and published:
            days[code, published.date()].append((headline, score))
            months[industry[code], published.date().replace(day=1)].append((code, score))
    want = {}
    for key, rows in days.items():
        scores = [s for h, s in rows if h is not None]
        if scores:
            want[key] = (len(scores), pytest.approx(sum(scores) / len(scores)), pytest.approx(sum(s > 0 for s in scores) / len(scores)))
    got = {(r["stock_code"], r["day"]): (r["articles"], r["mean_score"], r["positive_share"]) for r in news.daily_stock_sentiment(spark, base).collect()}
    assert got == want
    got = {(r["industry"], r["month"]): (r["stocks"], r["articles"], r["mean_score"]) for r in news.industry_news_summary(spark, base).collect()}
    assert got == {k: (len({c for c, _ in rows}), len(rows), pytest.approx(sum(s for _, s in rows) / len(rows))) for k, rows in months.items()}
    alerts = {(r["stock_code"], r["day"]): (r["negative_articles"], r["articles"], r["worst_score"]) for r in news.negative_news_alerts(spark, base).collect()}
    bad = {k: [s for _, s in rows if s <= -2] for k, rows in days.items()}
    assert alerts == {k: (len(b), len(days[k]), min(b)) for k, b in bad.items() if len(b) >= 3}


def test_companies_named_together(spark, base, articles, table):
    names = [(c, n.strip(WHITE)) for c, n in table("listed_stocks", "stock_code, short_name") if n.strip(WHITE)]
    pairs = Counter(p for _, headline, *_ in articles.values() if headline is not None
                    for p in combinations(sorted({c for c, n in names if n in headline}), 2))
    got = {(r["code_a"], r["code_b"]): r["articles"] for r in news.stock_comention_pairs(spark, base).collect()}
    assert got == {p: n for p, n in pairs.items() if n >= 2}


def test_role_rules_and_shared_names(spark, base, table):
    sets = {tuple(sorted(r["items"])): r["support_count"] for r in roles.role_frequent_itemsets(spark, base).collect()}
    lines = {r["line_id"] for r in roles.role_mentions(spark, base).collect()}
    want = {}
    for items, n in sets.items():
        for c in items if len(items) > 1 else ():
            rest = tuple(x for x in items if x != c)
            if n / sets[rest] >= 0.3:
                want[rest, c] = (n, pytest.approx(n / sets[rest]), pytest.approx(n / sets[rest] / (sets[c,] / len(lines))))
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["support_count"], r["confidence"], r["lift"]) for r in roles.role_association_rules(spark, base).collect()}
    assert got == want
    named = defaultdict(set)
    for role, book, name in table("role_names", "role_id, book_id, name"):
        named[name.strip(WHITE)].add((book, role))
    shared = {r["name"]: (r["books"], r["roles"]) for r in roles.shared_role_names(spark, base).collect()}
    assert shared == {n: (sorted({b for b, _ in x}), sorted({r for _, r in x})) for n, x in named.items() if len({b for b, _ in x}) > 1}


def test_novel_lines(spark, base, table):
    lines = {i: (book, text or "") for i, book, text in table("novel_lines", "line_id, book_id, text")}
    split = re.compile(f"[{WHITE}]+")
    passages, lengths, words = defaultdict(list), defaultdict(list), defaultdict(Counter)
    for i, (book, text) in lines.items():
        tokens = [t for t in split.split(text) if t]
        if len(tokens) >= 10:
            passages[" ".join(tokens)].append((i, book))
        spoken = [t for t in tokens if any(c.isalpha() or c.isdecimal() for c in t)]
        lengths[book].append(len(spoken))
        words[book].update(spoken)
    got = {r["passage"]: (r["lines"], r["books"], r["first_line"]) for r in novel.repeated_passages(spark, base).collect()}
    assert got == {p: (len(x), sorted({b for _, b in x}), min(x)[0]) for p, x in passages.items() if len(x) > 1}
    for r in novel.book_distinct_words_approx(spark, base).collect():
        assert abs(r["distinct_words"] - len(words[r["book_id"]])) <= 0.05 * len(words[r["book_id"]])
    for r in novel.line_length_quantiles_approx(spark, base).collect():
        own = sorted(lengths[r["book_id"]])
        assert r["lines"] == len(own)
        for name, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            slack = 0.01 * len(own) + 1
            assert own[max(0, int(share * len(own) - slack))] <= r[name] <= own[min(len(own) - 1, int(share * len(own) + slack))]
    total = sum(words.values(), Counter())
    top = novel.heavy_hitter_words_approx(spark, base).collect()
    limit = sorted(total.values(), reverse=True)[99] + 0.002 * total.total()
    assert all(abs(r["n_est"] - total[r["word"]]) <= 0.001 * total.total() for r in top)
    assert {w for w, n in total.items() if n >= limit} <= {r["word"] for r in top}
