"""Topics of made-up headlines that come from a few vocabularies."""

import random
from collections import Counter

from lodestar.plans.news import topic_clusters


def test_topics_follow_the_vocabularies(spark):
    random.seed(4)
    subjects = [[f"{name}{i}" for i in range(25)] for name in ("bank", "steel", "drug", "film")]
    rows = [(n, ["的", "12%", "公司", *random.choices(subjects[n % 4], k=7)]) for n in range(2000)] + [(9999, ["的", "3"])]
    found = topic_clusters(spark.createDataFrame(rows, "news_id long, words array<string>"), k=4).collect()
    assert len(found) == 2000
    both = Counter((r["topic"], r["news_id"] % 4) for r in found)
    assert sum(max(n for (t, _), n in both.items() if t == topic) for topic in {t for t, _ in both}) > 1800
    assert max(Counter(r["topic"] for r in found).values()) < 1000
    assert all(len(r["topic_words"]) == 5 and "公司" not in r["topic_words"] for r in found)
