import os
from collections import Counter, defaultdict

import pytest

from lodestar.plans import news, sentiment_job
from lodestar.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_counts_hand_labels_and_predictions(spark, data_dir, scratch, folder):
    base = os.path.join(data_dir, folder)
    given = {}
    for r in read_table(spark, base, "headline_labels").collect():
        if r["label"] in (-1, 0, 1):
            given[r["news_id"]] = max(given.get(r["news_id"], (r["labeled_at"], -2)), (r["labeled_at"], r["label"]))
    predicted = {r["news_id"]: r["label"] for r in news.headline_sentiment_bayes(spark, base).collect()}
    clean, _ = news.news_ingest(read_table(spark, base, "stock_news"), read_table(spark, base, "listed_stocks"))
    want = defaultdict(Counter)
    for r in clean.collect():
        by_hand = r["news_id"] in given
        want[r["stock_code"]].update([given[r["news_id"]][1] if by_hand else predicted[r["news_id"]], *["hand"] * by_hand])
    got = sentiment_job.news_sentiment_job(spark, base, f"{scratch}/job").collect()
    assert len(got) == len(want) > 0
    for r in got:
        w = want[r["stock_code"]]
        assert (r["positive"], r["neutral"], r["negative"], r["hand_labelled"]) == (w[1], w[0], w[-1], w["hand"])
        assert r["articles"] == w[1] + w[0] + w[-1]
    # A second run finds every stage complete and only reads the results.
    written = {f: os.path.getmtime(f"{scratch}/job/{f}/_SUCCESS") for f in ("news", "headlines", "model/priors", "accuracy", "sentiments")}
    again = sentiment_job.news_sentiment_job(spark, base, f"{scratch}/job").collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    assert written == {f: os.path.getmtime(f"{scratch}/job/{f}/_SUCCESS") for f in written}
