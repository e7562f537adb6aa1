import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lodestar.operators import kmeans, knn
from lodestar.operators import naive_bayes as nb


def _lloyd(points, centres, rounds):
    centres = [np.array(c, dtype=float) for c in centres]
    for _ in range(rounds):
        assign = []
        for p in points:
            d = [float(((p - c) ** 2).sum()) for c in centres]
            assign.append(min(range(len(centres)), key=lambda i: (d[i], i)))
        for i in range(len(centres)):
            members = [points[j] for j, a in enumerate(assign) if a == i]
            if members:
                centres[i] = np.mean(members, axis=0)
    return assign, centres


def test_lloyd_matches_numpy(spark):
    rnd = random.Random(2)
    pts = [np.array([rnd.gauss(cx, 1), rnd.gauss(cy, 1)]) for cx, cy in [(0, 0), (8, 8), (0, 9)] for _ in range(40)]
    pts.append(np.array([100.0, 100.0]))
    df = spark.createDataFrame([(i, [float(v) for v in p]) for i, p in enumerate(pts)], "id long, vec array<double>")
    seeds = [list(pts[i]) for i in range(4)]
    result = kmeans.lloyd(df, seeds, 6)
    want_assign, want_centres = _lloyd(pts, seeds, 6)
    got = {r["id"]: r["cluster"] for r in result.assignments.collect()}
    assert got == dict(enumerate(want_assign))
    assert np.allclose(np.array(result.centres), np.array(want_centres))
    assert all(b <= a + 1e-9 for a, b in zip(result.sse, result.sse[1:]))


def _knn(train, query, k):
    ranked = sorted(train, key=lambda t: ((t[1] - query[1]) ** 2 + (t[2] - query[2]) ** 2, t[0]))[:k]
    votes = Counter(t[3] for t in ranked)
    nearest = {}
    for t in ranked:
        nearest.setdefault(t[3], (t[1] - query[1]) ** 2 + (t[2] - query[2]) ** 2)
    label = min(votes, key=lambda lab: (-votes[lab], nearest[lab], lab))
    return label, votes[label]


def test_knn_matches_brute_force(spark):
    rnd = random.Random(4)
    train = [(i, round(rnd.uniform(0, 50), 1), round(rnd.uniform(0, 50), 1), rnd.choice("abc")) for i in range(300)]
    train += [(1000, 5.0, 5.0, "a"), (1001, 5.0, 5.0, "b"), (1002, 500.0, 500.0, "c")]
    queries = [(5000 + i, round(rnd.uniform(-20, 70), 1), round(rnd.uniform(-20, 70), 1)) for i in range(80)]
    queries += [(6000, 5.0, 5.0), (6001, 900.0, -900.0)]
    tdf = spark.createDataFrame(train, "tid long, x double, y double, label string")
    qdf = spark.createDataFrame(queries, "qid long, x double, y double")
    got = {r["qid"]: (r["label"], r["votes"]) for r in knn.majority_label(knn.nearest(tdf, qdf, 5)).collect()}
    assert got == {q[0]: _knn(train, q, 5) for q in queries}


def test_nearest_points_with_dense_spots_and_far_outliers(spark):
    rnd = random.Random(9)
    train = [(i, 3.0, 4.0, "a") for i in range(3000)]
    train += [(5000 + i, 3 + rnd.gauss(0, 1e-3), 4 + rnd.gauss(0, 1e-3), rnd.choice("bc")) for i in range(1500)]
    train += [(9000 + i, rnd.uniform(-90, 90), rnd.uniform(-90, 90), rnd.choice("abc")) for i in range(300)]
    train += [(20000, 1e6, 1e6, "c"), (20001, -1e9, 0.0, "b")]
    queries = [(i, rnd.uniform(-99, 99), rnd.uniform(-99, 99)) for i in range(60)]
    queries += [(100 + i, 3 + rnd.gauss(0, 1e-3), 4 + rnd.gauss(0, 1e-3)) for i in range(30)]
    queries += [(200, 3.0, 4.0), (201, 3.0, 4.0), (202, 1e6, -1e6), (203, 0.0, 1e12)]
    found = knn.nearest(spark.createDataFrame(train, "tid long, x double, y double, label string"),
                        spark.createDataFrame(queries, "qid long, x double, y double"), 5)
    got = {r["qid"]: [n["tid"] for n in r["neighbours"]] for r in found.collect()}
    assert got == {q: [t[0] for t in sorted(train, key=lambda t: ((t[1] - x) ** 2 + (t[2] - y) ** 2, t[0]))[:5]]
                   for q, x, y in queries}


def test_nearest_points_with_few_or_no_training_points(spark):
    queries = spark.createDataFrame([(1, 0.0, 0.0), (2, 5.0, 5.0)], "qid long, x double, y double")
    train = spark.createDataFrame([(1, 4.0, 4.0, "a"), (2, 1.0, 1.0, "b")], "tid long, x double, y double, label string")
    got = {r["qid"]: [n["tid"] for n in r["neighbours"]] for r in knn.nearest(train, queries, 5).collect()}
    assert got == {1: [2, 1], 2: [1, 2]}
    assert [r["neighbours"] for r in knn.nearest(train.limit(0), queries, 5).collect()] == [[], []]
    assert knn.nearest(train, queries.limit(0), 5).count() == 0


def test_naive_bayes_matches_reference(spark):
    train = [(1, 0, "a a b"), (2, 0, "a c"), (3, 1, "b b d"), (4, 1, "d e"), (5, 1, "e")]
    test = [(10, "a b"), (11, "z z"), (12, "d a")]
    docs = spark.createDataFrame([(d, y) for d, y, _ in train], "doc_id long, label int")
    postings = spark.createDataFrame([(d, t, 1) for d, _, txt in train + [(i, None, s) for i, s in test]
                                      for t in txt.split()], "doc_id long, term string, tf long") \
        .groupBy("doc_id", "term").agg(F.sum("tf").alias("tf"))
    model = nb.train(docs, postings.join(docs.select("doc_id"), "doc_id"))
    got = {r["doc_id"]: r["prediction"] for r in nb.predict(
        model, spark.createDataFrame([(i,) for i, _ in test], "doc_id long"), postings).collect()}
    vocab = {t for _, _, s in train for t in s.split()}
    want = {}
    for i, s in test:
        best = None
        for c in (0, 1):
            words = [t for d, y, txt in train if y == c for t in txt.split()]
            score = np.log(sum(1 for _, y, _ in train if y == c) / len(train))
            for t in s.split():
                if t in vocab:
                    score += np.log((words.count(t) + 1) / (len(words) + len(vocab)))
            if best is None or round(score, 9) > round(best[0], 9):
                best = (score, c)
        want[i] = best[1]
    assert got == want
