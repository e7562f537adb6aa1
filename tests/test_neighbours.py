"""Similar vectors against exact search, on made-up vectors with a large group of equal ones."""

import numpy as np

from lodestar.operators.neighbours import similar_vectors


def test_most_neighbours_are_true_ones(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 16))
    vectors = centres[random.integers(0, 12, 900)] + 0.5 * random.normal(size=(900, 16))
    vectors[:60] = vectors[0]
    vectors[60] *= 1e-30
    frame = spark.createDataFrame([(i + 5, v.tolist()) for i, v in enumerate(vectors)], "id long, vec array<double>")
    rows = similar_vectors(frame).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact = unit @ unit.T
    np.fill_diagonal(exact, -2)
    limit = np.sort(exact, axis=1)[:, -10]
    assert len(rows) == 9000 and len({(r["id"], r["rank"]) for r in rows}) == len({(r["id"], r["neighbour"]) for r in rows}) == 9000
    assert all(abs(r["similarity"] - exact[r["id"] - 5, r["neighbour"] - 5]) < 1e-5 for r in rows)
    assert np.mean([r["similarity"] >= limit[r["id"] - 5] - 1e-5 for r in rows]) > 0.93
    few = similar_vectors(frame.filter("id < 8")).collect()
    assert sorted((r["id"], r["rank"]) for r in few) == [(i, j) for i in (5, 6, 7) for j in (1, 2)]
    assert similar_vectors(frame.limit(1)).count() == similar_vectors(frame.limit(0)).count() == 0
