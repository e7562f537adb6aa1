"""Core numbers and density clusters against plain Python on small made-up data."""

import math
import random

from lodestar.operators.density import density_clusters
from lodestar.operators.graph import core_numbers


def test_core_numbers_equal_peeling(spark):
    random.seed(4)
    edges = {tuple(sorted(random.sample(range(40), 2))) for _ in range(130)} | {(100, 200 + i) for i in range(50)} | {(300 + i, 301 + i) for i in range(9)}
    neighbours = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    want, left, k = {}, {v: set(n) for v, n in neighbours.items()}, 0
    while left:
        v = min(left, key=lambda u: len(left[u]))
        k = max(k, len(left[v]))
        want[v] = k
        for u in left.pop(v):
            left[u].discard(v)
    frame = spark.createDataFrame([*edges, (7, 7), (1, 0)] + sorted(edges)[:5], "src long, dst long")
    edges |= {(0, 1)}
    if 1 not in neighbours[0]:
        frame = frame.filter("NOT (src = 1 AND dst = 0)")
    assert {r["id"]: r["core"] for r in core_numbers(frame).collect()} == want


def _clusters(points, radius, fewest):
    def near(a, b):
        return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= radius * radius

    cores = {i for i, p in points.items() if sum(near(p, q) for q in points.values()) >= fewest}
    names = {}
    for i in sorted(cores):
        if i not in names:
            waiting = [i]
            while waiting:
                j = waiting.pop()
                if j not in names:
                    names[j] = i
                    waiting += [c for c in cores if c not in names and near(points[j], points[c])]
    result = {}
    for i, p in points.items():
        reach = [((p[0] - points[c][0]) ** 2 + (p[1] - points[c][1]) ** 2, c) for c in cores if near(p, points[c])]
        result[i] = (names[i] if i in cores else names[min(reach)[1]] if reach else None, i in cores)
    return result


def test_density_clusters_equal_all_pairs(spark):
    random.seed(8)
    points = {}
    for i in range(700):
        kind = i % 7
        angle = random.random() * 2 * math.pi
        ring = 6 + random.gauss(0, 0.15)
        points[1000 - i] = ((ring * math.cos(angle), ring * math.sin(angle)) if kind < 4 else (1.0, 1.0) if kind == 4
                            else (random.gauss(-0.5, 0.4), random.gauss(-1, 0.4)) if kind == 5 else (random.uniform(-9, 9), random.uniform(-9, 9)))
    points[5] = (1e6, -1e6)
    frame = spark.createDataFrame([(i, *p) for i, p in points.items()], "point_id long, x double, y double")
    for radius, fewest in ((0.6, 8), (0.3, 3)):
        got = {r["point_id"]: (r["cluster"], r["core"]) for r in density_clusters(frame, radius, fewest).collect()}
        want = _clusters(points, radius, fewest)
        assert got == want and len({c for c, _ in want.values()}) > 3
    assert density_clusters(frame.limit(0), 1.0, 3).count() == 0
