import itertools
import random
import re
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from lodestar.operators import graph, joins
from lodestar.plans.shared import copurchase


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        if a == b:
            find(a)
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    return {v: min(vs) for vs in members.values() for v in vs}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(1)
    chain = [(i, i + 1) for i in range(40)]
    other = [(100, 101), (101, 100), (101, 102), (102, 102), (103, 104), (103, 104)]
    noise = [(rnd.randint(200, 260), rnd.randint(200, 260)) for _ in range(60)]
    pairs = chain + other + noise
    got = {r["id"]: r["label"] for r in graph.connected_components(_edges(spark, pairs)).collect()}
    want = {v: c for v, c in _components([p for p in pairs if p[0] != p[1]]).items()}
    assert got == want


def test_connected_components_fail_instead_of_partial(spark):
    chain = [(i, i + 1) for i in range(64)]
    with pytest.raises(graph.NotConverged):
        graph.connected_components(_edges(spark, chain), max_rounds=2)


def _pagerank(edges, vertices, rounds, d=0.85):
    out = defaultdict(float)
    for s, t, w in edges:
        out[s] += w
    n = len(vertices)
    score = {v: 1.0 / n for v in vertices}
    for _ in range(rounds):
        new = {v: (1 - d) / n for v in vertices}
        for s, t, w in edges:
            new[t] += d * score[s] * w / out[s]
        score = new
    return score


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(7)
    pairs = {(rnd.randint(0, 30), rnd.randint(0, 30)) for _ in range(120)}
    edges = [(a, b, float(rnd.randint(1, 5))) for a, b in pairs if a != b]
    edges += [(b, a, w) for a, b, w in edges]
    vertices = sorted({e[0] for e in edges})
    df = spark.createDataFrame(edges, "src long, dst long, weight double")
    links = graph.normalise_out_weights(df.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    verts = spark.createDataFrame([(v, 0) for v in vertices], "id long, group int")
    got = {r["id"]: r["score"] for r in graph.pagerank(links, verts, 12).collect()}
    merged = defaultdict(float)
    for s, t, w in edges:
        merged[(s, t)] += w
    want = _pagerank([(s, t, w) for (s, t), w in merged.items()], vertices, 12)
    assert set(got) == set(want)
    assert all(abs(got[v] - want[v]) < 1e-12 for v in want)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def _label_propagation(edges, nodes, rounds):
    label = {v: v for v in nodes}
    for _ in range(rounds):
        votes = defaultdict(lambda: defaultdict(float))
        for s, t, w in edges:
            votes[t][label[s]] += w
        new = {}
        for v in nodes:
            if votes[v]:
                best = max(votes[v].items(), key=lambda kv: (round(kv[1], 12), -kv[0]))
                new[v] = best[0]
            else:
                new[v] = label[v]
        changed = new != label
        label = new
        if not changed:
            break
    return label


def test_label_propagation_matches_reference(spark):
    pairs = [(1, 2, 3), (2, 3, 1), (1, 3, 1), (4, 5, 2), (5, 6, 2), (4, 6, 2), (3, 4, 1), (7, 8, 1)]
    edges = []
    for a, b, c in pairs:
        edges += [(a, b, float(c)), (b, a, float(c))]
    out = defaultdict(float)
    for s, t, w in edges:
        out[s] += w
    normalised = [(s, t, w / out[s]) for s, t, w in edges]
    nodes = sorted(out)
    df = spark.createDataFrame(normalised, "src long, dst long, weight double")
    got = {r["id"]: r["label"] for r in graph.label_propagation(
        df, spark.createDataFrame([(v,) for v in nodes], "id long"), 30).collect()}
    assert got == _label_propagation(normalised, nodes, 30)


def test_bfs_hops(spark):
    pairs = [(1, 2), (2, 3), (3, 4), (2, 5), (10, 11), (11, 12), (20, 21)]
    got = {(r["id"], r["source"], r["hops"]) for r in graph.bfs_hops(
        _edges(spark, pairs), spark.createDataFrame([(1,), (10,)], "id long")).collect()}
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    want = set()
    for src in (1, 10):
        seen = {src: 0}
        queue = deque([src])
        while queue:
            v = queue.popleft()
            for u in adj[v]:
                if u not in seen:
                    seen[u] = seen[v] + 1
                    queue.append(u)
        want |= {(v, src, h) for v, h in seen.items()}
    assert got == want


def test_triangle_count_matches_brute_force(spark):
    rnd = random.Random(11)
    pairs = [(rnd.randint(0, 25), rnd.randint(0, 25)) for _ in range(150)] + [(3, 3)]
    und = {(min(a, b), max(a, b)) for a, b in pairs if a != b}
    want = sum(1 for a, b, c in itertools.combinations(sorted({v for e in und for v in e}), 3)
               if (a, b) in und and (a, c) in und and (b, c) in und)
    got = graph.triangle_count(_edges(spark, pairs)).first()["triangles"]
    assert got == want


def test_copurchase_pairs_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    lines = spark.createDataFrame([(o, p) for o in range(10) for p in range(o, o + 20)] * 2, "l_orderkey long, l_partkey long")
    pairs = copurchase(lines)
    assert pairs.rdd.getNumPartitions() == 19  # 10 orders of 190 pairs
    want = Counter(pair for o in range(10) for pair in itertools.combinations(range(o, o + 20), 2))
    assert {(r["src"], r["dst"]): r["weight"] for r in pairs.collect()} == want


def test_copurchase_lines_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    lines = spark.createDataFrame([(o, p) for o in range(500) for p in (o, o + 1, o)], "l_orderkey long, l_partkey long")
    pairs = copurchase(lines)
    assert re.search(r"hashpartitioning\(o#\d+L, 15\)", pairs._jdf.queryExecution().toString())
    assert {(r["src"], r["dst"], r["weight"]) for r in pairs.collect()} == {(o, o + 1, 1) for o in range(500)}


def test_core_numbers_send_no_vertex_state_to_the_driver(spark):
    # Some hundred vertices would fit a broadcast, which passes through the driver in every round.
    plans = []
    cut = graph._cut

    def watched(df, *args):
        plans.append(df._jdf.queryExecution().toString())
        return cut(df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(graph, "_cut", watched)
        found = graph.core_numbers(_edges(spark, [(i, i + 1) for i in range(40)]))
        assert {r["core"] for r in found.collect()} == {1}
    assert len(plans) < 10  # 20 rounds and the one that confirms them
    assert not any("BroadcastHashJoin" in plan for plan in plans)


@pytest.mark.parametrize("search", [graph.connected_components, graph.core_numbers])
def test_expected_size_does_not_grow_over_the_rounds(spark, search):
    # A long path takes several rounds, and every join multiplies what Spark expects of its inputs.
    found = search(_edges(spark, [(i, i + 1) for i in range(12)]))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2 ** 40
