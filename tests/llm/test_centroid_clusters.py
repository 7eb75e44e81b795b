"""Clusters against a direct computation with whole numbers, on vectors made up for the test."""

import hashlib
from math import floor

import numpy as np

from tapwire.llm.centroid_clusters import cluster_vectors, nearest_centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def expected(vectors, rounds=10):
    whole = {i: [floor(1024 * float(x)) for x in v] for i, v in vectors.items()}
    centres = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for last in [False] * rounds + [True]:
        own = {i: min((distance(v, c), k) for k, c in enumerate(centres)) for i, v in whole.items()}
        for k in range(len(centres) if not last else 0):
            if members := [whole[i] for i in own if own[i][1] == k]:
                centres[k] = [sum(column) // len(members) for column in zip(*members)]
    return {i: (k, d, sum(e for e, m in own.values() if m == k), sum(e for e, _ in own.values()), hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest())
            for i, (d, k) in own.items()}


def test_clusters_equal_direct_computation(spark):
    made = np.random.default_rng(7)
    base = made.normal(size=(12, 64))
    vectors = np.concatenate([base[made.integers(0, 12, 300)] + 0.4 * made.normal(size=(300, 64)), np.repeat(base[:2], 30, axis=0), np.zeros((5, 64))]).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0] * 63, ""), (903, [None] * 64, ""), (904, [float("nan")] * 64, ""), (905, [float("inf")] + [0.0] * 63, ""), (906, [1e30] * 64, "")]
    got = {r.vec_id: tuple(r[1:]) for r in cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    assert got == expected({i: v for i, v, _ in rows})


def test_search_equals_all_distances():
    made = np.random.default_rng(3)
    for scale, count in ((3, 40), (1000, 200), (1 << 26, 7)):
        rows, centres = made.integers(-scale, scale, (500, 64)), made.integers(-scale, scale, (count, 64))
        centres[1] = centres[0]
        rows[:20] = centres[0]
        every = np.square(rows[:, None] - centres).sum(axis=2)
        cluster, distance = nearest_centroids(rows, centres)
        assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_few_or_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = cluster_vectors(spark.createDataFrame([(1, [0.5] * 64, "")] * 2 + [(None, [0.1] * 64, "")], SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in twice) == [(0, 0), (1, 0), (1, 0)]
