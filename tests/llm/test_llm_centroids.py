"""Clusters equal those of plain arithmetic in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from rillet.llm import centroids

INPUT = "vec_id long, embedding array<float>, cluster string, _id int"


def plain_clusters(rows, clusters, rounds, dimensions, scale, seed):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centres = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def placed():
        return [min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centres)) for _, v in kept]
    for _ in range(rounds):
        chosen = placed()
        for k in range(len(centres)):
            mine = [v for (_, v), (_, c) in zip(kept, chosen) if c == k]
            if mine:
                centres[k] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted((i, k, d, centres[k]) for (i, _), (d, k) in zip(kept, placed()))


@pytest.mark.parametrize("spread", [0.0, 0.3, 50.0])
def test_clusters_equal_plain_ones(spark, spread):
    rnd = random.Random(7)
    # Vectors made up for the test: around few points, many equal, some unusable.
    rows = [(i, [float(round(rnd.choice([-1, 0, 2]) + rnd.gauss(0, spread), 3)) for _ in range(3)]) for i in range(200)]
    rows += [(i, [0.5, 0.5, 0.5]) for i in range(200, 260)] + [(7, rows[7][1])]
    rows = [(i, [v if abs(v) < 1e30 else v for v in map(float, x)]) for i, x in rows]
    given = spark.createDataFrame([(i, v, "x", 1) for i, v in [*rows, (300, None), (301, []), (302, [1.0, None, 1.0]),
                                                              (303, [1.0, float("nan"), 1.0]), (304, [1.0, float("inf"), 1.0])]], INPUT)
    exact = [(r.vec_id, r.embedding) for r in given.collect()]
    found = centroids.cluster_vectors(given, clusters=4, rounds=5, dimensions=3, scale=16, seed=3).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == plain_clusters(exact, 4, 5, 3, 16, 3)


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5, -0.5], "x", 1)], INPUT)
    assert [tuple(r) for r in centroids.cluster_vectors(one, dimensions=2).collect()] == [(1, 0, 0, [512, -512])]
    assert centroids.cluster_vectors(one.limit(0), dimensions=2).count() == 0
