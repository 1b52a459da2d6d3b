import hashlib
import random

import pytest
from pyspark.sql import types as T

from corpusmill.llm.clustering import cluster_vectors

SCHEMA = T.StructType([T.StructField("vec_id", T.LongType()), T.StructField("embedding", T.ArrayType(T.FloatType())),
                       T.StructField("cluster", T.StringType()), T.StructField("near", T.StringType())])


def table(spark, vectors, ids=None):
    return spark.createDataFrame([(i, v, "x", None) for i, v in zip(ids or range(len(vectors)), vectors)], SCHEMA)


def plain_k_means(rows, k, rounds, seed=2):
    """Every vector against every centroid, in Python integers."""
    start = sorted(rows, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())[:k]
    centroids = [r[1] for r in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in rows:
            members.setdefault(nearest(v)[1], []).append(v)
        for i, vs in members.items():
            centroids[i] = [sum(c) // len(vs) for c in zip(*vs)]
    return {i: nearest(v)[::-1] for i, v in rows}, centroids


@pytest.mark.parametrize("rounds", [0, 1, 2, 6])
def test_clusters_match_plain_k_means(spark, rounds):
    rng = random.Random(rounds)
    centres = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(9)]
    # Clumps, equal vectors and vectors on a coarse grid, which tie often.
    vectors = [[c + rng.gauss(0, .05) for c in rng.choice(centres)] for _ in range(500)]
    vectors += [[0.5, 0.5, 0.5, 0.5]] * 80 + [[rng.choice([-2, -1, 0, 1]) / 256 for _ in range(4)] for _ in range(200)]
    docs = table(spark, vectors).repartition(5)
    whole = [(r.vec_id, [int(256 * x // 1) for x in r.embedding]) for r in docs.collect()]
    want, centroids = plain_k_means(whole, 12, rounds)
    got = cluster_vectors(docs, clusters=12, rounds=rounds, width=4)
    assert {r.vec_id: (r.cluster, r.distance) for r in got.vectors.collect()} == want
    places = got.centroids.orderBy("cluster").collect()
    assert [r.centroid for r in places] == centroids
    assert sum(r.inertia for r in places) == sum(d for _, d in want.values())
    assert sum(r.members for r in places) == len(vectors)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 2.0], [1.0, 2.0], None, [], [1.0], [None, 1.0], [nan, 1.0], [inf, 0.0], [-3.0, 0.0]]
    got = cluster_vectors(table(spark, vectors, [5, 5, 1, 2, 3, 4, 6, 7, None]), width=2)
    assert sorted((r.vec_id or 0, r.distance) for r in got.vectors.collect()) == [(0, 0), (5, 0), (5, 0)]
    assert got.centroids.count() == 3
    empty = cluster_vectors(table(spark, vectors).where("false"), width=2)
    assert empty.vectors.count() == empty.centroids.count() == 0
    assert cluster_vectors(table(spark, vectors), clusters=1, width=2).vectors.count() == 3
    with pytest.raises(ValueError, match="stay below"):
        cluster_vectors(table(spark, [[1e9, 0.0]]), width=2)
