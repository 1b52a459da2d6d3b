"""Exact k-means over whole-number vectors with Shallot search.

Most vectors keep their centroid from one round to the next. Each vector remembers
its nearest and second-nearest centroid and how far away the latter was. As long as
the centroids have moved too little to bring any other one closer, the vector is
settled by a single distance. All others start from the closer of the two
remembered centroids and try its neighbours in order of their distance to it. The
ball that can hold a better one shrinks with every find, and the search ends at its
edge. Bounds only rule centroids out; those that remain are compared by squared
distances in 64-bit integers, so rounding never decides.

The remembered bounds are written once, after the first round has moved the
centroids furthest. Later rounds read the same table and widen the bounds by how far
each centroid has moved since, so a round writes nothing but sums per centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.common import stored

#: Components of this size or more could overflow a squared distance.
LIMIT = 2**26
#: Bounds are widened by this share so that rounding never hides a centroid.
SLACK = 1e-9


class Clusters(NamedTuple):
    """``vectors``: id, cluster, distance (squared). ``centroids``: cluster, members, inertia, centroid."""

    vectors: DataFrame
    centroids: DataFrame


class _Memory(NamedTuple):
    """What vectors remember from an earlier round: their two nearest centroids and a bound for all others."""

    near: np.ndarray
    second: np.ndarray
    others: np.ndarray


def whole_vectors(vectors: DataFrame, width: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) with each component x turned into floor(``scale`` * x), for vectors of ``width`` finite components."""
    x = F.col(vector_col).cast("array<double>")
    odd = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (vectors.where((F.size(x) == width) & ~odd)
            .select(F.col(id_col).alias("id"), F.transform(x, lambda c: F.floor(c * scale)).alias("v")))


def _squared(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    gap = x - centroids
    return np.einsum("ij,ij->i", gap, gap)


def two_nearest(x: np.ndarray, centroids: np.ndarray, moved: np.ndarray, memory: _Memory) -> tuple[np.ndarray, ...]:
    """The nearest centroid of each row, the second-nearest, and their squared distances.

    The smaller number wins a tie. For rows that their memory settles, the second is the
    remembered one, which others may have overtaken; rows that remember nothing are all searched.
    """
    near, second = memory.near.copy(), memory.second.copy()
    best, next_best = _squared(x, centroids[near]), _squared(x, centroids[second])
    gaps = np.sqrt(np.maximum(((centroids[:, None] - centroids) ** 2).sum(axis=2), 0).astype(float))
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    safe = memory.others * (1 - SLACK) - moved.max() * (1 + SLACK)
    todo = np.flatnonzero(np.sqrt(best) * (1 + SLACK) >= safe)

    swap = (next_best[todo] < best[todo]) | ((next_best[todo] == best[todo]) & (second[todo] < near[todo]))
    flip = todo[swap]
    near[flip], second[flip], best[flip], next_best[flip] = second[flip], near[flip], next_best[flip], best[flip]
    single = near == second  # nothing is remembered yet, or there is one centroid
    next_best[single] = np.iinfo(np.int64).max
    home, reach = near.copy(), np.sqrt(best)
    for rank in range(len(centroids)):
        other = neighbours[home[todo], rank]
        inside = gaps[home[todo], other] * (1 - SLACK) <= (reach[todo] + np.sqrt(next_best[todo])) * (1 + SLACK)
        todo, other = todo[inside], other[inside]
        if not len(todo):
            break
        new = (other != near[todo]) & (other != second[todo])
        rows, other = todo[new], other[new]
        distance = _squared(x[rows], centroids[other])
        first = (distance < best[rows]) | ((distance == best[rows]) & (other < near[rows]))
        a = rows[first]
        second[a], next_best[a], near[a], best[a] = near[a], best[a], other[first], distance[first]
        runner_up = ~first & ((distance < next_best[rows]) | ((distance == next_best[rows]) & (other < second[rows])))
        b = rows[runner_up]
        second[b], next_best[b] = other[runner_up], distance[runner_up]
    return near, second, best, next_best


class _Search:
    """Finds the two nearest of ``centroids`` for batches that remember ``known``, an earlier state of them."""

    def __init__(self, centroids: np.ndarray, known: np.ndarray):
        self.centroids = centroids
        self.moved = np.sqrt(((centroids - known) ** 2).sum(axis=1).astype(float))

    def __call__(self, batch: pa.RecordBatch) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        x = batch.column("v").flatten().to_numpy().reshape(batch.num_rows, self.centroids.shape[1])
        memory = _Memory(*(batch.column(c).to_numpy() for c in _Memory._fields))
        return x, two_nearest(x, self.centroids, self.moved, memory)


def _remember(points: DataFrame, search: _Search) -> DataFrame:
    """The same vectors with what they remember of the centroids that ``search`` knows."""

    def remember(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, (near, second, _, next_best) = search(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("v"), pa.array(near), pa.array(second), pa.array(np.sqrt(next_best))],
                names=["id", "v", *_Memory._fields])

    return stored(points.mapInArrow(remember, points.schema), "remembered-centroids")


def _means(points: DataFrame, search: _Search) -> np.ndarray:
    """The centroids moved to the whole-number means of their vectors; those without vectors stay."""
    old = search.centroids

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(old), np.zeros(len(old), np.int64)
        for batch in batches:
            x, (near, *_) = search(batch)
            order = np.argsort(near, kind="stable")
            clusters, starts, members = np.unique(near[order], return_index=True, return_counts=True)
            counts[clusters] += members
            if len(clusters):
                sums[clusters] += np.add.reduceat(x[order], starts)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(old)), pa.int64()), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))],
                                         names=["cluster", "members", "sums"])

    rows = (points.mapInArrow(add_up, "cluster bigint, members bigint, sums array<bigint>").where("members > 0")
            .select("cluster", "members", F.posexplode("sums"))
            .groupBy("cluster", "pos").agg(F.sum("members").alias("members"), F.sum("col").alias("sum"))
            .collect())  # one number for each component of each centroid
    new = old.copy()
    for r in rows:
        new[r["cluster"], r["pos"]] = r["sum"] // r["members"]
    return new


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Clusters:
    """Group vectors around ``clusters`` centroids in ``rounds`` rounds of exact k-means.

    Components are turned into floor(``scale`` * x) first. The vectors with the least
    hashes of ``seed`` and id are the first centroids. A round assigns every vector to
    its nearest centroid, the smaller number on ties, and moves each centroid to the
    floor of its vectors' mean. Then all vectors are assigned once more.

    Vectors that are null, have another number of components than ``width`` or hold a
    null or non-finite one are left out. A null id is hashed as an empty string;
    repeated ids and equal vectors count each time. With fewer vectors than clusters
    each vector starts a cluster. An empty table gives empty results. Components of 2**26
    or more, after scaling, raise ValueError. Other columns are not read.
    """
    nothing = [F.lit(0).cast("bigint").alias("near"), F.lit(0).cast("bigint").alias("second"), F.lit(0.0).alias("others")]
    points = stored(whole_vectors(vectors, width, scale, id_col, vector_col), "cluster-vectors").select("*", *nothing)
    if points.where(F.exists("v", lambda c: F.abs(c) >= LIMIT)).limit(1).count():
        raise ValueError(f"components must stay below {LIMIT} after scaling")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(place, "v").limit(clusters).select("v").collect()
    centroids = known = np.array([r["v"] for r in first], np.int64).reshape(len(first), width)
    for done in range(rounds if first else 0):
        if done == 1:
            points, known = _remember(points, _Search(centroids, known)), centroids
        centroids = _means(points, _Search(centroids, known))
    return _assigned(points, _Search(centroids, known), id_col)


def _assigned(points: DataFrame, search: _Search, id_col: str) -> Clusters:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, (near, _, best, _) = search(batch)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(near.astype(np.int32)), pa.array(best)],
                                             names=["id", "cluster", "distance"])

    kind = points.schema["id"].dataType.simpleString()
    rows = stored(points.mapInArrow(assign, f"id {kind}, cluster int, distance bigint"), "clusters")
    places = points.sparkSession.createDataFrame(list(enumerate(search.centroids.tolist())), "cluster int, centroid array<bigint>")
    totals = rows.groupBy("cluster").agg(F.count("*").alias("members"), F.sum("distance").alias("inertia"))
    return Clusters(rows.withColumnRenamed("id", id_col), places.join(totals, "cluster", "left").select(
        "cluster", F.coalesce("members", F.lit(0)).alias("members"), F.coalesce("inertia", F.lit(0)).alias("inertia"), "centroid"))
