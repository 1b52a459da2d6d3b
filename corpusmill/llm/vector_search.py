"""Exact top-k search by inner product with a pivot-distance index.

Every vector is filed under its nearest pivot, in order of its distance to it. A
run of such vectors is an annulus around the pivot. For a query q and a vector x
in it, the triangle inequality gives |q - x| >= | |q - p| - |x - p| |, and so an
upper bound of their inner product (|q|^2 + |x|^2 - |q - x|^2) / 2. Annuli are
visited from the highest bound down, until no bound reaches the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.common import stored

#: Pivots, queries sent to all tasks at once, queries compared together, and vectors in an annulus.
PIVOTS, QUERIES, TOGETHER, ANNULUS = 64, 16_384, 1024, 1024
#: Vectors of a task that are searched together.
HELD = 64 * ANNULUS


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v) with each component x turned into floor(scale * x); vectors that are null or
    hold a null, a NaN or an infinity are left out."""
    x = F.col(vector_col).cast("array<double>")
    odd = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (vectors.where(x.isNotNull() & ~odd & F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("bigint").alias("id"),
                    F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(column), width))
    for i, v in enumerate(column):
        out[i, :len(v)] = v.values.to_numpy(zero_copy_only=False)
    return out


def build_index(points: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """The stored index (id, vector, pivot, distance), sorted, and its pivots."""
    drawn = points.orderBy(F.xxhash64("id", F.lit("pivot")), "id").limit(PIVOTS).toArrow()
    pivots = np.unique(_matrix(drawn["v"].combine_chunks(), width), axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), width)
            distance = _distances(x, pivots)
            nearest = distance.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([r.tobytes() for r in x], pa.binary()), pa.array(nearest, pa.int64()),
                 pa.array(distance[np.arange(len(x)), nearest])], names=["id", "vector", "pivot", "distance"])

    order = ["pivot", "distance", "id"]
    filed = stored(points.mapInArrow(assign, "id bigint, vector binary, pivot bigint, distance double"), "vectors-filed")
    return stored(filed.repartitionByRange(*order).sortWithinPartitions(*order), "vector-index"), pivots


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class _Best:
    """The k best (score, id) of each query so far; the smaller id wins a tie."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.ids = np.zeros((2, 0), np.int64)
        self.score = np.zeros(0)
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        query, score, ids = (np.concatenate(c) for c in ((self.query, query), (self.score, score), (self.ids, ids)))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        first = np.concatenate([[True], query[1:] != query[:-1]]) if len(query) else np.zeros(0, bool)
        rank = np.arange(len(query)) - np.maximum.accumulate(np.where(first, np.arange(len(query)), 0))
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
        keep = rank < self.k
        self.query, self.score, self.ids = query[keep], score[keep], ids[keep]


def _search(points: tuple, queries: tuple, pivots: np.ndarray, best: _Best) -> None:
    """Search sorted points for the best partners of all queries, annulus by annulus."""
    ids, x, pivot, distance = points
    q_ids, q, q_distance, q_nearest = queries
    cuts = np.flatnonzero(np.diff(pivot)) + 1
    edges = np.unique(np.concatenate([[0, len(ids)], cuts, np.arange(0, len(ids), ANNULUS)]))
    start, end = edges[:-1], edges[1:]
    longest = np.array([np.einsum("ij,ij->i", x[a:b], x[a:b]).max() for a, b in zip(start, end)])
    order = np.argsort(q_nearest, kind="stable")  # queries near one pivot want the same annuli
    for group in np.array_split(order, ceil(len(order) / TOGETHER)):
        to_pivot = q_distance[group][:, pivot[start]]
        gap = np.maximum(0, np.maximum(distance[start] - to_pivot, to_pivot - distance[end - 1]))
        norm = np.einsum("ij,ij->i", q[group], q[group])[:, None]
        bound = (norm + longest - gap**2) / 2 + 1e-6 * (norm + longest)  # rounding never hides a partner
        for j in np.argsort(-bound.max(axis=0)):
            if bound[:, j].max() < best.least[group].min():
                break
            active = group[bound[:, j] >= best.least[group]]
            if not len(active):
                continue
            a, b = start[j], end[j]
            score = q[active] @ x[a:b].T
            score[q_ids[active][:, None] == ids[a:b]] = -np.inf
            least = best.least[active]
            if b - a > best.k:
                least = np.maximum(least, np.partition(score, b - a - best.k, axis=1)[:, b - a - best.k])
            row, column = np.nonzero((score >= least[:, None]) & (score > -np.inf))
            best.add(active[row], score[row, column], ids[a:b][column])


def top_partners(vectors: DataFrame, is_query, k: int = 5, scale: int = 256,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query vector.

    Components are turned into floor(``scale`` * x) first, so scores are whole
    numbers; they are exact below 2**53. ``is_query`` is a condition on the table
    that marks the queries. All other vectors are their candidates, so a query
    with fewer than ``k`` of them gets all. Returns query_id, rank (from 1), the
    partner's id and score; ties go to the smaller id.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without an id. A shorter vector counts as ending in zeros. A
    repeated id is a candidate each time, but asks only once, with its greatest
    vector. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    points = stored(whole_vectors(vectors, id_col, vector_col, scale), "vectors")
    asked = stored(whole_vectors(vectors.where(is_query), id_col, vector_col, scale)
                   .groupBy("id").agg(F.max("v").alias("v")), "vector-queries")
    width = points.agg(F.max(F.size("v"))).first()[0] or 0
    index, pivots = build_index(points, width)
    # Queries are sent to all tasks in blocks of bounded size; each block searches the whole index.
    blocks = ceil(asked.count() / QUERIES * 1.1) or 1
    found = []
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)) == block).toArrow()
        found.append(stored(_search_index(index, part, pivots, width, k), "vector-partners"))
    union = found[0]
    for more in found[1:]:
        union = union.unionByName(more)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (union.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _search_index(index: DataFrame, asked: pa.Table, pivots: np.ndarray, width: int, k: int) -> DataFrame:
    q_ids = asked["id"].to_numpy()
    q = _matrix(asked["v"].combine_chunks(), width) if len(q_ids) else np.zeros((0, width))
    shared = index.sparkSession.sparkContext.broadcast((q_ids, q, pivots))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q_ids, q, pivots = shared.value
        if not len(q_ids):
            return
        distance = _distances(q, pivots)
        queries, best = (q_ids, q, distance, distance.argmin(axis=1)), _Best(len(q_ids), k)
        for points in _together(batches):
            ids, vectors, pivot, distances = points
            x = np.frombuffer(b"".join(vectors.to_pylist()), float).reshape(len(ids), width)
            _search((ids.to_numpy(), x, pivot.to_numpy(), distances.to_numpy()), queries, pivots, best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(q_ids[best.query]), pa.array(best.ids), pa.array(best.score.astype(np.int64))],
            names=["query_id", "id", "score"])

    return index.mapInArrow(search, "query_id bigint, id bigint, score bigint")


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """The columns of several batches in a row, about ``HELD`` rows at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= HELD:
            yield [c.combine_chunks() for c in pa.Table.from_batches(held).columns]
            held = []
    if held:
        yield [c.combine_chunks() for c in pa.Table.from_batches(held).columns]
