"""Exact search for the vectors with the largest inner product.

Pivot-table elimination: one more coordinate gives all vectors of a block the same length, so a
larger inner product means a smaller distance.  The distances of a block's vectors to its pivots are
computed once and written.  By the triangle inequality they bound the distance of a query to the
vectors around a pivot from below; these cells are evaluated in the order of their bounds, until the next
bound exceeds the distance of the k-th best found.  Where vectors are so spread that bounds exclude little, the
work is that of matrix products.

Vectors and queries are dealt into blocks, and every query block meets every
vector block in a task of its own; a last step merges the best of each.

Defined cases: vectors that are null or hold a null or non-finite component take no part;
a query meets vectors of its own dimension; rows that share a ``vec_id`` count once, with the
smallest vector; ties go to the smaller ``vec_id``.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parity.llm.shared import written

PIVOTS = 64
BLOCK_VECTORS = 16384
BLOCK_QUERIES = 1024
SCALE = 64


def whole_numbers(vector: Column) -> Column:
    """Components as ``floor(64 * x)``; null if a component is null or not finite."""
    v = vector.cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(v, lambda x: F.floor(x * SCALE).cast("long")))


class PivotTable:
    """The vectors of a block in cells, one around each pivot, with how near and far a cell is to every pivot.

    One more coordinate gives all vectors the same length; distances are between the lengthened vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        ids, vectors = ids[order], vectors[order]
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.length = squares.max()  # squared
        added = np.sqrt(self.length - squares)
        chosen = np.unique(np.linspace(0, len(ids) - 1, PIVOTS).astype(int))
        self.pivots, self.added = vectors[chosen], added[chosen]
        products = vectors @ self.pivots.T + np.outer(added, self.added)
        distance = np.sqrt(np.maximum(2 * (self.length - products), 0))
        cell = distance.argmin(axis=1)
        order = np.argsort(cell, kind="stable")
        starts = np.flatnonzero(np.diff(cell[order], prepend=-1))
        self.ids, self.vectors = ids[order], vectors[order]
        self.starts = np.append(starts, len(ids))
        self.near = np.minimum.reduceat(distance[order], starts)
        self.far = np.maximum.reduceat(distance[order], starts)

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best vectors of every query apart from its own, as places of queries, ids and scores.

        Every query visits the cells in the order of their bounds; queries that visit a cell in the same
        round are multiplied with it at once.  It stops when the next bound exceeds its ``k``-th best distance."""
        reach = np.einsum("ij,ij->i", queries, queries) + self.length
        to_pivots = np.sqrt(np.maximum(reach[:, None] - 2 * queries @ self.pivots.T, 0))
        bound = np.zeros((len(queries), len(self.near)))
        for p, d in enumerate(to_pivots.T):
            np.maximum(bound, self.near[:, p] - d[:, None], out=bound)
            np.maximum(bound, d[:, None] - self.far[:, p], out=bound)
        order = np.argsort(bound, axis=1, kind="stable")
        slack = 1e-9 * np.sqrt(reach) + 1e-6  # rounding of the distances
        worst = np.full(len(queries), -np.inf)
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        at, width = 0, 1
        while at < order.shape[1]:
            cells = order[:, at:at + width]
            limit = np.sqrt(np.maximum(reach - 2 * worst, 0)) + slack
            open_ = np.take_along_axis(bound, cells, axis=1) <= limit[:, None]
            if not open_.any():
                break
            parts = [found]
            for cell in np.unique(cells[open_]):
                asking = np.flatnonzero((open_ & (cells == cell)).any(axis=1))
                span = slice(self.starts[cell], self.starts[cell + 1])
                scores = queries[asking] @ self.vectors[span].T
                q, v = np.nonzero((scores >= worst[asking, None]) & (self.ids[span] != query_ids[asking, None]))
                parts.append([asking[q], self.ids[span][v], scores[q, v]])
            found, worst = _leading([np.concatenate(c) for c in zip(*parts)], len(queries), k)
            at, width = at + width, width * 2
        return found[0], found[1], found[2].astype(np.int64)


def _leading(found: list[np.ndarray], queries: int, k: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The ``k`` best of every query, and each one's ``k``-th best score (none: minus infinity)."""
    order = np.lexsort((found[1], -found[2], found[0]))
    found = [c[order] for c in found]
    place = np.arange(len(order)) - np.searchsorted(found[0], found[0])
    worst = np.full(queries, -np.inf)
    last = place == k - 1
    worst[found[0][last]] = found[2][last]
    return [c[place < k] for c in found], worst


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("vec_id").to_numpy()
    flat = pa.concat_arrays([c.flatten() for c in table.column("v").chunks]).to_numpy()
    return ids, flat.reshape(len(ids), -1).astype(np.float64)


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of every query with all other vectors.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` picks the queries among them.  Returns ``query_id,
    rank`` (from 1), ``vec_id, score``.  Scores are whole numbers, exact up to 2**53.
    """
    usable = written(vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("v"))
                     .filter("v is not null and size(v) > 0").groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")
    queries = usable.filter(is_query)
    n_v, n_q = usable.count() // BLOCK_VECTORS + 1, queries.count() // BLOCK_QUERIES + 1

    def dealt(df: DataFrame, blocks: int) -> DataFrame:
        return df.withColumn("dimension", F.size("v")).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))

    def index(block: pa.Table) -> pa.Table:
        return pa.table({"dimension": block.column("dimension")[:1], "vb": block.column("block")[:1],
                         "pivots": pa.array([pickle.dumps(PivotTable(*_matrix(block)))], pa.binary())})

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        columns = [np.zeros(0, np.int64)] * 3
        if a.num_rows and b.num_rows:
            ids, queries = _matrix(b)
            place, *found = pickle.loads(a.column("pivots")[0].as_py()).best(ids, queries, k)
            columns = [ids[place], *found]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    def met(df: DataFrame, other: str, blocks: int) -> DataFrame:
        return df.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    keys = ["dimension", "vb", "qb"]
    tables = written(dealt(usable, n_v).groupBy("dimension", "block")
                     .applyInArrow(index, "dimension int, vb long, pivots binary"), "pivot-tables")
    found = (met(tables, "qb", n_q).groupBy(*keys)
             .cogroup(met(dealt(queries, n_q).withColumnRenamed("block", "qb"), "vb", n_v).groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
