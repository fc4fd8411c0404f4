"""Exact nearest neighbours by inner product, with most candidates ruled out in 8-bit arithmetic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.shared import cut

_FOUND = "query_id long, vec_id long, score double"
_TILE = 1024  # queries and vectors of one product


def _quantized(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers (held as float32, in which their products are exact), the scale of each row, and the length of its rounding error."""
    scale = np.abs(rows).max(axis=1) / 127
    codes = np.rint(rows / scale[:, None])
    return codes.astype(np.float32), scale, np.linalg.norm(rows - codes * scale[:, None], axis=1)


class Heaps:
    """The best ``k`` candidates of each query so far, best first, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)
        self.scores = np.full((queries, k), -np.inf)

    def add(self, first: int, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates (for ``query``, counted from ``first``) with those held."""
        k = self.ids.shape[1]
        touched, at = np.unique(query, return_inverse=True)
        rows = touched + first
        owner = np.r_[np.repeat(np.arange(len(touched)), k), at]
        ids, scores = np.r_[self.ids[rows].ravel(), ids], np.r_[self.scores[rows].ravel(), scores]
        order = np.lexsort((ids, -scores, owner))
        head = np.searchsorted(owner[order], np.arange(len(touched)))
        best = order[head[:, None] + np.arange(k)]
        self.ids[rows], self.scores[rows] = ids[best], scores[best]


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest of ``vectors`` for each query, itself excluded: query ids, ids and scores.

    Tiles of 8-bit codes are multiplied. With both rounding errors known, the
    product bounds the true score from both sides; pairs that may still be
    among the best are computed in double precision.
    """
    heaps = Heaps(len(queries), k)
    lengths, sizes = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    q, q_scale, q_error = _quantized(queries)
    v, v_scale, v_error = _quantized(vectors)
    for b in range(0, len(vectors), _TILE):
        at = slice(b, b + _TILE)
        for a in range(0, len(queries), _TILE):
            own = slice(a, a + _TILE)
            near = (q[own] @ v[at].T).astype(np.float64) * q_scale[own, None] * v_scale[at]
            # |q.v - q'.v'| <= |q - q'||v| + |q'||v - v'|, and |q'| <= |q| + |q - q'|; a little more for rounding.
            error = q_error[own, None] * sizes[at] + (lengths[own] + q_error[own])[:, None] * v_error[at]
            error += 1e-9 * lengths[own, None] * sizes[at]
            near[query_ids[own, None] == ids[at]] = -np.inf
            floor = heaps.scores[own, -1]
            if near.shape[1] > k:
                low = near - error
                floor = np.maximum(floor, np.partition(low, -k, axis=1)[:, -k])
            x, y = np.nonzero((near + error >= floor[:, None]) & (near > -np.inf))
            if len(x):
                heaps.add(a, x, ids[at][y], (queries[own][x] * vectors[at][y]).sum(axis=1))
    found = heaps.scores > -np.inf
    return np.repeat(query_ids, k).reshape(-1, k)[found], heaps.ids[found], heaps.scores[found]



def nearest(vectors: DataFrame, is_query: Column, k: int = 20, cell: int = 16_384) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` selects, its ``k`` nearest other rows.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller ``vec_id``.

    Queries and rows are dealt by hash into groups of about ``cell`` rows, and
    each task compares one group of queries with one of rows. It passes on only
    the best ``k`` of each query, which are merged by rank.

    Vectors that are null, empty, zero or hold a null, NaN or infinity take no
    part; nor do rows without a ``vec_id``. Vectors of different length are
    never compared. Repeated ids count as one vector to leave out of its own
    search, and are otherwise candidates each.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding"), is_query.alias("asks"))
    rows = cut(
        rows.where(F.col("vec_id").isNotNull() & F.coalesce(sound, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
        .select("vec_id", "asks", values.alias("vector"), F.size("embedding").alias("length")))
    count = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    groups, asking = (max(1, -(-n // cell)) for n in count)

    def side(df: DataFrame, own: str, other: str, sizes: dict[str, int]) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(sizes[own])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(sizes[other] - 1)))
        return df.select("vec_id", "vector", "length", mine.alias(own), every.alias(other))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if left.num_rows and right.num_rows:
            sides = [(t["vec_id"].to_numpy(), t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)) for t in (left, right)]
            found = search(*sides[0], *sides[1], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    sizes, cells = {"asking": asking, "answering": groups}, ("length", "asking", "answering")
    queries = side(rows.where("asks"), "asking", "answering", sizes).groupBy(*cells)
    found = queries.cogroup(side(rows, "answering", "asking", sizes).groupBy(*cells)).applyInArrow(compare, _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
