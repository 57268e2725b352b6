"""Nearest vectors by collision counting over sorted single projections with query-centred windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.llm.vector_links import _matrix, _units, renewed, usable
from helixframe.session import cut_lineage

#: Most projections, which stand at right angles to each other.
PROJECTIONS = 64
#: Half the width of a window, as a multiple of what a pair at the searched distance differs by in one projection.
WIDTH = 1.4
#: Share of the projections in which a vector must fall into the query's window before it is verified.  Of all vectors
#: at just the searched distance 84 percent of the projections do on average.
THRESHOLD = 0.8


def collision_search(points: np.ndarray, queries: np.ndarray, k: int, exact: bool = False, seed: int = 3) -> list[np.ndarray]:
    """Rows of ``points`` that were verified for each query, both unit vectors; the ``k`` nearest found are among them.

    Every projection keeps its points sorted.  The searched distance grows
    round by round, and with it the window around the query's own value, which
    only adds entries at both ends.  A point inside enough windows is verified.
    A query ends when its ``k``-th nearest verified point lies within the
    searched distance; at the largest distance there is, all points are
    verified.

    ``exact`` also verifies every point that could still be nearer: a point
    within a distance ``d`` of the query lies outside at most
    ``(d / half window) ** 2`` windows.
    """
    n, size = points.shape
    lines = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0][:, :PROJECTIONS]
    m = lines.shape[1]
    values = points @ lines
    order = np.argsort(values, axis=0, kind="stable").T
    # One sorted array holds all projections, each shifted past the one before, so that one call finds all windows' ends.
    shift = 4.0 * np.arange(m)
    ranked = (np.take_along_axis(values.T, order, 1) + shift[:, None]).ravel()
    order = order.ravel()
    first, last = n * np.arange(m), n * np.arange(1, m + 1)
    out = []
    for q, at in zip(queries, queries @ lines + shift):
        hits = np.zeros(n, np.int64)
        left = np.searchsorted(ranked, at)
        right, distance, nearest_k = left, 0.4, 2.0
        while True:
            half = WIDTH * distance / np.sqrt(size)
            lo = np.maximum(np.searchsorted(ranked, at - half), first)
            hi = np.minimum(np.searchsorted(ranked, at + half, side="right"), last)
            entered = [order[a:b] for a, b in zip([*lo, *right], [*left, *hi]) if a < b]
            if entered:
                hits += np.bincount(np.concatenate(entered), minlength=n)
            left, right = lo, hi
            found = np.flatnonzero(hits >= THRESHOLD * m)
            if len(found) >= k:
                apart = np.sqrt(np.maximum(0, 2 - 2 * (points[found] @ q)))
                nearest_k = np.partition(apart, k - 1)[k - 1]
                if nearest_k <= distance:
                    break
            if distance >= 2:
                found = np.arange(n)
                break
            distance = min(distance * 1.25, max(nearest_k, distance * 1.01))
        if exact and len(found) < n:
            found = np.flatnonzero((hits >= THRESHOLD * m) | (hits >= m - (nearest_k / half) ** 2 - 1e-6))
        out.append(found)
    return out


def nearest(vectors: DataFrame, every: int = 50, k: int = 5, block_rows: int = 8192,
            exact: bool = False) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for every row with ``vec_id % every = 0``.

    Nearness is the cosine in double precision of the original vectors, ties
    to the smaller ``vec_id``.  The table is dealt into blocks of about
    ``block_rows``, each indexed by one task per block of queries; the blocks'
    best rows are merged by a window per query.  The search finds most of the
    nearest rows, and with ``exact`` all of them, for more work.

    Vectors that are null, zero or hold a null or non-finite component take no
    part, nor do rows without an id; a query is never its own neighbour, nor is
    a repeated row of its id.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
    rows = cut_lineage(rows.where(F.col("vec_id").isNotNull() & usable("v")).withColumn("size", F.size("v")))
    queries = rows.where(F.col("vec_id") % every == 0)
    blocks, query_blocks = (max(1, -(-t.count() // block_rows)) for t in (rows, queries))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("query_block")
    stored = rows.select("size", block, F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"),
                         "vec_id", "v")
    asked = queries.select("size", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), query_block,
                           "vec_id", "v")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not len(left) or not len(right):
            return schema.empty_table()
        q_ids, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        asked_v, stored_v = _matrix(left["v"]), _matrix(right["v"])
        found = collision_search(_units(stored_v), _units(asked_v), k + 1, exact)
        parts = []
        for q_id, q, rows_ in zip(q_ids, asked_v, found):
            rows_ = rows_[ids[rows_] != q_id]
            x = stored_v[rows_]
            score = (x * q).sum(1) / (np.sqrt((x * x).sum(1)) * np.sqrt((q * q).sum()))
            best = np.lexsort((ids[rows_], -score))[:k]
            parts.append(pa.table([np.full(len(best), q_id), ids[rows_][best], score[best]], schema=schema))
        return pa.concat_tables(parts)

    key = ["size", "block", "query_block"]
    found = (asked.groupBy(*key).cogroup(renewed(stored).groupBy(*key))
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
