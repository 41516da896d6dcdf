"""Nearest neighbours of a query set by a block matrix join.

Queries and candidates are dealt into a grid of cells of bounded size. A cell
multiplies int8 tiles, which gives each distance up to a known error. Only pairs
whose lower bound reaches the k-th smallest upper bound are computed exactly, and
heaps merge them.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of queries and of candidates in a cell of the grid, on average, and of a tile within it.
QUERY_ROWS, CANDIDATE_ROWS, TILE_ROWS = 4096, 16384, 2048


def _quantise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows as int8 values times a scale, and the length of what that leaves out."""
    scale = np.abs(x).max(axis=1) / 127.0
    levels = np.rint(x / scale[:, None]).astype(np.int8)
    return levels, scale, np.linalg.norm(x - levels * scale[:, None], axis=1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """int8 matrix product. Sums over 1,000 columns stay exact in single precision, which BLAS is fast at."""
    out = np.zeros((len(a), len(b)))
    for at in range(0, a.shape[1], 1000):
        out += a[:, at: at + 1000].astype(np.float32) @ b[:, at: at + 1000].astype(np.float32).T
    return out


def nearest_in_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    k: int) -> list[tuple]:
    """(query id, distance, id) of the k nearest rows of each query; a row with the query's own id is no candidate."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    q8, q_scale, q_left = _quantise(queries)
    q_norm = np.linalg.norm(queries, axis=1)
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for at in range(0, len(ids), TILE_ROWS):
        tile, tile_ids = vectors[at: at + TILE_ROWS], ids[at: at + TILE_ROWS]
        t8, t_scale, t_left = _quantise(tile)
        t_norm = np.linalg.norm(tile, axis=1)
        for low in range(0, len(queries), TILE_ROWS // 4):
            part = slice(low, low + TILE_ROWS // 4)
            dot = _product(q8[part], t8) * q_scale[part, None] * t_scale
            # |x.y - x'.y'| <= |x| |y - y'| + |x - x'| |y'|, and |y'| <= |y| + |y - y'|; the last factor covers rounding.
            error = (q_norm[part, None] * t_left + q_left[part, None] * (t_norm + t_left)) * 1.000001
            size = q_norm[part, None] ** 2 + t_norm ** 2
            error += size * 1e-12
            near, far = size - 2 * (dot + error), size - 2 * (dot - error)
            own = query_ids[part, None] == tile_ids
            far[own] = near[own] = np.inf
            limit = np.partition(far, k - 1, axis=1)[:, k - 1] if far.shape[1] > k else np.full(len(far), np.inf)
            for i, row in enumerate(near):
                heap = best[low + i]
                reach = min(limit[i], heap[-1][0] ** 2 * (1 + 1e-9) if len(heap) == k else np.inf)
                left = np.flatnonzero((row <= reach) & ~own[i])
                if len(left):
                    exact = np.sqrt(((tile[left] - queries[low + i]) ** 2).sum(axis=1))
                    best[low + i] = heapq.nsmallest(k, [*heap, *zip(exact.tolist(), tile_ids[left].tolist())])
    return [(q, d, v) for q, heap in zip(query_ids.tolist(), best) for d, v in heap]


def nearest(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The k nearest other rows of every row for which the condition `is_query` holds.

    Returns query_id, rank (from 1), the neighbour's id and score, its Euclidean
    distance in double precision; ties go to the smaller id. Results are exact:
    the int8 bounds only save work. Rows whose id or vector is null, and vectors
    that are empty, zero, or hold null or non-finite components take no part.
    Vectors are compared with those of their own length. Repeated rows are
    candidates of their own; a query is searched once.
    """
    usable = (F.col("id").isNotNull() & F.exists("v", lambda x: x != 0)
              & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).filter(usable)
    rows = rows.withColumn("size", F.size("v"))
    asking = rows.filter("asks").dropDuplicates(["id"])
    total, asked = rows.count(), asking.count()
    across = max(1, math.ceil(asked / QUERY_ROWS))
    down = max(1, math.ceil(total / CANDIDATE_ROWS), math.ceil(8 / across))
    part = lambda n, salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = F.pmod(F.xxhash64("id", "v"), F.lit(down)).cast("int")
    left = asking.select("id", "v", "size", part(across, 1).alias("a"), spread(down).alias("b"))
    right = rows.select("id", "v", "size", columns.alias("b"), spread(across).alias("a"))

    def cell(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [] if queries.empty or candidates.empty else nearest_in_cell(
            queries["id"].to_numpy(), np.stack(queries["v"].to_numpy()), candidates["id"].to_numpy(),
            np.stack(candidates["v"].to_numpy()), k)
        return pd.DataFrame(found, columns=["query_id", "score", "id"])

    keys = ["size", "a", "b"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        cell, "query_id long, score double, id long")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
