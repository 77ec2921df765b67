"""Exact top-k search by inner product over an impact-ordered index, score at a time.

Vectors are dealt into blocks. A block's index has, for each dimension, posting segments: the vectors whose
component falls in the same quantised level. A query turns each segment into an impact (the most
it can add to the score) and processes segments by descending impact. The segments not yet
processed bound what a vector can still gain, so every vector has an upper bound at any time. The
search stops only when that bound proves that few vectors can be among the best; those are then
scored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estately.session import checkpointed

LEVELS = 16
BLOCK_VECTORS = 2048
GROUP_QUERIES = 1024
#: Shares of the postings processed before the proof is tried.
STEPS = (0.2, 0.5, 1.0)


class ImpactIndex:
    """Posting segments of a block of integer vectors (rows)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n, dims = vectors.shape
        low, high = vectors.min(axis=0), vectors.max(axis=0)
        level = ((vectors - low) / np.maximum(high - low, 1) * (LEVELS - 1e-6)).astype(np.int64)
        segment = (level + np.arange(dims) * LEVELS).T.reshape(-1)
        order = np.argsort(segment, kind="stable")
        self.postings = order % n
        self.size = np.bincount(segment, minlength=dims * LEVELS)
        starts = np.cumsum(self.size) - self.size
        values = vectors.T.reshape(-1)[order]
        some = self.size > 0
        self.low, self.high = np.zeros(dims * LEVELS), np.zeros(dims * LEVELS)
        self.low[some] = np.minimum.reduceat(values, starts[some])
        self.high[some] = np.maximum.reduceat(values, starts[some])

    def search(self, query: np.ndarray, k: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all allowed vectors that may be among the ``k`` best, ties included."""
        weight = np.repeat(query.astype(np.float64), LEVELS)
        impact = np.where(self.size > 0, np.maximum(weight * self.low, weight * self.high), -np.inf)
        order = np.argsort(-impact, kind="stable")
        done = np.cumsum(self.size[order])
        slack = 1e-9 * (1 + np.abs(impact[self.size > 0]).sum())
        for step in STEPS:
            used = np.zeros(len(order), bool)
            used[order[:int(np.searchsorted(done, step * done[-1])) + 1]] = True
            rest = np.where(used, -np.inf, impact).reshape(-1, LEVELS).max(axis=1)
            least = np.where(self.size > 0, impact, np.inf).reshape(-1, LEVELS).min(axis=1)
            rest = np.where(np.isfinite(rest), rest, least)
            gain = np.where(used & (self.size > 0), impact - np.repeat(rest, LEVELS), 0)
            bound = rest.sum() + np.bincount(self.postings[np.repeat(used, self.size)],
                                             np.repeat(gain[used], self.size[used]), len(self.vectors))
            bound[~allowed] = -np.inf
            ahead = np.argpartition(-bound, min(4 * k, len(bound) - 1))[:4 * k]
            ahead = ahead[allowed[ahead]]
            if len(ahead) < k:
                break
            kth = np.sort(self.vectors[ahead] @ query)[-k]
            allowed = allowed & (bound + slack >= kth)
            if allowed.sum() <= max(8 * k, len(bound) // 16):
                break
        places = np.flatnonzero(allowed)
        return places, self.vectors[places] @ query


def _matrix(rows: pd.Series, dims: int) -> np.ndarray:
    out = np.zeros((len(rows), dims), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best other vectors for each query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` (distinct) and ``vector`` (array of integers without nulls). The score is the inner
    product; ties go to the smaller ``vec_id``, a query never finds itself, and missing components
    at the end count as 0. Queries and vectors meet in blocks of bounded size.
    """
    blocks, groups = -(-vectors.count() // BLOCK_VECTORS), -(-queries.count() // GROUP_QUERIES)

    def dealt(rows: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        return (rows.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(max(n, 1))).alias(own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(n_other, 1) - 1).cast("long")))))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked):
            dims = max(found["vector"].map(len).max(), asked["vector"].map(len).max(), 1)
            index, ids = ImpactIndex(_matrix(found["vector"], dims)), found["vec_id"].to_numpy()
            for query_id, query in zip(asked["vec_id"], _matrix(asked["vector"], dims), strict=True):
                places, scores = index.search(query, k, ids != query_id)
                best = np.lexsort((ids[places], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[places][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = (dealt(vectors, "block", blocks, "grp", groups).groupBy("block", "grp")
            .cogroup(dealt(queries, "grp", groups, "block", blocks).groupBy("block", "grp"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Rows whose vector is null or has a null or non-finite component are left out.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return checkpointed(embeddings.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & F.coalesce(good, F.lit(False)))
                        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))
