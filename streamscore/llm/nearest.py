"""Exact top-k search by inner product, with multi-resolution segment statistics.

Each vector is cut into segments, first few and then more.  The mean and the
deviation of each segment bound the inner product of two vectors from above,
and so their distance from below, at a fraction of its cost.  Coarse bounds
rule out most candidates of a query, finer ones most of the rest; only for the
survivors is the inner product computed.  No true neighbour is ever lost.

Queries and candidates are dealt into blocks, and each pair of blocks is
searched by one task, which returns its ``k`` best for each query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamscore.sources.logs import read_table

K = 20
QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
_LEVELS = (4, 16)
_AT_ONCE = 32  # queries whose survivors are scored together


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per vector, the scaled mean and deviation of each segment.

    Two vectors' statistics have an inner product no smaller than the vectors' own.
    """
    width = vectors.shape[1]
    starts = np.unique(np.linspace(0, width, min(segments, width), endpoint=False).astype(int))
    sizes = np.diff(np.append(starts, width))
    sums = np.add.reduceat(vectors, starts, axis=1)
    squares = np.add.reduceat(vectors * vectors, starts, axis=1)
    return np.hstack((sums / np.sqrt(sizes), np.sqrt(np.maximum(squares - sums * sums / sizes, 0))))


def best_matches(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best candidates, as ``(query id, ids, scores)``; ties go to smaller ids.

    Vectors hold whole numbers.
    """
    levels = [(_statistics(queries, n), _statistics(vectors, n)) for n in _LEVELS if vectors.shape[1]]
    found = []
    for start in range(0, len(queries), _AT_ONCE):
        some = slice(start, start + _AT_ONCE)
        alive = query_ids[some, None] != ids[None, :]
        least = np.full(len(alive), -np.inf)
        for ours, theirs in levels:
            bound = np.where(alive, ours[some] @ theirs.T, -np.inf)
            if bound.shape[1] > k:
                promising = np.argpartition(-bound, k - 1, axis=1)[:, :k]
                scores = np.einsum("qd,qkd->qk", queries[some], vectors[promising])
                scores[~np.take_along_axis(alive, promising, axis=1)] = -np.inf
                least = np.maximum(least, scores.min(axis=1))
            alive &= bound >= least[:, None] - 0.5 - 1e-9 * np.abs(bound)  # scores are whole, bounds are rounded
        columns = np.flatnonzero(alive.any(axis=0))
        scores = queries[some] @ vectors[columns].T
        for i, row in enumerate(scores):
            left = np.flatnonzero(alive[i, columns])
            if len(left) > k:
                left = left[row[left] >= -np.partition(-row[left], k - 1)[k - 1]]
            order = left[np.lexsort((ids[columns[left]], -row[left]))[:k]]
            found.append((query_ids[start + i], ids[columns[order]], row[order]))
    return found


def search(vectors: DataFrame, queries: Column, id: str = "id", vector: str = "vector", k: int = K) -> DataFrame:
    """The ``k`` best matches among all rows for each row where ``queries`` holds, its own id left out.

    Returns ``query_id, rank`` (from 1), ``id`` and ``score``.  ``vector``
    holds whole numbers.  Only vectors of equal length are compared, and a
    query without any match gives no row.  No rows give no rows.
    """
    named = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector"), queries.alias("asks"))
    n, asking = named.agg(F.count("*"), F.count_if("asks")).first()
    query_blocks, blocks = -(-asking // QUERY_BLOCK) or 1, -(-n // CANDIDATE_BLOCK) or 1
    block, query_block = (F.pmod(F.xxhash64("id"), F.lit(b)) for b in (blocks, query_blocks))
    every_block, every_query_block = (F.explode(F.sequence(F.lit(0), F.lit(b - 1))) for b in (blocks, query_blocks))
    candidates = named.select("id", "vector", F.lit(False).alias("asks"), every_query_block.alias("q"), block.alias("c"))
    asked = named.where("asks").select("id", "vector", "asks", query_block.alias("q"), every_block.alias("c"))

    def match(group: pa.Table) -> pa.Table:
        ids, asks = group["id"].to_numpy(), group["asks"].to_numpy()
        flat = group["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
        rows = flat.reshape(len(ids), -1) if len(flat) else np.empty((len(ids), 0))
        found = best_matches(ids[asks], rows[asks], ids[~asks], rows[~asks], k)
        columns = [np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])] if found else [np.empty(0)]
        columns += [np.concatenate([f[i] for f in found]) if found else np.empty(0) for i in (1, 2)]
        return pa.table([c.astype(np.int64) for c in columns], names=["query_id", "id", "score"])

    matches = (
        candidates.union(asked)
        .withColumn("length", F.size("vector"))
        .groupBy("q", "c", "length")
        .applyInArrow(match, "query_id long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def quantised(vector: str) -> Column:
    """The vector in 64ths, rounded down; null if it or a component is null or not finite."""
    v = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(v, lambda x: F.floor(x * 64)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, by id, its 20 best matches among all embeddings.

    Returns ``query_id, rank, vec_id, score``; the score is the inner product in 64ths squared.
    """
    vectors = read_table(spark, folder, "embeddings").select("vec_id", quantised("embedding").alias("vector"))
    found = search(vectors.dropna(), F.col("vec_id") % 20 == 0, id="vec_id")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
