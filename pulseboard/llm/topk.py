"""Exact top-k search by inner product, a block at a time.

The vectors of a shard are ordered so that similar ones are neighbours and cut into blocks
of consecutive rows. For every component a block keeps its largest and smallest value, and
with them the sum, over the components, of the most a query could gain there bounds the
score of every vector in the block. Each query visits the blocks by falling bound, scores
whole blocks with their rows, and stops when the next bound is below its k-th best score.

Shards hold a bounded number of vectors. Every query is sent to every shard, and the best
of each shard are merged. Vectors stay in memory while the queries stream past.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_ROWS = 50_000
BLOCK_ROWS = 128
QUERY_ROWS = 512        # queries scored together
EXACT = 2.0 ** 53       # whole numbers below this are exact in a double
LONG = np.iinfo(np.int64)


def _matrix(vectors, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:min(width, len(v))] = v[:width]
    return out


def _whole(matrix: np.ndarray) -> np.ndarray:
    return np.array([[int(x) for x in row] for row in matrix], object).reshape(matrix.shape)


def _scores(queries: np.ndarray, vectors: np.ndarray, large: np.ndarray) -> np.ndarray:
    """Exact inner products. Those of `large` queries may not fit a double and are summed as
    Python integers; what is beyond a long counts as its largest or smallest value."""
    if not large.any():
        return (queries @ vectors.T).astype(np.int64)
    scores = np.zeros((len(queries), len(vectors)), np.int64)
    scores[~large] = (queries[~large] @ vectors.T).astype(np.int64)
    exact = _whole(queries[large]) @ _whole(vectors).T
    scores[large] = np.clip(exact, LONG.min, LONG.max).astype(np.int64)
    return scores


class BlockIndex:
    """The vectors of one shard in blocks, with the component extremes of each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Neighbours in the order share the pivot they score highest with.
        pivots = vectors[np.linspace(0, len(vectors) - 1, min(len(vectors), 256)).astype(int)]
        order = np.lexsort((ids, np.argmax(vectors @ pivots.T, axis=1)))
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), BLOCK_ROWS)
        self.blocks = [slice(a, a + BLOCK_ROWS) for a in starts]
        self.most = np.maximum.reduceat(self.vectors, starts)
        self.least = np.minimum.reduceat(self.vectors, starts)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query id, vector id, score) of the k best vectors for each query, itself left
        out. Of equal scores the smaller id wins."""
        with np.errstate(over="ignore", invalid="ignore"):
            bounds = np.maximum(queries, 0) @ self.most.T + np.minimum(queries, 0) @ self.least.T
            size = np.abs(queries) @ np.maximum(self.most, -self.least).max(axis=0)
            large = ~(size < EXACT)
            # Bounds of large queries are rounded: raise them by more than that can amount to.
            bounds[large] += size[large, None] * queries.shape[1] / 2.0 ** 50
        bounds = np.minimum(np.nan_to_num(bounds, nan=np.inf), 2.0 ** 63)
        visits = np.argsort(-bounds, axis=1, kind="stable")
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)
        floor = np.full(len(ids), LONG.min)
        active = np.arange(len(ids))
        for turn in range(len(self.blocks)):
            block = visits[active, turn]
            go_on = bounds[active, block] >= floor[active]
            active, block = active[go_on], block[go_on]
            if not len(active):
                break
            for b in np.unique(block):
                rows, members = active[block == b], self.ids[self.blocks[b]]
                scores = _scores(queries[rows], self.vectors[self.blocks[b]], large[rows])
                for q, row in zip(rows, scores):
                    keep = (row >= floor[q]) & (members != ids[q])
                    if keep.any():
                        found = np.concatenate([best[q][0], row[keep]])
                        names = np.concatenate([best[q][1], members[keep]])
                        top = np.lexsort((names, ~found))[:k]      # ~ reverses the order of longs
                        best[q] = found[top], names[top]
                        if len(top) == k:
                            floor[q] = found[top[-1]]
        return [(q, int(n), int(s)) for q, (scores, names) in zip(ids.tolist(), best)
                for s, n in zip(scores, names)]


def _search_shards(k: int):
    """Search sorted shards: first the vectors of a shard, then its queries."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, index = None, None
        ids: list[int] = []
        vectors: list[np.ndarray] = []
        for batch in batches:
            found: list[tuple[int, int, int]] = []
            for (at, is_query), part in batch.groupby(["shard", "is_query"], sort=True):
                if at != shard:
                    shard, index, ids, vectors = at, None, [], []
                if not is_query:
                    ids += part["id"].tolist()
                    vectors += part["vector"].tolist()
                    continue
                if ids and index is None:
                    index = BlockIndex(np.array(ids, np.int64), _matrix(vectors, max(map(len, vectors))))
                    vectors = []
                for a in range(0, len(part) if index else 0, QUERY_ROWS):
                    some = part.iloc[a:a + QUERY_ROWS]
                    found += index.search(some["id"].to_numpy(), _matrix(
                        some["vector"].tolist(), index.vectors.shape[1]), k)
            yield pd.DataFrame(found, columns=["query_id", "id", "score"])
    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = 256, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query the k vectors of the highest score.

    Components x count as floor(scale * x), and the score is the integer inner product.
    Queries are the rows for which `is_query` holds; every other row is a candidate, and a
    query is not compared with rows of its own id. Rank 1 is best, equal scores go to the
    smaller id, and fewer candidates than k all appear. Rows whose vector is null or holds
    a null, infinite or NaN component, also once scaled, take no part. A component missing
    in a shorter vector counts as 0. Scores are exact; one beyond the range of a long counts
    as the end of that range. A repeated query row is one query, a repeated candidate gives
    a hit for each of its rows. An empty table gives no rows.
    """
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    usable = F.col(vector_col).isNotNull() & F.forall(
        scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Doubles from 2**53 on are whole already, and may exceed the long that floor gives.
    whole = F.transform(scaled, lambda x: F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("vector"),
                                        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(parallel, -(-vectors.count() // shard_rows))
    candidates = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                             F.lit(False).alias("is_query"), "id", "vector")
    queries = rows.where("is_query").distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "is_query", "id", "vector")
    found = (candidates.unionByName(queries).repartition("shard")
             .sortWithinPartitions("shard", "is_query", "id")
             .mapInPandas(_search_shards(k), "query_id long, id long, score long"))
    # At most k rows per shard and query are left, and they are cut to k again while merging.
    merged = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(
        F.struct(F.bitwise_not("score").alias("loss"), "id"))), 1, k).alias("best"))
    return merged.select("query_id", F.posexplode("best").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias("vec_id"),
        F.bitwise_not("hit.loss").alias("score"))
