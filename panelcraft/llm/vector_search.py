"""Exact search for the vectors with the largest inner products, by KD-trees.

Vectors are dealt to shards of bounded size; every shard is a KD-tree of median splits with
tight bounding boxes. A query opens boxes in order of the best score they could hold and
stops when none can beat its k-th score so far. That score comes from a first search of one
shard and travels with the query to all others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.sources.tables import cut_lineage

SHARD_ROWS = 16_384
QUERY_ROWS = 8_192
LEAF_ROWS = 256
LEAST_SCORE = -(2**63)


class KdTree:
    """Rows in leaves; ``low`` and ``high`` are the tight box of every node, ``children`` the two below it."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.vectors, self.ids = vectors[order], ids[order]
        self.low, self.high, self.children, self.rows = [], [], [], []
        self._build(np.arange(len(ids)))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _build(self, rows: np.ndarray) -> int:
        own, node = self.vectors[rows], len(self.rows)
        self.low.append(own.min(axis=0))
        self.high.append(own.max(axis=0))
        self.children.append(None)
        self.rows.append(rows)
        if len(rows) > LEAF_ROWS:
            widest = int(np.argmax(self.high[node] - self.low[node]))
            half = np.argpartition(own[:, widest], len(rows) // 2)
            left, right = np.sort(half[: len(rows) // 2]), np.sort(half[len(rows) // 2:])
            self.rows[node] = None
            self.children[node] = self._build(rows[left]), self._build(rows[right])
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The best score each box could hold for each query: every coordinate at its better end,
        and the most that rounding can take away."""
        queries, low, high = queries.astype(float), self.low.astype(float), self.high.astype(float)
        slack = np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)).T * 2.0**-50 * (2 + queries.shape[1])
        return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T + slack

    def search(self, query: np.ndarray, own_id, bounds: np.ndarray, k: int, least: int) -> list[tuple[float, int]]:
        """(score, row) of the k best rows scoring ``least`` or more, ties to the smaller id, best first."""
        scores, rows = np.empty(0, dtype=self.vectors.dtype), np.empty(0, dtype=np.int64)
        open_ = [(-bounds[0], 0)]
        while open_ and -open_[0][0] >= least:
            _, node = heapq.heappop(open_)
            if self.children[node]:
                for child in self.children[node]:
                    if bounds[child] >= least:
                        heapq.heappush(open_, (-bounds[child], child))
                continue
            leaf = self.rows[node]
            found = self.vectors[leaf] @ query
            good = np.flatnonzero((found >= least) & (self.ids[leaf] != own_id))
            if len(good):
                scores, rows = np.append(scores, found[good]), np.append(rows, leaf[good])
                if len(scores) > k:
                    best = np.lexsort((rows, -scores))[:k]
                    scores, rows = scores[best], rows[best]
                if len(scores) == k:
                    least = max(least, scores.min())
        best = np.lexsort((rows, -scores))
        return list(zip(scores[best], rows[best]))


def _matrices(*sides: pd.Series) -> list[np.ndarray]:
    """Both sides as doubles when their inner products are exact in doubles, else as 64-bit integers."""
    out = [np.stack(side.to_list()) for side in sides]
    top = [float(np.abs(m.astype(float)).max(initial=0)) for m in out]
    return [m.astype(float) for m in out] if top[0] * top[1] * max(1, out[0].shape[1]) < 2**53 else out


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products of every query, ties to the smaller id.

    Both sides have ``vec_id`` (long) and ``vector`` (array of whole numbers); a query meets
    every row but those of its own id, of its own length. Null ids or vectors take no part. Each
    row is ranked by itself, also where rows repeat an id; a repeated query is asked once.
    Fewer than k rows to rank give fewer rows.
    """
    known = "vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0"
    vectors = cut_lineage(vectors.where(known).withColumn("_size", F.size("vector")), "vectors")
    queries = cut_lineage(queries.where(known).groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("_size", F.size("vector")), "queries")
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    place = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("_shard")
    block = F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks)).alias("_block")
    sharded = vectors.select("*", place, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block")).groupBy(
        "_size", "_shard", "_block")

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            held, wanted = _matrices(rows["vector"], asked["vector"])
            tree = KdTree(held, rows["vec_id"].to_numpy())
            bounds = tree.bounds(wanted)
            for i, (own, least) in enumerate(zip(asked["vec_id"], asked["least"])):
                found += [(own, int(tree.ids[row]), int(score))
                          for score, row in tree.search(wanted[i], own, bounds[i], k, least)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def run(asked: DataFrame) -> DataFrame:
        return sharded.cogroup(asked.groupBy("_size", "_shard", "_block")).applyInPandas(
            search, "query_id long, vec_id long, score long")

    first = cut_lineage(run(queries.select("*", place, block, F.lit(LEAST_SCORE).alias("least"))), "first-shard")
    kth = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("s")).where(F.col("n") == k)
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("_shard")
    rest = queries.join(kth, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", "_size", F.coalesce("s", F.lit(LEAST_SCORE)).alias("least"), block, place.alias("_home"), every)
    others = run(rest.where("_shard != _home").drop("_home"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.union(others).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
