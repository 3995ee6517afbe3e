"""Exact search for the vectors with the highest inner products, with k-d trees.

Vectors are spread over shards, each small enough for one task. A task builds a
k-d tree of its shard by median splits and keeps the tight bounding box of each
node. A query visits nodes in the order of the highest product their box allows,
and stops when that can't beat its k-th best score so far. The first shard's k-th
scores go with the queries to all other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsepost.llm.tables import stored

#: The most vectors of a leaf; vectors of a shard and queries of a block, on average.
LEAF, SHARD, BLOCK = 128, 20_000, 2_000
FOUND = "query_id long, vec_id long, score long"


class Tree:
    """Leaves of a k-d tree over integer vectors, and the boxes of all nodes."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.low, self.high, self.inside = [], [], []
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order]
        self._split(np.arange(len(ids)))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, rows: np.ndarray) -> int:
        """Add the node of ``rows``; ``inside`` has its two children, or the rows of a leaf."""
        node, part = len(self.inside), self.points[rows]
        self.low.append(part.min(axis=0))
        self.high.append(part.max(axis=0))
        self.inside.append(rows)
        widest = int(np.argmax(self.high[node] - self.low[node]))
        if len(rows) > LEAF and self.high[node][widest] > self.low[node][widest]:
            order, half = np.argpartition(part[:, widest], len(rows) // 2), len(rows) // 2
            self.inside[node] = (self._split(np.sort(rows[order[:half]])), self._split(np.sort(rows[order[half:]])))
        return node

    def best(self, query: np.ndarray, own: int, k: int, least: float) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) but for the id ``own``, leaving out scores below ``least``; ties go to smaller ids."""
        bounds = np.maximum(self.low * query, self.high * query).sum(axis=1)
        best: list[tuple[float, int]] = []  # a heap of (score, -id), worst first
        todo = [(-bounds[0], 0)]
        while todo and -todo[0][0] >= least:
            node = heapq.heappop(todo)[1]
            inside = self.inside[node]
            if isinstance(inside, tuple):
                for child in inside:
                    heapq.heappush(todo, (-bounds[child], child))
                continue
            scores, ids = self.points[inside] @ query, self.ids[inside]
            able = np.flatnonzero((scores >= least) & (ids != own))
            # Rows stand by id, so a stable order leaves ties to smaller ids.
            for at in able[np.argsort(-scores[able], kind="stable")[:k]]:
                entry = (scores[at], -ids[at])
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
            if len(best) == k:
                least = max(least, best[0][0])
        return [(int(score), -int(own_id)) for score, own_id in best]


def _points(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables hold an integer ``vec_id`` and ``point``, an array of whole
    numbers whose products stay below 2^53, so that they are exact. A query
    meets every vector of its length but those with its own id. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; fewer than ``k`` rows where there are fewer
    vectors. Ties go to the smaller id. Vectors that are null or hold nulls, and
    rows without an id, take no part. Rows repeated under one id count once.
    """
    whole = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("point").cast("array<double>").alias("point")).where(
        "vec_id IS NOT NULL AND size(point) > 0 AND NOT exists(point, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"
    ).dropDuplicates(["vec_id"]).withColumn("width", F.size("point"))
    vectors, queries = stored(whole(vectors), "vectors"), stored(whole(queries), "queries")
    shards, parts = -(-vectors.count() // SHARD) or 1, -(-queries.count() // BLOCK) or 1
    placed = vectors.withColumn("shard", F.expr(f"pmod(xxhash64(vec_id), {shards})"))
    asked = queries.withColumn("block", F.expr(f"pmod(xxhash64(vec_id, 1), {parts})"))

    def search(here: pa.Table, wanted: pa.Table) -> pa.Table:
        rows = []
        if here.num_rows and wanted.num_rows:
            tree = Tree(here.column("vec_id").to_numpy(), _points(here.column("point")))
            ids, least = wanted.column("vec_id").to_numpy(), wanted.column("least").to_numpy()
            for own, query, floor in zip(ids, _points(wanted.column("point")), least):
                rows += [(own, found, score) for score, found in tree.best(query, own, k, floor)]
        query_id, vec_id, score = zip(*rows) if rows else [[]] * 3
        return pa.table({"query_id": pa.array(query_id, pa.int64()), "vec_id": pa.array(vec_id, pa.int64()), "score": pa.array(score, pa.int64())})

    def searched(which: str, wanted: DataFrame) -> DataFrame:
        some = placed.where(which).withColumn("block", F.explode(F.expr(f"sequence(0L, {parts - 1}L)")))
        to = wanted.withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)"))).where(which)
        keys = ["width", "shard", "block"]
        return some.groupBy(keys).cogroup(to.groupBy(keys)).applyInArrow(search, FOUND)

    first = stored(searched("shard = 0", asked.withColumn("least", F.lit(float("-inf")))), "first")
    # A query's k-th score in the first shard is a floor for all others.
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(F.lit(float("-inf"))).alias("least"))
    wanted = asked.join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    found = first.unionByName(searched("shard > 0", wanted)) if shards > 1 else first
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
