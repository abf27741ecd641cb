"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one
leaf. A query walks the tree best bin first: a priority queue holds all
branches seen so far, the nearest one is opened next, and leaves come out in
order of promise. How many leaves to visit is calibrated: for a few queries
with exactly known neighbours, visits widen until the wanted share of those
neighbours is reached.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.frames import staged, with_package
from linewise.sources.tables import read_table

FIT_VECTORS = 20_000  # sampled to fit the tree; all vectors are indexed
CALIBRATION_QUERIES = 100
RECALL = 0.98  # aimed at in calibration
BRANCHES = 8
LEAF_SAMPLE = 60  # sampled vectors in a leaf at most
BLOCK_ROWS = 4096  # vectors of one leaf that are searched in one go


class Tree:
    """``centres[node]`` are the centres of ``children[node]``; a child below zero is leaf ``-child - 1``."""

    def __init__(self, sample: np.ndarray, seed: int = 0):
        self.centres, self.children, self.leaves = [], [], 0
        self._grow(sample, np.random.default_rng(seed))

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(None)
        self.children.append([])
        centres = rows[rng.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
        for _ in range(8):
            near = _squares(rows, centres).argmin(axis=1)
            centres = np.stack([rows[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(len(centres))])
        near = _squares(rows, centres).argmin(axis=1)
        self.centres[node] = centres
        for c in range(len(centres)):
            own = rows[near == c]
            if len(own) <= LEAF_SAMPLE or len(own) == len(rows):
                self.leaves += 1
                self.children[node].append(-self.leaves)
            else:
                self.children[node].append(self._grow(own, rng))
        return node

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf reached by always taking the nearest branch."""
        node, leaf = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
        while (open_rows := np.flatnonzero(leaf < 0)).size:
            for n in np.unique(node[open_rows]):
                at = open_rows[node[open_rows] == n]
                child = np.array(self.children[n])[_squares(rows[at], self.centres[n]).argmin(axis=1)]
                node[at], leaf[at] = child, np.where(child < 0, -child - 1, -1)
        return leaf

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -node - 1
                continue
            for far, child in zip(_squares(query[None], self.centres[node])[0], self.children[node], strict=True):
                heapq.heappush(queue, (float(far), child))


def _squares(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` rows nearest to each query by Euclidean distance in double precision, ties to the smaller id."""
    found = []
    if len(queries) and len(rows):
        rows = rows.sort_values("vec_id")
        ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.vector).astype(np.float64)
        for query_id, vector in zip(queries.query_id, queries.vector, strict=True):
            score = np.sqrt(((vectors - np.asarray(vector, np.float64)) ** 2).sum(axis=1))
            score[ids == query_id] = np.inf
            best = np.argsort(score, kind="stable")[:k]
            found += [(query_id, ids[i], score[i]) for i in best if score[i] < np.inf]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that can be compared.

    Left out are null ids and vectors, vectors that are zero or have a null,
    infinite or undefined component, and those whose length isn't the most
    frequent one. Of rows sharing an id the smallest vector counts.
    """
    value = F.col("embedding")
    fine = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(value, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & value.isNotNull() & fine).select(F.col("vec_id").cast("bigint").alias("vec_id"), value.alias("vector"))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common.n if common else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest vectors found for each query, never the query's own row.

    ``vectors`` has ``vec_id`` and ``embedding``, ``queries`` the ``vec_id`` of
    the rows to search for; other columns are ignored. See ``usable_vectors``
    for rows that take no part. Equal vectors tie by id. Returns query_id,
    rank (from 1), vec_id, score (Euclidean distance).
    """
    with_package(vectors)
    rows = staged(usable_vectors(vectors), "vectors")
    asked = rows.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").withColumnRenamed("vec_id", "query_id")
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    distinct = rows.withColumn("nth", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("nth") <= k + 1).drop("nth")
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_VECTORS).toPandas()
    if sample.empty:
        return rows.selectExpr("vec_id AS query_id", "1 AS rank", "vec_id", "0D AS score").limit(0)
    tree = Tree(np.stack(sample.vector).astype(np.float64))

    def filed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                yield f.assign(leaf=tree.leaf_of(np.stack(f.vector).astype(np.float64)))

    index = staged(distinct.mapInPandas(filed, "vec_id bigint, vector array<float>, leaf bigint"), "leaves")
    leaves = index.groupBy("leaf").agg(F.count(F.lit(1)).alias("size"))  # a row for each leaf of the tree
    sizes = {r.leaf: r["size"] for r in leaves.collect()}

    trial = asked.orderBy(F.xxhash64("query_id", F.lit(1)), "query_id").limit(CALIBRATION_QUERIES).toPandas()

    def exactly(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            yield _nearest(trial, f, k).merge(f[["vec_id", "leaf"]], on="vec_id")

    truth = _top(index.mapInPandas(exactly, "query_id bigint, vec_id bigint, score double, leaf bigint"), k).toPandas()
    turns = []
    for query_id, vector in zip(trial.query_id, trial.vector, strict=True):
        wanted = Counter(truth.leaf[truth.query_id == query_id])
        turns += [turn for turn, leaf in enumerate(tree.best_bins(np.asarray(vector, np.float64)), 1) for _ in range(wanted[leaf])]
    visits = sorted(turns)[math.ceil(recall * len(turns)) - 1] if turns else 1

    def routed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            out = []
            for query_id, vector in zip(f.query_id, f.vector, strict=True):
                met = 0
                for turn, leaf in enumerate(tree.best_bins(np.asarray(vector, np.float64)), 1):
                    if turn > visits and met > k:
                        break
                    met += sizes.get(leaf, 0)
                    out += [(query_id, vector, leaf, block) for block in range(-(-sizes.get(leaf, 0) // BLOCK_ROWS))]
            yield pd.DataFrame(out, columns=["query_id", "vector", "leaf", "block"])

    dealt = index.join(F.broadcast(leaves), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("size") / BLOCK_ROWS))).drop("size")
    visiting = asked.mapInPandas(routed, "query_id bigint, vector array<float>, leaf bigint, block bigint")
    found = visiting.groupBy("leaf", "block").cogroup(dealt.groupBy("leaf", "block")).applyInPandas(
        lambda q, r: _nearest(q, r, k), "query_id bigint, vec_id bigint, score double")
    return _top(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
