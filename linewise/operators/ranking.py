"""Leaderboards: rank rows within groups by score, ties broken by key.

``row_number`` over a window partitioned by the group, followed by a
``<= k`` filter, is planned by Spark as a ``WindowGroupLimit`` that keeps only
k rows per group before the shuffle, then again after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP_COUNT = 10


def rank_within(df: DataFrame, groups: Sequence[str], score: str, tie_keys: Sequence[str],
                k: int | None = TOP_COUNT, out: str = "rnk") -> DataFrame:
    """Add ``out`` = 1-based position by ``score`` descending, then ``tie_keys`` ascending.

    Ties on the key compare by code point (Spark compares strings as UTF-8
    bytes, which orders like code points). Keeps ranks 1..k (all when k is None).
    """
    order = [F.col(score).desc()] + [F.col(t).asc() for t in tie_keys]
    w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    ranked = df.withColumn(out, F.row_number().over(w).cast("long"))
    return ranked.where(F.col(out) <= k) if k is not None else ranked


def top_overall(df: DataFrame, score: str, tie_keys: Sequence[str], k: int = TOP_COUNT,
                out: str = "rnk") -> DataFrame:
    """Global top k (a single leaderboard), planned as TakeOrderedAndProject-style limit.

    The sort runs as a top-k per partition before the final merge of k rows
    per partition, so no task sees more than k rows per input partition.
    """
    order = [F.col(score).desc()] + [F.col(t).asc() for t in tie_keys]
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # k rows at most reach this window, so a single partition is fine here.
    return top.withColumn(out, F.row_number().over(w).cast("long"))
