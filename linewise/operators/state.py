"""Per-key state carried from window to window.

The leaderboards score a key in each window where it occurs from its count
``n`` in that window and the state it carried out of its previous window.
Windows in which the key does not occur are skipped, never filled with 0.

* cumulative: ``score = state + n``; the score becomes the state.
* alternating ("rising"): ``score = n - state``; the score becomes the state,
  so ``d[j] = n[j] - d[j-1]``. In closed form, with ``g[j] = (-1)^j`` and j
  counting the key's windows from 1, ``d[j] = g[j] * (seed + sum_{i<=j} g[i] n[i])``:
  a row number and a running sum, both ordinary window functions.
* change: ``n`` minus the key's count in the window one slide earlier.

Window functions here are partitioned by the key, so each partition holds a
key's per-window aggregates (at most one row per window), never raw rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from linewise.sources.shipping import ship_package
from linewise.operators.windows import SLIDE_SECONDS, shift


def _with_seed(counts: DataFrame, keys: Sequence[str], seeds: DataFrame | None) -> DataFrame:
    if seeds is None:
        return counts.withColumn("_seed", F.lit(0).cast("long"))
    s = seeds.select(*keys, F.col("seed").cast("long").alias("_seed"))
    return counts.join(s, list(keys), "left").withColumn("_seed", F.coalesce("_seed", F.lit(0).cast("long")))


def running_total(counts: DataFrame, keys: Sequence[str], n: str = "n", order: str = "window_end",
                  seeds: DataFrame | None = None, out: str = "score") -> DataFrame:
    """Cumulative score: the key's seed plus its ``n`` summed over windows up to this one."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _with_seed(counts, keys, seeds)
        .withColumn(out, (F.col("_seed") + F.sum(n).over(w)).cast("long"))
        .drop("_seed")
    )


def running_delta(counts: DataFrame, keys: Sequence[str], n: str = "n", order: str = "window_end",
                  seeds: DataFrame | None = None, out: str = "score") -> DataFrame:
    """Alternating score: ``d = n - previous d``, the first previous d being the seed (0)."""
    ordered = Window.partitionBy(*keys).orderBy(order)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sign = F.when(F.row_number().over(ordered) % 2 == 1, F.lit(-1)).otherwise(F.lit(1)).cast("long")
    return (
        _with_seed(counts, keys, seeds)
        .withColumn("_g", sign)
        .withColumn(out, (F.col("_g") * (F.col("_seed") + F.sum(F.col("_g") * F.col(n)).over(running))).cast("long"))
        .drop("_seed", "_g")
    )


def window_change(counts: DataFrame, keys: Sequence[str], n: str = "n", order: str = "window_end",
                  slide: int = SLIDE_SECONDS, out: str = "score") -> DataFrame:
    """``n`` minus the key's ``n`` in the window one slide earlier (0 when it had none there)."""
    ordered = Window.partitionBy(*keys).orderBy(order)
    prev_end = F.lag(order).over(ordered)
    prev_n = F.when(prev_end == shift(order, -slide), F.lag(n).over(ordered)).otherwise(F.lit(0))
    return counts.withColumn(out, (F.col(n) - prev_n).cast("long"))


FoldFn = Callable[[tuple, int, int], tuple[int, int]]


def keyed_fold(counts: DataFrame, keys: Sequence[str], fn: FoldFn, n: str = "n",
               order: str = "window_end", seeds: DataFrame | None = None,
               out: str = "score") -> DataFrame:
    """Apply ``fn(key, n, state) -> (score, new_state)`` to each key's windows in time order.

    This is the open extension point behind the cumulative and alternating
    scores: any per-key recurrence over window counts. It runs as a grouped
    pandas map keyed by ``keys``; a group holds one row per window in which
    the key occurs (already aggregated), so its size is bounded by the
    number of windows, not by the raw rows.
    """
    keys = list(keys)
    ship_package(counts.sparkSession)
    seeded = _with_seed(counts, keys, seeds)
    out_schema = StructType(list(seeded.schema.fields) + [StructField(out, LongType())])

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        key = tuple(pdf[k].iloc[0] for k in keys)
        state = int(pdf["_seed"].iloc[0])
        scores = []
        for value in pdf[n].tolist():
            score, state = fn(key, int(value), state)
            scores.append(int(score))
        return pdf.assign(**{out: scores})

    return seeded.groupBy(*keys).applyInPandas(fold, schema=out_schema).drop("_seed")


def cumulative_step(key: tuple, n: int, state: int) -> tuple[int, int]:
    """Fold step of the cumulative score."""
    score = state + n
    return score, score


def alternating_step(key: tuple, n: int, state: int) -> tuple[int, int]:
    """Fold step of the alternating ("rising") score."""
    score = n - state
    return score, score
