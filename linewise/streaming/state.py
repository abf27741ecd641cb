"""Keyed leaderboard state carried across windows of a stream.

For each key the processor keeps the cumulative score and the alternating
("rising") score, stored together for the keys of a bucket. Window counts reach it once per window, when the window
is final; a micro-batch may close several windows at once, so a key's rows
are folded in window order. An optional initial state (the seeds) is
applied by Spark only when the query first starts, never after a restart
from its checkpoint. The state never expires: an absent key keeps its
score until it occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import ArrayType, LongType, StructField, StructType, TimestampType

from linewise.sources.shipping import ship_package

# Keys are dealt to this many groups, whose scores are each stored as one value: one
# call of the processor and one access to the state then serve many keys.
BUCKETS = 1024


class RunningScores(StatefulProcessor):
    """Fold window counts into cumulative and alternating scores for the keys of a bucket."""

    def __init__(self, keys: StructType):
        self.keys = keys

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.scores = handle.getValueState("scores", bucket_schema(self.keys))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        counts = pd.concat(list(rows), ignore_index=True).sort_values("window_end", kind="stable")
        *ids, cumulative, alternating = self.scores.get() or [[] for _ in range(len(self.keys.names) + 2)]
        scores = dict(zip(zip(*ids), zip(cumulative, alternating)))
        scored = []
        for *item, n in zip(*(counts[name].tolist() for name in [*self.keys.names, "n"])):
            cum, alt = scores.get(tuple(item), (0, 0))
            scores[tuple(item)] = cum + n, n - alt
            scored.append((cum + n, n - alt))
        self.scores.update((*map(list, zip(*scores)), *map(list, zip(*scores.values()))))
        cumulative, alternating = zip(*scored)
        yield counts[["window_end", *self.keys.names, "n"]].assign(cumulative=cumulative, alternating=alternating)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.scores.update(tuple(initialState[name].iloc[0].tolist() for name in bucket_schema(self.keys).names))

    def close(self) -> None:
        pass


def bucket_schema(keys: StructType) -> StructType:
    """The stored scores of a bucket: a list for each key column and each score, all in one order."""
    columns = [*keys.fields, StructField("cumulative", LongType()), StructField("alternating", LongType())]
    return StructType([StructField(c.name, ArrayType(c.dataType)) for c in columns])


def running_scores(counts: DataFrame, keys: Sequence[str], seeds: DataFrame | None = None) -> DataFrame:
    """Streaming (window_end, *keys, n) -> adds cumulative and alternating scores per key.

    ``seeds`` has the keys and either ``seed``, where both scores start, or ``cumulative`` and ``alternating``.
    """
    keys = list(keys)
    ship_package(counts.sparkSession)
    key_fields = [counts.schema[k] for k in keys]
    fields = [StructField("window_end", TimestampType()), *key_fields]
    fields += [StructField("n", LongType()), StructField("cumulative", LongType()), StructField("alternating", LongType())]
    bucket = F.pmod(F.hash(*keys), F.lit(BUCKETS)).alias("_bucket")
    grouped = counts.select("window_end", *keys, "n", bucket).groupBy("_bucket")
    initial = None
    if seeds is not None:
        start = lambda score: F.coalesce(F.sum("seed" if "seed" in seeds.columns else score), F.lit(0)).cast("long").alias(score)
        each = seeds.groupBy(*keys).agg(start("cumulative"), start("alternating")).select(bucket, F.struct(*keys, "cumulative", "alternating").alias("_key"))
        lists = each.groupBy("_bucket").agg(F.collect_list("_key").alias("_keys"))
        initial = lists.select("_bucket", *(F.col("_keys")[name].alias(name) for name in [*keys, "cumulative", "alternating"])).groupBy("_bucket")
    return grouped.transformWithStateInPandas(
        statefulProcessor=RunningScores(StructType(key_fields)),
        outputStructType=StructType(fields),
        outputMode="Append",
        timeMode="None",
        initialState=initial,
    )


class KeyedFold(StatefulProcessor):
    """Fold window counts with a caller's step ``fn(key, n, state) -> (score, new_state)``.

    The streaming counterpart of :func:`linewise.operators.state.keyed_fold`:
    one long of state per key, seeded once from the initial state.
    """

    def __init__(self, fn, key_names: Sequence[str]):
        self.fn = fn
        self.key_names = list(key_names)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("state", StructType([StructField("value", LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values("window_end", kind="stable")
        state = int(self.state.get()[0]) if self.state.exists() else 0
        scores = []
        for n in pdf["n"].tolist():
            score, state = self.fn(tuple(key), int(n), state)
            scores.append(int(score))
        self.state.update((int(state),))
        yield pdf.assign(score=scores)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.state.update((int(initialState["seed"].sum()),))

    def close(self) -> None:
        pass


def keyed_fold_stream(counts: DataFrame, keys: Sequence[str], fn, seeds: DataFrame | None = None) -> DataFrame:
    """Streaming (window_end, *keys, n) -> adds ``score`` from the caller's per-key step."""
    keys = list(keys)
    ship_package(counts.sparkSession)
    fields = [StructField("window_end", TimestampType())] + [counts.schema[k] for k in keys]
    fields += [StructField("n", LongType()), StructField("score", LongType())]
    return counts.select("window_end", *keys, "n").groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=KeyedFold(fn, keys),
        outputStructType=StructType(fields),
        outputMode="Append",
        timeMode="None",
        initialState=seeds.groupBy(*keys) if seeds is not None else None,
    )
