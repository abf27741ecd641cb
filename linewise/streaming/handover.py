"""Handing the scores of a stopped board query over to a new one.

A checkpoint only fits the query that wrote it. When a job is changed so that
its old checkpoint no longer fits (other partitions, another source, another
plan), its scores needn't start again: they are read from the checkpoint's
state, and a new query with a checkpoint of its own goes on from them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators.windows import WINDOW_SECONDS
from linewise.sources.workdirs import path_exists
from linewise.streaming.sources import ensure_state_store


@dataclass(frozen=True)
class Handover:
    """Scores of each key, and the end of the last window that they include (none before any window)."""

    scores: DataFrame
    until: dt.datetime | None

    def unfinished(self, stream: DataFrame) -> DataFrame:
        """The lines of ``stream`` that matter for later windows."""
        if self.until is None:
            return stream
        return stream.where(F.col("ts") >= F.lit(self.until) - F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS"))

    def later(self, counts: DataFrame) -> DataFrame:
        """The windows that the scores don't include yet."""
        return counts if self.until is None else counts.where(F.col("window_end") > F.lit(self.until))


def stopped_scores(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keys of a stopped board query with their ``cumulative`` and ``alternating`` scores."""
    ensure_state_store(spark)
    operators = spark.read.format("state-metadata").load(checkpoint).where(F.col("operatorName").startswith("transformWithState"))
    operator = operators.agg(F.max("operatorId")).first()[0]
    if operator is None:
        raise ValueError(f"no running scores in {checkpoint}")
    state = spark.read.format("statestore").option("operatorId", operator).option("stateVarName", "scores").load(checkpoint)
    if "_bucket" not in state.schema["key"].dataType.names:  # from before the keys were stored in buckets
        return state.select("key.*", "value.*")
    return state.select(F.inline(F.arrays_zip(*(F.col(f"value.{name}") for name in state.schema["value"].dataType.names))))


def handed_over(spark: SparkSession, table: str, checkpoint: str) -> Handover:
    """What a stopped query has reached, from the boards it wrote to ``table`` and its ``checkpoint``.

    The new query must find all lines again that arrived for windows which were
    still open: point it at the same landing folder. It writes to a table of its own.
    """
    until = spark.read.parquet(table).agg(F.max("window_end")).first()[0] if path_exists(spark, table) else None
    return Handover(stopped_scores(spark, checkpoint), until)
