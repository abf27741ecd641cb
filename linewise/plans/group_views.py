"""Group conversations as training dialogues, once from the side of each speaker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources import tables

LEAST_SPEAKERS = 3


def speaker_views(turns: DataFrame, least_speakers: int = LEAST_SPEAKERS) -> DataFrame:
    """Every conversation of ``least_speakers`` or more named speakers, seen by each of them: (conv_id, speaker, messages).

    ``turns`` has conv_id, turn, speaker and text. The speaker's own turns are
    the assistant's, those of others the user's, and what nobody says (a null
    or empty speaker) the system's. Names are compared exactly, whatever they
    are. Withdrawn turns (null text) are left out; re-delivered ones count once.
    """
    said = turns.where(F.col("text").isNotNull()).select("conv_id", "turn", F.when(F.col("speaker") != "", F.col("speaker")).alias("name"), "text").distinct()
    whole = said.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "name", "text"))).alias("turns"), F.collect_set("name").alias("speakers"))
    views = whole.where(F.size("speakers") >= least_speakers).select("conv_id", "turns", F.explode("speakers").alias("speaker"))
    role = lambda t: F.when(t["name"].isNull(), "system").when(t["name"] == F.col("speaker"), "assistant").otherwise("user")
    return views.select("conv_id", "speaker", F.transform(
        "turns", lambda t: F.struct(role(t).alias("role"), t["name"].alias("name"), t["text"].alias("content"))).alias("messages"))


def chat_training_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All group conversations, from each speaker's side."""
    return speaker_views(tables.read_table(spark, tables_dir, tables.GROUP_TURNS, "conv_id", "turn", "speaker", "text"))
