"""From when to when each emoticon was listed, and how much chat used it in that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators import chat as C
from linewise.plans import lookups
from linewise.sources import tables


def listed_spans(emote_docs: DataFrame) -> DataFrame:
    """Unbroken runs of usable documents that list a code: (token, valid_from, valid_to).

    A document is in force from its ``fetched_at`` until the next one's; of
    several fetched at once, the one with the highest id counts. ``valid_to``
    is null where the last document lists the code.
    """
    listed = lookups.emoticon_vocabulary_of(emote_docs).select("doc_id", "fetched_at", F.col("value").alias("token")).distinct()
    in_time = Window.orderBy("fetched_at")  # one row for each document of a small lookup table
    docs = listed.groupBy("fetched_at").agg(F.max("doc_id").alias("doc_id")).select(
        "doc_id", F.row_number().over(in_time).alias("place"), F.lead("fetched_at").over(in_time).alias("until"))
    run = F.col("place") - F.row_number().over(Window.partitionBy("token").orderBy("place"))
    return listed.join(docs, "doc_id").withColumn("run", run).groupBy("token", "run").agg(
        F.min("fetched_at").alias("valid_from"), F.max_by("until", "place").alias("valid_to")).drop("run")


def emoticon_uses(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Adds to each span how often its token occurs in lines sent within it: ``uses``.

    Tokens and spans meet by token and day, so that an occurrence is held
    only against the few spans of its own day.
    """
    last, size = lines.agg(F.max("ts"), F.count(F.lit(1))).first()
    spans_by_day = spans.where(F.col("valid_from") <= F.lit(last)).withColumn(
        "day", F.explode(F.sequence(F.to_date("valid_from"), F.to_date(F.least("valid_to", F.lit(last))))))
    tokens = C.vocabulary_tokens(lines.where(F.col("ts").isNotNull()), spans, size=size).withColumn("day", F.to_date("ts"))
    within = (F.col("ts") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to")))
    uses = tokens.join(spans_by_day, ["token", "day"]).where(within).groupBy("token", "valid_from").agg(F.count(F.lit(1)).alias("uses"))
    return spans.join(uses, ["token", "valid_from"], "left").select("token", "valid_from", "valid_to", F.coalesce("uses", F.lit(0)).cast("bigint").alias("uses"))


def emoticon_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every span in which an emoticon was listed, with its uses in chat."""
    return emoticon_uses(tables.chat_lines(spark, tables_dir, "line_id", "ts", "line"), listed_spans(tables.emote_sets(spark, tables_dir)))
