"""The chat job's per-minute report as titled text rows.

Three boards share one pass over the chat log: the emoticon window counts
are scored once with both the cumulative and the alternating state (one
window partitioned by token computes both), and both rankings are taken
over one shuffle by window end (two row numbers with different orderings
over the same partitioning). One author board covers every followed
channel. Rows are ``(title, window_end, rnk,
text)`` with ``text = key + ' (' + score + ' occurrences)'``. Windows with
no ranked key simply have no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators.ranking import TOP_COUNT
from linewise.operators.state import running_delta, running_total
from linewise.plans import leaderboards as LB
from linewise.sources import workdirs

TOP_TITLE = "Top10 emoticons"
RISING_TITLE = "Top10 rising emoticons"
AUTHORS_TITLE = "Top 10 users for channel "


def report_text(key: str, score: str = "score") -> F.Column:
    return F.concat(F.col(key), F.lit(" ("), F.col(score).cast("string"), F.lit(" occurrences)"))


def emoticon_report_rows(counts: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Titled rows of both emoticon boards from one scoring pass and one ranking shuffle."""
    both = running_delta(running_total(counts, ["token"], out="cumulative"), ["token"], out="alternating")
    per_window = Window.partitionBy("window_end")
    ranked = both.select(
        "window_end", "token", "cumulative", "alternating",
        F.row_number().over(per_window.orderBy(F.col("cumulative").desc(), "token")).alias("_r_top"),
        F.row_number().over(per_window.orderBy(F.col("alternating").desc(), "token")).alias("_r_rise"),
    ).where((F.col("_r_top") <= k) | (F.col("_r_rise") <= k))
    boards = F.array(
        F.struct(F.lit(TOP_TITLE).alias("title"), F.col("_r_top").alias("rnk"), F.col("cumulative").alias("score")),
        F.struct(F.lit(RISING_TITLE).alias("title"), F.col("_r_rise").alias("rnk"), F.col("alternating").alias("score")),
    )
    rows = ranked.select("window_end", "token", F.explode(boards).alias("b")).where(F.col("b.rnk") <= k)
    return rows.select(
        F.col("b.title").alias("title"), "window_end", F.col("b.rnk").cast("long").alias("rnk"),
        report_text("token", "b.score").alias("text"),
    )


def chat_report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    emoticons = emoticon_report_rows(LB.emoticon_window_counts(spark, tables_dir))
    authors = LB.top_authors(spark, tables_dir).select(
        F.concat(F.lit(AUTHORS_TITLE), F.col("channel")).alias("title"), "window_end", "rnk",
        report_text("author").alias("text"),
    )
    return emoticons.unionByName(authors)


def chat_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the full per-minute report to a parquet table and return it as stored."""
    path = output or workdirs.fresh_dir(spark, "chat_report")
    chat_report_rows(spark, tables_dir).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
