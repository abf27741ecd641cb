"""The chat boards over a live stream of plain text lines, which carry no id and no time.

A line's time is its arrival, the time of the micro-batch that reads it; Spark
keeps that time with the batch, so a batch repeated after a failure stamps its
lines alike. Without ids every line counts, also one that equals another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linewise.functions import irc
from linewise.operators.chat import match_channels
from linewise.operators.ranking import rank_within
from linewise.operators.windows import SLIDE_SECONDS, WINDOW_SECONDS
from linewise.plans.report import AUTHORS_TITLE, TOP_TITLE
from linewise.streaming.boards import idempotent_writer, start
from linewise.streaming.sources import ensure_state_store
from linewise.streaming.state import running_scores

# Arrival times only run backwards when a query moves to a machine whose clock is behind.
CLOCK_ALLOWANCE = "1 minute"

SCORES_SCHEMA = "title string, token string, score bigint"


def read_text_stream(spark: SparkSession, folder: str, arrival: Column | None = None) -> DataFrame:
    """(ts, line) of text files landing in ``folder``; lines end with LF, CR or CRLF.

    ``arrival`` replaces the time of the micro-batch.
    """
    stamp = F.current_timestamp() if arrival is None else arrival
    return spark.readStream.text(folder).select(stamp.alias("ts"), F.col("value").alias("line"))


def scores_table(table: str) -> str:
    """Where :func:`text_boards_query` keeps the scores of all keys beside the boards in ``table``."""
    return table + "_scores"


def _board(scored: DataFrame) -> DataFrame:
    columns = ["title", "window_end", "rnk", "token", "score"]
    return rank_within(scored.select("*", F.col("cumulative").alias("score")), ["window_end", "title"], "score", ["token"]).select(*columns)


def _last_scores(scored: DataFrame) -> DataFrame:
    return scored.groupBy("title", "token").agg(F.max("cumulative").alias("score"))  # scores never fall


def text_boards_query(lines: DataFrame, vocabulary: DataFrame, followed: DataFrame, table: str, checkpoint: str,
                      **kw) -> StreamingQuery:
    """Cumulative boards of emoticons and of every followed channel's authors.

    Each minute's top ten go to ``table``; the last score of every key, ranked
    or not, is kept beside it and read with :func:`last_scores`.
    """
    ensure_state_store(lines.sparkSession)
    timed = lines.withWatermark("ts", CLOCK_ALLOWANCE)
    emoticons = timed.select("ts", F.explode(irc.tokens("line")).alias("token")).join(vocabulary.select("token"), "token", "left_semi").select(
        "ts", F.lit(TOP_TITLE).alias("title"), "token")
    authors = match_channels(timed.where(irc.loose_author_ok("line")), followed, ("ts", "line"), distinct=False).select(
        "ts", F.concat(F.lit(AUTHORS_TITLE), "channel").alias("title"), irc.loose_author("line").alias("token"))
    window = F.window("ts", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds")
    counts = emoticons.unionByName(authors).groupBy(window, "title", "token").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("window.end").alias("window_end"), "title", "token", "n")
    write = idempotent_writer(table, _board, {scores_table(table): _last_scores})
    return start(running_scores(counts, ["title", "token"]), table, checkpoint, write=write, **kw)


def last_scores(spark: SparkSession, table: str) -> DataFrame:
    """(title, token, score) of every key once its windows so far have closed."""
    return spark.read.schema(SCORES_SCHEMA).parquet(scores_table(table)).groupBy("title", "token").agg(F.max("score").alias("score"))


def malformed_text_query(lines: DataFrame, followed: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Set aside lines of followed channels without an author: (ts, channel, line)."""
    odd = match_channels(lines.where(~irc.loose_author_ok("line")), followed, ("ts", "line"), distinct=False)
    return start(odd.select("ts", "channel", "line"), table, checkpoint, **kw)
