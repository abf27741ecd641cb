"""How chatters behave: bursts, moves between channels, copied messages, and talk next to viewer counts.

A single author, channel or text may hold a large share of the log. Counts
are therefore taken per author and minute first, and an author's lines are
put in order hour by hour, never all in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators import chat as C
from linewise.operators.windows import SLIDE_SECONDS, WINDOW_SECONDS, pane_start, shift, sliding_counts
from linewise.plans import lookups
from linewise.sources import tables

BURST_MESSAGES = 10
BURST_FACTOR = 5

COPIED_WORDS = 5
COPIED_AUTHORS = 3


def bursts_of(messages: DataFrame, least: int = BURST_MESSAGES, factor: int = BURST_FACTOR) -> DataFrame:
    """Windows in which an author posts far more than usual: (window_end, author, n, usual).

    ``usual`` is the median of the author's counts in earlier windows with
    any message. The running percentile keeps one counter per distinct count,
    and an author has at most one row per minute here.
    """
    earlier = Window.partitionBy("author").orderBy("window_end").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliding_counts(messages, ["author"]).withColumn("usual", F.percentile("n", F.lit(0.5)).over(earlier))
    return counts.where((F.col("n") >= least) & (F.col("n") > factor * F.col("usual")))


def moves_of(messages: DataFrame) -> DataFrame:
    """Every message whose author's previous one was in another channel: (ts, author, from_channel, to_channel).

    The previous channel is looked up within the hour; an hour's first
    message takes it from the author's last earlier hour.
    """
    timed = messages.where(F.col("ts").isNotNull()).select(
        "line_id", "ts", "author", "channel", pane_start("ts", 3600).alias("_hour"))
    within = Window.partitionBy("author", "_hour").orderBy("ts", "line_id")
    hours = timed.groupBy("author", "_hour").agg(F.max_by("channel", F.struct("ts", "line_id")).alias("_last"))
    before = hours.select("author", "_hour", F.lag("_last").over(Window.partitionBy("author").orderBy("_hour")).alias("_before"))
    ordered = timed.withColumn("_previous", F.lag("channel").over(within)).join(before, ["author", "_hour"])
    return ordered.select(
        "ts", "author", F.coalesce("_previous", "_before").alias("from_channel"), F.col("channel").alias("to_channel")
    ).where("from_channel <> to_channel")


def copied_of(messages: DataFrame, words: int = COPIED_WORDS, authors: int = COPIED_AUTHORS) -> DataFrame:
    """Texts of at least ``words`` words that at least ``authors`` authors posted, with their origin and peak.

    White space is made uniform before texts are compared.
    """
    text = F.trim(F.regexp_replace("body", r"[ \t\r\n]+", " "))
    posts = messages.where(F.col("ts").isNotNull()).select("line_id", "ts", "author", "channel", text.alias("text")).where(
        F.size(F.split("text", " ")) >= words)
    spread = posts.groupBy("text").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("author").alias("authors"),
        F.countDistinct("channel").alias("channels"),
        F.min(F.struct("ts", "line_id", "author", "channel")).alias("_first"),
    ).where(F.col("authors") >= authors)
    windows = sliding_counts(posts.join(spread.select("text"), "text", "left_semi"), ["text"])
    peaks = windows.groupBy("text").agg(
        F.max(F.struct("n", (-F.unix_micros("window_end")).alias("_end"))).alias("_peak"))
    return spread.join(peaks, "text").select(
        "text", "messages", "authors", "channels",
        F.col("_first.ts").alias("first_ts"), F.col("_first.author").alias("first_author"),
        F.col("_first.channel").alias("first_channel"),
        F.timestamp_micros(-F.col("_peak._end")).alias("peak_end"), F.col("_peak.n").alias("peak_messages"),
    )


def engagement_of(listed: DataFrame, messages: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Messages and authors of every listed stream's channel in the time just before the listing was fetched.

    Listings and messages meet by channel and minute, so a busy channel is
    spread over its minutes.
    """
    start, end = shift("fetched_at", -seconds), F.col("fetched_at")
    minutes = F.sequence(pane_start(start), pane_start(end), F.expr(f"INTERVAL {SLIDE_SECONDS} SECONDS"))
    spans = listed.select("doc_id", "fetched_at", "name").distinct().withColumn("_minute", F.explode(minutes))
    talk = messages.where(F.col("ts").isNotNull()).select(
        F.col("channel").alias("name"), "author", "ts", pane_start("ts").alias("_minute"))
    heard = spans.join(talk, ["name", "_minute"]).where((F.col("ts") >= start) & (F.col("ts") < end))
    counts = heard.groupBy("doc_id", "name", "author").agg(F.count(F.lit(1)).alias("_n")).groupBy("doc_id", "name").agg(
        F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("authors"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return listed.join(counts, ["doc_id", "name"], "left").select(
        "doc_id", "idx", "fetched_at", "name", "viewers", zero("messages"), zero("authors")
    ).withColumn("per_1000_viewers", F.when(F.col("viewers") > 0, 1000.0 * F.col("messages") / F.col("viewers")))


# ---- jobs over a dataset folder -------------------------------------------------


def author_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors whose five-minute count jumps above five times their running median, over both receivers' logs."""
    logs = [C.parse_messages(tables.read_table(spark, tables_dir, name, "line_id", "ts", "line"), parts=("author",))
            for name in (tables.CHAT_LINES, tables.RELAY_LINES)]
    return bursts_of(logs[0].unionByName(logs[1])).select("window_end", "author", "n", "usual")


def audience_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves of chatters from one channel to another in every five-minute window."""
    lines = tables.chat_lines(spark, tables_dir, "line_id", "ts", "line")
    moves = moves_of(C.parse_messages(lines, parts=("author", "channel")))
    ways = ["from_channel", "to_channel"]
    return sliding_counts(moves, [*ways, "author"]).groupBy("window_end", *ways).agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("authors"))


def copied_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that several authors copy: who started each one, how far it spread and when it peaked."""
    return copied_of(C.parse_messages(tables.chat_lines(spark, tables_dir, "line_id", "ts", "line")))


def listing_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat of every listed stream in the five minutes before its listing, next to its viewer count."""
    messages = C.parse_messages(tables.chat_lines(spark, tables_dir, "line_id", "ts", "line"), parts=("author", "channel"))
    return engagement_of(lookups.listed_channels_of(tables.stream_listings(spark, tables_dir)), messages)
