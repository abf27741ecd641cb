"""Whole-log chat jobs: tokens, emoticons, messages, channels and authors.

Every job reads the raw ``chat_lines`` table (plus the lookup documents
where needed) and treats rows sharing a ``line_id`` as one line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions import irc
from linewise.operators import chat as C
from linewise.operators.ranking import TOP_COUNT, rank_within, top_overall
from linewise.operators.windows import assign_windows, missed_windows
from linewise.plans import lookups
from linewise.sources import tables, workdirs

# Channel used by the single-channel line filters.
DEFAULT_CHANNEL = "vantorelle"

# Relative standard error of the distinct-author sketches (lgConfigK=14: about 0.8%).
SKETCH_LG_K = 14


def _vocab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.vocabulary_of(tables.emote_sets(spark, tables_dir))


def _followed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.followed_channels_of(tables.stream_listings(spark, tables_dir))


# ---- tokens and emoticons -------------------------------------------------------


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split into its space-separated tokens: (line_id, idx, token)."""
    lines = C.distinct_lines(tables.chat_lines(spark, tables_dir, "line_id", "line"))
    return C.explode_tokens(lines, "line", ("line_id",))


def emoticon_tokens(spark: SparkSession, tables_dir: str, text: str = "line") -> DataFrame:
    lines = tables.chat_lines(spark, tables_dir, "line_id", "ts", "line")
    return C.vocabulary_tokens(lines, _vocab(spark, tables_dir), text, ("line_id", "ts"))


def emoticon_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vocabulary emoticon in the raw lines: (line_id, ts, idx, token)."""
    return emoticon_tokens(spark, tables_dir).select("line_id", "ts", "idx", "token")


def emoticon_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each emoticon over the whole log: (token, n)."""
    return emoticon_tokens(spark, tables_dir).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def top_emoticons_overall(spark: SparkSession, tables_dir: str, k: int = TOP_COUNT) -> DataFrame:
    """The k most used emoticons over the whole log: (rnk, token, n)."""
    return top_overall(emoticon_counts(spark, tables_dir), "n", ["token"], k).select("rnk", "token", "n")


def body_emoticons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary emoticons in message bodies: (line_id, ts, channel, idx, token)."""
    lines = tables.chat_lines(spark, tables_dir, "line_id", "ts", "line")
    msgs = lines.where(irc.is_message("line")).select(
        "line_id", "ts", irc.message_channel("line").alias("channel"), irc.message_body("line").alias("body")
    )
    return C.vocabulary_tokens(msgs, _vocab(spark, tables_dir), "body", ("line_id", "ts", "channel"))


def emoticon_counts_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each emoticon in each channel's bodies: (channel, token, n)."""
    return body_emoticons(spark, tables_dir).groupBy("channel", "token").agg(F.count(F.lit(1)).alias("n"))


# ---- lines, messages and authors ---------------------------------------------------


def channel_lines(spark: SparkSession, tables_dir: str, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """Lines mentioning 'PRIVMSG #<channel>' anywhere (substring rule): (line_id, ts, line)."""
    lines = tables.chat_lines(spark, tables_dir, "line_id", "ts", "line")
    hit = lines.where(F.contains(F.col("line"), F.lit(irc.CHANNEL_MARKER + channel)))
    return C.distinct_lines(hit, "line_id", "ts", "line")


def parse_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed message lines: (line_id, ts, author, channel, body)."""
    lines = tables.chat_lines(spark, tables_dir, "line_id", "ts", "line")
    return C.parse_messages(lines).select("line_id", "ts", "author", "channel", "body")


def channel_lines_exact(spark: SparkSession, tables_dir: str, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """Message lines whose parsed channel equals ``channel``: (line_id, ts, author, body)."""
    lines = tables.chat_lines(spark, tables_dir, "line_id", "ts", "line")
    # Cheap substring prefilter (pushed into the scan), then the exact parse.
    lines = lines.where(F.contains(F.col("line"), F.lit(irc.CHANNEL_MARKER + channel)))
    msgs = C.parse_messages(lines)
    return msgs.where(F.col("channel") == channel).select("line_id", "ts", "author", "body")


def extract_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author of every line by the lenient rule, flagging lines where it fails."""
    lines = C.distinct_lines(tables.chat_lines(spark, tables_dir, "line_id", "line"))
    return lines.select(
        "line_id", irc.loose_author("line").alias("author"), (~irc.loose_author_ok("line")).alias("malformed")
    )


def non_message_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that is not a well-formed message, with its protocol command."""
    lines = tables.chat_lines(spark, tables_dir, "line_id", "line")
    other = lines.where(~irc.is_message("line"))
    return C.distinct_lines(other, "line_id", "line").select(
        "line_id", irc.protocol_command("line").alias("command"), "line"
    )


def tag_followed_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, channel) for every followed channel a line matches by substring."""
    lines = tables.chat_lines(spark, tables_dir, "line_id", "ts", "line")
    return C.match_channels(lines, _followed(spark, tables_dir), ("line_id",))


def followed_authors(spark: SparkSession, tables_dir: str, match: str = "contains") -> tuple[DataFrame, DataFrame]:
    """Lines of followed channels with their author, and the malformed ones set aside.

    ``contains``: substring channel match and lenient author rule.
    ``exact``: parsed channel equality and parsed author.
    """
    lines = tables.chat_lines(spark, tables_dir, "line_id", "ts", "line")
    followed = _followed(spark, tables_dir)
    if match == "exact":
        named = lines.withColumn("author", irc.message_author("line"))
        none = spark.createDataFrame([], "line_id bigint, channel string, line string")
        return C.match_channels(named, followed, ("line_id", "ts", "author"), match), none
    return C.loose_authors(lines, followed)


def stored_followed_authors(spark: SparkSession, tables_dir: str, rejects: str) -> DataFrame:
    """Lines of followed channels with their author, from one scan of the log; those without one are written to ``rejects``."""
    path = workdirs.fresh_dir(spark, "followed-authors")
    C.judged_authors(tables.chat_lines(spark, tables_dir, "line_id", "ts", "line"), _followed(spark, tables_dir)).write.parquet(path)
    found = spark.read.parquet(path)
    found.where("author IS NULL").select("line_id", "channel", "line").write.parquet(rejects)
    return found.where("author IS NOT NULL").select("line_id", "ts", "channel", "author")


def _author_counts(authored: DataFrame) -> DataFrame:
    return authored.groupBy("channel", "author").agg(F.count(F.lit(1)).alias("messages"))


def author_counts_with_rejects(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Messages per (followed channel, author), and the matched lines without an author."""
    authored, malformed = followed_authors(spark, tables_dir)
    return _author_counts(authored), malformed


def author_counts(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Messages per author in each followed channel over the whole log.

    Matched lines without an author are written to ``rejects`` (by default a
    new table in the checkpoint folder).
    """
    return _author_counts(stored_followed_authors(spark, tables_dir, rejects or workdirs.fresh_dir(spark, "author_counts-rejects")))


def top_authors_overall(spark: SparkSession, tables_dir: str, k: int = TOP_COUNT) -> DataFrame:
    """Per followed channel, the k authors with most messages: (channel, rnk, author, messages)."""
    ranked = rank_within(author_counts_with_rejects(spark, tables_dir)[0], ["channel"], "messages", ["author"], k)
    return ranked.select("channel", "rnk", "author", "messages")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_messages(tables.chat_lines(spark, tables_dir, "line_id", "ts", "line"), parts=("author", "channel"))


def distinct_authors_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct authors and messages per channel: (channel, messages, authors)."""
    return _messages(spark, tables_dir).groupBy("channel").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("author").alias("authors")
    )


def approx_distinct_authors_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per channel, from mergeable HLL sketches.

    Small channels stay exact in practice: the sketch keeps exact coupon lists
    until it grows past a few hundred entries.
    """
    return _messages(spark, tables_dir).groupBy("channel").agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("author", SKETCH_LG_K)).cast("double").alias("authors_est"),
    )


def channel_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared authors and Jaccard index for every pair of followed channels.

    Each author's set of followed channels is at most ten long, so the pairs
    emitted per author are bounded (at most 45); the pair list itself comes
    from the bounded followed list, so pairs sharing nobody appear with 0.
    """
    followed = _followed(spark, tables_dir).select("channel")
    msgs = _messages(spark, tables_dir).select("channel", "author")
    audience = msgs.join(F.broadcast(followed), "channel", "left_semi").distinct()
    sizes = audience.groupBy("channel").agg(F.count(F.lit(1)).alias("size"))
    per_author = audience.groupBy("author").agg(F.array_sort(F.collect_set("channel")).alias("chs"))
    shared = (
        per_author.select(F.explode(_pairs(F.col("chs"))).alias("p"))
        .groupBy(F.col("p.c1").alias("c1"), F.col("p.c2").alias("c2"))
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    listed = sizes.agg(F.array_sort(F.collect_list(F.struct("channel", "size"))).alias("chs")).select(
        F.explode(
            F.flatten(
                F.transform(
                    "chs",
                    lambda a: F.transform(
                        F.filter("chs", lambda b: b["channel"] > a["channel"]),
                        lambda b: F.struct(
                            a["channel"].alias("c1"), b["channel"].alias("c2"),
                            a["size"].alias("s1"), b["size"].alias("s2"),
                        ),
                    ),
                )
            )
        ).alias("p")
    ).select("p.*")
    joined = listed.join(shared, ["c1", "c2"], "left").withColumn("shared", F.coalesce("shared", F.lit(0)).cast("long"))
    return joined.select(
        "c1", "c2", "shared",
        (F.col("shared") / (F.col("s1") + F.col("s2") - F.col("shared"))).cast("double").alias("jaccard"),
    )


def _pairs(sorted_channels):
    """All (c1, c2) with c1 < c2 from a sorted array of distinct names."""
    return F.flatten(
        F.transform(
            sorted_channels,
            lambda a: F.transform(F.filter(sorted_channels, lambda b: b > a), lambda b: F.struct(a.alias("c1"), b.alias("c2"))),
        )
    )


# ---- time ---------------------------------------------------------------------------


def line_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each timestamped line with the five sliding windows holding it."""
    lines = C.distinct_lines(tables.chat_lines(spark, tables_dir, "line_id", "ts"))
    return assign_windows(lines).select("line_id", "window_start", "window_end")


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrived too late for at least one of their windows."""
    lines = tables.chat_lines(spark, tables_dir, "line_id", "ts", "received_at").where(F.col("ts").isNotNull())
    late = lines.withColumn("missed", missed_windows("ts", "received_at")).where(F.col("missed") > 0)
    return C.distinct_lines(late, "line_id", "ts", "received_at", "missed")


# Arrival delay (received_at - ts) at or above which a line counts as delayed.
DELAYED_SECONDS = 30
# Rank accuracy of the delay percentiles (relative rank error about 1/accuracy).
PERCENTILE_ACCURACY = 10_000


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, how late its messages arrive: the data behind the streams' lateness allowance.

    Over distinct timestamped message lines: lines, delayed lines (arrived
    ``DELAYED_SECONDS`` or more after their ts), the (line, window) pairs a
    stream would drop under the ten-minute rule, and the median, 99th
    percentile and largest delay in seconds. Percentiles are approximate
    (rank error about 1/10,000), mergeable partial aggregates with no
    per-channel sort, so a channel holding a large share of the log is no
    harder than any other.
    """
    lines = tables.chat_lines(spark, tables_dir, "line_id", "ts", "received_at", "line").where(
        F.col("ts").isNotNull()
    )
    msgs = C.parse_messages(lines, ("line_id", "ts", "received_at"), ("channel",))
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    staged = msgs.select("channel", delay.alias("delay"), missed_windows("ts", "received_at").alias("missed"))
    return staged.groupBy("channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay") >= DELAYED_SECONDS).alias("delayed_lines"),
        F.sum("missed").cast("long").alias("missed_pairs"),
        F.percentile_approx("delay", 0.5, PERCENTILE_ACCURACY).alias("p50_delay_s"),
        F.percentile_approx("delay", 0.99, PERCENTILE_ACCURACY).alias("p99_delay_s"),
        F.max("delay").alias("max_delay_s"),
    )
