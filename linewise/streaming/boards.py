"""Streaming leaderboards, window counts and channel activity.

Each job is one streaming query over the landed chat stream:

    stream -> timestamped lines (watermark on ts)
           -> counted items (vocabulary tokens, followed-channel authors, ...)
           -> count per minute and key, copies of a line once
           -> count per sliding window and key, emitted once final
           -> [keyed running scores] -> foreachBatch: rank and write

The vocabulary and the followed channels are static lookups, fixed when a
query starts, just as the batch jobs fix them from the earliest usable
document. Each comes from a single document, so it is sent to every task;
otherwise all tokens of the stream would be shuffled to meet it.

Ranking happens inside ``foreachBatch``: in append mode all rows of a window
are emitted in the micro-batch that closes it, so a batch ranks complete
windows. Every batch writes its rows to ``<table>/batch_id=<id>`` with
overwrite, so a batch replayed after a failure replaces its own output and
no row is written twice. The query's checkpoint holds the source offsets,
the window aggregation state and the keyed scores, so a stopped query
resumes where it left off.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linewise.functions import irc
from linewise.operators.chat import marked_names, match_channels
from linewise.operators.ranking import TOP_COUNT, rank_within
from linewise.plans.report import AUTHORS_TITLE, RISING_TITLE, TOP_TITLE, report_text
from linewise.plans.window_boards import titled_boards
from linewise.sources.workdirs import path_exists
from linewise.streaming.handover import Handover
from linewise.streaming.ingest import land
from linewise.streaming.sources import CLOCK_CHANNEL, ensure_state_store, minute_counts, timestamped_lines, windowed
from linewise.streaming.state import keyed_fold_stream, running_scores

# Micro-batch trigger of the live job.
LIVE_TRIGGER = "2 seconds"

BatchFn = Callable[[DataFrame], DataFrame]


# ---- counted items ------------------------------------------------------------------
# A plain explode would have its array worked out twice, first to leave out lines without any; the joins do that here.


def emoticon_items(lines: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(ts, received_at, token, item) for each vocabulary token (stream-static semi join)."""
    toks = lines.select("ts", "received_at", "line_id", F.posexplode_outer(irc.tokens("line")).alias("idx", "token"))
    return toks.join(F.broadcast(vocabulary.select("token")), "token", "left_semi").select("ts", "received_at", "token", F.struct("line_id", "idx").alias("item"))


def followed_author_items(lines: DataFrame, followed: DataFrame, match: str = "contains") -> DataFrame:
    """(ts, received_at, channel, author, item) for each followed channel a line counts for."""
    authored, author = (irc.loose_author_ok, irc.loose_author) if match == "contains" else (irc.is_message, irc.message_author)
    tagged = match_channels(lines.where(authored("line")), F.broadcast(followed), ("line_id", "ts", "received_at", "line"), match, distinct=False)
    return tagged.select("ts", "received_at", "channel", author("line").alias("author"), F.struct("line_id").alias("item"))


def board_items(lines: DataFrame, vocabulary: DataFrame, followed: DataFrame) -> DataFrame:
    """Emoticons and followed authors in one frame: (ts, received_at, board, channel, key, item).

    Both are taken from a line at once, so that the stream is read only once.
    """
    apart = lambda channel: F.concat(F.lit(" "), channel)  # no token has a space
    lengths = F.broadcast(followed.agg(F.collect_set(F.length("channel")).alias("_lengths")))  # one row
    names = F.concat(irc.tokens("line"), F.when(irc.loose_author_ok("line"), F.transform(marked_names("line", "_lengths"), apart)).otherwise(F.array()))
    named = lines.crossJoin(lengths).select("line_id", "ts", "received_at", irc.loose_author("line").alias("author"), names.alias("names"))
    found = named.select("line_id", "ts", "received_at", "author", F.posexplode_outer("names").alias("idx", "name"))
    listed = vocabulary.select(F.lit("emoticons").alias("board"), F.lit(None).cast("string").alias("channel"), F.col("token").alias("name")).unionByName(
        followed.select(F.lit("authors").alias("board"), "channel", apart(F.col("channel")).alias("name"))).distinct()
    key = F.when(F.col("board") == "emoticons", F.col("name")).otherwise(F.col("author"))
    return found.join(F.broadcast(listed), "name").select("ts", "received_at", "board", "channel", key.alias("key"), F.struct("line_id", "idx").alias("item"))


def malformed_followed_lines(stream: DataFrame, followed: DataFrame) -> DataFrame:
    """Lines of followed channels (substring rule) whose author cannot be taken, with line_id."""
    lines = stream.where(F.contains(F.col("line"), F.lit(irc.CHANNEL_MARKER)) & ~irc.loose_author_ok("line"))
    tagged = match_channels(lines, F.broadcast(followed), ("line_id", "received_at", "line"), "contains", distinct=False)
    return tagged.select("line_id", "received_at", "channel", "line")


def message_items(lines: DataFrame) -> DataFrame:
    """(ts, received_at, channel, author, item) of every well-formed message."""
    msgs = lines.where(irc.is_message("line"))
    return msgs.select("ts", "received_at", irc.message_channel("line").alias("channel"), irc.message_author("line").alias("author"), F.struct("line_id").alias("item"))


def window_counts(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Streaming (window_end, *keys, n): items per window, emitted once final."""
    return windowed(minute_counts(items, keys)).where("now").groupBy("window", *keys).agg(F.sum("items").alias("n")).select(
        F.col("window.end").alias("window_end"), *keys, "n")


def window_changes(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Streaming (window_end, *keys, n, change): as :func:`window_counts`, with the growth of ``n`` since a minute earlier.

    Both counts come from one aggregation, so no state outlives its window.
    """
    total = lambda which: F.sum(F.when(F.col(which), F.col("items")).otherwise(0))
    counted = windowed(minute_counts(items, keys)).where("now OR before")
    sums = counted.groupBy("window", *keys).agg(total("now").alias("n"), total("before").alias("earlier"))
    return sums.where("n > 0").select(F.col("window.end").alias("window_end"), *keys, "n", (F.col("n") - F.col("earlier")).alias("change"))


# ---- batch-side finishing ---------------------------------------------------------------


def board_rows(metric: str, groups: Sequence[str], key: str, columns: Sequence[str],
               k: int = TOP_COUNT) -> BatchFn:
    """Rank the scored rows of a micro-batch per window (and group)."""

    def finish(batch: DataFrame) -> DataFrame:
        scored = batch.withColumn("score", F.col(metric))
        return rank_within(scored, ["window_end", *groups], "score", [key], k).select(*columns)

    return finish


def titled_scores(batch: DataFrame) -> DataFrame:
    """(title, window_end, rnk, token, score) of all boards from a micro-batch of scored emoticon and author rows."""
    emo = batch.where(F.col("board") == "emoticons")
    authors = batch.where(F.col("board") == "authors")
    boards = [
        (emo, F.lit(TOP_TITLE), "cumulative", ["window_end"]),
        (emo, F.lit(RISING_TITLE), "alternating", ["window_end"]),
        (authors, F.concat(F.lit(AUTHORS_TITLE), F.col("channel")), "cumulative", ["window_end", "channel"]),
    ]
    rows = [rank_within(scored.withColumn("score", F.col(metric)), groups, "score", ["key"]).select(
        title.alias("title"), "window_end", "rnk", F.col("key").alias("token"), "score") for scored, title, metric, groups in boards]
    return reduce(DataFrame.unionByName, rows)


def report_batch_rows(batch: DataFrame) -> DataFrame:
    """Titled report rows from a micro-batch of scored emoticon and author rows."""
    return titled_scores(batch).select("title", "window_end", "rnk", report_text("token").alias("text"))


def channel_activity_rows(batch: DataFrame) -> DataFrame:
    """Messages and distinct authors per window and channel from per-author window counts."""
    return batch.where(F.col("channel") != CLOCK_CHANNEL).groupBy("window_end", "channel").agg(
        F.sum("n").cast("long").alias("messages"), F.count(F.lit(1)).alias("authors")
    )


def idempotent_writer(table: str, finish: BatchFn | None = None, beside: dict[str, BatchFn] | None = None):
    """foreachBatch function writing each batch's rows to ``table/batch_id=<id>`` (overwrite).

    ``beside`` names further tables and what of the batch goes there. The batch
    is kept while it is written, so that its state is updated once however
    often its rows are read. A batch without rows writes nothing.
    """
    outputs = {table: finish or (lambda rows: rows), **(beside or {})}

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
        if not kept.isEmpty():
            for path, rows_of in outputs.items():
                rows_of(kept).write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
        kept.unpersist()

    return write


def start(df: DataFrame, table: str, checkpoint: str, finish: BatchFn | None = None,
          available_now: bool = True, name: str | None = None,
          write: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start writing ``df`` to ``table`` through ``write``, by default the idempotent per-batch writer."""
    ensure_state_store(df.sparkSession)
    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
        write or idempotent_writer(table, finish)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=LIVE_TRIGGER)
    return writer.start()


def read_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Everything a streaming job has written so far (empty with ``schema`` before any batch)."""
    none = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*none.columns) if path_exists(spark, table) else none


# ---- the jobs ------------------------------------------------------------------------------


EMOTICON_COUNT_SCHEMA = "window_end timestamp, token string, n bigint"
BOARD_SCHEMA = "window_end timestamp, rnk bigint, token string, n bigint, score bigint"
AUTHOR_BOARD_SCHEMA = "window_end timestamp, channel string, rnk bigint, author string, n bigint, score bigint"
ACTIVITY_SCHEMA = "window_end timestamp, channel string, messages bigint, authors bigint"
REPORT_SCHEMA = "title string, window_end timestamp, rnk bigint, text string"


def emoticon_window_counts_query(stream: DataFrame, vocabulary: DataFrame, table: str, checkpoint: str,
                                 **kw) -> StreamingQuery:
    counts = window_counts(emoticon_items(timestamped_lines(stream), vocabulary), ["token"])
    return start(counts, table, checkpoint, **kw)


def emoticon_board_query(stream: DataFrame, vocabulary: DataFrame, table: str, checkpoint: str,
                         metric: str = "cumulative", seeds: DataFrame | None = None, **kw) -> StreamingQuery:
    """Top ten emoticons per window by ``metric`` ('cumulative' or 'alternating')."""
    ensure_state_store(stream.sparkSession)
    counts = window_counts(emoticon_items(timestamped_lines(stream), vocabulary), ["token"])
    scored = running_scores(counts, ["token"], seeds)
    finish = board_rows(metric, [], "token", ["window_end", "rnk", "token", "n", "score"])
    return start(scored, table, checkpoint, finish, **kw)


def author_board_query(stream: DataFrame, followed: DataFrame, table: str, checkpoint: str,
                       match: str = "contains", seeds: DataFrame | None = None, **kw) -> StreamingQuery:
    """Top ten authors per window for every followed channel, in one query."""
    ensure_state_store(stream.sparkSession)
    counts = window_counts(followed_author_items(timestamped_lines(stream), followed, match), ["channel", "author"])
    scored = running_scores(counts, ["channel", "author"], seeds)
    finish = board_rows("cumulative", ["channel"], "author", ["window_end", "channel", "rnk", "author", "n", "score"])
    return start(scored, table, checkpoint, finish, **kw)


MALFORMED_SCHEMA = "line_id bigint, received_at timestamp, channel string, line string"


def malformed_lines_query(stream: DataFrame, followed: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Set aside followed-channel lines without an author (de-duplicated per line and channel).

    Runs next to :func:`author_board_query` on the same stream, with its own checkpoint.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        land(kept, table, batch_id, ["line_id", "channel"])
        kept.unpersist()

    return start(malformed_followed_lines(stream, followed), table, checkpoint, write=write, **kw)


def channel_activity_query(stream: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    counts = window_counts(message_items(timestamped_lines(stream)), ["channel", "author"])
    return start(counts, table, checkpoint, channel_activity_rows, **kw)


def report_query(stream: DataFrame, vocabulary: DataFrame, followed: DataFrame, table: str, checkpoint: str,
                 **kw) -> StreamingQuery:
    """The whole chat report (all boards, all followed channels) from one streaming query."""
    return cumulative_boards_query(stream, vocabulary, followed, table, checkpoint, finish=report_batch_rows, **kw)


def cumulative_boards_query(stream: DataFrame, vocabulary: DataFrame, followed: DataFrame, table: str, checkpoint: str,
                            finish: BatchFn = titled_scores, earlier: Handover | None = None, **kw) -> StreamingQuery:
    """All cumulative and rising boards with their scores, from one streaming query.

    To follow new emoticons or channels, stop the query and start it again on
    the same checkpoint with new lookups: open windows and all scores carry
    on, and each line counts by the lookups of the query that reads it.

    Where the old checkpoint no longer fits, ``earlier`` says what the stopped
    query has reached (:func:`linewise.streaming.handover.handed_over`), and this
    one goes on from there with a table and a checkpoint of its own.
    """
    ensure_state_store(stream.sparkSession)
    lines = timestamped_lines(earlier.unfinished(stream) if earlier else stream)
    counts = window_counts(board_items(lines, vocabulary, followed), ["board", "channel", "key"])
    scored = running_scores(earlier.later(counts) if earlier else counts, ["board", "channel", "key"], earlier.scores if earlier else None)
    return start(scored, table, checkpoint, finish, **kw)


def window_boards_query(stream: DataFrame, vocabulary: DataFrame, followed: DataFrame, table: str, checkpoint: str,
                        **kw) -> StreamingQuery:
    """Boards of the last five minutes alone: top and rising emoticons, and each followed channel's authors.

    Read the table with :func:`linewise.plans.window_boards.published_boards`, which knows of corrections.
    """
    items = board_items(timestamped_lines(stream), vocabulary, followed)
    return start(window_changes(items, ["channel", "key"]), table, checkpoint, titled_boards, **kw)


def folded_emoticon_board_query(stream: DataFrame, vocabulary: DataFrame, table: str, checkpoint: str, fn,
                                seeds: DataFrame | None = None, **kw) -> StreamingQuery:
    """Top ten emoticons per window by any per-key step ``fn(key, n, state) -> (score, state)``."""
    ensure_state_store(stream.sparkSession)
    counts = window_counts(emoticon_items(timestamped_lines(stream), vocabulary), ["token"])
    scored = keyed_fold_stream(counts, ["token"], fn, seeds)
    finish = board_rows("score", [], "token", ["window_end", "rnk", "token", "n", "score"])
    return start(scored, table, checkpoint, finish, **kw)
