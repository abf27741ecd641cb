"""Per-minute leaderboards over sliding five-minute windows.

Pipeline for each board: narrow the raw lines to the counted items
(vocabulary tokens, or lines of a channel with their author), de-duplicate
those, count per window with pane-based partial aggregation, carry the
per-key state from window to window, then keep the top ten of every
window (and channel).

Scores:

* cumulative (the chat job's "Top10"): counts of overlapping windows are
  added into a state that never expires, so each occurrence is counted five
  times in the end;
* alternating (its "Rising10"): ``score = n - previous score``;
* window: the window's own count, as a plain "last five minutes" board;
* change: ``n`` minus the count one minute earlier.

Only keys occurring in a window are ranked in it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import chat as C
from linewise.operators.ranking import TOP_COUNT, rank_within
from linewise.operators.state import FoldFn, alternating_step, keyed_fold as fold_windows
from linewise.operators.state import running_delta, running_total, window_change
from linewise.operators.windows import SLIDE_SECONDS, panes_per_window, pane_start, shift, sliding_counts, spread
from linewise.plans import chat, lookups
from linewise.sources import tables, workdirs

CUMULATIVE = "cumulative"
ALTERNATING = "alternating"
WINDOW = "window"
CHANGE = "change"

SKETCH_LG_K = chat.SKETCH_LG_K


def score_windows(counts: DataFrame, keys: Sequence[str], metric: str,
                  seeds: DataFrame | None = None) -> DataFrame:
    """Add ``score`` to per-window counts (window_end, *keys, n) by the chosen metric."""
    if metric == CUMULATIVE:
        return running_total(counts, keys, seeds=seeds)
    if metric == ALTERNATING:
        return running_delta(counts, keys, seeds=seeds)
    if seeds is not None:
        raise ValueError("seeds apply to the cumulative and alternating scores only")
    if metric == WINDOW:
        return counts.withColumn("score", F.col("n"))
    if metric == CHANGE:
        return window_change(counts, keys)
    raise ValueError(f"unknown metric: {metric}")


# ---- emoticons ------------------------------------------------------------------------


def emoticon_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each emoticon per sliding window: (window_end, token, n)."""
    return sliding_counts(chat.emoticon_tokens(spark, tables_dir), ["token"])


def _emoticon_board(spark: SparkSession, tables_dir: str, metric: str, seeds: DataFrame | None = None,
                    k: int | None = TOP_COUNT) -> DataFrame:
    scored = score_windows(emoticon_window_counts(spark, tables_dir), ["token"], metric, seeds)
    return rank_within(scored, ["window_end"], "score", ["token"], k).select(
        "window_end", "rnk", "token", "n", "score"
    )


def _seeds(spark: SparkSession, tables_dir: str, board: str) -> DataFrame:
    return lookups.board_seeds(tables.score_seeds(spark, tables_dir), board)


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative score of every emoticon in every window where it occurs."""
    return running_total(emoticon_window_counts(spark, tables_dir), ["token"]).select(
        "window_end", "token", "n", "score"
    )


def running_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternating score of every emoticon in every window where it occurs."""
    return running_delta(emoticon_window_counts(spark, tables_dir), ["token"]).select(
        "window_end", "token", "n", "score"
    )


def rank_all_emoticons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every emoticon of every window ranked by cumulative score (no cut)."""
    return _emoticon_board(spark, tables_dir, CUMULATIVE, k=None).select("window_end", "token", "score", "rnk")


def top_emoticons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minute, the ten emoticons with the highest cumulative score."""
    return _emoticon_board(spark, tables_dir, CUMULATIVE)


def rising_emoticons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minute, the ten emoticons with the highest alternating ("rising") score."""
    return _emoticon_board(spark, tables_dir, ALTERNATING)


def top_emoticons_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minute, the ten emoticons used most within the last five minutes alone."""
    return _emoticon_board(spark, tables_dir, WINDOW)


def rising_emoticons_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minute, the ten emoticons whose window count grew most since one minute earlier."""
    return _emoticon_board(spark, tables_dir, CHANGE)


def top_emoticons_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """top_emoticons with cumulative scores starting from the seed table."""
    return _emoticon_board(spark, tables_dir, CUMULATIVE, _seeds(spark, tables_dir, "top_emoticons"))


def rising_emoticons_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """rising_emoticons with the alternating state starting from the seed table."""
    return _emoticon_board(spark, tables_dir, ALTERNATING, _seeds(spark, tables_dir, "rising_emoticons"))


def top_emoticons_body_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """top_emoticons counting only tokens of message bodies."""
    counts = sliding_counts(chat.body_emoticons(spark, tables_dir), ["token"])
    scored = running_total(counts, ["token"])
    return rank_within(scored, ["window_end"], "score", ["token"]).select("window_end", "rnk", "token", "n", "score")


def top_emoticons_per_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minute and channel, the ten emoticons with the highest cumulative score in its bodies."""
    counts = sliding_counts(chat.body_emoticons(spark, tables_dir), ["channel", "token"])
    scored = running_total(counts, ["channel", "token"])
    return rank_within(scored, ["window_end", "channel"], "score", ["token"]).select(
        "window_end", "channel", "rnk", "token", "n", "score"
    )


def keyed_fold(spark: SparkSession, tables_dir: str, fn: FoldFn = alternating_step,
               board: str = "rising_emoticons", k: int = TOP_COUNT) -> DataFrame:
    """Rank emoticons per window by any per-key recurrence ``fn(key, n, state)``.

    The default step is the alternating score, seeded from the seed table,
    so the result equals rising_emoticons_seeded; pass another step function
    (for example :func:`linewise.operators.state.cumulative_step`) for
    another board.
    """
    counts = emoticon_window_counts(spark, tables_dir)
    folded = fold_windows(counts, ["token"], fn, seeds=_seeds(spark, tables_dir, board))
    return rank_within(folded, ["window_end"], "score", ["token"], k).select("window_end", "rnk", "token", "n", "score")


# ---- authors ------------------------------------------------------------------------------


def _author_board(authored: DataFrame, metric: str, seeds: DataFrame | None = None,
                  k: int = TOP_COUNT, lines: int | None = None) -> DataFrame:
    counts = spread(sliding_counts(authored, ["channel", "author"], lines=lines), lines, "channel", "author")
    scored = score_windows(counts, ["channel", "author"], metric, seeds)
    return rank_within(spread(scored, lines, "window_end", "channel"), ["window_end", "channel"], "score", ["author"], k).select(
        "window_end", "channel", "rnk", "author", "n", "score"
    )


def top_authors_with_rejects(spark: SparkSession, tables_dir: str, metric: str = CUMULATIVE,
                             seeds: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The author board and the matched lines set aside for lacking an author."""
    authored, malformed = chat.followed_authors(spark, tables_dir, "contains")
    return _author_board(authored, metric, seeds), malformed


def top_authors(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Every minute and followed channel, the ten authors with the highest cumulative count.

    Matched lines without an author are written to ``rejects`` (by default a
    new table in the checkpoint folder).
    """
    return _author_board(chat.stored_followed_authors(spark, tables_dir, rejects or workdirs.fresh_dir(spark, "top_authors-rejects")), CUMULATIVE)


def top_authors_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minute and followed channel, the ten most active authors of the last five minutes."""
    return top_authors_with_rejects(spark, tables_dir, WINDOW)[0]


def top_authors_seeded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """top_authors with cumulative scores starting from the seed table."""
    return top_authors_with_rejects(spark, tables_dir, CUMULATIVE, _seeds(spark, tables_dir, "top_authors"))[0]


def top_authors_exact_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """top_authors matching followed channels by the parsed channel name."""
    authored, _ = chat.followed_authors(spark, tables_dir, "exact")
    return _author_board(authored, CUMULATIVE)


def top_authors_all_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minute, the ten authors with the highest cumulative count in every channel."""
    lines = tables.chat_lines(spark, tables_dir, "line_id", "ts", "line")
    size = lines.count()
    msgs = C.parse_messages(lines, parts=("author", "channel"), size=size)
    return _author_board(msgs.select("line_id", "ts", "channel", "author"), CUMULATIVE, lines=size)


# ---- channel activity --------------------------------------------------------------------


def _channel_panes(spark: SparkSession, tables_dir: str, size: int | None = None) -> DataFrame:
    msgs = C.parse_messages(tables.chat_lines(spark, tables_dir, "line_id", "ts", "line"), parts=("author", "channel"), size=size)
    return msgs.where(F.col("ts").isNotNull()).select("channel", "author", pane_start("ts").alias("_pane"))


def _in_windows(panes: DataFrame) -> DataFrame:
    """Each pane row once per window containing the pane (``window_end`` added)."""
    k = panes_per_window()
    return panes.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_k")
    ).withColumn("window_end", shift("_pane", F.col("_k") * SLIDE_SECONDS)).drop("_k", "_pane")


def channel_window_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and exact distinct authors per channel and window.

    One chain of aggregations, no join: messages per (pane, channel, author),
    spread to the five windows of each pane and summed per (window, channel,
    author), then per (window, channel) the message total and the number of
    author rows (each author is one row there, so that is the exact distinct
    count). Every step aggregates partially on the map side first, so a busy
    channel or a prolific author does not concentrate raw rows in one task.
    """
    size = tables.chat_lines(spark, tables_dir).count()
    per_author = spread(_channel_panes(spark, tables_dir, size), size, "_pane", "channel", "author").groupBy("_pane", "channel", "author").agg(
        F.count(F.lit(1)).alias("_m")
    )
    windows = spread(_in_windows(per_author), size, "window_end", "channel", "author").groupBy("window_end", "channel", "author").agg(F.sum("_m").alias("_m"))
    return windows.groupBy("window_end", "channel").agg(
        F.sum("_m").cast("long").alias("messages"), F.count(F.lit(1)).alias("authors")
    )


def approx_distinct_authors_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and estimated distinct authors per channel and window.

    One HLL sketch per (pane, channel); a window's estimate is the union of
    its five pane sketches, so no raw row is replicated across windows.
    """
    panes = _channel_panes(spark, tables_dir).groupBy("_pane", "channel").agg(
        F.count(F.lit(1)).alias("_m"), F.hll_sketch_agg("author", SKETCH_LG_K).alias("_sk")
    )
    return _in_windows(panes).groupBy("window_end", "channel").agg(
        F.sum("_m").cast("long").alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("_sk")).cast("double").alias("authors_est"),
    )


def top_channels_by_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minute, the ten channels with most messages in the last five minutes."""
    panes = _channel_panes(spark, tables_dir)
    counts = _in_windows(panes.groupBy("_pane", "channel").agg(F.count(F.lit(1)).alias("_m"))).groupBy(
        "window_end", "channel"
    ).agg(F.sum("_m").cast("long").alias("messages"))
    return rank_within(counts, ["window_end"], "messages", ["channel"]).select("window_end", "rnk", "channel", "messages")


def top_emoticons_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every minute, the emoticons that entered or left the cumulative top ten since one minute earlier.

    For each window with a leaderboard: ``entered`` rows for keys ranked now
    but not in the window one minute earlier, ``left`` rows for keys ranked
    then but not now. The two boards are joined on (window, token) after
    shifting the earlier board forward by one minute; both hold at most ten
    rows per window.
    """
    board = top_emoticons(spark, tables_dir).select("window_end", "token", "rnk")
    now = board.withColumnRenamed("rnk", "rnk_now")
    before = board.select(
        shift("window_end", SLIDE_SECONDS).alias("window_end"), "token", F.col("rnk").alias("rnk_before")
    )
    windows = board.select("window_end").distinct()
    both = now.join(before, ["window_end", "token"], "full_outer").join(windows, "window_end", "left_semi")
    changed = both.where(F.col("rnk_now").isNull() | F.col("rnk_before").isNull())
    return changed.select(
        "window_end", "token",
        F.when(F.col("rnk_now").isNotNull(), F.lit("entered")).otherwise(F.lit("left")).alias("change"),
        F.coalesce("rnk_now", "rnk_before").alias("rnk"),
    )
