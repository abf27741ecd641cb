"""Chat-line operators: de-duplication, tokens, vocabulary and channel matching.

A re-delivered chat row repeats whole (same ``line_id``, every column equal),
so a line is counted once per ``line_id``. Because copies are equal in every
column, anything derived from a line is equal across its copies too, and a
plain ``distinct`` over the derived columns removes them: a hash aggregate
with no buffers, partial on the map side, so even a line delivered millions
of times reaches the shuffle at most once per task. De-duplication is
placed after the cheap narrowing steps wherever possible (after the
vocabulary filter, after the channel filter), so the shuffle moves only the
rows that survive them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions import irc
from linewise.operators.windows import spread


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per line_id (copies are whole, so any copy will do)."""
    cols = columns or tuple(lines.columns)
    if "line_id" not in cols:
        cols = ("line_id",) + tuple(cols)
    return lines.select(*cols).distinct()


def explode_tokens(df: DataFrame, text: str = "line", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """One row per non-empty space-separated token: ``*keep, idx, token``.

    ``idx`` is the 0-based position among the kept tokens.
    """
    return df.select(*keep, F.posexplode(irc.tokens(text)).alias("idx", "token")).withColumn(
        "idx", F.col("idx").cast("int")
    )


def vocabulary_tokens(lines: DataFrame, vocabulary: DataFrame, text: str = "line",
                      keep: Sequence[str] = ("line_id", "ts"), size: int | None = None) -> DataFrame:
    """Tokens equal to a vocabulary entry, once per (line_id, idx).

    Exact, case-sensitive equality; entries are literal text. The semi join
    keeps one row per token whatever the number of equal entries. ``size`` is
    the number of lines, if known (see :func:`linewise.operators.windows.spread`).
    """
    # A plain explode would have each line split twice, first to leave out lines without tokens; the join does that.
    tokens = lines.select(*keep, F.posexplode_outer(irc.tokens(text)).alias("idx", "token"))
    matched = tokens.join(vocabulary.select("token"), "token", "left_semi")
    return spread(matched, size, "line_id", "idx").distinct()


def parse_messages(lines: DataFrame, keep: Sequence[str] = ("line_id", "ts"),
                   parts: Sequence[str] = ("author", "channel", "body"), size: int | None = None) -> DataFrame:
    """Well-formed message lines with the wanted ``parts``, once per line_id.

    Copies are removed by a shuffle of all selected columns, so ask for the
    body only where it is needed. ``size`` is as in :func:`vocabulary_tokens`.
    """
    rule = {"author": irc.message_author, "channel": irc.message_channel, "body": irc.message_body}
    messages = lines.where(irc.is_message("line")).select(*keep, *(rule[p]("line").alias(p) for p in parts))
    return spread(messages, size, "line_id").distinct()


def marked_names(line: str, lengths: str) -> Column:
    """The different texts after each channel marker of a line, cut to every one of ``lengths``."""
    after = F.slice(F.split(line, irc.CHANNEL_MARKER, -1), 2, 1 << 30)
    return F.array_distinct(F.flatten(F.transform(after, lambda t: F.transform(lengths, lambda n: F.substring(t, F.lit(1), n)))))


def match_channels(lines: DataFrame, channels: DataFrame, keep: Sequence[str] = ("line_id", "ts", "line"),
                   match: str = "contains", distinct: bool = True) -> DataFrame:
    """Lines tagged with every listed channel they match, once per (line_id, channel).

    ``contains`` matches 'PRIVMSG #' + channel anywhere in the line (so a
    prefix channel and quoted text match too). The text after each marker is
    cut to every length that a listed channel has, and the pieces are looked
    up by equality, so any number of channels can be matched. ``exact``
    compares the parsed channel of a well-formed message.
    """
    chans = channels.select(F.col("channel").alias("_channel")).distinct()
    if match == "contains":
        base = lines.where(F.contains(F.col("line"), F.lit(irc.CHANNEL_MARKER)))
        lengths = F.broadcast(chans.agg(F.collect_set(F.length("_channel")).alias("_lengths")))  # one row
        # A plain explode would have the names worked out twice, first to leave out lines without any; the join does that.
        joined = base.crossJoin(lengths).withColumn("_channel", F.explode_outer(marked_names("line", "_lengths"))).join(chans, "_channel")
    elif match == "exact":
        joined = lines.where(irc.is_message("line")).withColumn("_channel", irc.message_channel("line")).join(chans, "_channel")
    else:
        raise ValueError(f"unknown match mode: {match}")
    tagged = joined.select(*keep, F.col("_channel").alias("channel"))
    # On a stream, copies are removed upstream under the watermark instead.
    return tagged.distinct() if distinct else tagged


def loose_authors(lines: DataFrame, channels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of the listed channels (substring rule) with their author by the lenient rule.

    Returns ``(authored, malformed)``: (line_id, ts, author, channel), and the
    matched lines whose author cannot be taken (no '!' after the first ':'),
    kept aside with their line_id and channel instead of failing the job. The
    author is taken before copies are removed, so no line text is shuffled.
    """
    ok = irc.loose_author_ok("line")
    authored = match_channels(lines.where(ok).withColumn("author", irc.loose_author("line")), channels, ("line_id", "ts", "author"))
    malformed = match_channels(lines.where(~ok), channels, ("line_id", "line"))
    return authored, malformed.select("line_id", "channel", "line")


def judged_authors(lines: DataFrame, channels: DataFrame) -> DataFrame:
    """As :func:`loose_authors`, in one frame that can be stored: (line_id, ts, channel, author, line).

    ``author`` is null where it cannot be taken, and only there the row has the line.
    """
    author = irc.loose_author("line")
    named = lines.select("line_id", "ts", "line", author.alias("author"), F.when(author.isNull(), F.col("line")).alias("odd"))
    return match_channels(named, channels, ("line_id", "ts", "author", "odd")).select("line_id", "ts", "channel", "author", F.col("odd").alias("line"))
