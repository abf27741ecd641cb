"""Sliding event-time windows.

A window is ``[end - size, end)`` with ``end`` on a whole multiple of the
slide (aligned to the epoch, so time zones do not matter). With a size of
five minutes and a slide of one minute every timestamped line falls into
five windows, the ones whose end lies in ``(ts, ts + 5 min]``.

Batch counting is pane based: rows are first counted per one-slide pane
(partial aggregation on the map side), and only those small pane counts are
spread to the ``size / slide`` windows that contain each pane. Raw rows are
therefore never replicated five times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_SECONDS = 5 * 60
SLIDE_SECONDS = 60
# How long after a window's end a row may still arrive and count in it.
LATENESS_SECONDS = 10 * 60

_MICROS = 1_000_000

# Chat lines whose rows one task holds at once, in each step that deals them out anew.
LINES_PER_TASK = 200_000


def spread(df: DataFrame, lines: int | None, *keys: str) -> DataFrame:
    """``df``, dealt out by ``keys`` to more tasks than usual where it stems from very many chat ``lines``.

    The session's number of shuffle partitions is fixed, so that the memory of
    each task would otherwise grow with the log.
    """
    tasks = 0 if lines is None else lines // LINES_PER_TASK + 1
    return df.repartition(tasks, *keys) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def panes_per_window(size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> int:
    if size % slide:
        raise ValueError("window size must be a whole number of slides")
    return size // slide


def pane_start(ts: str | Column, slide: int = SLIDE_SECONDS) -> Column:
    """Start of the slide-long pane holding ``ts`` (epoch aligned)."""
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(slide * _MICROS)))


def shift(ts: str | Column, seconds: int | Column) -> Column:
    secs = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(_c(ts)) + secs.cast("long") * _MICROS)


def window_ends(ts: str | Column, size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS) -> Column:
    """Array of the ends of every window holding ``ts`` (empty for a null ts)."""
    k = panes_per_window(size, slide)
    start = pane_start(ts, slide)
    return F.when(
        _c(ts).isNotNull(),
        F.transform(F.sequence(F.lit(1), F.lit(k)), lambda i: shift(start, i * slide)),
    ).otherwise(F.array().cast("array<timestamp>"))


def assign_windows(df: DataFrame, ts: str = "ts", size: int = WINDOW_SECONDS,
                   slide: int = SLIDE_SECONDS) -> DataFrame:
    """One row per input row and window holding it, with window_start and window_end."""
    return (
        df.where(F.col(ts).isNotNull())
        .withColumn("window_end", F.explode(window_ends(ts, size, slide)))
        .withColumn("window_start", shift("window_end", -size))
    )


def sliding_counts(df: DataFrame, keys: Sequence[str], ts: str = "ts", weight: str | None = None,
                   size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS,
                   out: str = "n", lines: int | None = None) -> DataFrame:
    """Per window and key, the number of rows (or the sum of ``weight``).

    Output: ``window_end, *keys, out`` with one row per window and key that
    has at least one row. Rows with a null ``ts`` belong to no window. ``lines``
    is the size of the log, if known (see :func:`spread`).
    """
    k = panes_per_window(size, slide)
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    in_panes = df.where(F.col(ts).isNotNull()).withColumn("_pane", pane_start(ts, slide))
    panes = spread(in_panes, lines, "_pane", *keys).groupBy("_pane", *keys).agg(measure.alias("_pn"))
    in_windows = panes.select(
        F.explode(F.sequence(F.lit(1), F.lit(k))).alias("_k"), "_pane", *keys, "_pn"
    ).select(shift("_pane", F.col("_k") * slide).alias("window_end"), *keys, "_pn")
    return spread(in_windows, lines, "window_end", *keys).groupBy("window_end", *keys).agg(F.sum("_pn").cast("long").alias(out))


def missed_windows(ts: str | Column, received_at: str | Column,
                   size: int = WINDOW_SECONDS, slide: int = SLIDE_SECONDS,
                   lateness: int = LATENESS_SECONDS) -> Column:
    """How many of a row's windows it arrived too late for.

    A row misses window ``end`` when ``received_at >= end + lateness``. The
    ends are ``pane + i * slide`` for ``i = 1..size/slide``, so the count is a
    clamped floor division, with no need to expand the windows.
    """
    k = panes_per_window(size, slide)
    start = F.unix_micros(pane_start(ts, slide))
    gap = F.unix_micros(_c(received_at)) - start - F.lit(lateness * _MICROS)
    missed = F.floor(gap / F.lit(slide * _MICROS))
    return F.greatest(F.lit(0), F.least(F.lit(k), missed)).cast("int")


def on_time(window_end: str | Column, received_at: str | Column,
            lateness: int = LATENESS_SECONDS) -> Column:
    """A row still counts in a window when it arrived before end + lateness."""
    return _c(received_at) < shift(window_end, lateness)
