"""When channels fall silent and when talk resumes, from the live chat stream.

A channel's talk is kept as runs: stretches without a pause of the given
length. A pause between two runs is a silence, and so is the time after the
last run once the clock says that it has lasted long enough. A timer watches
for that, so a silence is reported while it lasts, even if no line arrives
anywhere. Later lines add its end, or take it back if talk had gone on.

Each micro-batch is cut down to its runs before the shuffle, so a busy
channel sends a few rows, not all its lines. State is only the runs that a
late line could still reach.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from linewise.functions import irc
from linewise.operators.windows import LATENESS_SECONDS, shift
from linewise.sources.shipping import ship_package
from linewise.streaming.boards import start
from linewise.streaming.sources import ensure_state_store

QUIET_SECONDS = 5 * 60

_BATCHES_WITHOUT_DATA = "spark.sql.streaming.noDataMicroBatches.enabled"
_MICROS = 1_000_000
_RUN_SCHEMA = "channel string, first bigint, last bigint, received bigint"
_CHANGE_SCHEMA = "channel string, quiet_from bigint, quiet_until bigint, real boolean"

Run = tuple[int, int]


def joined_runs(runs: Iterable[Run], pause: int) -> list[Run]:
    """Runs in order, those less than ``pause`` apart as one."""
    found: list[Run] = []
    for first, last in sorted(runs):
        if found and first - found[-1][1] < pause:
            found[-1] = found[-1][0], max(found[-1][1], last)
        else:
            found.append((first, last))
    return found


def _runs_of_batches(pause: int):
    """The runs of each channel in a task's share of a micro-batch."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lines in frames:
            lines = lines.sort_values(["channel", "at"], kind="stable")
            new = (lines["channel"] != lines["channel"].shift()) | (lines["at"].diff() >= pause)
            yield lines.groupby(new.cumsum()).agg(channel=("channel", "first"), first=("at", "min"), last=("at", "max"), received=("received", "max"))

    return run


class Silences(StatefulProcessor):
    """Keep a channel's recent runs and report each change to its silences."""

    def __init__(self, pause: int, lateness: int):
        self.pause, self.lateness = pause, lateness

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # Runs in order; whether the silence after the last one has been reported.
        self.talk = handle.getValueState("talk", "firsts array<bigint>, lasts array<bigint>, received bigint, reported boolean")

    def _state(self) -> tuple[list[Run], int, bool]:
        if not self.talk.exists():
            return [], 0, False
        firsts, lasts, received, reported = self.talk.get()
        return list(zip(firsts, lasts, strict=True)), received, reported

    def _silences(self, runs: list[Run], reported: bool) -> dict[int, int | None]:
        ends = [first for first, _ in runs[1:]] + [None]
        found = {last: end for (_, last), end in zip(runs, ends, strict=True)} if runs else {}
        return found if reported else {start: end for start, end in found.items() if end is not None}

    def _changes(self, key, before: dict[int, int | None], after: dict[int, int | None]) -> Iterator[pd.DataFrame]:
        rows = [(key[0], start, None, False) for start in before if start not in after]
        rows += [(key[0], start, end, True) for start, end in after.items() if start not in before or before[start] != end]
        if rows:
            channel, start, end, real = zip(*rows, strict=True)
            yield pd.DataFrame({"channel": channel, "quiet_from": start, "quiet_until": pd.array(end, "Int64"), "real": real})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        old, received, reported = self._state()
        new = pd.concat(list(rows), ignore_index=True)
        received = max(received, int(new["received"].max()))
        runs = joined_runs([*old, *zip(new["first"].tolist(), new["last"].tolist(), strict=True)], self.pause)
        due = runs[-1][1] + self.pause
        overdue = due <= timerValues.getCurrentProcessingTimeInMs() * 1000
        if not overdue:
            self.handle.registerTimer(-(-due // 1000))
        yield from self._changes(key, self._silences(old, reported), self._silences(runs, overdue))
        # A line still to come is younger than this; it reaches the last run before it at most.
        reachable = received - self.lateness
        settled = sum(last <= reachable for _, last in runs[:-1])
        runs = runs[max(settled - 1, 0):]
        self.talk.update(([r[0] for r in runs], [r[1] for r in runs], received, overdue))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        runs, received, reported = self._state()
        # Timers set before newer talk find nothing to report.
        if not reported and runs[-1][1] + self.pause <= timerValues.getCurrentProcessingTimeInMs() * 1000:
            yield from self._changes(key, {}, {runs[-1][1]: None})
            self.talk.update(([r[0] for r in runs], [r[1] for r in runs], received, True))

    def close(self) -> None:
        pass


def silence_changes(stream: DataFrame, pause: int = QUIET_SECONDS, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Streaming changes to each channel's silences: (channel, quiet_from, quiet_until, real).

    A row replaces the earlier ones with its channel and ``quiet_from``; a
    row that isn't ``real`` takes them back. Lines that arrive ``lateness``
    seconds after they were sent, or later, don't count.
    """
    ship_package(stream.sparkSession)
    counted = stream.where(irc.is_message("line") & (F.col("received_at") < shift("ts", lateness)))
    lines = counted.select(irc.message_channel("line").alias("channel"), F.unix_micros("ts").alias("at"), F.unix_micros("received_at").alias("received"))
    runs = lines.mapInPandas(_runs_of_batches(pause * _MICROS), _RUN_SCHEMA)
    changes = runs.groupBy("channel").transformWithStateInPandas(
        Silences(pause * _MICROS, lateness * _MICROS), _CHANGE_SCHEMA, outputMode="Append", timeMode="ProcessingTime")
    time = lambda c: F.timestamp_micros(c).alias(c)
    return changes.select("channel", time("quiet_from"), time("quiet_until"), "real")


def silences_query(stream: DataFrame, table: str, checkpoint: str, pause: int = QUIET_SECONDS, available_now: bool = True, **kw) -> StreamingQuery:
    """Start writing the changes to ``table``; read them with :func:`silences`.

    A live query runs its timers in micro-batches without lines. With
    ``available_now`` there are none, as such a query would never end.
    """
    conf = stream.sparkSession.conf
    ensure_state_store(stream.sparkSession)
    before = conf.get(_BATCHES_WITHOUT_DATA)
    conf.set(_BATCHES_WITHOUT_DATA, str(not available_now).lower())
    try:
        return start(silence_changes(stream, pause), table, checkpoint, available_now=available_now, **kw)
    finally:
        conf.set(_BATCHES_WITHOUT_DATA, before)


def silences(spark: SparkSession, table: str) -> DataFrame:
    """The silences known so far: (channel, quiet_from, quiet_until), the end being null while they last."""
    schema = "channel string, quiet_from timestamp, quiet_until timestamp, real boolean, batch_id bigint"
    newest = spark.read.schema(schema).parquet(table).groupBy("channel", "quiet_from").agg(
        F.max_by(F.struct("quiet_until", "real"), "batch_id").alias("row"))
    return newest.where("row.real").select("channel", "quiet_from", "row.quiet_until")
