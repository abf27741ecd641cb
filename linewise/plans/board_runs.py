"""Cumulative boards kept up to date run by run, as chat lines land.

A run reads only the lines that landed since the last one. It adds their
window counts to the stored ones, and scores anew from the first hour that
changed, continuing from the stored scores of all keys before that hour.
Late lines thus correct old boards, at the cost of the hours they reach back.

Under the root folder, every run writes its own part of each table and then
its ledger, which says which run's part of each hour is valid. A run whose
ledger exists is done; repeating it changes nothing, and one that failed
half-way is simply repeated.

=============  =============================================================
``scores``     every key's count and scores in each window, by run and hour
``states``     every key's last scores before the run's first changed hour
``boards``     the ranked boards, and since which run each place has stood
``malformed``  matched lines without an author
``ledger``     one row for each run
=============  =============================================================
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import chat as C
from linewise.operators.ranking import rank_within
from linewise.operators.state import running_delta, running_total
from linewise.operators.windows import sliding_counts
from linewise.plans import lookups
from linewise.plans.report import AUTHORS_TITLE, RISING_TITLE, TOP_TITLE
from linewise.sources import tables, workdirs

_KEY = ["title", "token"]
_PLACE = ["title", "window_end", "rnk"]
_SCORES = "window_end timestamp, title string, token string, n bigint, cumulative bigint, alternating bigint"
_STATES = "title string, token string, cumulative bigint, alternating bigint"
_BOARDS = "title string, window_end timestamp, rnk bigint, token string, score bigint, settled_at timestamp"
_LEDGER = "run bigint, valid map<bigint, bigint>, first_hours map<bigint, bigint>"


def hour_of(time: str) -> Column:
    """Whole hours since 1970."""
    return F.floor(F.unix_seconds(time) / 3600)


@dataclass
class Ledger:
    """Which run's part of each hour is valid, and the first hour that each run changed."""

    valid: dict[int, int] = field(default_factory=dict)
    first_hours: dict[int, int] = field(default_factory=dict)


def _ledger(spark: SparkSession, root: str, before: int | None = None) -> Ledger:
    if not workdirs.path_exists(spark, f"{root}/ledger"):
        return Ledger()
    rows = spark.read.schema(_LEDGER).parquet(f"{root}/ledger")
    last = (rows if before is None else rows.where(F.col("run") < before)).orderBy(F.desc("run")).first()
    return Ledger(last.valid, last.first_hours) if last else Ledger()


def _hours(spark: SparkSession, root: str, table: str, schema: str, ledger: Ledger, since: int, until: int | None = None) -> DataFrame:
    """The valid rows of ``table`` in the hours from ``since`` and before ``until``."""
    wanted = {hour: run for hour, run in ledger.valid.items() if hour >= since and (until is None or hour < until)}
    paths = [f"{root}/{table}/run={run}/hour={hour}" for hour, run in wanted.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _counted(lines: DataFrame, vocabulary: DataFrame, followed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Window counts of emoticons and followed authors, and the matched lines without an author."""
    emoticons = C.vocabulary_tokens(lines, vocabulary).select("ts", F.lit(TOP_TITLE).alias("title"), "token")
    authored, malformed = C.loose_authors(lines, followed)
    authors = authored.select("ts", F.concat(F.lit(AUTHORS_TITLE), "channel").alias("title"), F.col("author").alias("token"))
    return sliding_counts(emoticons.unionByName(authors), _KEY), malformed


def _states_before(spark: SparkSession, root: str, ledger: Ledger, hour: int) -> DataFrame:
    """Every key's last scores before ``hour``.

    The last run whose first changed hour isn't later has them as they were
    before that hour; no run since has changed anything earlier.
    """
    runs = [run for run, first in ledger.first_hours.items() if first <= hour]
    if not runs:
        return spark.createDataFrame([], _STATES)
    stored = spark.read.schema(_STATES).parquet(f"{root}/states/run={max(runs)}").withColumn("window_end", F.lit(None).cast("timestamp"))
    since = _hours(spark, root, "scores", _SCORES, ledger, ledger.first_hours[max(runs)], hour).drop("n")
    latest = stored.unionByName(since).groupBy(*_KEY).agg(
        F.max(F.struct("window_end", "cumulative", "alternating")).alias("last"))  # a null time is the earliest
    return latest.select(*_KEY, "last.cumulative", "last.alternating")


def _ranked(scores: DataFrame) -> DataFrame:
    row = lambda title, score: F.struct(title.alias("title"), F.col(score).alias("score"))
    top = row(F.col("title"), "cumulative")
    rows = F.when(F.col("title") == TOP_TITLE, F.array(top, row(F.lit(RISING_TITLE), "alternating"))).otherwise(F.array(top))
    scored = scores.select("window_end", "token", F.explode(rows).alias("row")).select("window_end", "token", "row.*")
    return rank_within(scored, ["window_end", "title"], "score", ["token"]).select(*_PLACE, "token", "score")


def update_boards(lines: DataFrame, vocabulary: DataFrame, followed: DataFrame, root: str, run: int) -> None:
    """Bring the boards under ``root`` up to date with the ``lines`` that landed in hour ``run``.

    Runs go forward in time. Copies of a line land in the same run, as they carry the same ``received_at``.
    """
    spark = lines.sparkSession
    if workdirs.path_exists(spark, f"{root}/ledger/run={run}/_SUCCESS"):
        return
    ledger = _ledger(spark, root, run)
    part = f"run={run}"
    counted, malformed = _counted(lines, vocabulary, followed)
    malformed.write.mode("overwrite").parquet(f"{root}/malformed/{part}")
    counted.write.mode("overwrite").parquet(f"{root}/added/{part}")
    added = spark.read.schema(counted.schema).parquet(f"{root}/added/{part}")
    first = added.agg(F.min(hour_of("window_end"))).first()[0]
    if first is not None:
        _states_before(spark, root, ledger, first).write.mode("overwrite").parquet(f"{root}/states/{part}")
        states = spark.read.schema(_STATES).parquet(f"{root}/states/{part}")
        stored = _hours(spark, root, "scores", _SCORES, ledger, first).select(*added.columns)
        counts = stored.unionByName(added).groupBy("window_end", *_KEY).agg(F.sum("n").alias("n"))
        for score, method in (("cumulative", running_total), ("alternating", running_delta)):
            counts = method(counts, _KEY, seeds=states.select(*_KEY, F.col(score).alias("seed")), out=score)
        by_hour = lambda rows, table: rows.withColumn("hour", hour_of("window_end")).write.mode("overwrite").partitionBy("hour").parquet(f"{root}/{table}/{part}")
        by_hour(counts, "scores")
        scores = spark.read.parquet(f"{root}/scores/{part}")

        before = _hours(spark, root, "boards", _BOARDS, ledger, first).select(
            *_PLACE, F.col("token").alias("_token"), F.col("score").alias("_score"), F.col("settled_at").alias("_settled"))
        stood = (F.col("token") == F.col("_token")) & (F.col("score") == F.col("_score"))
        by_hour(_ranked(scores).join(before, _PLACE, "left").select(
            *_PLACE, "token", "score", F.when(stood, F.col("_settled")).otherwise(F.timestamp_seconds(F.lit((run + 1) * 3600))).alias("settled_at")), "boards")
        hours = [r.hour for r in scores.select("hour").distinct().collect()]
        ledger = Ledger(ledger.valid | dict.fromkeys(hours, run), ledger.first_hours | {run: first})
    spark.createDataFrame([(ledger.valid, ledger.first_hours)], _LEDGER.split(", ", 1)[1]).coalesce(1).write.mode("overwrite").parquet(f"{root}/ledger/{part}")


def current_boards(spark: SparkSession, root: str) -> DataFrame:
    """The boards after the last run: (title, window_end, rnk, token, score, settled_at).

    ``settled_at`` is the end of the run since which the place has had this token and score.
    """
    return _hours(spark, root, "boards", _BOARDS, _ledger(spark, root), 0)


def boards_by_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The boards of the whole log, kept up to date by a run for every hour in which lines landed."""
    root = root or workdirs.fresh_dir(spark, "boards_by_run")
    vocabulary = lookups.vocabulary_of(tables.emote_sets(spark, tables_dir))
    followed = lookups.followed_channels_of(tables.stream_listings(spark, tables_dir))
    lines = tables.chat_lines(spark, tables_dir)
    for run in sorted(r.run for r in lines.select(hour_of("received_at").alias("run")).distinct().collect()):
        start, end = (F.timestamp_seconds(F.lit(hour * 3600)) for hour in (run, run + 1))
        update_boards(lines.where((F.col("received_at") >= start) & (F.col("received_at") < end)), vocabulary, followed, root, run)
    return current_boards(spark, root)
