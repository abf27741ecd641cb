"""Boards of the last five minutes: every minute's top and rising emoticons and most active authors.

A stream publishes these boards as windows close, so a line that arrives later
is missing from them. Once the late lines have landed, the boards computed
from the stored log show which published places are wrong. Corrections are
appended beside the published table and win over it when the boards are read,
so a stream may go on writing meanwhile and nothing is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators.ranking import TOP_COUNT
from linewise.operators.state import window_change
from linewise.operators.windows import sliding_counts
from linewise.plans import chat
from linewise.plans.leaderboards import emoticon_window_counts
from linewise.plans.report import AUTHORS_TITLE, RISING_TITLE, TOP_TITLE
from linewise.sources.workdirs import fresh_dir, path_exists

PLACE = ["title", "window_end", "rnk"]
BOARD_ROWS_SCHEMA = "title string, window_end timestamp, rnk bigint, token string, score bigint"
CORRECTIONS_SCHEMA = ("title string, window_end timestamp, rnk bigint, live_token string, live_score bigint, "
                      "final_token string, final_score bigint, revision bigint")


def titled_boards(counts: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Rows (title, window_end, rnk, token, score) of all boards from per-window counts.

    ``counts`` has window_end, channel, key, n and change. Rows without a
    channel are emoticons, ranked by n and by change; those with one are its
    authors, ranked by n. One shuffle serves all rankings.
    """
    board = Window.partitionBy("window_end", "channel")
    place = lambda by: F.row_number().over(board.orderBy(F.desc(by), "key")).cast("bigint")
    ranked = counts.withColumns({"by_n": place("n"), "by_change": place("change")}).where((F.col("by_n") <= k) | (F.col("by_change") <= k))
    row = lambda title, rnk, score: F.struct(title.alias("title"), F.col(rnk).alias("rnk"), F.col(score).cast("bigint").alias("score"))
    rows = F.when(F.col("channel").isNull(), F.array(row(F.lit(TOP_TITLE), "by_n", "n"), row(F.lit(RISING_TITLE), "by_change", "change"))).otherwise(
        F.array(row(F.concat(F.lit(AUTHORS_TITLE), "channel"), "by_n", "n")))
    return ranked.select("window_end", "key", F.explode(rows).alias("row")).where(F.col("row.rnk") <= k).select(
        "row.title", "window_end", "row.rnk", F.col("key").alias("token"), "row.score")


def final_boards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The boards with every stored line in all of its windows, however late it arrived."""
    emoticons = window_change(emoticon_window_counts(spark, tables_dir), ["token"], out="change")
    authored, _ = chat.followed_authors(spark, tables_dir, "contains")
    authors = sliding_counts(authored, ["channel", "author"])
    return titled_boards(
        emoticons.select("window_end", F.lit(None).cast("string").alias("channel"), F.col("token").alias("key"), "n", "change")
        .unionByName(authors.select("window_end", "channel", F.col("author").alias("key"), "n", F.lit(0).cast("bigint").alias("change"))))


def corrections_path(table: str) -> str:
    return table.rstrip("/") + "_corrections"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    none = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*none.columns) if path_exists(spark, path) else none


def published_boards(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a published board table, with the newest correction of each place."""
    live = _stored(spark, table, BOARD_ROWS_SCHEMA).withColumn("revision", F.lit(0).cast("bigint"))
    mended = _stored(spark, corrections_path(table), CORRECTIONS_SCHEMA).select(
        *PLACE, F.col("final_token").alias("token"), F.col("final_score").alias("score"), "revision")
    newest = live.unionByName(mended).groupBy(*PLACE).agg(F.max_by(F.struct("token", "score"), "revision").alias("row"))
    return newest.where(F.col("row.token").isNotNull()).select(*PLACE, "row.token", "row.score")


def board_differences(live: DataFrame, final: DataFrame) -> DataFrame:
    """Places at which two sets of boards differ, with both values; the side without a row has nulls."""
    side = lambda rows, name: rows.select(*PLACE, F.col("token").alias(f"{name}_token"), F.col("score").alias(f"{name}_score"))
    both = side(live, "live").join(side(final, "final"), PLACE, "full_outer")
    same = F.col("live_token").eqNullSafe(F.col("final_token")) & F.col("live_score").eqNullSafe(F.col("final_score"))
    return both.where(~same)


def correct_boards(table: str, final: DataFrame) -> DataFrame:
    """Mend the published boards in ``table`` so that they equal ``final``; return what was wrong.

    A repeated run finds no difference and changes nothing.
    """
    spark = final.sparkSession
    found = fresh_dir(spark, "board-corrections")
    last = _stored(spark, corrections_path(table), CORRECTIONS_SCHEMA).agg(F.max("revision")).first()[0] or 0
    board_differences(published_boards(spark, table), final).withColumn("revision", F.lit(last + 1).cast("bigint")).write.parquet(found)
    wrong = spark.read.schema(CORRECTIONS_SCHEMA).parquet(found)
    if not wrong.isEmpty():
        wrong.write.mode("append").parquet(corrections_path(table))
    return wrong.drop("revision")
