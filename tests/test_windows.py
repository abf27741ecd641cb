"""Sliding windows: membership, pane counting and lateness."""

import datetime as dt

from pyspark.sql import functions as F

from linewise.operators.windows import LINES_PER_TASK, assign_windows, missed_windows, sliding_counts, spread

BASE = dt.datetime(1970, 1, 1)


def _at(s):
    return BASE + dt.timedelta(seconds=s)


def test_row_at_second_600_is_in_windows_ending_660_to_900(spark):
    df = spark.createDataFrame([(1, _at(600))], "line_id long, ts timestamp")
    ends = sorted(int((r.window_end - BASE).total_seconds()) for r in assign_windows(df).collect())
    assert ends == [660, 720, 780, 840, 900]


def test_null_ts_is_in_no_window(spark):
    df = spark.createDataFrame([(1, None)], "line_id long, ts timestamp")
    assert assign_windows(df).count() == 0
    assert sliding_counts(df, []).count() == 0


def test_pane_counts_equal_direct_expansion(spark):
    rows = [(i, _at((i * 37) % 1800 + (i % 3) * 0.5), f"k{i % 4}") for i in range(300)]
    df = spark.createDataFrame(rows, "line_id long, ts timestamp, token string")
    direct = {
        (r.window_end, r.token): r.n
        for r in assign_windows(df).groupBy("window_end", "token").agg(F.count("*").alias("n")).collect()
    }
    panes = {(r.window_end, r.token): r.n for r in sliding_counts(df, ["token"]).collect()}
    assert panes == direct
    assert sum(panes.values()) == 5 * 300


def test_missed_windows(spark):
    rows = [
        (1, _at(600), _at(601)),            # on time everywhere
        (2, _at(600), _at(600 + 660)),      # exactly end 660 + 10 min: misses that one
        (3, _at(630), _at(630 + 2 * 3600)),  # hours late: misses all five
        (4, _at(600), _at(600 + 780)),      # misses windows ending 660, 720, 780
    ]
    df = spark.createDataFrame(rows, "line_id long, ts timestamp, received_at timestamp")
    got = {r.line_id: r.m for r in df.select("line_id", missed_windows("ts", "received_at").alias("m")).collect()}
    assert got == {1: 0, 2: 1, 3: 5, 4: 3}


def test_a_long_log_is_dealt_to_more_tasks(spark):
    rows = spark.range(10).withColumn("ts", F.timestamp_seconds("id"))
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread(rows, 40 * LINES_PER_TASK, "id").rdd.getNumPartitions() == 41 > usual
    assert spread(rows, 100, "id") is rows and spread(rows, None, "id") is rows
    counted = [{tuple(r) for r in sliding_counts(rows, ["id"], lines=n).collect()} for n in (None, 40 * LINES_PER_TASK)]
    assert counted[0] == counted[1] and len(counted[0]) == 50
