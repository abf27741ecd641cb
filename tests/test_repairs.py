"""Rows that must not be lost, set aside or changed: late lines, rejects, invalid sets, odd dates."""

import datetime as dt
import os

from pyspark.sql import functions as F

from linewise import __main__ as command_line
from linewise.operators import chat as C
from linewise.plans import chat, fragments, leaderboards, merge

LINES = "line_id bigint, ts timestamp, received_at timestamp, line string"


def _at(hour):
    return dt.datetime(2026, 11, 7, hour)


def test_any_number_of_channels_match_by_substring(spark):
    channels = spark.range(1001).select(F.concat(F.lit("c"), "id").alias("channel"))
    lines = spark.createDataFrame([(1, ":a!a PRIVMSG #c100 :see PRIVMSG #c7"), (2, "PRIVMSG #x"), (3, "PRIVMSG #c1")], "line_id bigint, line string")
    found = {(r.line_id, r.channel) for r in C.match_channels(lines, channels, ("line_id",)).collect()}
    assert found == {(1, "c1"), (1, "c10"), (1, "c100"), (1, "c7"), (3, "c1")}


def test_no_message_text_is_shuffled_to_count_authors(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for job in (chat.top_authors_overall, chat.distinct_authors_per_channel, leaderboards.top_authors_window,
                leaderboards.top_authors_all_channels, leaderboards.channel_window_activity, leaderboards.top_channels_by_messages):
        plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
        kept = [part for part in plan.splitlines() if "Aggregate [line_id" in part]
        assert kept and not any(" line#" in part or " body#" in part for part in kept), job.__name__


def test_rejected_lines_are_written(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    chat.author_counts(spark, folder, f"{scratch}/a")
    leaderboards.top_authors(spark, folder, f"{scratch}/b")
    fragments.parse_concatenated_records(spark, folder, f"{scratch}/c")
    expected = chat.author_counts_with_rejects(spark, folder)[1].count()
    assert spark.read.parquet(f"{scratch}/a").count() == spark.read.parquet(f"{scratch}/b").count() == expected
    assert spark.read.parquet(f"{scratch}/c").columns == ["set_id", "pos", "line"]


def test_sets_from_log_files_and_repeated_rejects(spark, scratch):
    os.makedirs(f"{scratch}/logs")
    for name, text in {"1_a": "x\ny\n", "1_b": "1\n2\n", "1_c": "p\nq\n", "2_a": "z\n"}.items():
        with open(f"{scratch}/logs/{name}.log", "w") as file:
            file.write(text)
    command_line.main(["concatenate-logs", f"{scratch}/logs", f"{scratch}/out"], spark)
    assert sorted(tuple(r) for r in fragments.read_sets(spark, f"{scratch}/out/sets").collect()) == [(1, 0, "x1p"), (1, 1, "y2q")]
    invalid = spark.createDataFrame([(5, "a", 0, "only")], "set_id bigint, fragment string, pos bigint, line string")
    for _ in range(2):
        assert fragments.concatenate_new_sets_of(invalid, f"{scratch}/new").rebuilt.count() == 0
    assert spark.read.parquet(f"{scratch}/new/rejected").count() == 1


def test_seconds_stop_at_59(spark):
    rows = spark.createDataFrame([(1, 0, "1;n;;0;0;1.2.2020 3:04:60;1.2.2020 3:04:59")], "set_id bigint, pos bigint, line string")
    record = fragments.parse_records(rows)[0].first()
    assert record.date_1 is None and record.date_2 == dt.datetime(2020, 2, 1, 3, 4, 59)


def test_merging_again_in_another_time_zone_adds_nothing(spark, scratch):
    rows = spark.createDataFrame([(1, None, _at(23), "x")], LINES).select(
        "line_id", "ts", F.timestamp_seconds(F.lit(1_794_092_400)).alias("received_at"), "line")
    for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        merged = merge.merge_lines(rows, f"{scratch}/clean").count()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert merged == 1
