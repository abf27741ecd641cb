"""Jobs whose output is an estimate or a forecast: checked against exact values and a baseline."""

import os

import pytest

from pyspark.sql import functions as F

from linewise.plans import chat, forecast, leaderboards


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_approx_distinct_authors_within_five_percent(spark, folder):
    exact = {r.channel: r for r in chat.distinct_authors_per_channel(spark, folder).collect()}
    approx = chat.approx_distinct_authors_per_channel(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[r.channel]
        assert r.messages == e.messages
        if e.authors < 100:
            assert r.authors_est == e.authors
        assert abs(r.authors_est - e.authors) <= 0.05 * e.authors


def test_approx_distinct_authors_per_window_within_five_percent(spark, folder):
    exact = {(r.window_end, r.channel): r for r in leaderboards.channel_window_activity(spark, folder).collect()}
    approx = leaderboards.approx_distinct_authors_per_window(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.window_end, r.channel)]
        assert r.messages == e.messages
        assert abs(r.authors_est - e.authors) <= 0.05 * e.authors


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecast_beats_last_minute(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = forecast.emoticon_count_forecast(spark, folder)
    # The same series one minute earlier, from the window counts (0 where absent).
    counts = leaderboards.emoticon_window_counts(spark, folder).select(
        "token", F.col("window_end").alias("prev_end"), F.col("n").alias("prev_n"))
    joined = rows.withColumn("prev_end", F.col("window_end") - F.expr("INTERVAL 1 MINUTE")).join(
        counts, ["token", "prev_end"], "left").withColumn("prev_n", F.coalesce("prev_n", F.lit(0)))
    mae = joined.agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("m"),
                     F.avg(F.abs(F.col("prev_n") - F.col("actual"))).alias("b")).first()
    assert rows.select("token").distinct().count() == 20
    assert mae.m <= mae.b


def test_forecast_uses_only_the_later_third(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = forecast.emoticon_count_forecast(spark, folder)
    ends = rows.select("window_end").distinct().count()
    lines = spark.read.parquet(os.path.join(folder, "chat_lines.parquet")).where("ts is not null")
    span = lines.agg(((F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts"))) / 60).alias("m")).first().m
    assert 0 < ends <= span / 3 + 6


def test_late_arrival_profile(spark, data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, "sf0.001")
    got = {r.channel: r for r in chat.late_arrival_profile(spark, folder).collect()}
    msgs = chat.parse_messages(spark, folder).select("line_id", "channel")
    lines = spark.read.parquet(os.path.join(folder, "chat_lines.parquet")).select("line_id", "ts", "received_at").distinct()
    rows = msgs.join(lines, "line_id").where("ts is not null").select(
        "channel", ((F.unix_micros("received_at") - F.unix_micros("ts")) / 1e6).alias("d")).collect()
    by_channel = {}
    for r in rows:
        by_channel.setdefault(r.channel, []).append(r.d)
    assert set(got) == set(by_channel)
    for channel, delays in by_channel.items():
        delays.sort()
        g = got[channel]
        assert g.lines == len(delays)
        assert g.delayed_lines == sum(d >= 30 for d in delays)
        assert g.max_delay_s == delays[-1]
        n = len(delays)
        lo, hi = delays[max(0, int(0.5 * n) - 2)], delays[min(n - 1, int(0.5 * n) + 2)]
        assert lo <= g.p50_delay_s <= hi
