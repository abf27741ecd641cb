"""Laws the jobs must satisfy on whole tables (smallest scale and the odd tables)."""

import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linewise.plans import chat, fragments, leaderboards


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _timestamped_counts(spark, folder):
    occ = chat.emoticon_occurrences(spark, folder).where("ts is not null")
    return {r.token: r.n for r in occ.groupBy("token").agg(F.count("*").alias("n")).collect()}


def test_window_counts_sum_to_five_times_the_count(spark, folder):
    sums = {r.token: r.s for r in leaderboards.emoticon_window_counts(spark, folder)
            .groupBy("token").agg(F.sum("n").alias("s")).collect()}
    assert sums == {k: 5 * v for k, v in _timestamped_counts(spark, folder).items()}


def test_last_cumulative_score_is_five_times_the_count(spark, folder):
    totals = leaderboards.running_totals(spark, folder)
    last = totals.withColumn("r", F.row_number().over(Window.partitionBy("token").orderBy(F.desc("window_end"))))
    got = {r.token: r.score for r in last.where("r = 1").collect()}
    assert got == {k: 5 * v for k, v in _timestamped_counts(spark, folder).items()}


def test_alternating_score_plus_previous_is_n(spark, folder):
    deltas = leaderboards.running_deltas(spark, folder)
    prev = F.lag("score", 1, 0).over(Window.partitionBy("token").orderBy("window_end"))
    assert deltas.withColumn("prev", prev).where(F.col("score") + F.col("prev") != F.col("n")).count() == 0


def test_top_ten_is_the_head_of_the_full_ranking(spark, folder):
    full = leaderboards.rank_all_emoticons(spark, folder).where("rnk <= 10")
    top = leaderboards.top_emoticons(spark, folder)
    a = {(r.window_end, r.token, r.score, r.rnk) for r in full.collect()}
    b = {(r.window_end, r.token, r.score, r.rnk) for r in top.collect()}
    assert a == b


def test_every_timestamped_line_has_five_windows(spark, folder):
    per_line = chat.line_windows(spark, folder).groupBy("line_id").count()
    assert per_line.where("count != 5").count() == 0
    lines = spark.read.parquet(os.path.join(folder, "chat_lines.parquet")).where("ts is not null")
    assert per_line.count() == lines.select("line_id").distinct().count()


def test_tokens_rejoin_to_the_collapsed_line(spark, folder):
    toks = chat.tokenize_lines(spark, folder)
    joined = toks.groupBy("line_id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("idx", "token"))), lambda s: s["token"]), " ").alias("j"))
    lines = spark.read.parquet(os.path.join(folder, "chat_lines.parquet")).select("line_id", "line").distinct()
    rows = lines.join(joined, "line_id", "left").collect()
    for r in rows:
        expected = re.sub(" +", " ", r.line).strip(" ")
        assert (r.j or "") == expected


def test_ok_sets_align_without_gaps_and_glue_back(spark, folder):
    inv = fragments.fragment_inventory(spark, folder)
    ok = inv.where("status = 'ok'").select("set_id")
    zipped = fragments.zip_fragments(spark, folder).join(ok, "set_id", "left_semi")
    assert zipped.where("a_line is null or b_line is null or c_line is null").count() == 0
    rebuilt = fragments.concatenate_parts(spark, folder)
    glued = rebuilt.join(zipped, ["set_id", "pos"])
    assert glued.count() == rebuilt.count() == zipped.count()
    bad = glued.where(F.col("line") != F.concat("a_line", "b_line", "c_line"))
    assert bad.count() == 0
