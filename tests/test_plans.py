"""Physical plans: lookups broadcast, filters pushed into the scan, Python only where intended,
and no operator that funnels data rows into a single partition."""

import os

import pytest

from linewise.plans import chat, fragments, leaderboards, lookups, report

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_feeds(plan: str) -> list[str]:
    """The operator under every exchange into a single partition."""
    lines = plan.splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line and i + 1 < len(lines)]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [
    leaderboards.top_emoticons, leaderboards.rising_emoticons, leaderboards.top_authors, chat.emoticon_counts,
    leaderboards.channel_window_activity, leaderboards.top_emoticons_per_channel, report.chat_report_rows,
    fragments.zip_fragments, chat.parse_messages, lookups.top_channels,
])
def test_no_python_and_no_single_partition(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert not any(op in plan for op in PYTHON_OPERATORS), plan
    # A global aggregate may gather its partial results (one row per task) in one
    # partition; raw rows never are.
    for feed in _single_partition_feeds(plan):
        assert "Aggregate" in feed and "partial_" in feed, feed


def test_vocabulary_is_broadcast(spark, folder):
    plan = _plan(chat.emoticon_counts(spark, folder))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_followed_channels_are_broadcast(spark, folder):
    plan = _plan(leaderboards.top_authors_window(spark, folder))
    assert "BroadcastNestedLoopJoin" in plan
    assert "CartesianProduct" not in plan


def test_channel_filter_is_pushed_into_the_scan(spark, folder):
    plan = _plan(chat.channel_lines(spark, folder))
    assert "StringContains(line,PRIVMSG #vantorelle)" in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(chat.emoticon_counts(spark, folder))
    assert "ReadSchema: struct<line_id:bigint,ts:timestamp,line:string>" in plan
    assert "received_at" not in plan.split("chat_lines.parquet")[1].split("\n")[0]


def test_top_k_is_limited_before_the_shuffle(spark, folder):
    plan = _plan(leaderboards.top_emoticons_window(spark, folder))
    assert "WindowGroupLimit" in plan
