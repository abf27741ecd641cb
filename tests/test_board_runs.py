"""Boards kept run by run, on chat lines made up for the tests and on the small tables."""

import datetime as dt
import os

import pytest

from linewise.plans import board_runs
from linewise.plans.board_runs_sql import BOARDS_BY_RUN_SQL
from linewise.plans.report import AUTHORS_TITLE, RISING_TITLE, TOP_TITLE
from linewise.sources.tables import CHAT_LINES_SCHEMA
from oracle import assert_same

T0 = dt.datetime(2026, 3, 1, 10, 57, 30)
HOUR = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600


@pytest.fixture
def lookups(spark):
    return spark.createDataFrame([("x",), ("y",)], "token string"), spark.createDataFrame([("c",)], "channel string")


def _run(spark, lookups, root, run, *lines):
    rows = [(i, ts, T0 + dt.timedelta(hours=run), text) for i, (ts, text) in enumerate(lines, run * 100)]
    board_runs.update_boards(spark.createDataFrame(rows, CHAT_LINES_SCHEMA), *lookups, root, HOUR + run)
    return {(r.title, r.window_end.strftime("%H:%M"), r.rnk): (r.token, r.score, r.settled_at.hour) for r in board_runs.current_boards(spark, root).collect()}


def test_a_late_line_changes_later_scores_and_only_those(spark, scratch, lookups):
    first = _run(spark, lookups, scratch, 0, (T0, "x x"), (None, "x"), (T0, ":a!a@h PRIVMSG #c :y"))
    ends = ["10:58", "10:59", "11:00", "11:01", "11:02"]
    assert [first[TOP_TITLE, end, 1] for end in ends] == [("x", 2 * k, 11) for k in range(1, 6)]
    assert [first[RISING_TITLE, end, 1] for end in ends[:2]] == [("x", 2, 11), ("x", 0, 11)]
    assert first[AUTHORS_TITLE + "c", "11:02", 1] == ("a", 5, 11)
    second = _run(spark, lookups, scratch, 1, (T0 + dt.timedelta(minutes=30), "x"))
    assert {k: v for k, v in second.items() if k in first} == first and second[TOP_TITLE, "11:28", 1] == ("x", 11, 12)
    # It lands two hours late, in the last window of the first lines.
    third = _run(spark, lookups, scratch, 2, (T0 + dt.timedelta(minutes=4), "x"))
    assert [third[TOP_TITLE, end, 1] for end in ends] == [("x", 2, 11), ("x", 4, 11), ("x", 6, 11), ("x", 8, 11), ("x", 11, 13)]
    assert third[TOP_TITLE, "11:28", 1] == ("x", 16, 13) and third[AUTHORS_TITLE + "c", "11:02", 1] == ("a", 5, 11)


def test_repeated_and_empty_runs_change_nothing(spark, scratch, lookups):
    lines = (T0, "x"), (T0, "PRIVMSG #c without an author")
    once = _run(spark, lookups, scratch, 0, *lines)
    assert _run(spark, lookups, scratch, 0, *lines) == once == _run(spark, lookups, scratch, 1, (None, "x"))
    assert [r.line_id for r in spark.read.parquet(f"{scratch}/malformed").collect()] == [1]


def test_a_run_opens_only_the_hours_that_it_changes(spark, scratch, lookups):
    _run(spark, lookups, scratch, 0, (T0, "x"))
    _run(spark, lookups, scratch, 1, (T0 + dt.timedelta(hours=2), "x"))
    # Made unreadable for the test: the scores of the first hours, which the next run continues from.
    for folder, _, names in os.walk(f"{scratch}/scores/run={HOUR}"):
        for name in names:
            open(os.path.join(folder, name), "w").close()
    assert _run(spark, lookups, scratch, 2, (T0 + dt.timedelta(hours=3), "x"))[TOP_TITLE, "13:58", 1] == ("x", 11, 13)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_boards_equal_their_statement(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(board_runs.boards_by_run(spark, folder), folder, BOARDS_BY_RUN_SQL)
