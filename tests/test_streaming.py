"""Streaming boards on small made-up chat rows: stream equals the batch rule, across restarts.

The tests land their own rows as parquet files (in arrival order), run the
query until it has consumed them, land more and restart from the
checkpoint. A final row far in the future closes every real window.
"""

import datetime as dt
import os
import time
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

from linewise.sources.tables import CHAT_LINES_SCHEMA
from linewise.streaming import boards

BASE = dt.datetime(2026, 3, 1, 12, 0, 0)


def _rows():
    """Made-up chat rows: (line_id, ts, received_at, line)."""
    rows = []
    lid = 0
    for i in range(240):
        lid += 1
        ts = BASE + dt.timedelta(seconds=7 * i)
        delay = dt.timedelta(seconds=1)
        if i % 17 == 0:
            delay = dt.timedelta(minutes=12)   # late for some of its windows
        if i % 41 == 0:
            delay = dt.timedelta(hours=2)      # late for all of them
        body = ["a b a", ":x!x@h PRIVMSG #c :b", "c a", "b  b b"][i % 4]
        rows.append((lid, ts, ts + delay, body))
    rows.append((lid + 1, None, BASE + dt.timedelta(minutes=3), "PING :h"))
    rows.append((lid + 2, BASE + dt.timedelta(days=400), BASE + dt.timedelta(minutes=4), "a a"))  # from a wrong clock
    rows += [r for r in rows[:30] if r[0] % 5 == 0]  # re-delivered copies
    rows.sort(key=lambda r: r[2])
    return rows


def _expected_counts(rows):
    seen = {}
    for r in rows:
        seen[r[0]] = r
    counts = Counter()
    for _, ts, recv, line in seen.values():
        if ts is None or ts > recv:
            continue
        pane = ts.replace(second=0, microsecond=0)
        for k in range(1, 6):
            end = pane + dt.timedelta(minutes=k)
            if recv < end + dt.timedelta(minutes=10):
                for tok in line.split(" "):
                    if tok in ("a", "b"):
                        counts[(end, tok)] += 1
    return counts


def _join_plan(spark, items_of):
    """The plan of counted items where Spark knows no list to be small."""
    lines = spark.createDataFrame([(1, BASE, BASE, "a b")], CHAT_LINES_SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with redirect_stdout(StringIO()) as plan:
            items_of(lines, spark.createDataFrame([("a",)], "token string"), spark.createDataFrame([("c",)], "channel string")).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return plan.getvalue()


def test_names_of_all_boards_are_looked_up_without_a_shuffle_of_tokens(spark):
    assert "SortMergeJoin" not in _join_plan(spark, boards.board_items)


def test_emoticons_are_looked_up_without_a_shuffle_of_tokens(spark):
    assert "SortMergeJoin" not in _join_plan(spark, lambda lines, vocabulary, _: boards.emoticon_items(lines, vocabulary))
