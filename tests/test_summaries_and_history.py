"""Author boards from summaries against exact counts, and the history of emoticons. Lines are made up for the tests."""

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest

from linewise.plans import author_summaries
from linewise.plans.chat_sql import LINES_CTE, MESSAGES_CTE
from linewise.plans.emoticon_history import emoticon_history, emoticon_uses, listed_spans
from linewise.plans.emoticon_history_sql import EMOTICON_HISTORY_SQL
from linewise.sources.tables import CHAT_LINES_SCHEMA, DOCUMENT_SCHEMA
from oracle import assert_same, duckdb_rows

T0 = dt.datetime(2026, 3, 1, 9, 30)


def _check_boards(rows, exact):
    """Counts within a hundredth of the channel's lines, and nobody left out who has more than that beyond the last place."""
    boards = {}
    for channel, rnk, author, messages in sorted(rows):
        boards.setdefault(channel, []).append((author, messages))
        assert len(boards[channel]) == rnk <= 10
    assert boards.keys() == exact.keys()
    for channel, counts in exact.items():
        allowed, board = sum(counts.values()) / 100, boards[channel]
        assert board == sorted(board, key=lambda r: (-r[1], r[0]))
        assert all(abs(messages - counts[author]) <= allowed for author, messages in board)
        least = board[-1][1] if len(board) == 10 else 0
        assert all(n <= least + allowed for author, n in counts.items() if author not in dict(board))


def test_boards_of_many_authors_stay_within_the_allowed_error(spark, scratch):
    rng = random.Random(8)
    exact, rows = {"busy": Counter(), "small": Counter()}, []
    for i in range(60_000):
        channel = "busy" if i % 50 else "small"
        author = f"u{int(rng.paretovariate(0.4)) % 20_000}"
        exact[channel][author] += 1
        rows.append((i, T0 + dt.timedelta(seconds=i / 6), T0, f":{author}!x@h PRIVMSG #{channel} :hi"))
    rows += rows[:500]
    author_summaries.write_summaries(spark.createDataFrame(rows, CHAT_LINES_SCHEMA), f"{scratch}/all")
    summaries = spark.read.parquet(f"{scratch}/all")
    assert len(exact["busy"]) > 3 * author_summaries.TRACKED_AUTHORS and summaries.count() == 8
    _check_boards(map(tuple, author_summaries.boards_of_summaries(summaries).collect()), exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_boards_of_the_log(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = {}
    for channel, author, n in duckdb_rows(folder, f"WITH {LINES_CTE}, {MESSAGES_CTE} SELECT channel, author, count(*) FROM messages WHERE ts IS NOT NULL GROUP BY ALL")[1]:
        exact.setdefault(channel, Counter())[author] = n
    _check_boards(map(tuple, author_summaries.author_boards_from_summaries(spark, folder).collect()), exact)


def test_spans_and_uses(spark):
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    document = lambda *codes: json.dumps({"emoticons": [{"regex": c} for c in codes]})
    docs = [(1, at(0), document("a", "b", "a")), (2, at(10), document("a")), (9, at(20), document("b")), (3, at(20), document("a")),
            (4, at(25), "{"), (5, at(30), document("a", "b"))]
    lines = [(1, at(-1), "a"), (2, at(0), "a a b"), (2, at(0), "a a b"), (3, at(15), "a b"), (4, at(20), "a b"), (5, at(26), "b"), (6, at(3000), "a"), (7, None, "a")]
    spans = listed_spans(spark.createDataFrame(docs, DOCUMENT_SCHEMA))
    found = emoticon_uses(spark.createDataFrame(lines, "line_id bigint, ts timestamp, line string"), spans)
    assert {tuple(r) for r in found.collect()} == {("a", at(0), at(20), 3), ("a", at(30), None, 1), ("b", at(0), at(10), 1), ("b", at(20), None, 2)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_its_statement(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(emoticon_history(spark, folder), folder, EMOTICON_HISTORY_SQL)
