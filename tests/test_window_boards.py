"""Five-minute boards, their corrections, and boards over plain text lines."""

import datetime as dt
import os

from pyspark.sql import functions as F

from linewise.plans import leaderboards, window_boards
from linewise.plans.report import AUTHORS_TITLE, RISING_TITLE, TOP_TITLE
from linewise.streaming import text_lines

MINUTE = dt.datetime(2026, 3, 1, 12, 0)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_final_boards_are_those_of_the_single_jobs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    authors = leaderboards.top_authors_window(spark, folder)
    single = (
        leaderboards.top_emoticons_window(spark, folder).select(F.lit(TOP_TITLE), "window_end", "rnk", "token", "score")
        .union(leaderboards.rising_emoticons_change(spark, folder).select(F.lit(RISING_TITLE), "window_end", "rnk", "token", "score"))
        .union(authors.select(F.concat(F.lit(AUTHORS_TITLE), "channel"), "window_end", "rnk", "author", "score")))
    found = _rows(window_boards.final_boards(spark, folder))
    assert found and found == _rows(single)


def test_corrections_mend_the_boards_once(spark, scratch):
    """Made-up boards: one place is right, one wrong, one missing and one too many."""
    table = os.path.join(scratch, "boards")
    boards = lambda *rows: spark.createDataFrame([("t", MINUTE, *r) for r in rows], window_boards.BOARD_ROWS_SCHEMA)
    boards((1, "a", 9), (2, "b", 5)).write.parquet(os.path.join(table, "batch_id=0"))
    boards((4, "x", 1)).write.parquet(os.path.join(table, "batch_id=7"))
    final = boards((1, "a", 9), (2, "c", 6), (3, "b", 5))
    wrong = window_boards.correct_boards(table, final)
    assert {tuple(r)[2:] for r in wrong.collect()} == {(2, "b", 5, "c", 6), (3, None, None, "b", 5), (4, "x", 1, None, None)}
    assert _rows(window_boards.published_boards(spark, table)) == _rows(final)
    assert window_boards.correct_boards(table, final).isEmpty()
    later = boards((1, "d", 10))
    assert window_boards.correct_boards(table, later).count() == 3
    assert _rows(window_boards.published_boards(spark, table)) == _rows(later)


def test_text_lines_count_five_times_across_restarts(spark, scratch):
    """Made-up chat text with every line ending, equal lines and a line without an author."""
    landing, table, checkpoint = (os.path.join(scratch, p) for p in ("landing", "table", "checkpoint"))
    os.mkdir(landing)
    vocabulary = spark.createDataFrame([("Hi",), ("Yo",)], "token string")
    followed = spark.createDataFrame([("c",)], "channel string")
    said = ":ann!a@h PRIVMSG #c :so Hi"
    texts = [f"{said}\r\n{said}\rYo Yo\n", f"{said}\nPRIVMSG #c nobody", f"{said} Yo\n"]
    for i, text in enumerate(texts):
        with open(os.path.join(landing, f"{i}.txt"), "w", newline="") as file:
            file.write(text)
        last = i == len(texts) - 1
        # The last line arrives a day later, so the windows of all others close and its own stay open.
        arrival = F.current_timestamp() + F.expr("INTERVAL 1 DAY") if last else None
        stream = text_lines.read_text_stream(spark, landing, arrival)
        text_lines.malformed_text_query(stream, followed, table + "_odd", checkpoint + "_odd").awaitTermination()
        text_lines.text_boards_query(stream, vocabulary, followed, table, checkpoint).awaitTermination()
    assert _rows(text_lines.last_scores(spark, table)) == [(AUTHORS_TITLE + "c", "ann", 15), (TOP_TITLE, "Hi", 15), (TOP_TITLE, "Yo", 10)]
    board = spark.read.parquet(table)
    assert board.where(f"title = '{TOP_TITLE}' AND rnk = 1").agg(F.max("score")).first()[0] == 15
    assert [r.line for r in spark.read.parquet(table + "_odd").collect()] == ["PRIVMSG #c nobody"]
