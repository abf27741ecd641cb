"""Window-to-window state: cumulative, alternating, change, seeds and the generic fold."""

import datetime as dt

import pytest

from linewise.operators.ranking import rank_within
from linewise.operators.state import (
    alternating_step,
    cumulative_step,
    keyed_fold,
    running_delta,
    running_total,
    window_change,
)

BASE = dt.datetime(1970, 1, 1)


def _counts(spark, rows):
    data = [(BASE + dt.timedelta(seconds=s), k, n) for s, k, n in rows]
    return spark.createDataFrame(data, "window_end timestamp, token string, n long")


# One key seen twice at second 600 and once at second 665: its window counts.
EXAMPLE = [(660, "k", 2), (720, "k", 3), (780, "k", 3), (840, "k", 3), (900, "k", 3), (960, "k", 1)]


def _scores(df):
    return [r.score for r in df.orderBy("window_end").collect()]


def test_cumulative(spark):
    assert _scores(running_total(_counts(spark, EXAMPLE), ["token"])) == [2, 5, 8, 11, 14, 15]


def test_alternating(spark):
    assert _scores(running_delta(_counts(spark, EXAMPLE), ["token"])) == [2, 1, 2, 1, 2, -1]


def test_change(spark):
    assert _scores(window_change(_counts(spark, EXAMPLE), ["token"])) == [2, 1, 0, 0, 0, -2]


def test_change_after_gap_counts_from_zero(spark):
    rows = [(60, "k", 5), (180, "k", 2)]
    assert _scores(window_change(_counts(spark, rows), ["token"])) == [5, 2]


def _seeds(spark, seed):
    return spark.createDataFrame([("k", seed), ("only_seed", 99)], "token string, seed long")


def test_seeded_alternating(spark):
    rows = [(60, "k", 1), (120, "k", 6), (180, "k", 3)]
    assert _scores(running_delta(_counts(spark, rows), ["token"], seeds=_seeds(spark, 4))) == [-3, 9, -6]
    rows = [(660, "k", 2), (720, "k", 3), (780, "k", 3), (840, "k", 3), (900, "k", 3), (960, "k", 1)]
    assert _scores(running_delta(_counts(spark, rows), ["token"], seeds=_seeds(spark, 4))) == [-2, 5, -2, 5, -2, 3]


def test_seeded_cumulative_and_seed_only_key_absent(spark):
    rows = [(60, "k", 4)]
    out = running_total(_counts(spark, rows), ["token"], seeds=_seeds(spark, 4))
    assert [(r.token, r.score) for r in out.collect()] == [("k", 8)]


def test_skipped_windows_are_not_zero_filled(spark):
    rows = [(60, "k", 2), (600, "k", 3)]
    assert _scores(running_delta(_counts(spark, rows), ["token"])) == [2, 1]


@pytest.mark.parametrize("step,closed", [(cumulative_step, running_total), (alternating_step, running_delta)])
def test_fold_equals_closed_form(spark, step, closed):
    rows = [(60 * i, k, (i * 7 + len(k)) % 5 + 1) for i in range(1, 30) for k in ("a", "b", "cc") if (i + len(k)) % 4]
    counts = _counts(spark, rows)
    seeds = spark.createDataFrame([("a", 3), ("cc", -2)], "token string, seed long")
    a = {(r.window_end, r.token): r.score for r in keyed_fold(counts, ["token"], step, seeds=seeds).collect()}
    b = {(r.window_end, r.token): r.score for r in closed(counts, ["token"], seeds=seeds).collect()}
    assert a == b


def test_rank_ties_break_by_key_and_keep_negative(spark):
    rows = [(60, "b", 1), (60, "a", 1), (60, "c", -5), (120, "z", 3)]
    df = _counts(spark, rows).withColumnRenamed("n", "score")
    ranked = rank_within(df, ["window_end"], "score", ["token"], k=2)
    got = [(r.window_end.minute, r.rnk, r.token) for r in ranked.orderBy("window_end", "rnk").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (2, 1, "z")]
    everything = rank_within(df, ["window_end"], "score", ["token"], k=None)
    assert everything.count() == 4
