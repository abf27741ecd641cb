"""One-minute-ahead forecast of the leading emoticons' five-minute counts.

The series of each of the top emoticons (whole-log ranking) is its count in
every sliding window from the first to the last window of the data, 0 where
absent. Consecutive window counts differ by the pane that enters minus the
pane that leaves: ``n[t] - n[t-1] = m(t-1) - m(t-6)``, with ``m(p)`` the
count of the one-minute pane starting at ``p``. Summing those differences
five minutes apart recovers every pane count from the window series alone,
so at time ``t`` (using windows ending before ``t`` only) the pane about to
leave, ``m(t-6)``, is known exactly; only the entering pane must be guessed.

Candidate models, all corrections of the "same as last minute" guess:

* ``last``: ``n[t-1]`` itself;
* ``linear``: ``n[t-1] + a + b m(t-6) + c m(t-2) + d n[t-1]/5`` fitted by
  least squares (only the 4x4 normal equations are summed by Spark; the
  tiny system is solved on the driver), and the same rounded to a count;
* ``swap``: ``n[t-1] - m(t-6) + n[t-1]/5``, the leaving pane replaced by
  an average pane, also with that average rounded to a count;
* ``drop``: ``n[t-1] - m(t-6)``, for sparse series whose panes are mostly
  empty.

Only the first two thirds of the window ends are used for learning: the
model with the smallest mean absolute error on the last third of that
span (fitted on the rest) is chosen, refitted on the whole training span,
and applied to the later ends.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.operators.ranking import top_overall
from linewise.operators.windows import SLIDE_SECONDS, WINDOW_SECONDS, pane_start, shift, sliding_counts
from linewise.plans import chat
from linewise.sources import tables, workdirs

SERIES = 20
TRAIN_SHARE = 2.0 / 3.0
FEATURES = ("one", "leaving", "recent", "level")


def series_of(counts: DataFrame, top_tokens: DataFrame, first_end, last_end) -> DataFrame:
    """Dense (token, window_end, n) series over every window end from ``first_end`` to ``last_end``."""
    ends = F.sequence(F.lit(first_end), F.lit(last_end), F.expr(f"INTERVAL {SLIDE_SECONDS} SECONDS"))
    grid = top_tokens.select("token", F.explode(ends).alias("window_end"))
    return grid.join(counts.select("token", "window_end", "n"), ["token", "window_end"], "left").select(
        "token", "window_end", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def with_features(series: DataFrame, panes: int = WINDOW_SECONDS // SLIDE_SECONDS) -> DataFrame:
    """Add the lagged features known before each window end."""
    by_token = Window.partitionBy("token").orderBy("window_end")
    step = F.col("n") - F.lag("n", 1, 0).over(by_token)
    idx = F.row_number().over(by_token) - 1
    staged = series.withColumn("_d", step).withColumn("_i", idx)
    # Pane entering at window e: m(e-1) = sum of the steps at e, e-5, e-10, ...
    same_phase = Window.partitionBy("token", F.col("_i") % panes).orderBy("window_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    staged = staged.withColumn("_entered", F.sum("_d").over(same_phase))
    return staged.select(
        "token", "window_end", "n", "_i",
        F.lag("n", 1, 0).over(by_token).alias("prev"),
        F.lag("_entered", panes, 0).over(by_token).alias("leaving"),
        F.lag("_entered", 1, 0).over(by_token).alias("recent"),
    ).withColumn("one", F.lit(1.0)).withColumn("level", F.col("prev") / F.lit(float(panes)))


def fit(train: DataFrame) -> np.ndarray:
    """Least-squares coefficients of ``n - prev`` on FEATURES."""
    target = F.col("n") - F.col("prev")
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"x_{a}_{b}") for a in FEATURES for b in FEATURES]
    sums += [F.sum(F.col(a) * target).alias(f"y_{a}") for a in FEATURES]
    row = train.agg(*sums).first()
    k = len(FEATURES)
    xtx = np.array([[row[f"x_{a}_{b}"] or 0.0 for b in FEATURES] for a in FEATURES], dtype=float).reshape(k, k)
    xty = np.array([row[f"y_{a}"] or 0.0 for a in FEATURES], dtype=float)
    coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return coef


def _candidates(coef: np.ndarray) -> dict[str, F.Column]:
    correction = sum(float(c) * F.col(f) for c, f in zip(coef, FEATURES))
    linear = F.col("prev") + correction
    return {
        "last": F.col("prev").cast("double"),
        "linear": linear,
        "linear_rounded": F.greatest(F.round(linear), F.lit(0.0)),
        "swap": F.col("prev") - F.col("leaving") + F.col("level"),
        "swap_rounded": F.col("prev") - F.col("leaving") + F.round(F.col("level")),
        "drop": (F.col("prev") - F.col("leaving")).cast("double"),
    }


def choose_model(train: DataFrame, validation_share: float = 1.0 / 3.0) -> str:
    """Name of the candidate with the least absolute error on the tail of the training span."""
    cut = train.agg(F.max("_i")).first()[0]
    start = int((cut + 1) * (1.0 - validation_share))
    fit_rows, check_rows = train.where(F.col("_i") < start), train.where(F.col("_i") >= start)
    cands = _candidates(fit(fit_rows))
    errors = check_rows.agg(*[F.avg(F.abs(e - F.col("n"))).alias(name) for name, e in cands.items()]).first()
    scored = {name: errors[name] for name in cands if errors[name] is not None}
    return min(scored, key=scored.get) if scored else "last"


def forecast_of(lines: DataFrame, emoticons: DataFrame, k: int = SERIES) -> DataFrame:
    """Predicted and actual n for every test window end and leading emoticon."""
    counts_all = emoticons.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    top_tokens = top_overall(counts_all, "n", ["token"], k)
    windows = sliding_counts(emoticons, ["token"])
    # The first and last window ends of the data: two scalars from one aggregate.
    first_end, last_end = lines.where(F.col("ts").isNotNull()).agg(
        shift(pane_start(F.min("ts")), SLIDE_SECONDS).alias("first_end"),
        shift(pane_start(F.max("ts")), WINDOW_SECONDS).alias("last_end"),
    ).first()
    # A few emoticons by minute: stored, so that the fits don't read the chat log again.
    series = series_of(windows, top_tokens, first_end, last_end)
    path = workdirs.fresh_dir(lines.sparkSession, "forecast-series")
    series.write.parquet(path)
    feats = with_features(lines.sparkSession.read.schema(series.schema).parquet(path))
    n_ends = feats.agg(F.max("_i")).first()[0]
    cut = int((n_ends + 1) * TRAIN_SHARE)
    train = feats.where(F.col("_i") < cut)
    model = choose_model(train)
    predicted = _candidates(fit(train))[model]
    test = feats.where(F.col("_i") >= cut)
    return test.select(
        "window_end", "token", predicted.cast("double").alias("predicted"), F.col("n").alias("actual"),
    )


def emoticon_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast each leading emoticon's window count one minute ahead (test part of the timeline)."""
    lines = tables.chat_lines(spark, tables_dir, "line_id", "ts")
    return forecast_of(lines, chat.emoticon_tokens(spark, tables_dir))
