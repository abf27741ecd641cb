"""Positional alignment of the numbered fragment files of a set.

Line ``i`` of fragments ``a``, ``b`` and ``c`` form record ``i`` of the set.
There is no DataFrame zip, so alignment is a keyed aggregation on
``(set_id, pos)``: each key holds at most one line per fragment, so the
shuffle is even however unevenly lines are spread over sets. Whether a set
can be joined is decided from per-(set, fragment) line counts, a small
aggregate with map-side partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FRAGMENTS = ("a", "b", "c")

OK = "ok"
MISSING_FRAGMENT = "missing_fragment"
UNEQUAL_LENGTH = "unequal_length"


def inventory(frags: DataFrame, fragments: Sequence[str] = FRAGMENTS) -> DataFrame:
    """Per set: n_<fragment> line counts (0 when absent) and a status."""
    counts = [F.count_if(F.col("fragment") == f).cast("long").alias(f"n_{f}") for f in fragments]
    per_set = frags.groupBy("set_id").agg(*counts)
    ns = [F.col(f"n_{f}") for f in fragments]
    status = (
        F.when(F.least(*ns) == 0, F.lit(MISSING_FRAGMENT))
        .when(F.greatest(*ns) != F.least(*ns), F.lit(UNEQUAL_LENGTH))
        .otherwise(F.lit(OK))
    )
    return per_set.select("set_id", *[f"n_{f}" for f in fragments], status.alias("status"))


def zip_by_position(frags: DataFrame, fragments: Sequence[str] = FRAGMENTS) -> DataFrame:
    """One row per (set_id, pos) present in any fragment, with one line column per fragment."""
    cols = [F.max(F.when(F.col("fragment") == f, F.col("line"))).alias(f"{f}_line") for f in fragments]
    return frags.groupBy("set_id", "pos").agg(*cols)


def concat_aligned(frags: DataFrame, fragments: Sequence[str] = FRAGMENTS,
                   skip_sets: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rebuilt lines of the joinable sets, the sets rebuilt, and the rejected sets.

    Returns ``(rebuilt, sets, rejected)``: rebuilt rows are ``(set_id, pos,
    line)`` with the fragments glued in order with no separator and nothing
    trimmed; ``sets`` lists the set ids rebuilt (joinable and not in
    ``skip_sets``); rejected rows are the inventory rows whose status is not
    ok. Only the small per-set inventory is joined with ``skip_sets``.
    """
    inv = inventory(frags, fragments)
    good = inv.where(F.col("status") == OK).select("set_id")
    if skip_sets is not None:
        good = good.join(skip_sets.select("set_id"), "set_id", "left_anti")
    zipped = zip_by_position(frags, fragments)
    rebuilt = zipped.join(good, "set_id", "left_semi").select(
        "set_id", "pos", F.concat(*[F.col(f"{f}_line") for f in fragments]).alias("line")
    )
    return rebuilt, good, inv.where(F.col("status") != OK)
