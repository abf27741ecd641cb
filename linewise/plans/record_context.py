"""Where joined records are broken: the lines around each one in the original log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import align
from linewise.plans import fragments
from linewise.sources import line_index

AROUND = 2  # lines shown before and after a defective one


def defective_positions(rebuilt: DataFrame) -> DataFrame:
    """(set_id, pos) of the joined lines without exactly seven fields."""
    return rebuilt.where(F.size(F.split("line", ";", -1)) != len(fragments.RECORD_FIELDS)).select("set_id", "pos")


def lines_around(spark: SparkSession, folder: str, index_path: str, defects: DataFrame, around: int = AROUND) -> DataFrame:
    """The lines of a set's files at most ``around`` away from a defect: (set_id, pos, fragment, line, defective).

    ``defects`` has set_id and pos; ``folder`` holds files like ``12_a.log``.
    Their line index is written to ``index_path`` on the first call and used
    again by later ones. Only the parts of the files that hold wanted lines are read.
    """
    if not line_index.has_index(spark, index_path):
        line_index.write_line_index(spark, folder, index_path, "*.log")
    index = spark.read.parquet(index_path)
    name = lambda group: F.regexp_extract("file", fragments.NAMED_FRAGMENT_PATTERN, group)
    files = index.select("file").distinct().select("file", name(1).try_cast("bigint").alias("set_id"), name(2).alias("fragment")).where("set_id IS NOT NULL")
    near = defects.select("set_id", F.explode(F.sequence(F.col("pos") - around, F.col("pos") + around)).alias("near"), "pos").groupBy(
        "set_id", F.col("near").alias("pos")).agg(F.max(F.col("near") == F.col("pos")).alias("defective")).where("pos >= 0")
    wanted = files.join(near, "set_id")
    return line_index.read_indexed_lines(index, wanted).join(wanted, ["file", "pos"]).select("set_id", "pos", "fragment", "line", "defective")


def defective_record_context(spark: SparkSession, folder: str, index_path: str) -> DataFrame:
    """The surroundings of every defective record of the valid sets in ``folder``."""
    rebuilt, _, _ = align.concat_aligned(fragments.read_named_fragments(spark, folder, strip_cr=False))
    return lines_around(spark, folder, index_path, defective_positions(rebuilt))
