"""A small stored index of text files, to read single lines without scanning the files again.

The index has a row for every piece of some hundred kilobytes, saying how
many line feeds come before it and how many it holds. A lookup opens only the
pieces that hold wanted lines, reads their bytes in place, and joins lines
that cross from one piece into the next. Files are opened through Arrow's
file systems (local or mounted folders, HDFS, object stores).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.sources.shipping import ship_package
from linewise.sources.text_files import many_files_a_task, stored
from linewise.sources.workdirs import path_exists

PIECE_BYTES = 256 * 1024


def _bytes_of(file: str, start: int, length: int) -> bytes:
    store, path = stored(file)
    with store.open_input_file(path) as f:
        return f.read_at(length, start)


def _counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pieces in frames:
        yield pieces.assign(feeds=[_bytes_of(*piece).count(b"\n") for piece in pieces.itertuples(index=False)])


def write_line_index(spark: SparkSession, folder: str, path: str, pattern: str = "*", piece_bytes: int = PIECE_BYTES) -> None:
    """Index the files in ``folder`` whose names match ``pattern``; write (file, start, length, feeds, before) to a new table at ``path``."""
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).where("length > 0")
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(piece_bytes).cast("bigint")))
    pieces = files.select(F.col("path").alias("file"), "length", starts.alias("start")).select(
        "file", "start", F.least(F.lit(piece_bytes), F.col("length") - F.col("start")).cast("bigint").alias("length"))
    counted = pieces.repartition("file", "start").mapInPandas(_counted, "file string, start bigint, length bigint, feeds bigint")
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    with many_files_a_task(spark):
        counted.withColumn("before", F.coalesce(F.sum("feeds").over(earlier), F.lit(0))).write.parquet(path)


def has_index(spark: SparkSession, path: str) -> bool:
    """Whether a finished index lies at ``path``."""
    return path_exists(spark, f"{path}/_SUCCESS")


def _wanted_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pieces in frames:
        found = []
        for piece in pieces.itertuples(index=False):
            parts = _bytes_of(piece.file, piece.start, piece.length).split(b"\n")
            # What follows the last line feed belongs to the next piece's first line, or to none.
            here = len(parts) - (not parts[-1])
            found += [(piece.file, pos, piece.start, parts[pos - piece.before]) for pos in piece.wanted if pos - piece.before < here]
        yield pd.DataFrame(found, columns=["file", "pos", "start", "part"])


def read_indexed_lines(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``wanted`` lines (file, pos) of indexed files: (file, pos, line). Lines that a file doesn't have give no row.

    Lines end at line feeds alone; everything else is content, also a byte-order mark.
    """
    ship_package(index.sparkSession)
    lines = wanted.select(F.col("file").alias("_file"), "pos").distinct()
    holds = (F.col("file") == F.col("_file")) & F.col("pos").between(F.col("before"), F.col("before") + F.col("feeds"))
    pieces = index.join(lines, holds).groupBy("file", "start", "length", "before").agg(F.collect_list("pos").alias("wanted"))  # at most a piece's lines
    parts = pieces.mapInPandas(_wanted_parts, "file string, pos bigint, start bigint, part binary")
    whole = parts.groupBy("file", "pos").agg(F.array_sort(F.collect_list(F.struct("start", "part"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda done, p: F.concat(done, p["part"]))
    return whole.select("file", "pos", joined.cast("string").alias("line"))
