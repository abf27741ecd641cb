"""Text files with true line numbers, and checked text writes.

Spark reads text in byte-range splits, packs several splits into one task
and gives rows no position. :func:`read_lines` restores each line's 0-based
number within its file without pushing a file through one task:

1. on the scan itself, tag every row with its file, its split start and
   ``monotonically_increasing_id`` (increasing in read order within a task,
   and a split is always read by a single task);
2. aggregate per split: row count, smallest id and total bytes (one small
   row per split);
3. a running sum of the counts per file, ordered by split start, gives each
   split's first line number; it is joined back to the rows, and
   ``pos = split offset + (id - smallest id of the split)``.

Lines are split at ``'\\n'`` only, so a carriage return stays inside its line.
The Hadoop line reader drops a UTF-8 byte-order mark at the start of a file;
the per-file byte totals reveal it (the file is three bytes longer than its
lines plus separators) and it is put back on line 0.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.sources.shipping import ship_package
from linewise.sources.workdirs import fresh_dir, full_path, path_exists

BOM = "﻿"
_BOM_BYTES = 3
# Number of the task that wrote a file; from 100,000 on, names no longer sort like numbers.
PART_NUMBER = r"part-(\d+)[^/]*$"
# Endings of compressed files, whose size says nothing about a byte-order mark.
COMPRESSED = r"\.(gz|bz2|zst|lz4|snappy|deflate)$"
# What opening a file counts for when files are dealt to tasks. Spark's default of 4 MB allows
# a task a few dozen small files, so that a folder of very many would mostly start tasks.
OPEN_COST = "spark.sql.files.openCostInBytes"
OPEN_COST_BYTES = 64 * 1024


@contextmanager
def many_files_a_task(spark: SparkSession) -> Iterator[None]:
    """Jobs run within this read many small files in each task; the session's own setting stays as it was."""
    before = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, str(OPEN_COST_BYTES))
    try:
        yield
    finally:
        spark.conf.set(OPEN_COST, before)


def read_lines(spark: SparkSession, paths: str | list[str], number_by: list[str] | None = None,
               strip_cr: bool = False, of_file: dict[str, Column] | None = None, **options: str) -> DataFrame:
    """Lines of every file under ``paths``: (file, pos, line, *partition columns).

    ``pos`` is the 0-based line number within the file, exact at any split
    size. With ``number_by`` (partition columns), numbering instead runs on
    across all files of a partition in the order of their part numbers, so a
    directory written by several tasks reads back as one numbered input; a
    partition column that no file has is null. The files are read once, when
    this is called: the tagged lines are stored in the checkpoint folder, so
    numbers stay right when the cluster changes size. ``strip_cr`` drops one
    carriage return ending a line, for files with CRLF endings. ``of_file``
    adds columns made from ``file``, worked out once for each split.
    """
    reader = spark.read.option("lineSep", "\n")
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.text(paths)
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in number_by or [] if c not in raw.columns})
    part_cols = [c for c in raw.columns if c != "value"]
    scanned = raw.select(
        F.col("value").alias("line"),
        *part_cols,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_size").alias("_size"),
        F.monotonically_increasing_id().alias("_id"),
    )
    path = fresh_dir(spark, "tagged-lines")
    with many_files_a_task(spark):
        scanned.write.parquet(path)
    tagged = spark.read.schema(scanned.schema).parquet(path)
    group = list(number_by) if number_by else ["file"]
    splits = tagged.groupBy(*dict.fromkeys(group + ["file", "_split"])).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("_id").alias("_first_id"),
        F.sum(F.octet_length("line") + 1).alias("_bytes"),
        F.first("_size").alias("_size"),
    )
    in_group = Window.partitionBy(*group).orderBy(F.regexp_extract("file", PART_NUMBER, 1).try_cast("long"), "file", "_split")
    whole_file = Window.partitionBy("file")
    offsets = splits.select(
        "file", "_split", "_first_id",
        (F.sum("_rows").over(in_group) - F.col("_rows")).alias("_offset"),
        # Bytes not accounted for by lines and separators: 3 for a byte-order
        # mark, minus 1 when the last line has no newline.
        (F.col("_size") - F.sum("_bytes").over(whole_file)).alias("_spare"),
        F.min("_split").over(whole_file).alias("_file_start"),
        *(column.alias(name) for name, column in (of_file or {}).items()),
    )
    # Stored, as users of the lines often read them several times.
    offsets_path = fresh_dir(spark, "line-offsets")
    offsets.write.parquet(offsets_path)
    numbered = tagged.join(spark.read.schema(offsets.schema).parquet(offsets_path), ["file", "_split"], "inner")
    within_file = F.col("_id") - F.col("_first_id")
    pos = (F.col("_offset") + within_file).cast("long")
    first_of_file = (F.col("_split") == F.col("_file_start")) & (within_file == 0)
    line = F.when(first_of_file & ~F.col("file").rlike(COMPRESSED) & (F.col("_spare") >= _BOM_BYTES - 1), F.concat(F.lit(BOM), F.col("line"))).otherwise(
        F.col("line")
    )
    if strip_cr:
        line = F.regexp_replace(line, "\r$", "")
    return numbered.select("file", pos.alias("pos"), line.alias("line"), *part_cols, *(of_file or ()))


def checked_lines(line: str | Column = "line") -> Column:
    """The line, or a job failure when it is null or holds a newline.

    A text sink writes a null as a blank line and lets an embedded newline
    split a row, so either would silently change the data.
    """
    c = F.col(line) if isinstance(line, str) else line
    bad = c.isNull() | F.contains(c, F.lit("\n"))
    return F.when(bad, F.raise_error(F.lit("refusing to write a null line or one with a newline"))).otherwise(c)


def write_text(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists",
               **options: str) -> None:
    """Write the single ``line`` column of ``df`` as text (checked), optionally partitioned."""
    cols = [checked_lines("line").alias("line")] + [F.col(c) for c in (partition_by or [])]
    writer = df.select(*cols).write.mode(mode)
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("lineSep", "\n").text(path)


def stored(file: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``file``, and the path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", file))


def partition_folders(*columns: str) -> Callable[..., str]:
    """Names files as Spark does for partition columns: ``set_id=7/fragment=a/part-00000.txt``."""
    def name(*values: str) -> str:
        escaped = [re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", v) or "__HIVE_DEFAULT_PARTITION__" for v in values]
        return "/".join([*(f"{c}={v}" for c, v in zip(columns, escaped, strict=True)), "part-00000.txt"])

    return name


def write_text_files(df: DataFrame, path: str, by: Sequence[str], order: Sequence[str], name: Callable[..., str]) -> None:
    """Write one text file for each value of the ``by`` columns, its lines (checked) sorted by ``order``.

    ``name`` gives a file's path under the new folder ``path`` from the values
    as text (null: empty). Tasks write the files in place through Arrow's file
    systems, so very many small files cost little more than their lines; a file
    gets its name once it is whole.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    ship_package(spark)
    root, by = full_path(spark, path), list(by)
    store, folder = stored(root)
    store.create_dir(folder)
    ordered = df.repartition(*by).sortWithinPartitions(*by, *order).select(
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in by), checked_lines("line").alias("line"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = stored(root)
        values, out, unnamed, files = None, None, None, 0

        def finish() -> None:
            if out is not None:
                out.close()
                store.move(unnamed, f"{folder}/{name(*values)}")

        for frame in frames:
            for key, lines in frame.groupby(by, sort=False)["line"]:
                if key != values:
                    finish()
                    values, files = key, files + 1
                    parent = f"{folder}/{name(*values)}".rpartition("/")[0]
                    store.create_dir(parent)
                    unnamed = f"{parent}/.{uuid.uuid4().hex}"
                    out = store.open_output_stream(unnamed)
                out.write(("\n".join(lines) + "\n").encode())
        finish()
        yield pd.DataFrame({"files": [files]})

    ordered.mapInPandas(write, "files bigint").agg(F.sum("files")).collect()
