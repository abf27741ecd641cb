"""Fragment concatenation: rebuild records split over files a, b and c.

``frag_lines`` holds one row per line of every fragment file:
``(set_id, fragment, pos, line)``. Line ``pos`` of a, b and c glued together
(no separator, nothing trimmed) is record ``pos`` of the set. A set can be
rebuilt only when all three fragments exist with the same number of lines;
other sets are reported, never silently truncated.

Outputs are text, one folder per set (``set_id=<id>``) written by a single
job, lines in ``pos`` order: rows are range-partitioned on
``(set_id, pos)`` and sorted within each task, so a huge set is spread over
several consecutive part files whose names follow line order.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import align
from linewise.sources import tables, text_files, workdirs

# Default number of output tasks per written job is left to Spark
# (spark.sql.shuffle.partitions); each set may span several of them.
SETS_FOLDER = "sets"
REJECTED_FOLDER = "rejected"
DONE_FOLDER = "done"

# Fields of a rebuilt record, separated by ';'.
RECORD_FIELDS = ("code", "name", "children", "attr_1", "attr_2", "date_1", "date_2")
# Pattern of the two date fields: d.M.yyyy H:mm:ss (no zone).
DATE_PATTERN = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\z"


@dataclass
class Concatenation:
    """What a concatenation run produced: the rebuilt rows and the rejected sets."""

    output: str
    rebuilt: DataFrame
    rejected: DataFrame


def _ordered_for_write(rebuilt: DataFrame) -> DataFrame:
    return rebuilt.repartitionByRange("set_id", "pos").sortWithinPartitions("set_id", "pos")


def concatenate_sets(frags: DataFrame, output_root: str) -> Concatenation:
    """Rebuild every joinable set under ``output_root`` in one job.

    Writes ``<root>/sets/set_id=<id>/part-*.txt`` (refusing to overwrite an
    existing output, and failing on a null line or a line break) and the
    rejected sets with their three line counts to ``<root>/rejected``.
    """
    rebuilt, _, rejected = align.concat_aligned(frags)
    sets_path = os.path.join(output_root, SETS_FOLDER)
    text_files.write_text(_ordered_for_write(rebuilt), sets_path, ["set_id"])
    rejected.write.mode("errorifexists").parquet(os.path.join(output_root, REJECTED_FOLDER))
    return Concatenation(output_root, read_sets(frags.sparkSession, sets_path), rejected)


def read_sets(spark: SparkSession, sets_path: str) -> DataFrame:
    """Read rebuilt sets back as (set_id, pos, line), numbering lines across each set's files."""
    lines = text_files.read_lines(spark, sets_path, number_by=["set_id"])
    return lines.select(F.col("set_id").cast("long").alias("set_id"), "pos", "line")


def concatenate_new_sets_of(frags: DataFrame, output_root: str) -> Concatenation:
    """Rebuild only the sets of ``frags`` not yet written under ``output_root``.

    Safe to stop and repeat: a set's folder is replaced as a whole (dynamic
    partition overwrite), and it is recorded as done only after its write
    committed, so a repeated run rewrites at most the sets whose record was
    lost, never duplicating their lines. Earlier sets are left untouched.
    """
    spark = frags.sparkSession
    sets_path = os.path.join(output_root, SETS_FOLDER)
    done_path = os.path.join(output_root, DONE_FOLDER)
    done = spark.read.parquet(done_path).select("set_id") if workdirs.path_exists(spark, done_path) else None
    rebuilt, todo, rejected = align.concat_aligned(frags, skip_sets=done)
    text_files.write_text(
        _ordered_for_write(rebuilt), sets_path, ["set_id"], mode="overwrite", partitionOverwriteMode="dynamic"
    )
    todo.write.mode("append").parquet(done_path)
    rejected_path = os.path.join(output_root, REJECTED_FOLDER)
    if workdirs.path_exists(spark, rejected_path):
        rejected = rejected.join(spark.read.parquet(rejected_path).select("set_id"), "set_id", "left_anti")
    rejected.write.mode("append").parquet(rejected_path)
    return Concatenation(output_root, read_sets(spark, sets_path), rejected)


def rebalance_sets(frags: DataFrame, files: int = 2) -> DataFrame:
    """Rebuilt rows with ``file_no``: each set cut into ``files`` line ranges of near-equal size."""
    rebuilt, _, _ = align.concat_aligned(frags)
    sizes = align.inventory(frags).where(F.col("status") == align.OK).select("set_id", F.col("n_a").alias("_n"))
    sized = rebuilt.join(sizes, "set_id")
    per_file = F.ceil(F.col("_n") / F.lit(files))
    return sized.select("set_id", "pos", "line", F.floor(F.col("pos") / per_file).cast("int").alias("file_no"))


def write_rebalanced(rows: DataFrame, output: str) -> None:
    """Write each (set, file_no) range as one text file, lines in order."""
    ordered = rows.repartition("set_id", "file_no").sortWithinPartitions("set_id", "file_no", "pos")
    text_files.write_text(ordered, output, ["set_id", "file_no"])


def parse_records(rebuilt: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records from rebuilt lines, and the lines without exactly seven fields.

    A leading byte-order mark is dropped; fields split at ';'. Numbers and
    dates ignore surrounding spaces; an unparsable or empty value is null,
    and ``children`` is null when any of its '+'-separated pieces is not an
    integer (empty pieces are dropped, an empty field is an empty list).
    """
    text = F.regexp_replace("line", "^" + text_files.BOM, "")
    split = rebuilt.select("set_id", "pos", "line", F.split(text, ";", -1).alias("_f"))
    good = split.where(F.size("_f") == len(RECORD_FIELDS))
    bad = split.where(F.size("_f") != len(RECORD_FIELDS)).select("set_id", "pos", "line")

    def integer(text):
        digits = F.trim(text)  # a cast alone would also ignore tabs and line breaks
        return F.when(digits.rlike(r"^[+-]?[0-9]+\z"), digits.try_cast("int"))

    def field(i):
        return F.col("_f").getItem(i)

    pieces = F.filter(F.split(F.trim(field(2)), r"\+", -1), lambda p: F.trim(p) != "")
    as_ints = F.transform(pieces, integer)
    children = F.when(F.exists(as_ints, lambda x: x.isNull()), F.lit(None)).otherwise(as_ints)

    def date(i):
        t = F.trim(field(i))
        g = [F.regexp_extract(t, DATE_PATTERN, j).try_cast("int") for j in range(1, 7)]
        return F.when(
            t.rlike(DATE_PATTERN),
            F.try_make_timestamp_ntz(g[2], g[1], g[0], g[3], g[4], F.when(g[5] < 60, g[5])),
        )

    records = good.select(
        "set_id", "pos",
        integer(field(0)).alias("code"),
        field(1).alias("name"),
        children.cast("array<int>").alias("children"),
        integer(field(3)).alias("attr_1"),
        integer(field(4)).alias("attr_2"),
        date(5).alias("date_1"),
        date(6).alias("date_2"),
    )
    return records, bad


def write_fragment_files(frags: DataFrame, output: str) -> None:
    """Write each (set_id, fragment) as one text file, lines in pos order, '\\n' after each."""
    by = ["set_id", "fragment"]
    text_files.write_text_files(frags, output, by, ["pos"], text_files.partition_folders(*by))


# File names of a fragment set laid out flat: <set number>_<fragment>.log
NAMED_FRAGMENT_PATTERN = r"(\d+)_([abc])\.log$"


def read_named_fragments(spark: SparkSession, paths: str | list[str], pattern: str = NAMED_FRAGMENT_PATTERN,
                         strip_cr: bool = True, **options: str) -> DataFrame:
    """Read fragment files named like ``12_a.log`` as (set_id, fragment, pos, line).

    Lines end at LF or CRLF (the carriage return is dropped unless
    ``strip_cr`` is false).

    Set number and fragment letter come from the file name (the two groups
    of ``pattern``); files whose names do not match are ignored. A set whose
    fragment file is missing simply has no lines for it, which the inventory
    reports as ``missing_fragment``.
    """
    name = {"_set": F.regexp_extract("file", pattern, 1), "fragment": F.regexp_extract("file", pattern, 2)}
    lines = text_files.read_lines(spark, paths, strip_cr=strip_cr, of_file=name, **options)
    return lines.where(F.col("_set") != "").select(F.col("_set").cast("long").alias("set_id"), "fragment", "pos", "line")


def read_fragment_files(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Read fragment files back: (set_id, fragment, pos, line), pos numbered within each file."""
    lines = text_files.read_lines(spark, root, **options)
    return lines.select(
        F.col("set_id").cast("long").alias("set_id"), F.col("fragment").cast("string").alias("fragment"), "pos", "line"
    )


# ---- jobs over a dataset folder -------------------------------------------------


def fragment_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of fragments a, b and c per set, and whether the set can be joined."""
    return align.inventory(tables.frag_lines(spark, tables_dir))


def zip_fragments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of a, b and c side by side per (set_id, pos), null where a fragment lacks the line."""
    return align.zip_by_position(tables.frag_lines(spark, tables_dir)).select(
        "set_id", "pos", "a_line", "b_line", "c_line"
    )


def concatenate_parts(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Rebuild every joinable set as its own text output; returns the written lines read back."""
    root = output_root or workdirs.fresh_dir(spark, "concatenate_parts")
    return concatenate_sets(tables.frag_lines(spark, tables_dir), root).rebuilt


def concatenate_parts_partitioned(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """All joinable sets in one run, one folder partitioned by set_id; read back in line order."""
    return concatenate_parts(spark, tables_dir, output_root)


def concatenate_log_files(spark: SparkSession, folder: str, output_root: str) -> DataFrame:
    """Rebuild every joinable set of ``folder``'s files (``12_a.log``, ``12_b.log``, ``12_c.log``) under ``output_root``.

    Lines end at a newline only; a carriage return is part of its line.
    """
    return concatenate_sets(read_named_fragments(spark, folder, strip_cr=False), output_root).rebuilt


def rebalance_concatenated(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Each rebuilt set spread over two ordered files by line range: (set_id, pos, line, file_no)."""
    rows = rebalance_sets(tables.frag_lines(spark, tables_dir))
    write_rebalanced(rows, output_root or workdirs.fresh_dir(spark, "rebalance_concatenated"))
    return rows


def parse_concatenated_records(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Rebuilt lines parsed into typed records.

    Lines without exactly seven fields are written to ``rejects`` (by default
    a new table in the checkpoint folder).
    """
    rebuilt, _, _ = align.concat_aligned(tables.frag_lines(spark, tables_dir))
    records, bad = parse_records(rebuilt)
    bad.write.parquet(rejects or workdirs.fresh_dir(spark, "parse_concatenated_records-rejects"))
    return records


def fragment_files_roundtrip(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Write every fragment file as text and read it back with true line numbers."""
    root = output_root or workdirs.fresh_dir(spark, "fragment_files")
    write_fragment_files(tables.frag_lines(spark, tables_dir), root)
    return read_fragment_files(spark, root)
