"""Text files read back with true line numbers, at any split size."""

import gzip
import os
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from linewise.sources import text_files


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    yield
    for key in values:
        spark.conf.unset(key)


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.mark.parametrize("split", ["64", "1000", "134217728"])
def test_line_numbers_bom_blank_and_cr(spark, scratch, split):
    long_line = "x" * 300
    lines_a = ["﻿head;один", "", long_line, "dup", "dup", "tail \r", ""]
    _write(os.path.join(scratch, "in", "k=a", "f.txt"), ("\n".join(lines_a) + "\n").encode("utf-8"))
    lines_b = [f"row {i} " + "y" * (i % 50) for i in range(200)]
    _write(os.path.join(scratch, "in", "k=b", "f.txt"), "\n".join(lines_b).encode("utf-8"))  # no final newline
    _write(os.path.join(scratch, "in", "k=c", "empty.txt"), b"")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "1"}):
        rows = text_files.read_lines(spark, os.path.join(scratch, "in")).collect()
    got = {}
    for r in rows:
        got.setdefault(r.k, []).append((r.pos, r.line))
    assert sorted(got["a"]) == list(enumerate(lines_a))
    assert sorted(got["b"]) == list(enumerate(lines_b))
    assert "c" not in got


def test_numbering_across_files_of_a_partition(spark, scratch):
    _write(os.path.join(scratch, "in", "s=1", "part-0.txt"), b"a\nb\n")
    _write(os.path.join(scratch, "in", "s=1", "part-1.txt"), b"c\n")
    df = text_files.read_lines(spark, os.path.join(scratch, "in"), number_by=["s"])
    assert sorted((r.pos, r.line) for r in df.collect()) == [(0, "a"), (1, "b"), (2, "c")]


def test_no_line_is_lost_when_the_split_layout_changes_before_the_read(spark, scratch):
    for k in range(4):
        _write(os.path.join(scratch, "in", f"{k}.txt"), b"".join(b"%d-%d\n" % (k, i) for i in range(100)))
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        df = text_files.read_lines(spark, os.path.join(scratch, "in"))
    with settings(spark, {"spark.sql.files.minPartitionNum": "64", "spark.sql.files.openCostInBytes": "1"}):
        assert sorted(r.line for r in df.collect()) == sorted(f"{k}-{i}" for k in range(4) for i in range(100))
        assert all(r.line.endswith(f"-{r.pos}") for r in df.collect())


def test_small_gzip_file_gets_no_byte_order_mark(spark, scratch):
    _write(os.path.join(scratch, "in", "a.txt.gz"), gzip.compress(b"x\ny\n"))
    assert sorted((r.pos, r.line) for r in text_files.read_lines(spark, os.path.join(scratch, "in")).collect()) == [(0, "x"), (1, "y")]


def test_part_files_are_numbered_by_number(spark, scratch):
    _write(os.path.join(scratch, "in", "s=1", "part-99999-x.txt"), b"a\n")
    _write(os.path.join(scratch, "in", "s=1", "part-100000-x.txt"), b"b\n")
    df = text_files.read_lines(spark, os.path.join(scratch, "in"), number_by=["s"])
    assert sorted((r.pos, r.line) for r in df.collect()) == [(0, "a"), (1, "b")]


def test_write_refuses_null_and_line_breaks(spark, scratch):
    bad = spark.createDataFrame([("ok",), ("two\nlines",)], "line string")
    with pytest.raises(Exception):
        text_files.write_text(bad, os.path.join(scratch, "out1"))
    nulls = spark.createDataFrame([("ok",), (None,)], "line string")
    with pytest.raises(Exception):
        text_files.write_text(nulls, os.path.join(scratch, "out2"))
    good = spark.createDataFrame([("ok\r",)], "line string")
    text_files.write_text(good, os.path.join(scratch, "out3"))
    with pytest.raises(Exception):
        text_files.write_text(good, os.path.join(scratch, "out3"))
    assert [r.line for r in text_files.read_lines(spark, os.path.join(scratch, "out3")).collect()] == ["ok\r"]


def test_a_file_for_each_key_is_written_in_place(spark, scratch):
    lines = spark.createDataFrame([(k, p, f"{k}-{p}") for k in range(40) for p in (2, 0, 1)], "key long, pos long, line string")
    folder = os.path.join(scratch, "files")
    text_files.write_text_files(lines, folder, ["key"], ["pos"], lambda key: f"{key}_a.log")
    assert sorted(os.listdir(folder)) == sorted(f"{k}_a.log" for k in range(40))
    with open(os.path.join(folder, "7_a.log"), encoding="utf-8") as f:
        assert f.read() == "7-0\n7-1\n7-2\n"
    with pytest.raises(FileExistsError):
        text_files.write_text_files(lines, folder, ["key"], ["pos"], str)


def test_file_names_are_read_once_for_each_split(spark, scratch):
    lines = spark.createDataFrame([(1, p, "x") for p in range(500)], "key long, pos long, line string")
    text_files.write_text_files(lines, os.path.join(scratch, "files"), ["key"], ["pos"], lambda key: f"{key}_a.log")
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def base_name(file):
        seen.add(1)
        return file.rpartition("/")[2]

    read = text_files.read_lines(spark, os.path.join(scratch, "files"), of_file={"name": base_name("file")})
    assert {tuple(r) for r in read.select("name", "pos").collect()} == {("1_a.log", p) for p in range(500)}
    assert seen.value < 10


def test_many_small_files_need_few_tasks(spark, scratch):
    for i in range(300):
        _write(os.path.join(scratch, "in", f"{i}.txt"), b"one\ntwo\n")
    lines = text_files.read_lines(spark, os.path.join(scratch, "in"))
    assert lines.count() == 600
    assert sum("/tagged-lines-" in file for file in lines.inputFiles()) <= 5  # each task writes one
