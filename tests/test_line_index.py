"""Lines read through the index against whole files made up for the tests."""

import os
import random

import pytest

from linewise.plans.record_context import lines_around
from linewise.sources import line_index


@pytest.mark.parametrize("piece_bytes", [1, 7, 1 << 20])
def test_indexed_lines_equal_the_files(spark, scratch, piece_bytes):
    rng = random.Random(2)
    os.makedirs(f"{scratch}/logs")
    texts = {"a.log": "﻿one\n\n\r\nпять;шесть\nlast", "b.log": "\n", "c.log": "", "d.log": "x" * 50 + "\n" + "y" * 40 + "\n"}
    texts["e.log"] = "".join(rng.choices(["a", "é", "\n", "\r", " "], k=300))
    for name, text in texts.items():
        with open(f"{scratch}/logs/{name}", "w", newline="") as f:
            f.write(text)
    line_index.write_line_index(spark, f"{scratch}/logs", f"{scratch}/index", piece_bytes=piece_bytes)
    index = spark.read.parquet(f"{scratch}/index")
    wanted = spark.createDataFrame([(f"file:{scratch}/logs/{name}", pos) for name in texts for pos in range(0, 120, 2 if name == "e.log" else 1)], "file string, pos bigint")
    expected = set()
    for name, text in texts.items():
        lines = text.split("\n")
        lines = lines[:-1] if lines[-1] == "" else lines
        expected |= {(name, pos, line) for pos, line in enumerate(lines[:120]) if name != "e.log" or pos % 2 == 0}
    found = line_index.read_indexed_lines(index, wanted).collect()
    assert len(found) == len(expected) and {(os.path.basename(r.file), r.pos, r.line) for r in found} == expected


def test_a_stored_index_is_used_again_and_only_wanted_parts_are_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(line_index.write_line_index, "__defaults__", ("*", 10))
    os.makedirs(f"{scratch}/logs")
    for fragment in "abc":
        with open(f"{scratch}/logs/7_{fragment}.log", "w") as f:
            f.write("".join(f"{fragment}{i:08}\n" for i in range(50)))
    defects = spark.createDataFrame([(7, 0), (7, 3), (8, 1)], "set_id bigint, pos bigint")
    first = lines_around(spark, f"{scratch}/logs", f"{scratch}/index", defects, around=1).collect()
    assert {(r.pos, r.fragment, r.line, r.defective) for r in first} == {(i, x, f"{x}{i:08}", i in (0, 3)) for i in (0, 1, 2, 3, 4) for x in "abc"}
    # The files' later lines are overwritten: a lookup of early lines neither sees them nor indexes anew.
    for fragment in "abc":
        with open(f"{scratch}/logs/7_{fragment}.log", "r+") as f:
            f.seek(200)
            f.write("\n" * 50)
    again = lines_around(spark, f"{scratch}/logs", f"{scratch}/index", defects, around=1).collect()
    assert sorted(again) == sorted(first)
