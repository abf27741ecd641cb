"""Fragment concatenation on small made-up file sets."""

import os

import pytest

from linewise.operators import align
from linewise.plans import fragments


def _frags(spark, sets):
    rows = [(s, f, p, line) for s, parts in sets.items() for f, lines in parts.items() for p, line in enumerate(lines)]
    return spark.createDataFrame(rows, "set_id long, fragment string, pos long, line string")


SETS = {
    1: {"a": ["﻿1;Имя;2+3", "", "5;x ;"], "b": [";1;2", ";0;0", ";3;3"], "c": [";1.2.2020 3:04:05;", ";;", ";9.9.2019 10:00:00;"]},
    2: {"a": ["1;a;"], "b": [";1;1"]},                                   # missing c
    3: {"a": ["1;a;", "2;b;"], "b": [";1;1"], "c": [";;", ";;"]},         # b shorter
    4: {"a": [f"{i};n;" for i in range(7)], "b": [";0;0"] * 7, "c": [";;"] * 7},
}


def test_inventory_and_zip(spark):
    inv = {r.set_id: (r.n_a, r.n_b, r.n_c, r.status) for r in align.inventory(_frags(spark, SETS)).collect()}
    assert inv == {1: (3, 3, 3, "ok"), 2: (1, 1, 0, "missing_fragment"), 3: (2, 1, 2, "unequal_length"),
                   4: (7, 7, 7, "ok")}
    z = align.zip_by_position(_frags(spark, SETS)).where("set_id = 3").orderBy("pos").collect()
    assert [(r.a_line, r.b_line, r.c_line) for r in z] == [("1;a;", ";1;1", ";;"), ("2;b;", None, ";;")]


def test_concatenate_writes_each_set_in_order(spark, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        out = fragments.concatenate_sets(_frags(spark, SETS), os.path.join(scratch, "out"))
        got = sorted((r.set_id, r.pos, r.line) for r in out.rebuilt.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = sorted(
        (s, p, parts["a"][p] + parts["b"][p] + parts["c"][p]) for s, parts in SETS.items() if s in (1, 4)
        for p in range(len(parts["a"]))
    )
    assert got == expected
    assert sorted(r.set_id for r in out.rejected.collect()) == [2, 3]
    with pytest.raises(Exception):
        fragments.concatenate_sets(_frags(spark, SETS), os.path.join(scratch, "out"))


def test_new_sets_are_written_once(spark, scratch):
    root = os.path.join(scratch, "inc")
    first = _frags(spark, {k: SETS[k] for k in (1, 2)})
    second = _frags(spark, {k: SETS[k] for k in (1, 4)})
    fragments.concatenate_new_sets_of(first, root)
    fragments.concatenate_new_sets_of(second, root)
    out = fragments.concatenate_new_sets_of(second, root).rebuilt
    keys = [(r.set_id, r.pos) for r in out.collect()]
    assert len(keys) == len(set(keys)) == 3 + 7


def test_parse_records(spark):
    rebuilt = spark.createDataFrame(
        [(1, 0, "﻿ 12 ;Имя;2+ 3+;1;x;1.2.2020 3:04:05;"), (1, 1, "1;n;2+a;0;0;31.2.2020 1:00:00;"), (1, 2, "too;few")],
        "set_id long, pos long, line string",
    )
    records, bad = fragments.parse_records(rebuilt)
    got = {r.pos: r for r in records.collect()}
    assert got[0].code == 12 and got[0].name == "Имя" and got[0].children == [2, 3] and got[0].attr_2 is None
    assert str(got[0].date_1) == "2020-02-01 03:04:05" and got[0].date_2 is None
    assert got[1].children is None and got[1].date_1 is None
    assert [r.pos for r in bad.collect()] == [2]


def test_only_spaces_around_numbers_and_dates_are_ignored(spark):
    rebuilt = spark.createDataFrame([(1, 0, "1\t;n;2+3\t; 4 ;\r5; 1.2.2020 3:04:05 ;1.2.2020 3:04:05\r")], "set_id long, pos long, line string")
    (row,) = fragments.parse_records(rebuilt)[0].collect()
    assert (row.code, row.children, row.attr_1, row.attr_2, row.date_2) == (None, None, 4, None, None) and row.date_1.second == 5


def test_rebalance_two_ordered_ranges(spark):
    rows = fragments.rebalance_sets(_frags(spark, SETS)).collect()
    by_set = {}
    for r in rows:
        by_set.setdefault(r.set_id, []).append((r.pos, r.file_no))
    for s, items in by_set.items():
        items.sort()
        files = [f for _, f in items]
        assert files == sorted(files) and set(files) == {0, 1}


def test_read_named_fragment_files(spark, scratch):
    root = os.path.join(scratch, "named")
    os.makedirs(root)
    # Made-up fragment files in the flat <set>_<fragment>.log layout, CRLF endings.
    files = {"1_a.log": "1;x;\r\n2;y;", "1_b.log": ";0;1\r\n;2;3", "1_c.log": ";;\r\n;;", "2_a.log": "5;z;",
             "notes.txt": "ignored"}
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    frags = fragments.read_named_fragments(spark, root)
    got = sorted((r.set_id, r.fragment, r.pos, r.line) for r in frags.collect())
    assert got == [(1, "a", 0, "1;x;"), (1, "a", 1, "2;y;"), (1, "b", 0, ";0;1"), (1, "b", 1, ";2;3"),
                   (1, "c", 0, ";;"), (1, "c", 1, ";;"), (2, "a", 0, "5;z;")]
    inv = {r.set_id: r.status for r in align.inventory(frags).collect()}
    assert inv == {1: "ok", 2: "missing_fragment"}


def test_command_line_concatenation(spark, scratch, capsys):
    from linewise.__main__ import main

    tables_dir = os.path.join(scratch, "tables")
    _frags(spark, SETS).write.parquet(os.path.join(tables_dir, "frag_lines.parquet"))
    out = os.path.join(scratch, "cli_out")
    main(["concatenate", tables_dir, out], spark=spark)
    printed = capsys.readouterr().out
    assert "missing_fragment" in printed and "unequal_length" in printed
    written = fragments.read_sets(spark, os.path.join(out, fragments.SETS_FOLDER))
    assert sorted(r.set_id for r in written.select("set_id").distinct().collect()) == [1, 4]
    assert written.count() == 3 + 7
