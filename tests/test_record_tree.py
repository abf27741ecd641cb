import os
import random

import pytest

from linewise.operators import align
from linewise.plans import fragments, record_tree
from linewise.sources import tables

SCHEMA = "set_id bigint, code int, children array<int>"


def walked(rows):
    """Breadth-first walk of every set in plain Python."""
    children = {}
    for set_id, code, listed in rows:
        if code is not None:
            children.setdefault((set_id, code), set()).update(listed or [])
    children = {k: {c for c in v if c != k[1] and (k[0], c) in children} for k, v in children.items()}
    found = {k: (0, None, k[1]) for k in children
             if not any(k[1] in v for p, v in children.items() if p[0] == k[0])}
    level = 0
    while True:
        below = {}
        for (set_id, code), (depth, _, root) in sorted(found.items()):
            for child in children[set_id, code] if depth == level else ():
                if (set_id, child) not in found:
                    below.setdefault((set_id, child), (level + 1, code, root))
        if not below:
            return {(*k, *found.get(k, (None, None, None))) for k in children}
        found |= below
        level += 1


@pytest.mark.parametrize("rows", [
    [],
    [(1, 1, [2, 3]), (1, 2, [4]), (1, 3, [4]), (1, 4, None), (2, 2, [1]), (2, 1, [])],  # two parents, two sets
    [(1, 1, [2]), (1, 2, [1]), (1, 3, [3, 9])],  # a loop, a record that lists itself, a child without a record
    [(1, 5, [6]), (1, 5, [7, 7]), (1, 6, [7]), (1, 7, [6]), (1, None, [5])],  # one code twice, a null code
])
def test_small_sets(spark, scratch, rows):
    records = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in record_tree.levels_of(records, os.path.join(scratch, "tree")).collect()} == walked(rows)


def test_random_sets(spark, scratch):
    """Made-up sets with chains, records that several others list, and loops."""
    rng = random.Random(4)
    rows = [(s, c, [rng.randrange(40) for _ in range(rng.choice([0, 1, 1, 2, 3]))]) for s in range(12) for c in range(40)]
    rows += [(99, c, [c + 1] if c % 7 else [c + 1, c + 5]) for c in range(60)]
    records = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in record_tree.levels_of(records, os.path.join(scratch, "tree")).collect()} == walked(rows)


def test_a_deep_chain_takes_few_rounds(spark, scratch):
    n = 10_000
    folder = os.path.join(scratch, "tree")
    records = spark.range(n).selectExpr("1L AS set_id", "int(id) AS code", "array(int(id) + 1) AS children")
    found = record_tree.levels_of(records, folder)
    assert found.where(f"level = code AND root = 0 AND parent <=> nullif(code - 1, -1)").count() == found.count() == n
    assert all(len(os.listdir(os.path.join(folder, part))) <= 16 for part in ("chains", "roots", "joints"))


def test_children_without_a_record_are_written(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "out")
    result = [tuple(r) for r in record_tree.record_levels(spark, folder, out).collect()]
    rebuilt, _, _ = align.concat_aligned(tables.frag_lines(spark, folder))
    rows = [tuple(r) for r in fragments.parse_records(rebuilt)[0].select("set_id", "code", "children").collect()]
    assert len(result) == len(set(result)) and set(result) == walked(rows)
    known = {(s, c) for s, c, _ in rows}
    missing = {(s, c, k) for s, c, kids in rows if c is not None for k in kids or [] if (s, k) not in known}
    written = spark.read.parquet(os.path.join(out, "missing")).select("set_id", "code", "child").collect()
    assert {tuple(r) for r in written} == missing
