"""Exact and near duplicates against brute force over small tables made up for the tests."""

import hashlib
import random

import pytest

from linewise.llm import exact_dedup
from linewise.llm.components import components
from linewise.llm.exact_dedup import exact_duplicates, without_exact_duplicates
from linewise.llm.near_dedup import near_duplicates, without_near_duplicates

SCHEMA = "doc_id bigint, text string, kept string, bucket int"  # the last two clash with names used inside


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def made_up_documents():
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for base in range(25):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 200]))
        for copy in range(rng.choice([1, 2, 12])):
            edited = [w if rng.random() > 0.01 * copy else rng.choice(vocabulary) for w in words]
            rows.append(" ".join(edited))
    rows += [None, "", "  \n", "É Ü", "é ü", "Abc", "aBC", "one two", "One  two", "long " * 30_000, "long " * 30_000 + "x"]
    rng.shuffle(rows)
    return [(i, t, "x", 1) for i, t in enumerate(rows)] + [(None, rows[0], "x", 1), (3, rows[3], "x", 1)]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates_equal_a_grouping_by_whole_text(spark, keep):
    docs = made_up_documents()
    groups = {}
    for doc_id, text, *_ in docs:
        groups.setdefault(lower(text), []).append(doc_id)
    best = {"smallest": min, "largest": max}[keep]
    expected = []
    for doc_id, text, *_ in docs:
        stays = best(i for i in groups[lower(text)] if i is not None)
        digest = hashlib.sha256(lower(text).encode()).hexdigest()
        expected.append((doc_id, stays, len(groups[lower(text)]), doc_id == stays, digest))
    found = exact_duplicates(spark.createDataFrame(docs, SCHEMA), keep).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def brute_components(docs, size, percent):
    sets = {}
    for doc_id, text, *_ in docs:
        words = lower(text).split()
        if doc_id is not None:
            sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root, {i: len(s) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force_components(spark):
    docs = made_up_documents()
    root, sizes = brute_components(docs, 4, 80)
    frame = spark.createDataFrame(docs, SCHEMA)
    found = [tuple(r) for r in near_duplicates(frame, 4).collect()]
    assert len(found) == len(docs)
    for doc_id, n_shingles, component, kept in found:
        if doc_id is None:
            assert component is None and kept
        else:
            assert (n_shingles, component, kept) == (sizes[doc_id], root[doc_id], root[doc_id] == doc_id)
    rest = without_near_duplicates(frame, 4)
    assert rest.columns == frame.columns
    assert {r.doc_id for r in rest.collect()} == {None} | {i for i, r in root.items() if i == r}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(none).count() == near_duplicates(none).count() == 0
    assert without_exact_duplicates(none).columns == none.columns


def test_components_of_a_path_a_star_and_a_pair(spark):
    path = [(i, i + 1) for i in range(20)]
    star = [(100, 100 + i) for i in range(1, 30)]
    links = spark.createDataFrame([*path, *star, (300, 200), (200, 300), (7, 7), (None, 4)], "x bigint, y bigint")
    expected = {i: 0 for i in range(1, 21)} | {100 + i: 100 for i in range(1, 30)} | {300: 200}
    assert {r.id: r.component for r in components(links).collect()} == expected


def test_only_texts_with_very_many_copies_are_compared_between_runs(spark, monkeypatch):
    """Without that comparison the sort alone still finds every other group; with it, all of them."""
    monkeypatch.setattr(exact_dedup, "COPIES_TOGETHER", 20)
    same_start = "one beginning for all of these made-up texts, longer than the splitters " * 2
    texts = [f"{same_start}{i % 40}" for i in range(120)] + ["Frequent"] * 50 + ["frequent"] * 45
    docs = [(i, t, "x", 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(docs, SCHEMA).repartition(5)
    rows = exact_dedup._neighbours(frame, "smallest").collect()
    assert {r.content for r in rows if r.run is not None} == {"frequent"}
    assert all((r.run_keep, r.run_size) == (r.id % 40, 3) for r in rows if r.run is None)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(frame).collect()}
    assert found == {i: (i % 40, 3, i < 40) if i < 120 else (120, 95, i == 120) for i in range(215)}
    assert sorted(r.doc_id for r in without_exact_duplicates(frame).collect()) == [*range(40), 120]


def test_rows_are_judged_one_by_one(spark):
    words = " ".join(f"w{i}" for i in range(60))
    near, other = words + " more", " ".join(f"v{i}" for i in range(60))
    rows = lambda df: sorted((r.doc_id, r.text) for r in df.collect())
    docs = lambda *pairs: spark.createDataFrame([(i, t, "x", 1) for i, t in pairs], SCHEMA)
    assert rows(without_exact_duplicates(docs((1, words), (1, words), (2, words), (2, other)))) == [(1, words), (2, other)]
    ids_of_several_texts = docs((1, words), (2, near), (2, other), (3, near), (3, near), (4, other))
    assert rows(without_near_duplicates(ids_of_several_texts)) == [(1, words), (2, other), (2, near), (4, other)]
