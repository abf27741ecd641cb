"""Ranks by mentions against the same equations solved as one linear system."""

import os
from collections import Counter

import numpy as np
import pytest

from linewise.operators import chat as C
from linewise.plans.mentions import PASSED_ON, mention_counts, mention_ranks, ranks_by_mentions
from linewise.sources import tables


def solved(counts: dict) -> dict:
    """Every rank from the full matrix of who passes how much on to whom."""
    people = sorted({p for pair in counts for p in pair})
    at = {p: i for i, p in enumerate(people)}
    passed = np.zeros((len(people), len(people)))
    for (author, name), n in counts.items():
        passed[at[name], at[author]] = n
    given = passed.sum(axis=0)
    passed = np.where(given > 0, passed / np.maximum(given, 1), 1 / len(people))
    ranks = np.linalg.solve(np.eye(len(people)) - PASSED_ON * passed, np.full(len(people), (1 - PASSED_ON) / len(people)))
    return dict(zip(people, ranks, strict=True))


def test_small_chat(spark):
    # Chat lines made up for the test.
    said = [("ann", "@bob hi @bob"), ("ann", "@bob, @cem"), ("ann", "@ann @"), ("bob", "x@ann @ann"), ("bob", "@dee"), ("bob", "@dee\t"), ("eve", "@ann @bob @cem"), ("fay", "hi")]
    counts = mention_counts(spark.createDataFrame([(i, *row) for i, row in enumerate(said)], "line_id bigint, author string, body string"))
    pairs = {(r.author, r.name): r.n for r in counts.collect()}
    assert pairs == {("ann", "bob"): 1, ("ann", "bob,"): 1, ("ann", "cem"): 1, ("bob", "ann"): 1, ("bob", "dee"): 1, ("bob", "dee\t"): 1,
                     ("eve", "ann"): 1, ("eve", "bob"): 1, ("eve", "cem"): 1}
    found = {r.name: r for r in ranks_by_mentions(counts).collect()}
    wanted = solved(pairs)
    assert found.keys() == wanted.keys()
    assert all(abs(found[p]["rank"] - wanted[p]) < 1e-10 for p in wanted)
    assert (found["bob"].mentions, found["bob"].mentioned_by, found["eve"].mentions) == (2, 2, 0)
    assert ranks_by_mentions(counts.limit(0)).count() == 0


def test_two_who_only_mention_each_other(spark):
    pairs = {("a", "b"): 3, ("b", "a"): 1, ("c", "a"): 1}
    counts = spark.createDataFrame([(*p, n) for p, n in pairs.items()], "author string, name string, n bigint")
    found = {r.name: r["rank"] for r in ranks_by_mentions(counts).collect()}
    assert found == pytest.approx(solved(pairs), abs=1e-9)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_given_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    messages = C.parse_messages(tables.chat_lines(spark, folder, "line_id", "line"), ("line_id",), ("author", "body")).collect()
    pairs = Counter((m.author, piece[1:]) for m in messages for piece in set(m.body.split(" ")) if piece[:1] == "@" and piece[1:] not in ("", m.author))
    found = mention_ranks(spark, folder).collect()
    assert {r.name: r["rank"] for r in found} == pytest.approx(solved(pairs), abs=1e-9)
    assert sum(r.mentions for r in found) == sum(pairs.values())
    assert abs(sum(r["rank"] for r in found) - 1) < 1e-9
