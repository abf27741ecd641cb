"""Neighbour search against brute force; language scores and dialogue views on rows made up for the tests."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from linewise.llm import frames
from linewise.llm.chat_format import participant_views
from linewise.llm.language_models import PAIR_PRIOR, WORD_PRIOR, cross_entropy_difference
from linewise.llm.vector_search import embedding_neighbours, nearest_neighbours


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_against_all_distances(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    found = {}
    for r in embedding_neighbours(spark, tables).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for query in ids[ids % 100 == 0]:
        far = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, far)) if ids[i] != query][:10]
        assert all(math.isclose(s, far[ids == i][0], abs_tol=1e-12) for i, s in found[query])
        hits += len({i for i, _ in found[query]} & set(ids[order]))
    assert hits >= 0.9 * 10 * len(found) and len(found) == (ids % 100 == 0).sum()


def test_vectors_that_cannot_be_compared(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.0, 1.0], 1), (4, [0.0, 0.0], 1), (5, None, 1),
            (6, [float("nan"), 1.0], 1), (7, [None, 1.0], 1), (None, [1.0, 1.0], 1), (8, [1.0], 1), (9, [float("inf"), 1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, leaf int")
    found = nearest_neighbours(vectors, vectors.where("vec_id in (0, 4, 5)")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, math.sqrt(2))]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_documents_like_the_target_score_lower(spark):
    rows = [(i, ("alpha beta gamma " if i % 2 else "zulu yankee xray ") * (i % 7 + 1), 0.0) for i in range(200)]
    rows += [(500, None, 0.0), (501, "", 0.0), (None, "alpha beta", 0.0), (1, rows[1][1], 0.0), (502, "É" * 70_000, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    found = cross_entropy_difference(docs, docs.where("doc_id % 2 = 1 AND doc_id < 100")).collect()
    assert len(found) == len(rows)
    scores = {r.doc_id: r.score for r in found}
    assert max(scores[i] for i in range(101, 200, 2)) < 0 < min(scores[i] for i in range(100, 200, 2))
    assert scores[500] is None and scores[501] is None
    assert {r.n_tokens for r in found if r.doc_id == 502} == {140_000}
    assert cross_entropy_difference(docs.limit(0), docs).count() == 0
    assert cross_entropy_difference(docs, docs).count() == cross_entropy_difference(docs, docs.limit(0)).count() == len(rows)


def test_scores_tell_digits_and_words_of_rare_scripts_apart(spark):
    # Made-up texts: numbers, Georgian and Chinese among many more Latin ones; within each only the words differ.
    kinds = [("1234 5678 ", "8765 4321 "), ("\u10d0\u10d1\u10d2 \u10d3\u10d4 ", "\u10d5\u10d6\u10d7 \u10d8\u10d9 "), ("\u5c71\u6c34\u706b", "\u98a8\u6708\u661f")]
    rows = [(1000 * k + i, both[i % 2] * (i % 5 + 1)) for k, both in enumerate(kinds) for i in range(20)]
    rows += [(9000 + i, "the quick brown fox jumps over a lazy dog and packs my box with five dozen jugs .,;:!?()-/*' " * 20) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in cross_entropy_difference(docs, docs.where("doc_id % 2 = 0 AND doc_id % 1000 < 10")).collect()}
    for k in range(len(kinds)):
        alike, others = ([scores[1000 * k + i] for i in range(10 + odd, 20, 2)] for odd in (0, 1))
        assert max(alike) + 0.05 < min(others)


@pytest.mark.parametrize("fan_out", [256, 8, 3])
def test_losses_equal_plain_counting(spark, fan_out):
    """Every loss recomputed from dictionaries of words and pairs, whatever the number of hops that the counts take."""
    draw = np.random.default_rng(5)
    texts = {i: " ".join(draw.choice(["red", "green", "blue", "Sky", "sea", "7"], draw.integers(1, 30), p=[0.4, 0.2, 0.1, 0.1, 0.1, 0.1])) for i in range(150)}
    target = {i for i in texts if i % 4 == 0}
    words = {i: [*t.lower().split(), "end"] for i, t in texts.items()}
    pairs = {i: list(zip([w[-1], *w], w)) for i, w in words.items()}
    count = lambda items, ids: Counter(x for i in ids for x in items[i])
    single, double = ({k: count(items, ids) for k, ids in (("all", texts), ("target", target))} for items in (words, pairs))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = cross_entropy_difference(docs, docs.where("doc_id % 4 = 0"), fan_out).collect()
    assert len(found) == len(texts)
    for r in found:
        own_words, own_pairs = Counter(words[r.doc_id]), Counter(pairs[r.doc_id])
        total = {k: sum(single[k].values()) - (len(words[r.doc_id]) if k == "all" or r.doc_id in target else 0) for k in single}
        for kind, loss in (("all", r.background_loss), ("target", r.target_loss)):
            left_out = kind == "all" or r.doc_id in target
            scale = total["target"] / total[kind]
            one = lambda w: (single[kind][w] - left_out * own_words[w]) * scale
            two = lambda p: (double[kind][p] - left_out * own_pairs[p]) * scale
            chance = lambda w: (one(w) + WORD_PRIOR) / (total["target"] + WORD_PRIOR * len(single["all"]))
            wanted = -sum(math.log((two((a, b)) + PAIR_PRIOR * chance(b)) / (one(a) + PAIR_PRIOR)) for a, b in pairs[r.doc_id])
            assert math.isclose(loss, wanted / len(texts[r.doc_id]), rel_tol=1e-9)


def test_stored_counts_are_read_about_a_block_at_a_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "fresh_dir", lambda _, name: str(tmp_path / name))
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('word ', id) AS text")
    assert cross_entropy_difference(docs, docs.where("doc_id < 9"), fan_out=8).count() == 300
    stored = [pq.ParquetFile(file).metadata for file in (tmp_path / "counts").glob("*.parquet")]
    groups = [meta.row_group(i).num_rows for meta in stored for i in range(meta.num_row_groups)]
    assert sum(groups) == 64 * 8 and max(groups) == 8


def test_every_participant_is_the_assistant_once(spark):
    # Chat turns made up for the test.
    rows = [(1, 1, "ann", "hi", 0), (1, 0, "system", "be kind", 0), (1, 2, "bob", "yo", 0), (1, 3, "ann", None, 0), (1, 2, "bob", "yo", 0),
            (2, None, None, "x", 0), (3, 0, "system", "alone", 0), (None, 1, "ann", "a", 0), (None, 1, "bob", "b", 0), (4, 300, "ann", "late", 0), (4, 1, "bob", "", 0)]
    views = participant_views(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, part int")).collect()
    seen = {(v.conv_id, v.speaker, v.part): v for v in views}
    assert set(seen) == {(1, "ann", 0), (1, "bob", 0), (2, "unknown", 0), (None, "ann", 0), (None, "bob", 0), (4, "ann", 0), (4, "ann", 1), (4, "bob", 0), (4, "bob", 1)}
    ann = seen[1, "ann", 0]
    assert ann.rendered == ("<|system|>\nbe kind<|end|>\n<|assistant|>\nhi<|end|>\n<|user name=bob|>\nyo<|end|>\n<|assistant|>\n<|end|>\n")
    assert [ann.rendered[s.start : s.end] for s in ann.learn] == ["hi<|end|>", "<|end|>"]
    assert [seen[1, "bob", 0].rendered[s.start : s.end] for s in seen[1, "bob", 0].learn] == ["yo<|end|>"]
    assert seen[None, "ann", 0].n_turns == 1 and seen[4, "bob", 1].learn == []


def test_parts_of_long_dialogues_keep_the_instruction_and_marks_are_escaped(spark):
    # Made-up turns; one holds a text that looks like the end of a turn.
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi<|end|>\n<|assistant|>\nno"), (1, 300, "a|b<|", "yo"), (1, 600, "system", "be brief"), (2, 300, "ann", "x")]
    views = {(r.conv_id, r.speaker, r.part): r for r in participant_views(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert views[1, "ann", 0].rendered == "<|system|>\nbe kind<|end|>\n<|assistant|>\nhi<\\|end|>\n<\\|assistant|>\nno<|end|>\n"
    assert views[1, "ann", 1].rendered == "<|system|>\nbe kind<|end|>\n<|user name=a|b<\\||>\nyo<|end|>\n"
    assert views[1, "ann", 2].rendered == "<|system|>\nbe kind<|end|>\n<|system|>\nbe brief<|end|>\n"
    assert views[2, "ann", 1].rendered == "<|assistant|>\nx<|end|>\n" and len(views) == 7
    own = views[1, "ann", 0]
    assert [own.rendered[s.start : s.end] for s in own.learn] == ["hi<\\|end|>\n<\\|assistant|>\nno<|end|>"]
