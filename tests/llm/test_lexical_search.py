"""Ranked search against scores computed for every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from linewise.llm import lexical_search
from linewise.llm.frames import staged

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs if i is not None]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    queries = {}
    for item, text, *_ in items:
        if item is not None:
            queries.setdefault(item, set()).update(terms(text))
    for item, wanted in queries.items():
        scores = []
        for doc_id, own in counts:
            m = 50 + 50 * sum(own.values()) * n_docs // n_terms
            weigh = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weigh(t) * (10**9 * own[t] // (1000 * own[t] + 20 * m)) for t in wanted if own[t])
            if score > 0:
                scores.append((-score, doc_id))
        yield from ((item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1))


def made_up_texts(count, seed):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "über", "naïve", "x1", "42", "日本", *(f"w{i}" for i in range(300))]
    weights = [300 / (i + 1) for i in range(len(vocabulary))]
    return [rng.choice([" ", "-", "\0", "\n", "_"]).join(rng.choices(vocabulary, weights, k=rng.choice([1, 10, 10, 80, 600]))) for _ in range(count)]


@pytest.mark.parametrize("segment_bytes", [2000, 1 << 24])
@pytest.mark.parametrize("k", [1, 7, 50])
def test_search_equals_scoring_every_document(spark, monkeypatch, segment_bytes, k):
    monkeypatch.setattr(lexical_search, "SEGMENT_BYTES", segment_bytes)
    texts = made_up_texts(400, 1)
    docs = [(i * 7 % 401, t, "x", 1) for i, t in enumerate(texts)] + [(900, None, "x", 1), (901, "", "x", 1), (902, "- -", "x", 1), (None, "w1 w2", "x", 1)]
    docs += [(950 + i, texts[5], "x", 1) for i in range(30)] + [(3, texts[6], "x", 1)]
    items = [(i, t, 1) for i, t in enumerate(made_up_texts(25, 2))] + [(0, "w9", 1), (70, None, 1), (71, "absent-term", 1), (None, "w1", 1)]
    index = staged(lexical_search.index_documents(spark.createDataFrame(docs, "doc_id bigint, text string, terms string, n_docs int").repartition(3)), "index")
    found = lexical_search.search_documents(index, spark.createDataFrame(items, "item_id bigint, text string, rank int"), k)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, k))


def test_queries_in_portions(spark, monkeypatch):
    docs = [(i, t) for i, t in enumerate(made_up_texts(60, 3))]
    items = [(i, t) for i, t in enumerate(made_up_texts(9, 4))]
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 2000)
    index = staged(lexical_search.index_documents(spark.createDataFrame(docs, "doc_id bigint, text string")), "index")
    found = lexical_search.search_documents(index, spark.createDataFrame(items, "item_id bigint, text string"), 5)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, 5))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, item_id bigint, text string")
    one = spark.createDataFrame([(1, 1, "a")], none.schema)
    for docs, items in ((none, one), (one, none), (none, none)):
        index = staged(lexical_search.index_documents(docs), "index")
        assert lexical_search.search_documents(index, items).count() == 0
