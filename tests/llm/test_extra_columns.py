"""Extra columns, also ones named like an operator's own, change no operator's result."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linewise.llm import chat_format, exact_dedup, language_models, mixing, near_dedup
from linewise.llm import packing, personal_data, quality, substring_dedup, vector_search

NAMES = ["quality", "target_id", "target", "kept", "keep_id", "group_size", "component_id", "component", "id", "a", "b", "n", "of", "sum",
         "places", "place", "part", "row", "size", "rate", "upto", "mixed_source", "weight", "Copy", "copies", "run", "head", "content", "score",
         "predicted", "held_out", "curve", "tie", "vector", "leaf", "block", "query_id", "rank", "speaker", "alone", "turns", "base", "candidates"]

# Made-up texts: copies, near copies, an empty and a missing one.
TEXTS = [" ".join(f"w{(i // 2) * 31 + k}" for k in range(40)) + (" more" if i % 4 == 1 else "") for i in range(12)] + ["", None]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, source string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, "x") for i in range(12)], "doc_id bigint, quality int, text string")


OPERATORS = {
    "exact": lambda d, _: exact_dedup.without_exact_duplicates(d),
    "near": lambda d, _: near_dedup.without_near_duplicates(d),
    "repeats": lambda d, _: substring_dedup.repeated_passages(d),
    "mixing": lambda d, _: mixing.mix_sources(d),
    "packing": lambda d, _: packing.pack_documents(d).select("doc_id", "start", "length"),
    "personal": lambda d, _: personal_data.personal_spans(d),
    "quality": lambda d, labels: quality.of_good_quality(d, labels),
    "scores": lambda d, labels: language_models.cross_entropy_difference(d, labels.where("quality = 1")),
}


def _rows(df, own):
    return sorted(map(repr, df.select(*[c for c in df.columns if c in own]).collect()))


@pytest.mark.parametrize("name", OPERATORS)
def test_documents(spark, docs, labels, name):
    plain = OPERATORS[name](docs, labels)
    own = plain.columns
    wide = docs.select("*", *[F.lit(7).alias(c) for c in NAMES])
    assert _rows(OPERATORS[name](wide, labels), own) == _rows(plain, own)


def test_vectors_and_dialogues(spark):
    rng = np.random.default_rng(0)
    vectors = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=4)]) for i in range(30)], "vec_id bigint, embedding array<float>")
    turns = spark.createDataFrame([(1, 0, "ann", "hello"), (1, 1, "bob", "hi")], "conv_id bigint, turn bigint, role string, text string")
    wide = lambda df: df.select("*", *[F.lit(7).alias(c) for c in NAMES])
    search = lambda df: vector_search.nearest_neighbours(df, df.where("vec_id < 3"), k=3)
    assert _rows(search(wide(vectors)), search(vectors).columns) == _rows(search(vectors), search(vectors).columns)
    views = chat_format.participant_views
    assert _rows(views(wide(turns)), views(turns).columns) == _rows(views(turns), views(turns).columns)
