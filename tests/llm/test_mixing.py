"""Poisson replication on tables made up for the tests."""

import math
from collections import Counter

from pyspark.sql import functions as F

from linewise.llm.mixing import mix_sources

SCHEMA = "doc_id bigint, text string, source string, copy string"  # `copy` clashes with the added column


def test_sources_reach_their_weights_and_copies_follow_a_poisson_distribution(spark):
    docs = spark.range(6000).selectExpr(
        "id as doc_id", "repeat('x', 100) as text", "if(id % 3 = 0, 'small', 'large') as source", "'' as copy")
    weights = spark.createDataFrame([("small", 3.0), ("large", 1.0), ("absent", 0.0)], "source string, weight double")
    rows = mix_sources(docs, weights).select("doc_id", "source", "copy").collect()
    sources = Counter(r.source for r in rows)
    assert abs(sources["small"] - 4500) < 5 * math.sqrt(4500) and abs(sources["large"] - 1500) < 5 * math.sqrt(1500)
    copies = Counter(Counter(r.doc_id for r in rows if r.source == "small").values())
    for k in range(1, 6):  # mean repetition rate: 4500 / 2000
        expected = 2000 * math.exp(-2.25) * 2.25**k / math.factorial(k)
        assert abs(copies[k] - expected) < 5 * math.sqrt(expected)
    assert [r.doc_id for r in rows] != sorted(r.doc_id for r in rows)
    assert rows == mix_sources(docs, weights).select("doc_id", "source", "copy").collect()


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "a", None, ""), (1, "a", None, ""), (None, "b", "s", ""), (2, None, "t", ""), (3, "", "t", "")], SCHEMA)
    rows = mix_sources(docs, volume=800.0).collect()
    assert {(r.doc_id, r.source) for r in rows} == {(1, None), (None, "s")}  # source t has no text and no rate
    per_row = Counter((r.doc_id, r.copy) for r in rows)
    assert {n for (i, _), n in per_row.items() if i == 1} == {2}
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.range(4000).selectExpr("CAST(NULL AS BIGINT) AS doc_id", "concat('text number ', id + 10000) AS text", "'s' AS source")
    found = mix_sources(docs, volume=3.0)
    counts = [r["count"] for r in found.groupBy("text").count().collect()]
    assert 11_300 < sum(counts) < 12_700 and set(range(1, 8)) <= set(counts)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else Spark joins such small partitions again
    try:
        assert found.groupBy(F.spark_partition_id()).count().count() == 8
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
