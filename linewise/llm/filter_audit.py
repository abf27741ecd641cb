"""How quality filters overlap, and what their order changes.

A filter pipeline reports what each filter removed, but that depends on the
filters before it. Here every document is tested by every filter; the
combinations of failed filters are counted once, and from these few counts
follow the figures of all possible orders.

Documents that repeat an earlier text are found by an existential self-join:
a document fails if a row with the same hash, the same text and a smaller
``doc_id`` exists.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.frames import staged
from linewise.sources.tables import read_table

_SPACES = r"[\x20\x09-\x0D]+"

#: What each filter removes, given the text and its words.
TEXT_FILTERS: dict[str, Callable[[Column, Column], Column]] = {
    "A": lambda text, words: F.size(words) < 100,
    "B": lambda text, words: 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
    "C": lambda text, words: 100 * F.octet_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") > 10 * F.length(text),
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}
COPY_FILTER = "E"


def later_copies(docs: DataFrame) -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``hash``, ``text`` and others) whose text also has a smaller ``doc_id``, without the text.

    Only texts whose hash repeats are compared. Each different text is
    reduced to its smallest id first, so that a text with very many copies
    is compared once for each of them.
    """
    repeated = staged(docs.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeated-hashes")
    rows = staged(docs.join(repeated, "hash", "left_semi"), "repeated-texts")
    firsts = staged(rows.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id")), "first-copies")
    same = (rows["hash"] == firsts["hash"]) & (rows["text"] == firsts["text"]) & (firsts["first_id"] < rows["doc_id"])
    return rows.join(firsts, same, "left_semi").drop("text")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (``lang``) and combination of failed filters: part, failed (a bit for each filter), n, good, toxic."""
    text = F.coalesce(F.col("text"), F.lit(""))
    key = [F.col("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.xxhash64(text).alias("hash")]
    split = docs.select(*key, text.alias("text"), F.array_remove(F.split(text, _SPACES), "").alias("words"))
    bits = [F.when(fails(F.col("text"), F.col("words")), 1 << k).otherwise(0) for k, fails in enumerate(TEXT_FILTERS.values())]
    tested = split.select("doc_id", "part", "hash", reduce(operator.add, bits).alias("failed"), F.lit(1).alias("n"))
    copies = later_copies(docs.select(*key, text.alias("text")))
    copies = copies.select("doc_id", "part", "hash", F.lit(1 << len(TEXT_FILTERS)).alias("failed"), F.lit(0).alias("n"))
    rows = tested.unionByName(copies).groupBy("doc_id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    marked = lambda name: F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(f"is_{name}")
    marks = labels.groupBy("doc_id").agg(marked("quality"), marked("toxic"))
    return rows.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("is_quality"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("is_toxic"), F.col("n")).otherwise(0)).alias("toxic"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every place in every order of the filters, for each language.

    Reads ``doc_id``, ``text`` and ``lang`` of ``docs`` and ``doc_id``,
    ``quality`` and ``toxic`` of ``labels``; other columns are ignored. A null
    text counts as empty, a null language as an empty string. Rows that repeat
    an id are documents of their own, but no copies of each other; a row
    without an id is no copy and has no label. Where a document has several
    labels, one that is 1 counts. An empty table gives an empty result.

    Returns, for each part, filter_order and step: kept after the step,
    removed by it, redundant (failing its filter, but already removed),
    unique_fails (failing no other filter), good_lost and toxic_lost (of those
    removed, the ones labelled so), and shapley: what the step's filter
    removes, summed over all orders.
    """
    letters = [*TEXT_FILTERS, COPY_FILTER]
    orders = ",".join(map("".join, permutations(letters)))
    counts = failure_counts(docs, labels)
    steps = counts.withColumn("filter_order", F.explode(F.split(F.lit(orders), ","))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))))
    place = {letter: F.instr("filter_order", letter) for letter in letters}
    mask = lambda chosen: reduce(operator.add, [F.when(chosen(place[x]), 1 << k).otherwise(0) for k, x in enumerate(letters)])
    own, earlier = mask(lambda p: p == F.col("step")), mask(lambda p: p < F.col("step"))
    fails, gone = F.col("failed").bitwiseAND(own) != 0, F.col("failed").bitwiseAND(earlier) != 0
    total = lambda when, of="n": F.sum(F.when(when, F.col(of)).otherwise(0))
    found = steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == own).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
    )
    own_filter = Window.partitionBy("part", F.expr("substring(filter_order, step, 1)"))
    return found.withColumn("shapley", F.sum("removed").over(own_filter))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five common text filters remove from the documents in each of their 120 orders."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    return audit_filters(docs, read_table(spark, tables_dir, "labels", "doc_id", "quality", "toxic"))


DOCUMENT_FILTER_AUDIT_SQL = r"""
WITH docs AS (SELECT doc_id, coalesce(text, '') AS text, coalesce(lang, '') AS part FROM documents),
worded AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
                  row_number() OVER () AS row_id,
                  min(doc_id) OVER (PARTITION BY text) < doc_id AS repeats FROM docs),
tested AS (
    SELECT row_id, doc_id, part, unnest(['A', 'B', 'C', 'D', 'E']) AS filter,
           unnest([len(words) < 100,
                   100 * len(list_distinct(words)) < 80 * len(words),
                   100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * len(text),
                   regexp_matches(text, '[#$%&*|]'),
                   coalesce(repeats, false)]) AS fails
    FROM worded),
failed AS (SELECT row_id, doc_id, part, coalesce(string_agg(filter, '') FILTER (fails), '') AS fails FROM tested GROUP BY ALL),
counts AS (SELECT part, fails, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
           FROM failed LEFT JOIN labels USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
           FROM letters a, letters b, letters c, letters d, letters e
           WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, step::INT AS step, filter_order[step] AS own, filter_order[:step - 1] AS earlier
          FROM orders, range(1, 6) r(step)),
judged AS (SELECT *, contains(fails, own) AS fails_own, len(list_filter(string_split(earlier, ''), lambda x: x <> '' AND contains(fails, x))) > 0 AS gone
           FROM counts, steps),
found AS (
    SELECT part, filter_order, step, own,
           coalesce(sum(n) FILTER (NOT fails_own AND NOT gone), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (fails_own AND NOT gone), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (fails_own AND gone), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (fails = own), 0)::BIGINT AS unique_fails,
           coalesce(sum(good) FILTER (fails_own AND NOT gone), 0)::BIGINT AS good_lost,
           coalesce(sum(toxic) FILTER (fails_own AND NOT gone), 0)::BIGINT AS toxic_lost
    FROM judged GROUP BY ALL)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley FROM found
"""
