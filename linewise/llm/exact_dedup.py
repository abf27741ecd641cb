"""Exact deduplication by sorting the texts themselves.

Sampled splitters deal the normalised texts out by range, each range is
sorted externally, equal texts come to lie next to each other, and whole
neighbouring texts are compared. Ranges are cut by a text's beginning and,
where many texts begin alike, by a hash of the whole text.

Only a text with so many copies that one task should not hold them is spread
over several runs. Its runs are compared by their first rows, again by whole
text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.frames import staged
from linewise.sources.tables import read_table

SPLITTER_CHARS = 48
COPIES_TOGETHER = 1000  # copies of a text that always stay in one run
MOST_SPREAD = 100_000  # texts that can be spread: a larger table keeps more copies together


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(folded)


def _spread_texts(texts: DataFrame) -> DataFrame:
    """Hashes of the texts with very many copies, and over how many runs to spread each: ``hash``, ``runs``."""
    counts = staged(texts.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > COPIES_TOGETHER), "frequent-texts")
    most = max(COPIES_TOGETHER, (counts.agg(F.sum("n")).first()[0] or 0) // MOST_SPREAD)
    return counts.where(F.col("n") > most).select("hash", F.ceil(F.col("n") / most).cast("int").alias("runs"))


def _neighbours(docs: DataFrame, keep: str, *columns: Column) -> DataFrame:
    """Rows sorted by text, compared with their neighbours.

    Adds to ``columns``: content (the normalised text), run (null unless the
    text is spread), place (1 for the row that stays of its run), run_keep
    (that row's ``doc_id``) and run_size.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    spread = _spread_texts(docs.select(F.xxhash64(ascii_lower(text)).alias("hash")))
    rows = docs.select(F.col("doc_id").alias("id"), ascii_lower(text).alias("content"), *columns).withColumns(
        {"hash": F.xxhash64("content"), "head": F.substring("content", 1, SPLITTER_CHARS)})
    rows = rows.join(F.broadcast(spread), "hash", "left")  # at most MOST_SPREAD rows
    dealt = rows.withColumn("run", F.pmod(F.xxhash64("id"), F.col("runs"))).repartitionByRange("head", "hash", "run")
    # The range keys are among the window's keys, so equal neighbours are found without a further shuffle.
    equal = Window.partitionBy("head", "hash", "run", "content")
    best = F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id")
    first = equal.orderBy(best)
    return dealt.withColumns({"place": F.row_number().over(first), "run_keep": F.first("id").over(first), "run_size": F.count(F.lit(1)).over(equal)})


def exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """For each document, the copy that stays of all documents with the same text.

    Reads ``doc_id`` and ``text``; other columns are ignored. Texts are equal
    when they are identical after lower-casing A-Z; a null text counts as
    empty. Of equal texts the smallest ``doc_id`` stays, or the largest with
    ``keep="largest"``; a document without an id stays only where no copy has
    one. Repeated rows of one id count in ``group_size`` and share its fate.
    An empty table gives an empty result.

    Returns doc_id, keep_id, group_size, kept, text_sha256 (of the normalised text).
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    leader = F.when(F.col("run").isNotNull() & (F.col("place") == 1), F.col("content"))
    rows = staged(
        _neighbours(docs, keep).select("id", "run", "run_keep", "run_size", F.sha2("content", 256).alias("text_sha256"), leader.alias("leader")),
        "exact-dedup")
    alone = rows.where("run IS NULL").select("id", F.col("run_keep").alias("keep_id"), F.col("run_size").alias("group_size"), "text_sha256")
    same = Window.partitionBy("leader")
    groups = rows.where("leader IS NOT NULL").select(
        "text_sha256", "run", best("run_keep").over(same).alias("keep_id"), F.sum("run_size").over(same).alias("group_size"))
    spread = rows.where("run IS NOT NULL").select("id", "run", "text_sha256").join(groups, ["text_sha256", "run"])
    return alone.unionByName(spread.drop("run")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row of ``docs`` for each text, all columns unchanged.

    Rows are judged one by one: of rows that repeat an id and a text one
    stays, and a text stays whatever other texts have its id.
    """
    leaders = staged(_neighbours(docs, keep, F.struct(*docs.columns).alias("row")).where("place = 1").select(
        "id", "run", F.when(F.col("run").isNotNull(), F.col("content")).alias("content"), "row"), "distinct-texts")
    best = F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id")
    first = F.row_number().over(Window.partitionBy("content").orderBy(best, "run"))
    spread = leaders.where("run IS NOT NULL").withColumn("place", first).where("place = 1")
    return leaders.where("run IS NULL").select("row.*").unionByName(spread.select("row.*"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of each other; of equal texts the newest document (largest id) stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"), keep="largest")
