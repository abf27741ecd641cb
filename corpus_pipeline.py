"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.llm.exact_dedup import without_exact_duplicates
from linewise.llm.frames import staged
from linewise.llm.mixing import mix_sources
from linewise.llm.near_dedup import without_near_duplicates
from linewise.llm.packing import pack_documents
from linewise.llm.quality import of_good_quality
from linewise.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return of_good_quality(docs, read_table(spark, tables_dir, "labels", "doc_id", "quality"))


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return without_exact_duplicates(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated to their source's target weight, in random order."""
    return mix_sources(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, by training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", one_of_each_text),
    ("near dedup", one_of_near_copies),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
