"""Parquet tables of a dataset folder, read with their declared columns only.

Every reader selects the columns a job needs right at the scan so Spark
prunes the rest (``ReadSchema`` in the plan), and pushes filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

CHAT_LINES = "chat_lines"
RELAY_LINES = "relay_lines"  # the same layout, landed by a second receiver with ids of its own
FRAG_LINES = "frag_lines"
GROUP_TURNS = "group_turns"
EMOTE_SETS = "emote_sets"
STREAM_LISTINGS = "stream_listings"
SCORE_SEEDS = "score_seeds"

# Declared schemas of the raw tables; streams read with these, never inferred.
CHAT_LINES_SCHEMA = "line_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, line STRING"
FRAG_LINES_SCHEMA = "set_id BIGINT, fragment STRING, pos BIGINT, line STRING"
DOCUMENT_SCHEMA = "doc_id BIGINT, fetched_at TIMESTAMP, json STRING"
SCORE_SEEDS_SCHEMA = "seed_id BIGINT, board STRING, channel STRING, token STRING, score BIGINT"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def chat_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, CHAT_LINES, *(columns or ("line_id", "ts", "received_at", "line")))


def frag_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FRAG_LINES, "set_id", "fragment", "pos", "line")


def emote_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, EMOTE_SETS, "doc_id", "fetched_at", "json")


def stream_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STREAM_LISTINGS, "doc_id", "fetched_at", "json")


def score_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORE_SEEDS, "seed_id", "board", "channel", "token", "score")
