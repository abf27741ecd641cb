"""Lookup lists taken from fetched JSON documents, and the seed table.

* emoticon sets: ``{"emoticons": [{"regex": "<code>"}, ...]}`` -> vocabulary;
* top-streams listings: ``{"streams": [{"viewers": n, "channel": {"name": ..}}]}``
  -> ranked channels, of which the chat jobs follow the first ten.

Each document is one row: it is parsed once to a VARIANT, judged as a whole
by a per-row expression, and only usable documents are exploded. A
vocabulary code is text meant literally even where it looks like a pattern;
it is never compiled.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions import json_docs as J
from linewise.operators.ranking import TOP_COUNT
from linewise.sources import tables

EMOTICON_FIELD = "emoticons"
EMOTICON_REQUIRES = ("regex",)
STREAMS_FIELD = "streams"
STREAMS_REQUIRES = ("channel", "name")

SEED_BOARDS = ("top_emoticons", "rising_emoticons", "top_authors")


def _judged(docs: DataFrame, field: str, requires: tuple[str, ...]) -> DataFrame:
    with J.repeated_keys_allowed(docs.sparkSession):
        parsed = docs.select(
            "doc_id", "fetched_at", J.parsed("json").alias("_doc"), J.written_values("json", field, requires).alias("_written"))
    return parsed.select(
        "doc_id", "fetched_at", "_doc", "_written",
        J.document_status(F.col("_doc"), field, requires).alias("status"),
    )


def document_errors(docs: DataFrame, source: str, field: str, requires: tuple[str, ...]) -> DataFrame:
    return _judged(docs, field, requires).select(F.lit(source).alias("source"), "doc_id", "status")


def lookup_document_errors_of(emote_docs: DataFrame, listing_docs: DataFrame) -> DataFrame:
    """One row per fetched document: (source, doc_id, status)."""
    return document_errors(emote_docs, tables.EMOTE_SETS, EMOTICON_FIELD, EMOTICON_REQUIRES).unionByName(
        document_errors(listing_docs, tables.STREAM_LISTINGS, STREAMS_FIELD, STREAMS_REQUIRES)
    )


def _with_written(field: str) -> Column:
    """The document's array elements, each beside its value as written."""
    pair = lambda e, i: F.struct(e.alias("elem"), F.get("_written", i).alias("written"))
    return F.transform(J.array_field(F.col("_doc"), field), pair)


def _elements(docs: DataFrame, field: str, requires: tuple[str, ...]) -> DataFrame:
    usable = _judged(docs, field, requires).where(F.col("status") == J.OK)
    return usable.select(
        "doc_id", "fetched_at",
        F.posexplode(_with_written(field)).alias("idx", "_pair"),
    ).select("doc_id", "fetched_at", "idx", F.col("_pair.elem").alias("_elem"), F.col("_pair.written").alias("_written"))


def emoticon_vocabulary_of(emote_docs: DataFrame) -> DataFrame:
    """Codes of every usable emoticon-set document: (doc_id, fetched_at, idx, value)."""
    elems = _elements(emote_docs, EMOTICON_FIELD, EMOTICON_REQUIRES)
    return elems.select(
        "doc_id", "fetched_at", F.col("idx").cast("int").alias("idx"),
        J.value_text(F.try_variant_get("_elem", "$.regex", "variant"), F.col("_written")).alias("value"),
    )


def listed_channels_of(listing_docs: DataFrame) -> DataFrame:
    """Streams of every usable listing: (doc_id, fetched_at, idx, name, viewers)."""
    elems = _elements(listing_docs, STREAMS_FIELD, STREAMS_REQUIRES)
    return elems.select(
        "doc_id", "fetched_at", F.col("idx").cast("int").alias("idx"),
        J.value_text(F.try_variant_get("_elem", "$.channel.name", "variant"), F.col("_written")).alias("name"),
        J.integer_value(F.try_variant_get("_elem", "$.viewers", "variant")).alias("viewers"),
    )


def top_channels_of(listing_docs: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """Per usable listing, its k streams with most viewers (ties by name).

    A listing is one row, so the ranking is done inside the row with array
    functions (filter, sort, slice): no shuffle, whatever the number of
    documents.
    """
    usable = _judged(listing_docs, STREAMS_FIELD, STREAMS_REQUIRES).where(F.col("status") == J.OK)
    streams = F.transform(
        _with_written(STREAMS_FIELD),
        lambda p: F.struct(
            J.integer_value(F.try_variant_get(p["elem"], "$.viewers", "variant")).alias("viewers"),
            J.value_text(F.try_variant_get(p["elem"], "$.channel.name", "variant"), p["written"]).alias("channel"),
        ),
    )
    ranked = F.slice(
        F.array_sort(
            F.filter(streams, lambda s: s["viewers"].isNotNull()),
            lambda l, r: F.when(l["viewers"] > r["viewers"], -1)
            .when(l["viewers"] < r["viewers"], 1)
            .when(l["channel"] < r["channel"], -1)
            .when(l["channel"] > r["channel"], 1)
            .otherwise(0),
        ),
        1, k,
    )
    return usable.select("doc_id", "fetched_at", F.posexplode(ranked).alias("_pos", "_s")).select(
        "doc_id", "fetched_at", (F.col("_pos") + 1).cast("long").alias("rnk"),
        F.col("_s.channel").alias("channel"), F.col("_s.viewers").alias("viewers"),
    )


def _of_one(docs: DataFrame, rows_of: Callable[[DataFrame], DataFrame], choose: Callable[[Column], Column]) -> DataFrame:
    """``rows_of`` the document whose (fetched_at, doc_id) ``choose`` takes among those that yield rows.

    The document is chosen when this is called, by parsing all of them once in
    many tasks. However often the rows are used afterwards, only that one is parsed again.
    """
    found = rows_of(docs.repartition("doc_id")).agg(choose(F.struct("fetched_at", "doc_id")).alias("_chosen")).first()["_chosen"]
    return rows_of(docs.where(F.col("doc_id") == F.lit(found and found["doc_id"])))


def followed_channels_of(listing_docs: DataFrame, k: int = TOP_COUNT) -> DataFrame:
    """The channels followed for a whole run: the top k of the earliest usable listing."""
    return _of_one(listing_docs, lambda docs: top_channels_of(docs, k), F.min).select("rnk", "channel", "viewers")


def vocabulary_of(emote_docs: DataFrame) -> DataFrame:
    """Distinct codes of the earliest emoticon-set document that yields any code.

    The result comes from a single document, so its size is bounded by one
    document; joins still check the size before broadcasting it.
    """
    return _of_one(emote_docs, emoticon_vocabulary_of, F.min).select(F.col("value").alias("token")).distinct()


def latest_vocabulary_of(emote_docs: DataFrame, before: datetime) -> DataFrame:
    """Distinct codes of the last usable emoticon-set document fetched before a time; empty if there is none."""
    return _of_one(emote_docs.where(F.col("fetched_at") < F.lit(before)), emoticon_vocabulary_of, F.max).select(F.col("value").alias("token")).distinct()


def latest_channels_of(listing_docs: DataFrame, before: datetime, k: int = TOP_COUNT) -> DataFrame:
    """The top k channels of the last usable listing fetched before a time; empty if there is none."""
    return _of_one(listing_docs.where(F.col("fetched_at") < F.lit(before)), lambda docs: top_channels_of(docs, k), F.max).select("rnk", "channel", "viewers")


def vocabulary_changes_of(emote_docs: DataFrame) -> DataFrame:
    """Codes added or removed between consecutive usable emoticon-set documents.

    The document list (one row per document) is ordered with a window over
    the lookup table itself; the codes are compared with a full outer join
    keyed by (document, code).
    """
    vocab = emoticon_vocabulary_of(emote_docs)
    docs = vocab.select("doc_id", "fetched_at").distinct()
    order = Window.orderBy("fetched_at", "doc_id")
    pairs = docs.select("doc_id", "fetched_at", F.lag("doc_id").over(order).alias("prev_id")).where(
        F.col("prev_id").isNotNull()
    )
    values = vocab.select("doc_id", "value").distinct()
    current = values.join(pairs.select("doc_id", "fetched_at"), "doc_id").withColumn("_cur", F.lit(True))
    previous = (
        values.withColumnRenamed("doc_id", "prev_id")
        .join(pairs.select("doc_id", "prev_id"), "prev_id")
        .select("doc_id", "value", F.lit(True).alias("_prev"))
    )
    both = current.join(previous, ["doc_id", "value"], "full_outer")
    changed = both.where(F.col("_cur").isNull() | F.col("_prev").isNull())
    return changed.join(pairs.select("doc_id", F.col("fetched_at").alias("_at")), "doc_id").select(
        "doc_id", F.col("_at").alias("fetched_at"), "value",
        F.when(F.col("_cur"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
    )


def seed_states_of(seeds: DataFrame) -> DataFrame:
    """Starting score per board and key: (board, channel, token, seed).

    Emoticon boards are keyed by token alone (channel is null); the author
    board by (channel, token). Rows missing a key part are ignored, and rows
    of the same key are summed.
    """
    valid = seeds.where(
        F.col("token").isNotNull()
        & F.col("board").isin(*SEED_BOARDS)
        & ((F.col("board") != "top_authors") | F.col("channel").isNotNull())
    )
    keyed = valid.select(
        "board",
        F.when(F.col("board") == "top_authors", F.col("channel")).alias("channel"),
        "token", "score",
    )
    return keyed.groupBy("board", "channel", "token").agg(F.sum("score").cast("long").alias("seed"))


def board_seeds(seeds: DataFrame, board: str) -> DataFrame:
    """Seeds of one board, keyed like its leaderboard (token, or channel and author)."""
    states = seed_states_of(seeds).where(F.col("board") == board)
    if board == "top_authors":
        return states.select("channel", F.col("token").alias("author"), "seed")
    return states.select("token", "seed")


# ---- jobs over a dataset folder -------------------------------------------------


def emoticon_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every code of every usable emoticon-set document, in array order."""
    return emoticon_vocabulary_of(tables.emote_sets(spark, tables_dir)).select("doc_id", "idx", "value")


def listed_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stream of every usable top-streams document, in array order."""
    return listed_channels_of(tables.stream_listings(spark, tables_dir)).select(
        "doc_id", "idx", "name", "viewers"
    )


def lookup_document_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable or defective, for every fetched lookup document."""
    return lookup_document_errors_of(tables.emote_sets(spark, tables_dir), tables.stream_listings(spark, tables_dir))


def top_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable listing, its ten streams with the most viewers."""
    return top_channels_of(tables.stream_listings(spark, tables_dir))


def followed_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten channels the chat job follows, fixed at start."""
    return followed_channels_of(tables.stream_listings(spark, tables_dir))


def vocabulary_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emoticon codes added or removed between consecutive usable documents."""
    return vocabulary_changes_of(tables.emote_sets(spark, tables_dir))


def seed_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starting state per leaderboard key from the seed table."""
    return seed_states_of(tables.score_seeds(spark, tables_dir))
