"""Removing passages that occur earlier in the corpus: seed and extend.

Winnowing picks anchors, short word runs, so that equal passages of
``PASSAGE_WORDS`` words always hold the same anchor at the same place. An
anchor's seed is the stretch of text around it that is covered by the windows
which picked it. Equal seeds are matched whole. Where occurrences of one
anchor differ around it, the match is extended to both sides window by
window, and matches that touch form the maximal repeats.

An anchor may occur in very many documents. Its occurrences are first compared
within groups of documents; each group then sends one row on, so no task
receives all of them. There are as many groups as the square root of the number
of documents: then neither a group nor the rows sent on exceed that root by much.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.frames import staged, with_package
from linewise.llm.words import blocks, mixed, runs_of, word_hashes
from linewise.sources.tables import read_table

PASSAGE_WORDS = 20
ANCHOR_WORDS = 8
REACH = PASSAGE_WORDS - ANCHOR_WORDS + 1  # windows that can hold one anchor; at most 16, see _place
LEAST_GROUPS = 16

_SPAN_BASE = 0xD6E8FEB86659FD93
_RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, repeats array<struct<start:bigint,end:bigint>>"


def _place(texts: list[bytes], owner: np.ndarray, start: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """One sortable integer: 31 bits to tell texts with one id apart, 28 bits of first word, 4 bits of windows less one."""
    sums = np.array([zlib.crc32(t) & 0x7FFFFFFF for t in texts], np.int64)
    return sums[owner] << 32 | start << 4 | windows - 1


def seeds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, anchor hash, seed hash and place of every seed."""
    hashes, first = word_hashes(texts)
    runs = runs_of(hashes, ANCHOR_WORDS)
    count = len(hashes) - PASSAGE_WORDS + 1
    if count <= 0:
        return (np.empty(0, np.int64),) * 4
    least, at = runs[:count].copy(), np.zeros(count, np.int64)
    for k in range(1, REACH):
        lower = runs[k : k + count] < least
        at[lower] = k
        np.minimum(least, runs[k : k + count], out=least)
    anchor = at + np.arange(count)
    owner = np.searchsorted(first, np.arange(count), side="right") - 1
    inside = np.arange(count) + PASSAGE_WORDS <= first[owner + 1]
    begins = inside & np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))
    start = np.flatnonzero(begins)
    windows = np.add.reduceat(inside.astype(np.int64), start) if len(start) else start
    up = np.multiply.accumulate(np.full(len(hashes) + 1, _SPAN_BASE, np.uint64))
    down = np.multiply.accumulate(np.full(len(hashes) + 1, pow(_SPAN_BASE, -1, 1 << 64), np.uint64))
    total = np.append(np.uint64(0), np.cumsum(hashes * up[:-1], dtype=np.uint64))
    content = (total[start + windows + PASSAGE_WORDS - 1] - total[start]) * down[start]
    shape = (anchor[start] - start) * 16 + windows
    owner = owner[start]
    return owner, least[start].view(np.int64), mixed(content ^ mixed(shape.astype(np.uint64))).view(np.int64), _place(texts, owner, start - first[owner], windows)


def _seed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in blocks(batch.column(1)):
            owner, anchor, seed, place = seeds(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner + at)), pa.array(anchor), pa.array(seed), pa.array(place)],
                ["doc_id", "anchor", "seed", "place"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes and the place of every window of the given seeds."""
    for batch in batches:
        for at, texts in blocks(batch.column(1)):
            hashes, first = word_hashes(texts)
            lists = batch.column(2).slice(at, len(texts))
            owner = np.repeat(np.arange(len(texts)), lists.value_lengths().to_numpy())
            places = lists.flatten().to_numpy()
            windows = (places & 15) + 1
            start = np.repeat((places >> 4 & 0xFFFFFFF), windows) + np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
            owner = np.repeat(owner, windows)
            own = [runs_of(hashes, PASSAGE_WORDS, seed)[first[owner] + start].view(np.int64) if len(start) else start for seed in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner + at)), pa.array(own[0]), pa.array(own[1]), pa.array(_place(texts, owner, start, np.ones_like(start)))],
                ["doc_id", "hash_a", "hash_b", "place"])


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, places in zip(batch.column(1), batch.column(2), strict=True):
            words = (text.as_py() or b"").split()
            repeats, kept = [], words
            if places.is_valid and len(places.values):
                places = places.values.to_numpy()
                start, change = places >> 4 & 0xFFFFFFF, np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + (places & 15) + PASSAGE_WORDS, -1)
                covered = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(covered, prepend=False))
                repeats = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                kept = list(compress(words, ~covered))
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest(), repeats))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "repeats"])


def _matched_seeds(found: DataFrame, group: Column) -> DataFrame:
    """Seeds that occur whole earlier (``repeated``), and those whose anchor also has other surroundings."""
    order = ["doc_id", "place"]
    near = Window.partitionBy("anchor", "part")
    same = Window.partitionBy("anchor", "part", "seed").orderBy(*order)
    once = found.withColumn("part", group).select(
        "*", F.rank().over(same).alias("nth"), F.row_number().over(near.orderBy("seed", *order)).alias("row"),
        (F.min("seed").over(near) < F.max("seed").over(near)).alias("varied"))
    # The first row of each group meets those of the anchor's other groups; all others stay dealt out.
    sent = once.withColumn("part", F.when(F.col("row") == 1, -1).otherwise(F.col("part")))
    return sent.select(
        "doc_id", "place", "nth", "row", "varied", F.rank().over(same).alias("nth_sent"),
        ((F.min("seed").over(near) < F.max("seed").over(near)) | F.max("varied").over(near)).alias("varied_sent"),
    ).select(
        *order, ((F.col("nth") > 1) | (F.col("row") == 1) & (F.col("nth_sent") > 1)).alias("repeated"),
        (F.col("varied") | (F.col("row") == 1) & F.col("varied_sent")).alias("varied"),
    ).where("repeated OR varied")


def _later_windows(windows: DataFrame, group: Column) -> DataFrame:
    """Windows whose words also start earlier."""
    same = Window.partitionBy("hash_a", "hash_b", "part").orderBy("doc_id", "place")
    once = windows.withColumn("part", group).withColumn("nth", F.rank().over(same))
    sent = once.withColumn("part", F.when(F.col("nth") == 1, -1).otherwise(F.col("part")))
    return sent.withColumn("nth_sent", F.rank().over(same)).where("nth > 1 OR nth_sent > 1 AND part = -1").select("doc_id", "place")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Words of each document that belong to a passage which also starts earlier in the corpus.

    Reads ``doc_id`` and ``text``; other columns are ignored. A passage is 20
    consecutive words of one document; earlier means a smaller ``doc_id`` (null
    first), or the same document and an earlier start. Different texts with one
    id are ordered by checksum; rows that repeat both id and text are one
    document and get equal results. A null text has no words. An empty table
    gives an empty result.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the remaining words
    joined by spaces) and repeats, the removed stretches as word positions.
    """
    with_package(docs)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(_seed_rows, "doc_id bigint, anchor bigint, seed bigint, place bigint")
    group = F.pmod(F.xxhash64("doc_id"), F.lit(max(LEAST_GROUPS, math.isqrt(docs.count()))))
    matched = staged(_matched_seeds(found, group), "matched-seeds")

    def with_places(rows: DataFrame, how: str) -> DataFrame:
        """Texts with the list of places that ``rows`` has for them."""
        lists = rows.groupBy(F.col("doc_id").alias("of"), F.shiftright("place", 32).alias("sum")).agg(F.collect_list("place").alias("places"))
        own = F.coalesce(F.crc32("text"), F.lit(0)).bitwiseAND(0x7FFFFFFF)
        return texts.join(lists, F.col("doc_id").eqNullSafe(F.col("of")) & (own == F.col("sum")), how).select("doc_id", "text", "places")

    windows = with_places(matched.where("NOT repeated"), "inner").mapInArrow(
        _window_rows, "doc_id bigint, hash_a bigint, hash_b bigint, place bigint")
    removed = matched.where("repeated").select("doc_id", "place").unionByName(staged(_later_windows(windows, group), "later-windows"))
    return with_places(removed, "left").mapInArrow(_without, _RESULT)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages that occur earlier."""
    return repeated_passages(read_table(spark, tables_dir, "documents", "doc_id", "text"))
