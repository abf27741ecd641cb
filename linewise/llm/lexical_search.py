"""Ranked search for words, one query term after the other.

Documents are indexed in segments: the postings of some megabytes of text,
sorted by term. Within a segment, a query's terms are taken rarest first.
Each gives points to the documents that hold it, kept in accumulators. As
soon as all terms still to come can't lift a new document to the k-th best
score so far, no new accumulators are opened; those that exist are brought
up to date, so every score returned is exact.

Terms are maximal runs of ASCII letters, digits and characters beyond ASCII,
with A-Z in lower case. The index knows them by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.frames import staged, with_package
from linewise.llm.words import blocks, word_hashes
from linewise.sources.tables import read_table

SEGMENT_BYTES = 16 << 20
QUERY_BYTES = 4 << 20  # text of the queries that are answered together

_TERM_BYTES = np.arange(256, dtype=np.uint8)
_TERM_BYTES[[b for b in range(128) if not chr(b).isalnum()]] = ord(" ")
_TERM_BYTES[ord("A") : ord("Z") + 1] += 32
_TERM_BYTES = _TERM_BYTES.tobytes()

#: A segment. Arrays are stored as bytes: of each document its id and number of terms; of each
#: term its hash and where its postings begin; of each posting the document's place and the count.
_SEGMENT = pa.schema([("n_docs", pa.int64()), ("n_terms", pa.int64()), *((c, pa.binary()) for c in ("ids", "sizes", "terms", "starts", "docs", "counts"))])
_SEGMENT_SQL = "n_docs bigint, n_terms bigint, ids binary, sizes binary, terms binary, starts binary, docs binary, counts binary"


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, and where each text's terms begin."""
    return word_hashes([t.translate(_TERM_BYTES) for t in texts])


def _segment(ids: list[np.ndarray], sizes: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    ids, sizes, hashes = map(np.concatenate, (ids, sizes, hashes))
    order = np.argsort(hashes, kind="stable")  # keeps documents in order within a term
    hashes, docs = hashes[order], np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[order]
    new_term = np.diff(hashes, prepend=~hashes[:1]) != 0
    new = np.flatnonzero(new_term | (np.diff(docs, prepend=-1) != 0))
    starts = np.append(np.flatnonzero(new_term[new]), len(new)).astype(np.int32)
    counts = np.diff(np.append(new, len(hashes))).astype(np.int32)
    arrays = (ids, sizes.astype(np.int32), hashes[new_term], starts, docs[new], counts)
    return pa.RecordBatch.from_pylist([dict(zip(_SEGMENT.names, (int((sizes > 0).sum()), len(hashes), *(a.tobytes() for a in arrays)), strict=True))], _SEGMENT)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for start, texts in blocks(batch.column(1)):
            hashes, first = _terms(texts)
            held.append((ids[start : start + len(texts)], np.diff(first), hashes))
            size += sum(map(len, texts))
            if size >= SEGMENT_BYTES:
                yield _segment(*zip(*held, strict=True))
                held, size = [], 0
    if held:
        yield _segment(*zip(*held, strict=True))


def index_documents(docs: DataFrame) -> DataFrame:
    """Segments of an index over ``doc_id`` and ``text``, one a row; store them before searching.

    A document without text has no terms. Rows without an id are left out, as
    no result could name them; rows that repeat an id are documents of their own.
    """
    with_package(docs)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    return texts.mapInArrow(_segments, _SEGMENT_SQL)


def _array(batch: pa.RecordBatch, name: str, row: int, kind: type) -> np.ndarray:
    return np.frombuffer(batch.column(name)[row].as_buffer(), kind)


def _places(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` are among the sorted ``terms``, and which of them are there."""
    at = np.minimum(np.searchsorted(terms, wanted), max(len(terms) - 1, 0))
    return at, terms[at] == wanted if len(terms) else np.zeros(len(wanted), bool)


def _frequencies(wanted: np.ndarray):
    """In how many documents each wanted term occurs, a row for each term and task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for row in range(len(batch)):
                at, there = _places(_array(batch, "terms", row, np.uint64), wanted)
                total[there] += np.diff(_array(batch, "starts", row, np.int32))[at[there]]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total)], ["term", "n"])

    return run


def _kth(scores: np.ndarray, k: int) -> int:
    """The k-th highest score; 0 if there are fewer."""
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def _scores(postings: list[tuple[int, np.ndarray, np.ndarray]], n_docs: int, k: int, least: int) -> np.ndarray:
    """Scores of a segment's documents, exact for all that can be among the k best and reach ``least``.

    ``postings``: of each term, rarest first, its weight, its documents and what a weight of 1 gives them.
    """
    sums = np.zeros(n_docs, np.int64)
    rest = sum(weight * int(gains.max()) for weight, _, gains in postings)
    opened = None
    for weight, docs, gains in postings:
        if opened is None and rest < max(least, _kth(sums, k)):
            opened = sums > 0
        if opened is not None:
            docs, gains = docs[opened[docs]], gains[opened[docs]]
        else:
            rest -= weight * int(gains.max())
        sums[docs] += weight * gains
    return sums


_RANKED = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _best(items: list[tuple[int, np.ndarray]], terms: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The k best documents of each item, for each task. An item has the places of its terms, rarest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.empty(0, np.int64),) * 2 for item, _ in items}
        for batch in batches:
            for row in range(len(batch)):
                ids, sizes = _array(batch, "ids", row, np.int64), _array(batch, "sizes", row, np.int32).astype(np.int64)
                starts, docs = _array(batch, "starts", row, np.int32), _array(batch, "docs", row, np.int32)
                counts = _array(batch, "counts", row, np.int32).astype(np.int64)
                at, there = _places(_array(batch, "terms", row, np.uint64), terms)
                lengths = 50 + 50 * sizes * n_docs // max(n_terms, 1)
                gains = 1_000_000_000 * counts // (1000 * counts + 20 * lengths[docs])
                for item, own in items:
                    scores, found = best[item]
                    spans = [(int(weights[t]), slice(starts[at[t]], starts[at[t] + 1])) for t in own[there[own]]]
                    sums = _scores([(w, docs[s], gains[s]) for w, s in spans], len(ids), k, _kth(scores, k))
                    new = np.flatnonzero((sums > 0) & (sums >= _kth(sums, k)))
                    scores, found = np.concatenate([scores, sums[new]]), np.concatenate([found, ids[new]])
                    first = np.lexsort((found, -scores))[:k]
                    best[item] = scores[first], found[first]
        for item, (scores, found) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), item, np.int64)), pa.array(found), pa.array(scores)], schema=_RANKED)

    return run


def _queries(items: pa.Table) -> dict[int, np.ndarray]:
    """Different terms of each item; rows of one item count together."""
    found: dict[int, np.ndarray] = {}
    for item, text in zip(items["item_id"].to_pylist(), items["text"].cast(pa.large_binary()).to_pylist(), strict=True):
        found[item] = np.union1d(found.get(item, np.empty(0, np.uint64)), _terms([text or b""])[0])
    return found


def search_documents(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents of a stored index that score highest for each item's terms.

    ``items`` has ``item_id`` and ``text``; other columns are ignored, rows of
    one id are one item, and rows without an id are left out. An item without
    terms has no results, nor has an empty index. A document's score sums,
    over the item's different terms, a weight that grows with the term's
    rarity, times a share that grows with its count in the document and
    shrinks with the document's length (BM25 in whole numbers). Equal scores
    rank by ascending ``doc_id``.

    Items are sent to the segments in portions of bounded size.

    Returns item_id, rank, doc_id, score.
    """
    spark = with_package(index)
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).where("item_id IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_docs, n_terms = (x or 0 for x in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    ranked = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    portions = size // QUERY_BYTES + 1
    for portion in range(portions):
        queries = _queries(items.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == portion).toArrow())
        terms = np.unique(np.concatenate([np.empty(0, np.uint64), *queries.values()]))
        counted = index.select("terms", "starts").mapInArrow(_frequencies(terms), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
        frequencies = np.zeros(len(terms), np.int64)
        for row in counted.toLocalIterator():
            frequencies[row.term] = row.n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in frequencies], np.int64)
        places = [(item, np.searchsorted(terms, own)) for item, own in queries.items()]
        rarest_first = [(item, own[np.argsort(frequencies[own], kind="stable")]) for item, own in places]
        best = index.drop("n_docs", "n_terms").mapInArrow(_best(rarest_first, terms, weights, n_docs, n_terms, k), ranked.schema)
        ranked = ranked.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, to see where a benchmark leaked into the corpus."""
    index = staged(index_documents(read_table(spark, tables_dir, "documents", "doc_id", "text")), "lexical-index")
    return search_documents(index, read_table(spark, tables_dir, "benchmark", "item_id", "text"))
