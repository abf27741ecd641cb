"""Quality classifier: a byte-level convolutional network in numpy.

Learned filters slide over every byte of a document. Their strongest response
in each of many overlapping chunks is kept (max pooling), chunks are averaged
over the whole document, and a logistic unit turns the average into one
probability. The network is fitted on the Spark driver from a bounded sample
of labelled documents and is small enough to travel with each task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.frames import with_package
from linewise.llm.words import blocks
from linewise.sources.tables import read_table

WIDTH = 4  # bytes that a filter sees
FILTERS = 8
STRIDE = 128  # chunks are two strides long and start one stride apart
SLICE_STRIDES = 8192
SAMPLE_DOCUMENTS = 1600  # of each label
EPOCHS = 8


@dataclass
class ByteNetwork:
    """filters: (WIDTH, 256, FILTERS), one weight for each place, byte value and filter."""

    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts end to end, each filled up with zeros to whole strides; strides before each text."""
    strides = [(len(t) + WIDTH + STRIDE - 1) // STRIDE for t in texts]
    data = b"".join(t.ljust(n * STRIDE, b"\0") for t, n in zip(texts, strides, strict=True))
    return np.frombuffer(data + bytes(WIDTH), np.uint8), np.cumsum([0, *strides])


def _peaks(net: ByteNetwork, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest response of each filter in each stride, and its place there.

    Long texts are gone through in slices, so that no more than a slice's
    responses are held. Places that would see the next text are silent.
    """
    count, ends = first[-1], first[1:] - 1
    peaks, places = np.empty((count, FILTERS), np.float32), np.empty((count, FILTERS), np.uint8)
    for at in range(0, count, SLICE_STRIDES):
        until = min(at + SLICE_STRIDES, count)
        size = (until - at) * STRIDE
        seen = data[at * STRIDE : at * STRIDE + size + WIDTH]
        out = net.filters[0].take(seen[:size], axis=0)
        for k in range(1, WIDTH):
            out += net.filters[k].take(seen[k : k + size], axis=0)
        out = out.reshape(-1, STRIDE, FILTERS)
        out[ends[(ends >= at) & (ends < until)] - at, STRIDE - WIDTH + 1 :] = -1e9
        places[at:until] = place = out.argmax(axis=1)
        peaks[at:until] = np.take_along_axis(out, place[:, None], axis=1)[:, 0]
    return peaks, places


def _pooled(peaks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean over each text's chunks of the larger of two neighbouring peaks; which stride each chunk took it from."""
    index = np.arange(len(peaks))
    after = np.minimum(index + 1, np.repeat(first[1:] - 1, np.diff(first)))
    later = peaks[after] > peaks
    chosen = np.where(later, after[:, None], index[:, None])
    values = np.where(later, peaks[after], peaks)
    return np.add.reduceat(values, first[:-1], axis=0) / np.diff(first)[:, None], chosen


def probabilities(net: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    data, first = _laid_out(texts)
    peaks = np.maximum(_peaks(net, data, first)[0] + net.bias, 0)
    pooled, _ = _pooled(peaks, first)
    return 1 / (1 + np.exp(-np.clip(pooled @ net.output + net.offset, -30, 30).astype(np.float64)))


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 0, epochs: int = EPOCHS) -> ByteNetwork:
    """Minimise the log loss with Adam, both labels weighing the same."""
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.5, FILTERS).astype(np.float32), np.zeros(1, np.float32))
    weights = [net.filters, net.bias, net.output, net.offset]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    share = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 32):
            rows = order[at : at + 32]
            data, first = _laid_out([texts[i] for i in rows])
            peaks, place = _peaks(net, data, first)
            peaks = np.maximum(peaks + net.bias, 0)
            pooled, chosen = _pooled(peaks, first)
            guess = 1 / (1 + np.exp(-np.clip(pooled @ net.output + net.offset, -30, 30)))
            error = (guess - labels[rows]) * share[rows] / len(rows)
            back = np.repeat(error[:, None] * net.output / np.diff(first)[:, None], np.diff(first), axis=0)
            to_peak = np.zeros_like(peaks)
            columns = np.broadcast_to(np.arange(FILTERS), chosen.shape)
            np.add.at(to_peak, (chosen, columns), back)
            to_peak *= peaks > 0
            to_filters = np.zeros_like(net.filters)
            position = np.arange(len(peaks))[:, None] * STRIDE + place
            for k in range(WIDTH):
                np.add.at(to_filters[k], (data[position + k], columns), to_peak)
            step += 1
            for w, m, s, g in zip(weights, mean, square, [to_filters, to_peak.sum(0), error @ pooled, error.sum(keepdims=True)], strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return net


def held_out(doc_id: Column) -> Column:
    """Every third document or so, by its id, is kept for judging and never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> ByteNetwork | None:
    """Fit on at most ``documents`` whole labelled texts of each quality (0 and 1), none of them held out.

    Without documents of both labels there is nothing to learn: None.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).select("doc_id", "quality") for q in (0, 1)]
    chosen = F.broadcast(sample[0].union(sample[1]))  # at most twice `documents` rows
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "quality").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    marks = np.array([r.quality for r in rows])
    return fit([r.text.encode() for r in rows], marks) if 0 < marks.sum() < len(marks) else None


def score_quality(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """doc_id, held_out, score (probability of good quality) and predicted (1 from 0.5) for each row of ``docs``.

    Reads ``doc_id`` and ``text``; other columns are ignored. The score
    depends on the text alone, a null text being empty, so repeated rows get
    equal scores. Without a network every score is 0.5.
    """
    with_package(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch.column(1)):
                scores = probabilities(net, texts) if net else np.full(len(texts), 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(scores)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, "doc_id bigint, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def of_good_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a classifier fitted on ``labels`` rejects; columns unchanged.

    Rows are judged one by one, by their text alone; all stay when nothing can be learned.
    """
    net = train_quality(docs, labels)
    if net is None:
        return docs
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [probabilities(net, texts) for _, texts in blocks(batch.column(place))]
            yield batch.filter(pa.array(np.concatenate([np.empty(0), *scores]) >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return score_quality(docs, train_quality(docs, read_table(spark, tables_dir, "labels", "doc_id", "quality")))
