"""Packing documents into training sequences along a space-filling curve.

A document's hashed words form a vector, which is projected to three
dimensions and placed on a Hilbert curve: documents with similar words get
neighbouring keys. The documents are range-sorted by key and laid end to end,
so each sequence holds neighbours on the curve. Every partition fills whole
sequences; its rest is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from linewise.llm.frames import with_package
from linewise.llm.tokens import encoder
from linewise.llm.words import blocks, word_hashes
from linewise.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
FEATURES = 256
DIMENSIONS = 3
BITS = 16

_PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
           "sequence_id bigint, offset bigint")


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of coordinates below ``2**bits``.

    Gray-code walk from the highest bit down: at each level the lower bits are
    reflected or have axes exchanged, which keeps consecutive cells adjacent.
    """
    axes = [places[:, d].astype(np.uint64) for d in range(places.shape[1])]
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        low = (one << np.uint64(level)) - one
        for d in range(len(axes)):
            upper = (axes[d] >> np.uint64(level)) & one == one
            swap = np.where(upper, np.uint64(0), (axes[0] ^ axes[d]) & low)
            axes[0] = np.where(upper, axes[0] ^ low, axes[0] ^ swap)
            if d:
                axes[d] = axes[d] ^ swap
    for d in range(1, len(axes)):
        axes[d] = axes[d] ^ axes[d - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn = np.where((axes[-1] >> np.uint64(level)) & one == one, turn ^ ((one << np.uint64(level)) - one), turn)
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << one | ((axis ^ turn) >> np.uint64(level)) & one
    return key.view(np.int64)


def curve_keys(texts: list[bytes]) -> np.ndarray:
    """Hilbert key of each text's projected vector of hashed word counts; a text without words is in the middle."""
    hashes, first = word_hashes(texts, lower=True)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    counts = np.bincount(owner * FEATURES + (hashes >> np.uint64(56)).astype(np.int64), minlength=len(texts) * FEATURES)
    vectors = counts.reshape(-1, FEATURES) / np.maximum(np.sqrt((counts.reshape(-1, FEATURES) ** 2.0).sum(1)), 1)[:, None]
    directions = np.random.default_rng(0).normal(size=(FEATURES, DIMENSIONS))
    places = 1 / (1 + np.exp(-1.7 * vectors @ directions))
    return hilbert_keys((places * (2**BITS - 1)).astype(np.uint64), BITS)


@F.arrow_udf(LongType())
def _curve_key(text: pa.Array) -> pa.Array:
    keys = [curve_keys(texts) for _, texts in blocks(text)]
    return pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64))


class _Sequence:
    """Pieces of the sequence being filled, as (doc_id, start, ids, doc_tokens)."""

    def __init__(self, first_id: int):
        self.id, self.pieces, self.used = first_id, [], 0

    def closed(self, size: int) -> Iterator[tuple]:
        """Take ``size`` tokens off the front as one sequence; what is left begins the next."""
        offset, rest = 0, []
        for doc_id, start, ids, total in self.pieces:
            here, after = ids[: 4 * (size - offset)], ids[4 * (size - offset) :]
            if here:
                yield doc_id, start, len(here) // 4, zlib.crc32(here), total, self.id, offset, here
                offset += len(here) // 4
            if after:
                rest.append((doc_id, start + len(here) // 4, after, total))
        self.id, self.pieces, self.used = self.id + 1, rest, self.used - size


def _packed(folder: str, with_ids: bool):
    names = [c.split()[0] for c in _PIECES.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
        if with_ids:
            ids = np.frombuffer(b"".join(columns[7]), "<i4")
            arrays.append(pa.ListArray.from_arrays(np.cumsum([0, *columns[2]], dtype=np.int32), ids))
        return pa.RecordBatch.from_arrays(arrays, names + ["ids"] * with_ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coding, end = encoder(folder), END_OF_DOCUMENT.to_bytes(4, "little")
        filling, rows = _Sequence(TaskContext.get().partitionId() << 40), []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = coding.encode(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                while start < total:
                    piece = ids[4 * start : 4 * (start + SEQUENCE_TOKENS - filling.used)]
                    filling.pieces.append((doc_id.as_py(), start, piece, total))
                    filling.used += len(piece) // 4
                    start += len(piece) // 4
                    if filling.used == SEQUENCE_TOKENS:
                        rows += filling.closed(SEQUENCE_TOKENS)
                if len(rows) >= 2000:
                    yield batch_of(rows)
                    rows = []
        while filling.used:
            rows += filling.closed(1 << filling.used.bit_length() - 1)
        if rows:
            yield batch_of(rows)

    return run


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = True) -> DataFrame:
    """Cut all documents into pieces that fill sequences of at most 2048 tokens without padding.

    Reads ``doc_id`` and ``text``; other columns are ignored. A document is
    its text's ids and one end token; a null text is empty. Repeated rows are
    packed as often as they occur, and a null id stays null. An empty table
    gives no pieces.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; by default the
    environment variable TOKENIZER_DIR names it. Returns a row for each piece:
    doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset and, if
    wanted, ids.
    """
    with_package(docs)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").select(
        "doc_id", "text", _curve_key("text").alias("curve"), F.xxhash64("doc_id").alias("tie"))
    # The second key lets the splitters cut a run of texts that share one place on the curve.
    ordered = keyed.repartitionByRange("curve", "tie").sortWithinPartitions("curve", "tie").select("doc_id", "text")
    return ordered.mapInArrow(_packed(folder, with_ids), _PIECES + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"), with_ids=False)
