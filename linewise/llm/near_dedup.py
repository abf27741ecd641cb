"""Near-duplicate documents by SetSketch registers.

Every document's set of word shingles is sketched as registers that hold
exponentially spaced, truncated minima of hashed values. Registers of two
sketches agree about as often as their sets overlap, so documents whose
registers agree throughout a band fall into one bucket.

Buckets are never expanded to all pairs. First each bucket links its members
to one hub, the member that shares most buckets with others. Members that
this leaves in different components are then compared register by register,
in blocks of bounded size that only confirmed links leave. Candidates are
screened by how their registers agree (hub pairs by joint likelihood) and
confirmed on the full shingle sets. Documents with equal sets are one
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.components import components
from linewise.llm.frames import staged, with_package
from linewise.llm.words import blocks, mixed, runs_of, word_hashes
from linewise.sources.tables import read_table

SPACING = 1.02  # ratio of neighbouring register values
BAND_ROWS = 5
BANDS = 32
REGISTERS = BAND_ROWS * BANDS
BLOCK_ROWS = 2048  # members of a bucket compared with as many others in one go

_FACTORS = (mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SKETCH = "doc_id bigint, text_hash bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, registers binary"


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words has its whole sequence as one."""
    hashes, first = word_hashes(texts, lower=True)
    runs = runs_of(hashes, size)
    sets = []
    for begin, end in zip(first[:-1], first[1:], strict=True):
        few = end - begin < size
        sets.append(runs_of(hashes[begin:end], end - begin, seed=end - begin) if few and end > begin
                    else np.unique(runs[begin : end - size + 1]) if not few else runs[:0])
    return sets


def registers(shingles: np.ndarray) -> np.ndarray:
    """Smallest hashed value for each register, as 32-bit integers."""
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(values), 512):
        np.minimum(low, (values[k : k + 512, None] * _FACTORS).min(axis=0), out=low)
    return low


def truncated(minima: np.ndarray) -> np.ndarray:
    """Register values: uniform minima as exponential ones, cut to powers of ``SPACING``."""
    exponential = -np.log1p(-(minima.astype(np.float64) + 0.5) / 2.0**32)
    return np.floor(2000 - np.log(exponential) / np.log(SPACING)).astype("<u2")


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mixed(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(20))
        for batch in batches:
            for start, texts in blocks(batch.column(1)):
                sets = shingle_sets(texts, size)
                values = truncated(np.stack([registers(s) for s in sets]))
                bands = np.stack([runs_of(row, BAND_ROWS)[::BAND_ROWS] for row in values.astype(np.uint64)])
                bands = mixed(bands ^ seeds).view(np.int64)
                with np.errstate(over="ignore"):
                    keys = np.array([[s.sum(dtype=np.uint64), mixed(s).sum(dtype=np.uint64)] for s in sets]).astype(np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)),
                    batch.column(2).slice(start, len(texts)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys[:, 0].view(np.int64)),
                    pa.array(keys[:, 1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel()),
                    pa.array([row.tobytes() for row in values], pa.binary()),
                ], ["doc_id", "text_hash", "n_shingles", "set_a", "set_b", "bands", "registers"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)),
                    pa.array([s.tobytes() for s in shingle_sets(texts, size)], pa.binary()),
                ], ["id", "shingles"])

    return run


def joint_similarity(equal: np.ndarray, more: np.ndarray, less: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity given how many registers of a are equal to, above and below those of b."""
    share = (n_a / (n_a + n_b))[:, None]
    other = 1 - share
    grid = np.linspace(0, 1, 201)[None, :] * np.minimum(share / other, other / share)
    chance = lambda x: -np.log1p(-np.clip(x, 0, 1) * (SPACING - 1) / SPACING) / np.log(SPACING)
    above, below = chance(share - other * grid), chance(other - share * grid)
    floor = lambda p: np.log(np.maximum(p, 1e-12))
    likelihood = more[:, None] * floor(above) + less[:, None] * floor(below) + equal[:, None] * floor(1 - above - below)
    return grid[np.arange(len(grid)), likelihood.argmax(axis=1)]


def _least(threshold: float) -> float:
    """Five standard deviations below the threshold, for estimates from all registers."""
    return threshold - 5 * np.sqrt(threshold * (1 - threshold) / REGISTERS)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<u2").reshape(-1, REGISTERS)


def _likely(threshold: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                a, b = _matrix(f.registers_a), _matrix(f.registers_b)
                similar = joint_similarity((a == b).sum(1), (a > b).sum(1), (a < b).sum(1), f.n_a.to_numpy(), f.n_b.to_numpy())
                yield f.loc[similar >= _least(threshold), ["a", "b"]]

    return run


def _confirmed(percent: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            keep = []
            for x, y in zip(f.shingles_a, f.shingles_b, strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield f.loc[keep, ["a", "b"]]

    return run


def _links(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    end = lambda c: sketches.select(F.col("id").alias(c), F.col("registers").alias(f"registers_{c}"), F.col("n_shingles").alias(f"n_{c}"))
    likely = staged(pairs.join(end("a"), "a").join(end("b"), "b").mapInPandas(_likely(percent / 100), "a bigint, b bigint"), "likely")
    full = lambda c: sets.select(F.col("id").alias(c), F.col("shingles").alias(f"shingles_{c}"))
    return staged(likely.join(full("a"), "a").join(full("b"), "b").mapInPandas(_confirmed(percent), "a bigint, b bigint"), "confirmed")


def _promising(block: pd.DataFrame, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each ``left`` row of a block, with the rows of its bucket and another component whose registers agree often.

    A pair that shares several buckets is found in the first of its bands only.
    """
    values, parts, bands, left = _matrix(block.registers), block.component.to_numpy(), block.band.to_numpy(), block.left.to_numpy()
    first = np.append(np.flatnonzero(np.diff(block.bucket.to_numpy(), prepend=~block.bucket.iloc[0])), len(block))
    for begin, end in zip(first[:-1], first[1:], strict=True):
        for k in begin + np.flatnonzero(left[begin:end]):
            near = begin + np.flatnonzero(parts[begin:end] != parts[k])
            equal = values[near] == values[k]
            enough = equal.sum(axis=1) >= _least(threshold) * REGISTERS
            near, equal = near[enough], equal[enough]
            near = near[equal.reshape(-1, BANDS, BAND_ROWS).all(axis=2).argmax(axis=1) == bands[k]]
            if len(near):
                yield k, near


_PLACE = ["slot", "i", "j"]
_BLOCK = "slot bigint, i bigint, j bigint, bucket bigint, band int, id bigint, component bigint, left boolean"


def _involved(threshold: float):
    """The rows of a block that belong to any promising pair."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("bucket", ignore_index=True)
        wanted = np.zeros(len(block), bool)
        for k, near in _promising(block, threshold):
            wanted[k] = True
            wanted[near] = True
        return block.loc[wanted].drop(columns="registers")

    return run


def _linked(percent: int):
    """One confirmed link from each ``left`` row of a block to each other component that it has a link to."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("bucket", ignore_index=True)
        ids, parts = block.id.to_numpy(), block.component.to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in block.shingles]
        found = []
        for k, near in _promising(block, percent / 100):
            own, sizes = sets[k], np.array([len(sets[i]) for i in near])
            others = np.concatenate([sets[i] for i in near])
            hit = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
            both = np.add.reduceat(hit.astype(np.int64), np.append(0, np.cumsum(sizes)[:-1]))
            near = near[100 * both >= percent * (len(own) + sizes - both)]
            _, one = np.unique(parts[near], return_index=True)
            found += [(max(ids[k], ids[i]), min(ids[k], ids[i])) for i in near[one]]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def _leftover_links(members: DataFrame, sketches: DataFrame, sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Links within a bucket between documents that the hubs have left in different components.

    All members outside a bucket's largest component are compared with all
    others. Large buckets are cut into blocks on both sides and small ones
    share a block, so that each task holds a few thousand rows at most,
    whatever a bucket's size. Pairs never leave a block; links do.
    """
    now = members.select("bucket", "band", "id").join(parts, "id", "left").select(
        "bucket", "band", "id", F.coalesce("component", "id").alias("component"))
    sizes = now.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed_buckets = sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("total"), F.count(F.lit(1)).alias("parts")
    ).where("parts > 1").select("bucket", F.col("main.component").alias("main"), "total", (F.col("total") - F.col("main.n")).alias("rest"))
    rows = staged(now.join(mixed_buckets, "bucket"), "mixed-buckets")
    shared = rows.count() // BLOCK_ROWS + 1
    rows = rows.select(
        F.when(F.col("total") > BLOCK_ROWS, F.col("bucket")).otherwise(F.pmod(F.xxhash64("bucket"), F.lit(shared))).alias("slot"),
        "bucket", "band", "id", "component", (F.col("component") != F.col("main")).alias("left"),
        F.ceil(F.col("rest") / BLOCK_ROWS).alias("left_blocks"), F.ceil(F.col("total") / BLOCK_ROWS).alias("blocks"))
    at = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))
    row = ["bucket", "band", "id", "component"]
    as_left = rows.where("left").select("slot", at("left_blocks").alias("i"), every("blocks").alias("j"), *row, "left")
    as_other = rows.select("slot", every("left_blocks").alias("i"), at("blocks").alias("j"), *row, F.lit(False).alias("left"))
    registers_of = sketches.select("id", "registers")
    involved = staged(
        as_left.unionByName(as_other).join(registers_of, "id").groupBy(*_PLACE).applyInPandas(_involved(percent / 100), _BLOCK), "involved")
    return staged(
        involved.join(registers_of, "id").join(sets, "id").groupBy(*_PLACE).applyInPandas(_linked(percent), "a bigint, b bigint").distinct(),
        "leftover-links")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The component of near duplicates that each document belongs to.

    Reads ``doc_id`` and ``text``; other columns are ignored. Words are
    compared after lower-casing A-Z. Two documents are linked when at least
    ``percent`` of their distinct shingles of ``shingle_words`` words are
    common to both; a shorter text is one shingle, and a text without words
    (or null) is linked with nothing. Repeated rows of one id count as one
    document each in the result. A document without an id can't be named: its
    component is null and it is kept. An id that different texts share names
    none of them, and is null in the result.

    Returns doc_id, n_shingles, component_id (smallest id reachable), kept.
    """
    with_package(docs)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketched = staged(texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_sketches(shingle_words), _SKETCH), "sketches")
    shared = staged(sketched.groupBy("doc_id").agg((F.min("text_hash") != F.max("text_hash")).alias("several")).where("several AND doc_id IS NOT NULL").select("doc_id"), "shared-ids")
    if not shared.isEmpty():
        unnamed = sketched.join(shared.withColumn("several", F.lit(True)), "doc_id", "left")
        sketched = unnamed.withColumn("doc_id", F.when(F.col("several").isNull(), F.col("doc_id"))).drop("several")
        texts = texts.join(shared, "doc_id", "left_anti")
    usable = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = ["set_a", "set_b", "n_shingles"]
    classes = usable.groupBy(*same).agg(F.min("doc_id").alias("id"))
    # One sketch for each distinct set: that of its smallest id.
    sketches = staged(
        usable.withColumnRenamed("doc_id", "id").join(classes, [*same, "id"], "left_semi").dropDuplicates(["id"])
        .select("id", "n_shingles", "bands", "registers"), "classes")

    buckets = sketches.select("id", F.posexplode("bands").alias("band", "bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = staged(buckets.join(sizes, "bucket"), "buckets")
    central = members.groupBy("id").agg(F.sum("size").alias("weight"))
    hubs = members.join(central, "id").groupBy("bucket").agg(F.max(F.struct("weight", -F.col("id"))).alias("hub"))
    pairs = members.join(hubs.select("bucket", (-F.col("hub.col2")).alias("hub")), "bucket").where("id <> hub").select(
        F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()

    sets = staged(
        texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .mapInArrow(_sets(shingle_words), "id bigint, shingles binary").dropDuplicates(["id"]), "shingle-sets")
    links = _links(pairs, sketches, sets, percent)
    parts = components(links)
    more = _leftover_links(members, sketches, sets, parts, percent)
    if not more.isEmpty():
        parts = components(parts.toDF("a", "b").unionByName(more))

    found = classes.join(parts, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    return sketched.join(found, same, "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, all columns unchanged.

    Documents without an id stay, as do those whose id names different texts. Rows that repeat an id and its text are judged alike.
    """
    dropped = near_duplicates(docs, shingle_words, percent).where(~F.col("kept"))
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 80% of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"), shingle_words=4)
