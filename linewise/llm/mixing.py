"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate that brings it to its share of the
mixture. A document is repeated as often as a Poisson distribution with that
mean says for the document's own hashed uniform number, so a run repeats
exactly, needs no shared random state, and treats every document alone. The
copies are then shuffled globally by a hash of document and copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.frames import staged
from linewise.sources.tables import read_table

TEMPERING = 0.7


def source_sizes(docs: DataFrame) -> DataFrame:
    """Characters of text in each source (null is a source of its own)."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = TEMPERING) -> DataFrame:
    """Target weights in proportion to a power of each source's size: below 1, small sources gain."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def _counts(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... copies, up to where the rest is below 2**-53.

    Terms are kept as logarithms, so that large rates don't underflow.
    """
    most = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    step = lambda done, k: F.struct(
        (done["log_p"] + F.log(rate) - F.log(k)).alias("log_p"),
        (done["total"] + F.exp(done["log_p"] + F.log(rate) - F.log(k))).alias("total"),
        F.concat(done["upto"], F.array(done["total"] + F.exp(done["log_p"] + F.log(rate) - F.log(k)))).alias("upto"),
    )
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("upto"))
    return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda done: done["upto"])


def _uniform(*values: Column) -> Column:
    """A hashed number in [0, 1) with 53 random bits."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, volume: float = 1.0, seed: int = 0) -> DataFrame:
    """Documents repeated so that sources reach their target weights, in random order.

    Reads ``doc_id``, ``text`` and ``source``. ``weights`` has a row
    (source, weight) for each source wanted, in any unit; by default they are
    tempered sizes. Sources without a positive weight get no copies. The
    expected output is ``volume`` times the characters of the input. Repeated
    rows of one id are repeated alike; null ids and sources count as values.
    Sources without any text have no rate and get no copies.

    Returns the columns of ``docs`` and ``copy`` (int, from 1), which replaces
    a column of that name.
    """
    sizes = staged(source_sizes(docs), "source-sizes")
    targets = tempered_weights(sizes) if weights is None else weights.select("source", "weight")
    wanted = targets.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    both = sizes.alias("s").join(wanted.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))).where("size > 0")
    total = both.agg(F.sum("weight").alias("weights"), F.lit(volume) * F.sum("size").alias("sizes")).first()
    if not total.weights:
        return docs.limit(0).withColumn("copy", F.lit(1))
    rate = F.col("weight") / F.lit(total.weights) * F.lit(total[1]) / F.col("size")
    # Stored, so that Spark knows the table's size when it chooses how to join.
    upto = staged(both.select(F.col("s.source").alias("mixed_source"), _counts(rate).alias("upto")), "repetition")

    row = F.struct(*[F.col(c) for c in docs.columns if c.lower() != "copy"])
    chosen = docs.select(row.alias("row")).join(upto, F.col("row.source").eqNullSafe(F.col("mixed_source")))
    # The text is part of a row's number, as many rows may lack an id.
    numbered = chosen.withColumn("number", F.xxhash64("row.doc_id", "row.text"))
    draw = _uniform(F.lit(seed), F.col("number"))
    copies = F.size(F.filter("upto", lambda p: p <= draw))
    repeated = numbered.select("row", "number", copies.alias("copies")).where("copies > 0").select(
        "row", "number", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    # A hash of each copy decides both its partition and its place there: a random order of all rows.
    shuffled = repeated.withColumn("place", F.xxhash64(F.lit(seed + 1), "number", "copy"))
    return shuffled.repartition("place").sortWithinPartitions("place").select("row.*", "copy")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that small sources gain on large ones, in training order."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
