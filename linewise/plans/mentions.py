"""Who is talked to in chat: people ranked by who mentions them.

A mention by someone who is often mentioned weighs more. A person's rank is
shared out among those they mention, by how often they do; a part of all rank,
and that of people who mention nobody, is spread evenly over everyone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import chat as C
from linewise.sources import tables, workdirs

PASSED_ON = 0.85  # part of a person's rank that goes to those they mention
EXACTNESS = 1e-11  # growth of all weights, relative to their sum, at which they count as settled
STEPS = 4  # steps between two stored states


def mention_counts(messages: DataFrame) -> DataFrame:
    """(author, name, n): in how many of their lines an author mentions a name.

    A mention is a piece of the body, split at spaces, that starts with '@'.
    Mentions of oneself don't count.
    """
    pieces = messages.select("line_id", "author", F.explode(F.array_distinct(F.split("body", " "))).alias("piece"))
    named = pieces.where(F.col("piece").startswith("@") & (F.length("piece") > 1)).select("author", F.expr("substring(piece, 2)").alias("name"))
    return named.where("author <> name").groupBy("author", "name").agg(F.count(F.lit(1)).alias("n"))


def _stored(df: DataFrame) -> DataFrame:
    path = workdirs.fresh_dir(df.sparkSession, "mentions")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranks_by_mentions(counts: DataFrame) -> DataFrame:
    """(name, mentions, mentioned_by, rank) of everyone who mentions or is mentioned; all ranks add up to 1.

    What is spread evenly only sets the scale of all ranks. So everyone starts
    with a weight of one and gains what is passed on to them, step by step,
    until nothing is gained any more; ranks are the weights' shares of their
    sum. Weights never shrink, so the growth of their sum tells how far they
    still move. Steps start from stored weights: a lost executor repeats only a few.
    """
    counts = _stored(counts)
    given = counts.groupBy("author").agg(F.sum("n").alias("given"))
    shares = _stored(counts.join(given, "author").select("author", "name", (PASSED_ON * F.col("n") / F.col("given")).alias("share")))
    weights, before = None, 0.0
    while True:
        for _ in range(STEPS):
            known = shares.withColumn("weight", F.lit(1.0)) if weights is None else shares.join(
                weights.withColumnRenamed("name", "author"), "author", "left")
            gained = F.sum(F.col("share") * F.coalesce("weight", F.lit(1.0)))
            weights = known.groupBy("name").agg((1 + gained).alias("weight"))
        weights = _stored(weights)
        total = weights.agg(F.sum("weight")).first()[0] or 0.0
        if total - before <= EXACTNESS * total:
            break
        before = total
    mentioned = counts.groupBy("name").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("mentioned_by")).join(weights, "name")
    silent = counts.select(F.col("author").alias("name")).distinct().join(weights, "name", "left_anti").selectExpr(
        "name", "0L AS mentions", "0L AS mentioned_by", "1D AS weight")
    people = _stored(mentioned.unionByName(silent))
    everyone = people.agg(F.sum("weight")).first()[0] or 1.0
    return people.select("name", "mentions", "mentioned_by", (F.col("weight") / everyone).alias("rank"))


def mention_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone who mentions or is mentioned in chat, ranked by who mentions them."""
    lines = tables.chat_lines(spark, tables_dir, "line_id", "line")
    return ranks_by_mentions(mention_counts(C.parse_messages(lines, ("line_id",), ("author", "body"))))
