"""The most active authors of every channel from small stored summaries instead of the log.

Each channel and hour has one sketch of its frequent authors. Its size has a
fixed limit, whatever the number of lines and authors, and sketches of any
hours can be combined. A combined count is too high by less than 0.2% of the
channel's lines (3.5 / 2048), and exact while a channel has no more authors
than a sketch tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import chat as C
from linewise.operators.ranking import TOP_COUNT
from linewise.sources import tables, workdirs

TRACKED_AUTHORS = 1000


def write_summaries(lines: DataFrame, path: str, tracked: int = TRACKED_AUTHORS) -> None:
    """Write the summaries of ``lines`` to a new table at ``path``, in a partition for each hour (since 1970, UTC)."""
    messages = C.parse_messages(lines.where(F.col("ts").isNotNull()), parts=("author", "channel"))
    hour = F.floor(F.unix_seconds("ts") / 3600).alias("hour")
    messages.groupBy("channel", hour).agg(F.expr(f"approx_top_k_accumulate(author, {tracked})").alias("authors")).write.partitionBy("hour").parquet(path)


def boards_of_summaries(summaries: DataFrame, k: int = TOP_COUNT, tracked: int = TRACKED_AUTHORS) -> DataFrame:
    """The ``k`` most active authors of each channel over all hours in ``summaries``: (channel, rnk, author, messages)."""
    found = summaries.groupBy("channel").agg(F.expr(f"approx_top_k_combine(authors, {tracked})").alias("authors"))
    counted = F.expr(f"approx_top_k_estimate(authors, {tracked})")
    ranked = F.slice(F.array_sort(F.transform(counted, lambda a: F.struct((-a["count"]).alias("less"), a["item"].alias("author")))), 1, k)
    return found.select("channel", F.posexplode(ranked).alias("place", "row")).select(
        "channel", (F.col("place") + 1).cast("bigint").alias("rnk"), "row.author", (-F.col("row.less")).alias("messages"))


def author_boards_from_summaries(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The ten most active authors of every channel, from hourly summaries stored at ``path``."""
    path = path or workdirs.fresh_dir(spark, "author-summaries")
    write_summaries(tables.chat_lines(spark, tables_dir, "line_id", "ts", "line"), path)
    return boards_of_summaries(spark.read.parquet(path))
