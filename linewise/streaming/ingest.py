"""Landing the raw chat stream into a parsed message table and a quarantine.

Each micro-batch of distinct lines is split in two: well-formed messages
(author, channel and body parsed out) and everything else, labelled with
its protocol command. Both tables are partitioned by the hour of arrival and
the batch, and a batch replaces only its own partitions, so a replayed one
changes nothing. Copies are removed within the batch and against what other
batches have landed for the same hours (a re-delivered row repeats whole, so a
copy carries the same ``received_at``). A batch therefore opens and lists only
the hours that its own lines arrived in, however much has landed before. A
line counts however late it lands, and the query keeps no state.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linewise.functions import irc
from linewise.sources.workdirs import path_exists

MESSAGES = "messages"
QUARANTINE = "quarantine"

MESSAGE_SCHEMA = (
    "line_id bigint, ts timestamp, received_at timestamp, author string, channel string, body string"
)
QUARANTINE_SCHEMA = "line_id bigint, ts timestamp, received_at timestamp, command string, line string"


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, quarantined) rows of a batch of distinct lines."""
    ok = irc.is_message("line")
    messages = batch.where(ok).select(
        "line_id", "ts", "received_at",
        irc.message_author("line").alias("author"),
        irc.message_channel("line").alias("channel"),
        irc.message_body("line").alias("body"),
    )
    quarantined = batch.where(~ok).select(
        "line_id", "ts", "received_at", irc.protocol_command("line").alias("command"), "line"
    )
    return messages, quarantined


def land(rows: DataFrame, table: str, batch_id: int, keys: list[str]) -> None:
    """Add a batch's ``rows`` (with ``received_at``) to ``table``, but for those whose ``keys`` another batch has landed."""
    spark = rows.sparkSession
    timed = rows.withColumn("arrival_hour", F.coalesce(F.floor(F.unix_seconds("received_at") / 3600), F.lit(-1)))
    hours = [r.arrival_hour for r in timed.select("arrival_hour").distinct().collect()]  # those of one micro-batch
    paths = [path for hour in hours if path_exists(spark, path := os.path.join(table, f"arrival_hour={hour}"))]
    if paths:
        landed = spark.read.schema(StructType(rows.schema.fields).add("batch_id", "long").add("arrival_hour", "long")).option("basePath", table)
        timed = timed.join(landed.parquet(*paths).where(F.col("batch_id") != batch_id).select(*keys), keys, "left_anti")
    timed.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "arrival_hour", "batch_id").parquet(table)


def ingest_query(stream: DataFrame, output_root: str, checkpoint: str, available_now: bool = True,
                 trigger: str = "2 seconds") -> StreamingQuery:
    """Start landing ``stream`` into ``<root>/messages`` and ``<root>/quarantine``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.distinct().persist(StorageLevel.MEMORY_AND_DISK)
        for name, rows in zip((MESSAGES, QUARANTINE), split_batch(kept), strict=True):
            land(rows, os.path.join(output_root, name), batch_id, ["line_id"])
        kept.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
