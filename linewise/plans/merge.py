"""Upsert landed chat rows into a clean table keyed by line_id.

The target is a parquet table partitioned by the UTC day of ``received_at``.
A copy of a row repeats every column, including ``received_at``, so a
batch can only collide with target rows of the days it covers: the anti
join that keeps new rows reads just those partitions. New rows are
appended in one job commit; running the same batch again finds every row
present and appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.sources.workdirs import path_exists

DAY = "received_day"


def merge_lines(batch: DataFrame, target: str) -> DataFrame:
    """Append the rows of ``batch`` whose line_id the target lacks; return the target."""
    spark = batch.sparkSession
    rows = batch.select("line_id", "ts", "received_at", "line").distinct().withColumn(
        DAY, F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    )
    if path_exists(spark, target):
        days = [r[0] for r in rows.select(DAY).distinct().collect()]
        present = spark.read.parquet(target).where(F.col(DAY).isin(days)).select(DAY, "line_id")
        rows = rows.join(present, [DAY, "line_id"], "left_anti")
    rows.write.mode("append").partitionBy(DAY).parquet(target)
    return spark.read.parquet(target).select("line_id", "ts", "received_at", "line")
