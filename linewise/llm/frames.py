"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.sources.shipping import ship_package
from linewise.sources.workdirs import fresh_dir


def staged(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    What follows starts from the stored table: nothing above it runs twice,
    and a lost executor costs no more than the stage it was working on.
    Spark reads thousands of rows at once; where rows are large, ``rows_at_once``
    stores them in groups of so many, and a reader holds one group.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    limit = {"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}
    df.write.options(**limit).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_package(df: DataFrame) -> SparkSession:
    """The frame's session, with this package available to its Python workers."""
    ship_package(df.sparkSession)
    return df.sparkSession
