"""The tree that a set's records form by listing each other as children.

Most records are listed by one other. Such chains are followed by doubling:
each round, every record skips to where its next stop had got to, so a chain
of n records takes about log2(n) rounds. Only records that several others
list are settled step by step, over chains already cut short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import align
from linewise.plans import fragments
from linewise.sources import tables, workdirs

_KEY = ["set_id", "code"]


def listed_children(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(set_id, code, child) for children that are records, and for those without a record."""
    named = records.where(F.col("code").isNotNull())
    listed = named.select("set_id", "code", F.explode("children").alias("child")).distinct()
    known = named.select("set_id", F.col("code").alias("child")).distinct()
    return listed.join(known, ["set_id", "child"], "left_semi"), listed.join(known, ["set_id", "child"], "left_anti")


def ends_of(steps: DataFrame, folder: str) -> DataFrame:
    """Where each record gets by following ``next`` until there is none: (set_id, code, end, length).

    ``steps`` has set_id, code and next. ``end`` is null on loops. Each round
    is stored under ``folder``, and the last one is returned.
    """
    spark = steps.sparkSession
    moving = F.col("next").isNotNull()
    steps.select(*_KEY, F.coalesce("next", "code").alias("end"), moving.cast("int").alias("length"), moving.alias("moving")).write.parquet(f"{folder}/0")
    state, left, rounds = spark.read.parquet(f"{folder}/0"), None, 0
    # A round in which no record arrives leaves only loops and what hangs on them.
    while (now := state.where("moving").count()) not in (0, left):
        left, rounds = now, rounds + 1
        onward = state.select("set_id", F.col("code").alias("end"), F.col("end").alias("_end"), F.col("length").alias("_more"), F.col("moving").alias("_moving"))
        state.where("moving").join(onward, ["set_id", "end"]).select(
            *_KEY, F.col("_end").alias("end"), (F.col("length") + F.col("_more")).alias("length"), F.col("_moving").alias("moving"),
        ).unionByName(state.where("NOT moving")).write.parquet(f"{folder}/{rounds}")
        state = spark.read.parquet(f"{folder}/{rounds}")
    return state.select(*_KEY, F.when(~F.col("moving"), F.col("end")).alias("end"), "length")


def _joint_levels(joints: DataFrame, arcs: DataFrame, folder: str) -> DataFrame:
    """Levels of the records that end chains: (set_id, code, level).

    ``joints`` has those without a parent at level 0 and the others at null,
    ``arcs`` the steps (set_id, code, child, length) between joints. A round
    carries the levels that changed one arc further.
    """
    spark = joints.sparkSession
    joints.withColumn("changed", F.col("level").isNotNull()).write.parquet(f"{folder}/0")
    levels, rounds = spark.read.parquet(f"{folder}/0"), 0
    while not (changed := levels.where("changed")).isEmpty() and not arcs.isEmpty():
        rounds += 1
        reached = arcs.join(changed.select(*_KEY, "level"), _KEY).groupBy("set_id", F.col("child").alias("code")).agg(
            F.min(F.col("level") + F.col("length")).alias("_new"))
        better = F.col("_new").isNotNull() & (F.col("level").isNull() | (F.col("_new") < F.col("level")))
        levels.drop("changed").join(reached, _KEY, "left").select(
            *_KEY, F.when(better, F.col("_new")).otherwise(F.col("level")).alias("level"), better.alias("changed")).write.parquet(f"{folder}/{rounds}")
        levels = spark.read.parquet(f"{folder}/{rounds}")
    return levels.drop("changed")


def levels_of(records: DataFrame, folder: str) -> DataFrame:
    """Level, parent and root of every code: (set_id, code, level, parent, root).

    Level 0 are the records that no other one lists; any other record's level
    is the fewest steps from there. Codes that only loops lead to have no
    level. Of several parents on the level above, the lowest code counts.
    Intermediate tables are stored under ``folder``, which must not exist.
    """
    spark = records.sparkSession
    listed_children(records)[0].where("code <> child").write.parquet(f"{folder}/children")
    edges = spark.read.parquet(f"{folder}/children")
    codes = records.where(F.col("code").isNotNull()).select(*_KEY).distinct()
    parents = edges.groupBy("set_id", F.col("child").alias("code")).agg(F.count(F.lit(1)).alias("parents"), F.min("code").alias("parent"))
    codes.join(parents, _KEY, "left").write.parquet(f"{folder}/records")
    listed = spark.read.parquet(f"{folder}/records")

    only = F.when(F.col("parents") == 1, F.col("parent"))
    chains = ends_of(listed.select(*_KEY, only.alias("next")), f"{folder}/chains")
    several = listed.where("parents > 1").select("set_id", F.col("code").alias("child"))
    edges.join(several, ["set_id", "child"]).join(chains.where("end IS NOT NULL"), _KEY).groupBy("set_id", F.col("end").alias("code"), "child").agg(
        (F.min("length") + 1).alias("length")).write.parquet(f"{folder}/arcs")
    joints = listed.where("parents IS NULL OR parents > 1").select(*_KEY, F.when(F.col("parents").isNull(), F.lit(0)).alias("level"))
    joint_levels = _joint_levels(joints, spark.read.parquet(f"{folder}/arcs"), f"{folder}/joints").withColumnsRenamed({"code": "end", "level": "_level"})
    chains.join(joint_levels, ["set_id", "end"], "left").select(*_KEY, (F.col("_level") + F.col("length")).alias("level")).write.parquet(f"{folder}/levels")
    levels = spark.read.parquet(f"{folder}/levels")

    above = edges.join(levels, _KEY).select("set_id", F.col("child").alias("_child"), F.col("code").alias("parent"), F.col("level").alias("_above"))
    below = levels.select("set_id", F.col("code").alias("_child"), "level")
    parent = above.join(below, ["set_id", "_child"]).where("_above = level - 1").groupBy("set_id", F.col("_child").alias("code")).agg(F.min("parent").alias("parent"))
    levels.join(parent, _KEY, "left").write.parquet(f"{folder}/parents")
    placed = spark.read.parquet(f"{folder}/parents")
    roots = ends_of(placed.where("level IS NOT NULL").select(*_KEY, F.col("parent").alias("next")), f"{folder}/roots")
    return placed.join(roots.select(*_KEY, F.col("end").alias("root")), _KEY, "left").select(*_KEY, "level", "parent", "root")


def record_levels(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Level, parent and root of every code of every rebuilt set.

    Children without a record are written to ``<output_root>/missing`` with
    the code that lists them.
    """
    root = output_root or workdirs.fresh_dir(spark, "record_levels")
    rebuilt, _, _ = align.concat_aligned(tables.frag_lines(spark, tables_dir))
    fragments.parse_records(rebuilt)[0].select("set_id", "code", "children").write.parquet(f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    listed_children(records)[1].write.parquet(f"{root}/missing")
    return levels_of(records, f"{root}/tree")
