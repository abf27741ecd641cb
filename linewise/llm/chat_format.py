"""Multi-party dialogues as training text, once from each participant's side.

For every participant a dialogue is rendered with that speaker as the
assistant and all others as users with names. Only the assistant's own words
are to be learned; spans say where they lie in the rendered text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources.tables import read_table

PART_TURNS = 256


def _rendered(turn: Column, speaker: Column) -> Column:
    """Header, words and end of one turn as seen by ``speaker``."""
    # A mark within the words must not read as the end of the turn or the start of another.
    escaped = lambda words: F.replace(words, F.lit("<|"), F.lit("<\\|"))
    header = (F.when(turn["role"] == "system", F.lit("<|system|>\n")).when(turn["role"] == speaker, F.lit("<|assistant|>\n"))
              .otherwise(F.concat(F.lit("<|user name="), escaped(turn["role"]), F.lit("|>\n"))))
    return F.struct(header.alias("header"), escaped(turn["text"]).alias("text"), (turn["role"] == speaker).alias("learn"))


def _spans(pieces: Column) -> Column:
    """Start and end (characters from 0) of the text of every piece to learn, end mark included."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["header"])
        end = begin + F.length(piece["text"]) + F.length(F.lit("<|end|>"))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(piece["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(pieces, start, step, lambda done: done["spans"])


def participant_views(turns: DataFrame) -> DataFrame:
    """Each dialogue rendered for each of its participants.

    Reads ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other
    columns are ignored. The role ``system`` gives instructions and is no
    participant; a dialogue without participants has no view. A turn that is
    repeated whole counts once; different turns with one number are ordered by
    role and text; a turn without a number comes first. A null text is empty and
    a null role is the speaker ``unknown``. A turn without conv_id is a dialogue
    of its own. Long dialogues come in parts of ``PART_TURNS`` turn numbers, so
    no task holds more than a part; later parts begin with the dialogue's first
    instruction. ``<|`` within names and texts is written as ``<\\|``.

    Returns conv_id, speaker, part, n_turns, rendered, learn (spans to learn).
    """
    clean = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).distinct().select(
        "*", F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).otherwise(0).alias("alone"),
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(0)).alias("part"))
    key = ["conv_id", "alone"]
    speakers = clean.where("role <> 'system'").select(*[F.col(c).alias(f"of_{c}") for c in key], F.col("role").alias("speaker")).distinct()
    parts = clean.groupBy(*key, "part").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    same = lambda of: F.col("conv_id").eqNullSafe(F.col(f"{of}_conv_id")) & (F.col("alone") == F.col(f"{of}_alone"))
    seen = parts.join(speakers, same("of"))
    if clean.where(F.col("part") != 0).isEmpty():
        whole = seen
    else:
        first = clean.where("role = 'system'").groupBy(*[F.col(c).alias(f"told_{c}") for c in key]).agg(
            F.min(F.struct("turn", "role", "text")).alias("told"), F.min("part").alias("told_part"))
        again = F.when(F.col("part") > F.col("told_part"), F.concat(F.array("told"), F.col("turns"))).otherwise(F.col("turns"))
        whole = seen.join(first, same("told"), "left").withColumn("turns", again)
    pieces = whole.select("conv_id", "speaker", "part", F.transform("turns", lambda t: _rendered(t, F.col("speaker"))).alias("pieces"))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["text"], F.lit("<|end|>\n"))), "")
    return pieces.select("conv_id", "speaker", "part", F.size("pieces").alias("n_turns"), text.alias("rendered"), _spans(F.col("pieces")).alias("learn"))


def conversation_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations from each participant's side."""
    return participant_views(read_table(spark, tables_dir, "conversations", "conv_id", "turn", "role", "text"))
