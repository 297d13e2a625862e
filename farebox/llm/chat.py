"""Dialogues rendered once for every participant, who then speaks as the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.sources.tables import read_table

SYSTEM = "system"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Each turn of `turns` (conv_id, turn, role, text) as every participant sees it.

    Participants are a conversation's distinct roles, the system prompt aside.
    For each of them, `perspective`, its own turns become the assistant's, the
    system's stay, and all others are users who bear their name. `rendered` is
    the turn's text with its marks, and start and end its place, in characters,
    in the dialogue. Only the participant's own words are `trained`: the mask is
    learn_start to learn_end, null elsewhere. A null role is the participant
    `unknown`, a null text is empty, and turns without a number come first;
    repeated turns are all kept. A dialogue of system turns alone has no rows.
    """
    said = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    speakers = said.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("role").alias("perspective")).distinct()
    own = F.col("role") == F.col("perspective")
    head = F.when(own, F.lit("<|im_start|>assistant\n")).when(F.col("role") == SYSTEM, F.lit("<|im_start|>system\n")).otherwise(
        F.concat(F.lit("<|im_start|>user name="), "role", F.lit("\n"))
    )
    seen = said.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "perspective", "turn", "role", own.alias("trained"), F.length(head).alias("head"), F.length("text").alias("size"),
        F.concat(head, "text", F.lit("<|im_end|>\n")).alias("rendered"),
    )
    order = Window.partitionBy("conv_id", "perspective").orderBy("turn", "role", "rendered").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.length("rendered")).over(order)
    return seen.withColumn("end", end).withColumn("start", F.col("end") - F.length("rendered")).select(
        "conv_id", "perspective", "turn", "role", "rendered", "start", "end", "trained",
        F.when(F.col("trained"), F.col("start") + F.col("head")).alias("learn_start"),
        F.when(F.col("trained"), F.col("start") + F.col("head") + F.col("size")).alias("learn_end"),
    )


def run_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations from every participant's side."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
