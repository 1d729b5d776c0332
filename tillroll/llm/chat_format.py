"""Chat training examples from every participant's point of view.

Each dialogue is rendered once for every speaker in it: that speaker's turns become the
assistant's and are trained on, the other speakers appear as named users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYSTEM = "system"
PART_TURNS = 256


def rotated_dialogues(turns: DataFrame, part_turns: int = PART_TURNS, system: str = SYSTEM) -> DataFrame:
    """One row for each dialogue part and participant, from (conv_id, turn, role, text) rows.

    Returns conv_id, part, speaker, n_turns, text and trained: the (start, length) spans of
    ``text``, in characters from 0, that belong to the speaker and its end marks. Turns of
    the ``system`` role stay system turns for everyone and are nobody's view.

    Dialogues are cut into parts by turn number, ``part_turns`` numbers each, so one very
    long dialogue is spread over many tasks; no turn is left out. Each part begins with the
    system turns of the parts before it, every text once; ``n_turns`` does not count them.
    A participant gets the parts in which it speaks; the others would hold nothing to train
    on. Turns of one number are
    ordered by role and text; exact repeats of a turn count once. A null text is an empty turn, a null role the
    speaker ``unknown``, a null turn number comes last, in a part of its own. Rows without a
    conv_id belong to no dialogue and give nothing, nor does one with system turns only.
    """
    said = (
        turns.where("conv_id is not null")
        .select(
            "conv_id",
            F.floor(F.col("turn") / part_turns).alias("part"),
            "turn",
            F.coalesce("role", F.lit("unknown")).alias("name"),
            F.coalesce("text", F.lit("")).alias("said"),
        )
        .distinct()
    )
    parts = said.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "name", "said"))).alias("turns"))
    told = said.where((F.col("name") == system) & F.col("part").isNotNull()).groupBy("conv_id", "name", "said").agg(F.min("turn").alias("turn"))
    told = told.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "name", "said"))).alias("told"))
    speakers = F.array_distinct(F.transform(F.filter("turns", lambda t: t["name"] != system), lambda t: t["name"]))
    earlier = F.filter("told", lambda t: F.col("part").isNull() | (F.floor(t["turn"] / part_turns) < F.col("part")))

    def opening(name):
        return (
            F.when(name == F.col("speaker"), "<|assistant|>\n")
            .when(name == system, "<|system|>\n")
            .otherwise(F.concat(F.lit("<|user|>\n"), name, F.lit(": ")))
        )

    pieces = F.transform(
        F.concat(F.coalesce(earlier, F.array()), "turns"),
        lambda t: F.struct(
            opening(t["name"]).alias("opening"),
            F.concat(t["said"], F.lit("<|end|>\n")).alias("body"),
            (t["name"] == F.col("speaker")).alias("own"),
        ),
    )
    span = "struct<start:int,length:int>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def step(done, piece):
        body_at = done["at"] + F.length(piece["opening"])
        own = F.array(F.struct(body_at.alias("start"), F.length(piece["body"]).alias("length")))
        return F.struct(
            (body_at + F.length(piece["body"])).alias("at"),
            F.when(piece["own"], F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"),
        )

    return (
        parts.join(told, "conv_id", "left")
        .withColumn("speaker", F.explode(speakers))
        .withColumn("pieces", pieces)
        .select(
            "conv_id",
            "part",
            "speaker",
            F.size("turns").alias("n_turns"),
            F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["body"])), "").alias("text"),
            F.aggregate("pieces", start, step, lambda done: done["spans"]).alias("trained"),
        )
    )


def rotated_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return rotated_dialogues(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
