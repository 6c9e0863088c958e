"""Format preference data: one prompt and two completions per pair of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendered(role: Column, text: Column) -> Column:
    """One turn in chat markup."""
    return F.concat(_head(role), F.coalesce(text, F.lit("")), F.lit("<|im_end|>\n"))


def _head(role: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("user")), F.lit("\n"))


def preference_turns(chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                     role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Rendered turns of each preference pair, the shared beginning once.

    ``chosen`` and ``rejected`` hold one row per turn; conversations with equal
    ids are a pair.  The longest run of first turns that both sides have in
    common is the ``prompt``; what follows is the ``chosen`` and the
    ``rejected`` completion.  The result has one row per turn and part: the id,
    ``part``, ``turn``, ``role``, ``text`` in chat markup, and the characters
    ``train_from`` to ``train_to`` (end exclusive) that count in training: the
    words and end mark of assistant turns in a completion.  For all other
    turns both are null, so they are masked.

    Rows stay single turns, so a conversation of any length passes through
    without being gathered.  Turns go by number, null first; turns that share a
    number are compared as a set and sorted by role and text.  Repeated turns
    stay as often as they occur.  Null ids form one pair.  A null role is a
    user's, a null text is empty.  A conversation on one side only has no
    prompt.  Two equal conversations are all prompt.
    """
    turn = [F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"),
            F.col(text_col).alias("text")]
    key = ["id", "turn", "role", "text"]
    sides = (chosen.select(*turn, F.lit(1).alias("in_chosen"), F.lit(0).alias("in_rejected"))
             .unionByName(rejected.select(*turn, F.lit(0).alias("in_chosen"), F.lit(1).alias("in_rejected")))
             .groupBy(*key).agg(F.sum("in_chosen").alias("chosen"), F.sum("in_rejected").alias("rejected")))
    order = F.coalesce("turn", F.lit(-(1 << 63)))
    fork = sides.groupBy(F.col("id").alias("_id")).agg(F.min(F.when(F.expr("chosen <> rejected"), order)).alias("fork"))
    parts = F.when(F.col("fork").isNull() | (order < F.col("fork")), F.array(
        F.struct(F.lit("prompt").alias("part"), F.col("chosen").alias("times")))).otherwise(F.array(
            F.struct(F.lit("chosen").alias("part"), F.col("chosen").alias("times")),
            F.struct(F.lit("rejected").alias("part"), F.col("rejected").alias("times"))))
    rows = (sides.join(fork, F.col("id").eqNullSafe(F.col("_id"))).withColumn("_part", F.explode(parts))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_part.times").cast("int")))))
    trained = (F.col("_part.part") != "prompt") & (F.col("role") == "assistant")
    whole = rendered(F.col("role"), F.col("text"))
    return rows.select(
        F.col("id").alias(id_col), F.col("_part.part").alias("part"), "turn", "role", whole.alias("text"),
        F.when(trained, F.char_length(_head(F.col("role")))).alias("train_from"),
        F.when(trained, F.char_length(whole) - 1).alias("train_to"))
