"""Preference formatting: pairs of conversations as training examples.

A chosen and a rejected conversation usually start alike. The turns that they
share become the prompt, rendered once. What follows in each becomes its
completion, with a mask of the text to learn from: the assistant's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written, around its role and text.
BEFORE_ROLE, AFTER_ROLE, AFTER_TEXT = "<|", "|>\n", "\n<|end|>\n"


def rendered(turns: Column) -> Column:
    """All turns as one text."""
    return F.concat_ws("", F.transform(turns, lambda t: F.concat(
        F.lit(BEFORE_ROLE), t["role"], F.lit(AFTER_ROLE), t["text"], F.lit(AFTER_TEXT))))


def learned(turns: Column) -> Column:
    """Where the assistant's texts stand in the rendered turns, each with the
    end mark that follows: an array of (start, end) in characters, the end
    exclusive."""
    head = len(BEFORE_ROLE) + len(AFTER_ROLE)
    empty = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        start = state["at"] + head + F.length(turn["role"])
        end = start + F.length(turn["text"]) + len(AFTER_TEXT)
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], own))
                        .otherwise(state["spans"]).alias("spans"))

    return F.reduce(turns, empty, add, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: ``pair_id``, ``prompt_turns``, ``prompt``, and for
    each side its completion and mask: ``chosen``, ``chosen_mask``,
    ``rejected``, ``rejected_mask``.

    ``turns`` has ``pair_id``, ``side`` (chosen or rejected), ``turn``,
    ``role`` and ``text``. Turns are ordered by number, then role and text; a
    repeated row counts once. A null role or text counts as empty. A pair with
    one side only, or with equal sides, has nothing to compare and gives no
    row; one side may be the start of the other, and then has an empty
    completion. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    def side(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, turn))).alias(name)

    # Turn numbers only order the turns; what is said has to be equal.
    differs = F.array_position(F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False))), False)

    def after(name: str) -> Column:
        return F.slice(name, F.col("prompt_turns") + 1, F.size(name))

    return (turns.where("pair_id is not null").groupBy("pair_id").agg(side("chosen"), side("rejected"))
            .where("size(chosen) > 0 and size(rejected) > 0")
            .withColumn("prompt_turns", (differs - 1).cast("int")).where("prompt_turns >= 0")
            .select("pair_id", "prompt_turns", rendered(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
                    rendered(after("chosen")).alias("chosen"), learned(after("chosen")).alias("chosen_mask"),
                    rendered(after("rejected")).alias("rejected"), learned(after("rejected")).alias("rejected_mask")))
