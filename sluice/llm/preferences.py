"""Preference formatting: pairs of conversations as a shared prompt and two completions with masks.

A chosen and a rejected conversation have their first turns in common. The longest such prefix is rendered once, as the
prompt; what follows is rendered for each side, with the places that a model is to be trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def _turns(side: str) -> Column:
    """A side's turns in order, without repeated rows."""
    turns = F.collect_set(F.when(F.col("side") == side, F.struct("turn", "role", "text")))
    return F.transform(F.array_sort(turns), lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn.role, F.lit("|>\n"), turn.text, F.lit("\n"))


def _mask(turns: Column) -> Column:
    """(start, end) in code points of the trained turns' texts and line ends within the rendered completion."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        end = done.at + F.length(_rendered(turn))
        span = F.struct((end - F.length(turn.text) - 1).alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(turn.role == TRAINED_ROLE, F.concat(done.spans, F.array(span))).otherwise(done.spans).alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done.spans)


def preference_records(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row for each conv_id that has turns on both sides; each side has rows (conv_id, turn, role, text).

    Returns conv_id, prompt_turns, prompt, chosen, rejected, chosen_mask and rejected_mask. A mask lists the stretches of
    its completion to train on, in code points, the end exclusive: the assistant's texts and the line ends behind them.
    Turns are equal if role and text are. Turns come by number, equal numbers by role and text; repeated rows count once.
    A missing role is `user`, a missing text empty. If one side is the other's begin, its completion is empty. Rows
    without conv_id, conversations of one side only, and pairs whose sides are equal are left out. Other columns are ignored.

    A result row holds one pair of conversations, and no task gathers more than that.
    """
    both = None
    for side, turns in (("chosen", chosen), ("rejected", rejected)):
        rows = turns.where("conv_id is not null").select(
            "conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
            F.lit(side).alias("side"))
        both = rows if both is None else both.unionByName(rows)
    pairs = both.groupBy("conv_id").agg(_turns("chosen").alias("a"), _turns("rejected").alias("b")).where("size(a) > 0 and size(b) > 0")
    same = F.zip_with("a", "b", lambda x, y: F.coalesce(x == y, F.lit(False)))
    differs = F.array_position(same, False)
    pairs = pairs.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int"))
    pairs = pairs.where("prompt_turns < greatest(size(a), size(b))")  # equal sides prefer nothing
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))
    pairs = pairs.withColumns({"prompt": F.slice("a", F.lit(1), F.col("prompt_turns")), "a": rest("a"), "b": rest("b")})
    text = lambda turns: F.array_join(F.transform(turns, _rendered), "")
    return pairs.select(F.col("conv_id").cast("long"), "prompt_turns", text("prompt").alias("prompt"), text("a").alias("chosen"),
                        text("b").alias("rejected"), _mask(F.col("a")).alias("chosen_mask"), _mask(F.col("b")).alias("rejected_mask"))
