"""Preference pairs for training: a shared prompt and two masked completions.

The turns that a chosen and a rejected conversation have in common at their start
are rendered once, as the prompt; what follows is rendered once for each side.
Only the assistant's own words in a completion are to be learned, so each
completion comes with the character spans that the loss covers.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written: ``<|role|>\\ntext<|end|>\\n``.
OPEN, AFTER_ROLE, CLOSE = "<|", "|>\n", "<|end|>\n"


def conversation_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``(conv, turns)``: each conversation's turns as one array of ``(turn, role, text)``, in order.

    Exact repeats of a turn count once; different rows with one turn number are
    ordered by role and text.  Null roles and texts become empty strings, null
    turn numbers come first, and rows without a conversation are left out.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
    rows = turns.where(F.col(conv_col).isNotNull()).select(F.col(conv_col).alias("conv"), F.struct(F.col(turn_col).alias("turn"), *text).alias("one"))
    return rows.groupBy("conv").agg(F.array_sort(F.array_distinct(F.collect_list("one"))).alias("turns"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(AFTER_ROLE), t["text"], F.lit(CLOSE))), "")


def _learned(turns: Column) -> Column:
    """``(start, length)`` of the assistant's texts, with their closing marks, in the rendered turns."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        head = F.length(t["role"]) + len(OPEN + AFTER_ROLE)
        body = F.length(t["text"]) + len(CLOSE)
        span = F.struct((state["at"] + head).alias("start"), body.alias("length"))
        spans = F.when(t["role"] == "assistant", F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + head + body).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda s: s["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``(pair_id, common_turns, prompt, chosen, chosen_spans, rejected, rejected_spans)`` for every pair.

    ``pairs`` has ``pair_id`` and the arrays ``chosen`` and ``rejected`` of
    ``(turn, role, text)``, as ``conversation_turns`` gives them.  Turns are
    the same if role and text are; turn numbers are not compared.  Equal
    conversations leave two empty completions; a null or empty side has no
    common turns.  Repeated pairs are rendered each time.
    """
    empty = F.array().cast(pairs.schema["chosen"].dataType)
    sides = pairs.select("pair_id", F.coalesce("chosen", empty).alias("a"), F.coalesce("rejected", empty).alias("b"))
    same = F.zip_with("a", "b", lambda x, y: F.coalesce((x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    # zip_with pads the shorter side with nulls, so the first difference is there unless the sides are equal.
    first = F.array_position(same, F.lit(False))
    common = F.when(first == 0, F.size("a")).otherwise(first - 1).cast("int")
    cut = sides.withColumn("common_turns", common)
    rest = {side: F.expr(f"slice({side}, common_turns + 1, size({side}))") for side in "ab"}
    return cut.select(
        "pair_id", "common_turns", _render(F.expr("slice(a, 1, common_turns)")).alias("prompt"),
        _render(rest["a"]).alias("chosen"), _learned(rest["a"]).alias("chosen_spans"),
        _render(rest["b"]).alias("rejected"), _learned(rest["b"]).alias("rejected_spans"),
    )
