"""Preference pairs for training: one prompt and two completions with loss masks.

The prompt is the longest run of turns that the chosen and the rejected
conversation have in common, rendered once.  What follows in each conversation
is its completion; only assistant turns in it count for the loss.  Everything
is column expressions over message arrays, so formatting moves no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|", "|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def gather_messages(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation with ``messages array<struct<role, text>>`` in turn order.

    ``turns`` has the id column, ``turn``, ``role`` and ``text``.  A repeated
    turn counts once; turns with equal numbers follow each other by role and
    text, and turns without a number come first.  A null role or text becomes
    an empty one.  Turns without a conversation id are left out.
    """
    filled = F.struct("turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    ordered = F.array_sort(F.collect_set(filled))
    messages = F.transform(ordered, lambda m: F.struct(m.role.alias("role"), m.text.alias("text")))
    return turns.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(messages.alias("messages"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of messages that both conversations start with."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.isNotNull() & a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def header(message: Column) -> Column:
    return F.concat(F.lit(TURN_START), message.role, F.lit(ROLE_END))


def render(messages: Column) -> Column:
    return F.array_join(F.transform(messages, lambda m: F.concat(header(m), m.text, F.lit(TURN_END))), "")


def trained_spans(messages: Column) -> Column:
    """``array<struct<start, end>>``: characters of the rendered text that count for the loss.

    They cover the text and end mark of every assistant turn, not its header.
    """
    def step(state: Column, message: Column) -> Column:
        start = state.at + F.length(header(message))
        end = start + F.length(message.text) + len(TURN_END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(message.role == TRAINED_ROLE, F.concat(state.spans, span)).otherwise(state.spans)
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(messages, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s.spans)


def format_preferences(
    pairs: DataFrame, id_column: str, chosen_column: str = "chosen", rejected_column: str = "rejected"
) -> DataFrame:
    """Format pairs of message arrays.

    Returns one row per input row: the id column, ``prompt``,
    ``prompt_turns``, and for both sides the completion and its ``_spans`` of
    trained characters.  A null conversation has no turns.  Equal
    conversations give two empty completions.  Further input columns are not
    carried, so their names cannot clash.
    """
    message = "array<struct<role: string, text: string>>"
    sides = pairs.select(
        F.col(id_column).alias("id"),
        *(
            F.coalesce(F.col(column).cast(message), F.array().cast(message)).alias(side)
            for side, column in (("chosen", chosen_column), ("rejected", rejected_column))
        ),
    )
    shared = sides.withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
    rest = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.size(side))
    return shared.select(
        F.col("id").alias(id_column),
        render(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        "prompt_turns",
        render(rest("chosen")).alias("chosen"),
        trained_spans(rest("chosen")).alias("chosen_spans"),
        render(rest("rejected")).alias("rejected"),
        trained_spans(rest("rejected")).alias("rejected_spans"),
    )
