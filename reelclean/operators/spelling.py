"""Joins on texts that are spelt almost alike.

Two texts that differ by at most ``edits`` inserted, deleted or replaced
characters share a piece whenever one of them is cut into ``edits + 1`` pieces:
each edit can spoil only one.  So one side is cut into pieces, the other side
looks up the stretches that could hold such a piece, and only texts that meet
are compared in full.  It is an ordinary equi-join, whose keys hold the length
and place of the piece; no pair is missed and no cross join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece_start(length: Column, number: Column, pieces: int) -> Column:
    """Where a piece starts (from 0) in a text of some length cut into even pieces."""
    return F.floor(length * number / F.lit(pieces)).cast("int")


def _pieces(text: Column, edits: int) -> Column:
    """The text's own pieces, as ``length, number, piece``."""
    length = F.char_length(text)

    def piece(number: Column) -> Column:
        start = _piece_start(length, number, edits + 1)
        size = _piece_start(length, number + 1, edits + 1) - start
        return F.struct(length.alias("length"), number.alias("number"), F.substring(text, start + 1, size).alias("piece"))

    return F.transform(F.sequence(F.lit(0), F.lit(edits)), piece)


def _stretches(text: Column, edits: int) -> Column:
    """Stretches of the text where a piece of a similar text may lie, as ``length, number, piece``.

    The edits before a piece shift it by at most ``edits`` places.
    """
    own = F.char_length(text)

    def of_piece(length: Column, number: Column) -> Column:
        start = _piece_start(length, number, edits + 1)
        size = _piece_start(length, number + 1, edits + 1) - start
        first, last = F.greatest(start - edits, F.lit(0)), F.least(start + edits, own - size)
        places = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.struct(
            length.alias("length"), number.alias("number"), F.substring(text, at + 1, size).alias("piece")
        ))

    lengths = F.sequence(F.greatest(own - edits, F.lit(0)), own + edits)
    numbers = F.sequence(F.lit(0), F.lit(edits))
    return F.array_distinct(F.flatten(F.flatten(F.transform(
        lengths, lambda length: F.transform(numbers, lambda number: of_piece(length, number))
    ))))


def similar_texts(left: DataFrame, right: DataFrame, text: str, same: Sequence[str], edits: int) -> DataFrame:
    """Pairs of texts at most ``edits`` characters apart: ``left_text``, ``right_text``, ``same`` columns, ``distance``.

    Both sides have the columns ``text`` and ``same``; paired rows agree in all
    of ``same``.  Repeated rows count once, and rows with a null take no part.
    """
    columns = [text, *same]
    cut = right.select(columns).dropna().distinct().select(F.col(text).alias("right_text"), *same, F.inline(_pieces(F.col(text), edits)))
    looked_up = left.select(columns).dropna().distinct().select(
        F.col(text).alias("left_text"), *same, F.inline(_stretches(F.col(text), edits))
    )
    distance = F.levenshtein("left_text", "right_text", edits)
    met = looked_up.join(cut, [*same, "length", "number", "piece"]).select("left_text", "right_text", *same, distance.alias("distance"))
    return met.where("distance >= 0").distinct()
