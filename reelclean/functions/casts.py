"""Shape-checked casts from text.

A plain ``try_cast`` accepts more than we want (``'3d'`` becomes 3.0), so
each cast first checks that the text has the expected shape and only then
converts it.  Text of any other shape becomes null; nothing ever raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes, on ASCII digits only; \z also rejects a final line break.
INTEGER_SHAPE = r"^-?[0-9]+\z"
DECIMAL_SHAPE = r"^-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?\z|^-?\.[0-9]+([eE][-+]?[0-9]+)?\z"
COUNT_SHAPE = r"^[0-9]+(\.0)?\z"
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def integer_text(c: Column) -> Column:
    """Optional minus and digits to bigint (null on overflow or any other text)."""
    return F.when(c.rlike(INTEGER_SHAPE), (c).try_cast("bigint"))


def decimal_text(c: Column) -> Column:
    """Plain decimal text, with optional fraction or exponent, to double."""
    return F.when(c.rlike(DECIMAL_SHAPE), (c).try_cast("double"))


def count_text(c: Column) -> Column:
    """Digits, optionally followed by ``.0``, to bigint."""
    return F.when(
        c.rlike(COUNT_SHAPE), (F.regexp_replace(c, r"\.0$", "")).try_cast("bigint")
    )


def iso_date_text(c: Column) -> Column:
    """``YYYY-MM-DD`` text of a real calendar date to date."""
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def flag_text(c: Column, true_text: str = "True") -> Column:
    """True only when the text equals ``true_text`` exactly; null is false."""
    return F.coalesce(c == F.lit(true_text), F.lit(False))


CASTS = {
    "integer": integer_text,
    "decimal": decimal_text,
    "count": count_text,
    "iso_date": iso_date_text,
}
