"""Free-text parsers for money, dates, running times and film keys.

Each parser is a native column expression (regular expressions, casts and
date parsing inside the JVM), so it runs inside whole-stage code generation
and scales with the table.  Each returns the parsed value together with the
form that matched, so that parse failures can be counted and inspected.

Patterns are Java regular expressions.  They are prefixed with ``(?U)`` so
that ``\\s`` and ``\\d`` follow Unicode (a no-break space is white space) and
with ``(?d)`` so that ``.`` stops only at ``\\n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Film key inside a link: "tt" and exactly seven digits (a longer id is cut).
KEY_PATTERN = r"tt\d{7}"

# Money texts.  A range "from $ ... to the last dash" collapses to "$" so that
# only the upper bound is parsed.  Box office ranges use a hyphen only;
# budget ranges also use en and em dashes.  A dash followed by a lower-case
# ASCII letter ("re-release") is not a range.
RANGE_BOX_OFFICE = r"\$.*[-](?![a-z])"
RANGE_BUDGET = r"\$.*[-—–](?![a-z])"
# Amount forms, matched ignoring case.  W: a number and a scale word
# (million, billion, or the misspellings millon, billon).  D: grouped digits,
# with comma or dot separators, not followed by a scale word.
MONEY_WORDS = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
MONEY_DIGITS = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"
# Footnote citation marks such as "[3]" and the white space after them.
CITATION = r"\[\d+\]\s*"

# Release dates, matched case-sensitively, leftmost match wins and at one
# position the lower form number wins.
MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
_MONTH = "(?:" + "|".join(MONTHS) + ")"
DATE_FORMS = (
    _MONTH + r"\s[123]\d,\s\d{4}",  # 1: March 14, 1999
    r"\d{4}.[01]\d.[123]\d",  # 2: 1999-03-14 (any separator)
    _MONTH + r"\s\d{4}",  # 3: March 1999
    r"\d{4}",  # 4: 1999
)

# Running times: hours with optional minutes (H), or minutes (M).
DURATION = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"

_FLAGS = "(?Ud)"


def _rx(pattern: str, ignore_case: bool = False) -> str:
    return ("(?Udi)" if ignore_case else _FLAGS) + pattern


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def extract_key(link: Column, pattern: str = KEY_PATTERN) -> Column:
    """First case-sensitive match of the key pattern in a link, else null."""
    return _blank_to_null(F.regexp_extract(link, _rx(pattern), 0))


def collapse_range(text: Column, range_pattern: str) -> Column:
    """Replace a money range by a lone ``$`` so the upper bound is what remains."""
    return F.regexp_replace(text, F.lit(_rx(range_pattern)), F.lit("\\$"))


def strip_citations(text: Column) -> Column:
    """Remove footnote marks made of digits in brackets, with the space after them."""
    return F.regexp_replace(text, F.lit(_rx(CITATION)), F.lit(""))


_MONEY_ANY = _rx(f"({MONEY_WORDS})|({MONEY_DIGITS})", ignore_case=True)


def has_money_form(text: Column) -> Column:
    """True when the text holds an amount in either form anywhere."""
    return text.rlike(_MONEY_ANY)


def parse_money(text: Column) -> Column:
    """Leftmost amount in a money text as ``struct<amount double, form string>``.

    Form ``W`` scales the number by 10^6 or 10^9 in double arithmetic; form
    ``D`` drops ``$``, commas and white space and reads the rest as a number,
    so ``$1.234`` is 1.234 and ``$1.234.567`` is null.
    """
    words = _blank_to_null(F.regexp_extract(text, _MONEY_ANY, 1))
    digits = _blank_to_null(F.regexp_extract(text, _MONEY_ANY, 2))
    number = (F.regexp_replace(words, r"(?U)\$|\s|[a-zA-Z]", "")).try_cast("double")
    scale = F.when(words.rlike("(?i)^[^m]*m"), F.lit(1_000_000.0)).otherwise(
        F.lit(1_000_000_000.0)
    )
    plain = (F.regexp_replace(digits, r"(?U)\$|,|\s", "")).try_cast("double")
    amount = F.when(words.isNotNull(), number * scale).otherwise(plain)
    form = F.when(words.isNotNull(), F.lit("W")).when(digits.isNotNull(), F.lit("D"))
    return F.struct(amount.alias("amount"), form.alias("form"))


def money_text(text: Column, range_pattern: str, citations: bool = False) -> Column:
    """Money text after range collapse and, optionally, citation removal."""
    collapsed = collapse_range(text, range_pattern)
    return strip_citations(collapsed) if citations else collapsed


_DATE_ANY = _rx("|".join(f"({f})" for f in DATE_FORMS))


def parse_release_date(text: Column) -> Column:
    """Leftmost date form in a text as ``struct<release_date date, form int>``.

    Forms 1 and 2 give that day, form 3 the first of the month, form 4
    January 1; impossible dates give null.  White space inside the match is
    normalised before the date is parsed.
    """
    groups = [_blank_to_null(F.regexp_extract(text, _DATE_ANY, i)) for i in range(1, 5)]
    g1, g2, g3, g4 = [F.regexp_replace(g, r"(?U)\s", " ") for g in groups]
    day2 = F.concat_ws("-", F.substring(g2, 1, 4), F.substring(g2, 6, 2), F.substring(g2, 9, 2))
    value = F.coalesce(
        F.when(groups[0].isNotNull(), F.try_to_date(g1, "MMMM dd, yyyy")),
        F.when(groups[1].isNotNull(), F.try_to_date(day2, "yyyy-MM-dd")),
        F.when(groups[2].isNotNull(), F.try_to_date(g3, "MMMM yyyy")),
        F.when(groups[3].isNotNull(), F.try_to_date(g4, "yyyy")),
    )
    form = (
        F.when(groups[0].isNotNull(), F.lit(1))
        .when(groups[1].isNotNull(), F.lit(2))
        .when(groups[2].isNotNull(), F.lit(3))
        .when(groups[3].isNotNull(), F.lit(4))
    )
    return F.struct(value.alias("release_date"), form.alias("form"))


_DURATION = _rx(DURATION)


def parse_running_time(text: Column) -> Column:
    """Running time text in minutes as ``struct<minutes double, form string>``.

    ``H`` gives hours times 60 plus the minutes after them (0 if none); ``M``
    gives its minutes.  A present text without a match gives 0 and no form;
    a null text gives null.
    """
    hours = _blank_to_null(F.regexp_extract(text, _DURATION, 1))
    after = F.regexp_extract(text, _DURATION, 2)
    mins = _blank_to_null(F.regexp_extract(text, _DURATION, 3))
    h = F.coalesce((hours).try_cast("double"), F.lit(0.0))
    m = F.coalesce((_blank_to_null(after)).try_cast("double"), F.lit(0.0))
    value = (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(hours.isNotNull(), h * 60 + m)
        .when(mins.isNotNull(), (mins).try_cast("double"))
        .otherwise(F.lit(0.0))
    )
    form = F.when(hours.isNotNull(), F.lit("H")).when(mins.isNotNull(), F.lit("M"))
    return F.struct(value.alias("minutes"), form.alias("form"))
