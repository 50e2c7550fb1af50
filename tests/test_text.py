"""Value cases for the free-text parsers, one row per case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelclean.functions import text

NBSP = " "

BOX_OFFICE = [
    ("$2.5 million", 2500000.0, "W"),
    ("$1.5 Billion", 1500000000.0, "W"),
    ("$ 3 millon", 3000000.0, "W"),
    ("$1,234,567", 1234567.0, "D"),
    ("US$4 million (est.)", 4000000.0, "W"),
    ("$10-12 million", 12000000.0, "W"),
    ("$10–12 million", None, None),
    ("$5 million (re-release)", 5000000.0, "W"),
    ("$5 million (1990-1991)", None, None),
    ("$5[1] million", None, None),
    ("$1.234", 1.234, "D"),
    ("$1.234.567", None, "D"),
    ("$1,234 million", None, None),
    ("$500", None, None),
    ("£3 million", None, None),
    ("$8.2 million", 8199999.999999999, "W"),
    (f"${NBSP}7{NBSP}million", 7000000.0, "W"),
    (None, None, None),
]

BUDGET = [
    ("$10–12 million", 12000000.0, "W"),
    ("$10—12 million", 12000000.0, "W"),
    ("$5 million (1990-1991)", None, None),
    ("$5[1] million", None, None),
]

BUDGET_NO_CITATIONS = [
    ("$5[1] million", 5000000.0, "W"),
    ("$7 million[2]", 7000000.0, "W"),
    ("$7[a] million", None, None),
]

DATES = [
    ("March 14, 1999", dt.date(1999, 3, 14), 1),
    ("1999-03-14", dt.date(1999, 3, 14), 2),
    ("1999/03/14", dt.date(1999, 3, 14), 2),
    ("March 1999", dt.date(1999, 3, 1), 3),
    ("14 March 1999", dt.date(1999, 3, 1), 3),
    ("1999", dt.date(1999, 1, 1), 4),
    ("July 4, 1995", dt.date(1995, 1, 1), 4),
    ("1995-07-04", dt.date(1995, 1, 1), 4),
    ("march 14, 1999", dt.date(1999, 1, 1), 4),
    ("1998 (festival) March 14, 1999", dt.date(1998, 1, 1), 4),
    ("February 31, 1999", None, 1),
    (f"March{NBSP}14,{NBSP}1999", dt.date(1999, 3, 14), 1),
    ("TBA", None, None),
    (None, None, None),
]

DURATIONS = [
    ("102 minutes", 102.0, "M"),
    ("1 hour 42 minutes", 102.0, "H"),
    ("1h 42m", 102.0, "H"),
    ("2 hours", 120.0, "H"),
    ("1 hour, 42 minutes", 60.0, "H"),
    ("90–95 minutes", 95.0, "M"),
    ("1.5 hours", 300.0, "H"),
    ("95 Minutes", 0.0, None),
    ("unknown", 0.0, None),
    (None, None, None),
]


def _run(spark, cases, expr):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, t string")
    return {r["i"]: r for r in df.select("i", expr(F.col("t")).alias("p")).select("i", "p.*").collect()}


def _money(range_pattern, citations=False):
    return lambda c: text.parse_money(text.money_text(c, range_pattern, citations))


@pytest.mark.parametrize(
    "cases,expr",
    [
        (BOX_OFFICE, _money(text.RANGE_BOX_OFFICE)),
        (BUDGET, _money(text.RANGE_BUDGET)),
        (BUDGET_NO_CITATIONS, _money(text.RANGE_BUDGET, citations=True)),
    ],
)
def test_money(spark, cases, expr):
    got = _run(spark, cases, expr)
    for i, (value, amount, form) in enumerate(cases):
        assert (got[i]["amount"], got[i]["form"]) == (amount, form), value


def test_dates(spark):
    got = _run(spark, DATES, text.parse_release_date)
    for i, (value, day, form) in enumerate(DATES):
        assert (got[i]["release_date"], got[i]["form"]) == (day, form), value


def test_durations(spark):
    got = _run(spark, DURATIONS, text.parse_running_time)
    for i, (value, minutes, form) in enumerate(DURATIONS):
        assert (got[i]["minutes"], got[i]["form"]) == (minutes, form), value


def test_key_extraction(spark):
    df = spark.createDataFrame(
        [("/title/tt12345678/",), ("https://x/title/tt0000001/",), ("/title/tt12345/",), (None,)], "l string"
    )
    got = [r[0] for r in df.select(text.extract_key(F.col("l"))).collect()]
    assert got == ["tt1234567", "tt0000001", None, None]
