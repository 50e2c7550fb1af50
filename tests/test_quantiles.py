"""Exact quantiles equal sorting, however few rows a task may sort."""

import random
from statistics import fmean, stdev

import pytest

from reelclean.operators import quantiles
from reelclean.plans import ratings, summaries

SHARES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p99": 0.99}


def plain(values):
    kept = sorted(v for v in values if v is not None and v == v)
    if not kept:
        return 0, None, None, None, *[None] * len(SHARES), None
    found = []
    for share in SHARES.values():
        place = (len(kept) - 1) * share
        low, high = kept[int(place)], kept[min(int(place) + 1, len(kept) - 1)]
        found.append(low + (high - low) * (place % 1))
    return len(kept), fmean(kept), stdev(kept) if len(kept) > 1 else None, kept[0], *found, kept[-1]


@pytest.mark.parametrize("sorted_rows", [100_000, 40, 1])
def test_equals_sorting(spark, monkeypatch, sorted_rows):
    monkeypatch.setattr(quantiles, "SORTED_ROWS", sorted_rows)
    monkeypatch.setattr(quantiles, "SKETCH_PARTS", 20)
    monkeypatch.setattr(quantiles, "SKETCH_ACCURACY", 200)
    draw = random.Random(5)
    rows = [
        (draw.randrange(10**9), draw.choice([0.0, 0.0, -1.5, draw.gauss(0, 1e6), None, float("nan")]), draw.choice([1, 2]), None)
        for _ in range(3000)
    ] + [(None, 1e100, 2, None)]
    columns = ["many", "dotted.name", "few", "none"]
    table = spark.createDataFrame(rows, "many bigint, `dotted.name` double, few bigint, none double")
    got = quantiles.describe_columns(table, columns, SHARES).collect()
    assert [row["column_name"] for row in got] == columns
    for row, values in zip(got, zip(*rows)):
        expected = plain(values)
        assert [v is None for v in row[1:]] == [v is None for v in expected]
        assert [v for v in row[1:] if v is not None] == pytest.approx([v for v in expected if v is not None], rel=1e-9)
    empty = quantiles.describe_columns(table.limit(0), columns, SHARES).collect()
    assert [tuple(row)[1:] for row in empty] == [plain([])] * 4


def test_ratings_row_equals_the_ratings_report(spark, data_dir):
    for sf in ("odd", "sf0.01"):
        got = summaries.numeric_columns_describe(spark, f"{data_dir}/{sf}").where("column_name = 'rating'").first()
        expected = ratings.rating_describe(spark, f"{data_dir}/{sf}").first().asDict()
        assert {name: got[name] for name in expected} == pytest.approx(expected)
