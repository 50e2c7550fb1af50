"""Exact values at given ranks, for columns with any number of distinct values.

Sorting a very large column to find its median moves every row.  Here each rank
has a range that is known to hold its value.  A sketch proposes two values close
to the rank, an exact count shows on which side of them the rank lies, and the
range shrinks by a factor of several hundred.  Rows outside all ranges are left
behind after the first pass.  When a range holds few rows, they are sorted.  A
frequent value never stays inside a range: it is either the answer or a border.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelclean.session import checkpoint_root

# A range with at most this many rows is sorted inside one task.
SORTED_ROWS = 100_000
# Parts into which the sketch cuts a range.
SKETCH_PARTS = 1_000
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class Range:
    """A column's ``rows`` values strictly between two borders (null: none), which hold the wanted ``ranks``.

    ``below`` counts the column's values that come before the range.
    """

    name: str
    low: float | None
    high: float | None
    below: int
    rows: int
    ranks: tuple[int, ...]


def _inside(values: DataFrame, ranges: Sequence[Range], how: str = "inner") -> DataFrame:
    """Each value with the numbers of the ranges that hold it; there are only a few ranges for each column."""
    rows = [(number, r.name, r.low, r.high) for number, r in enumerate(ranges)]
    table = F.broadcast(values.sparkSession.createDataFrame(rows, "range int, of string, low double, high double"))
    above = F.col("low").isNull() | (F.col("value") > F.col("low"))
    beneath = F.col("high").isNull() | (F.col("value") < F.col("high"))
    return values.join(table, (F.col("name") == F.col("of")) & above & beneath, how)


def _borders(values: DataFrame, ranges: Sequence[Range]) -> dict[tuple[int, float, float], list[int]]:
    """Two values around each rank, as a sketch places them: the ranks by range number and borders."""
    parts = [part / SKETCH_PARTS for part in range(SKETCH_PARTS + 1)]
    sketches = _inside(values, ranges).groupBy("range").agg(F.percentile_approx("value", parts, SKETCH_ACCURACY).alias("sketch"))
    found = defaultdict(list)
    for number, sketch in sketches.collect():
        for rank in ranges[number].ranks:
            part = (rank - ranges[number].below) * SKETCH_PARTS // ranges[number].rows
            found[number, sketch[max(part - 1, 0)], sketch[min(part + 2, SKETCH_PARTS)]].append(rank)
    return found


def _narrowed(values: DataFrame, ranges: Sequence[Range]) -> tuple[list[Range], dict[tuple[str, int], float]]:
    """Smaller ranges, and the values of the ranks that are settled."""
    borders = _borders(values, ranges)
    table = F.broadcast(values.sparkSession.createDataFrame(list(borders), "range int, first double, second double"))
    value, first, second = F.col("value"), F.col("first"), F.col("second")
    counted = _inside(values, ranges).join(table, "range").groupBy("range", "first", "second").agg(
        F.count_if(value < first), F.count_if(value == first), F.count_if((value > first) & (value < second)),
        F.count_if((value == second) & (second > first)), F.count_if(value > second),
    )
    smaller, settled = [], {}
    for number, low, high, *counts in counted.collect():
        whole = ranges[number]
        below = whole.below
        # The range falls into five steps; the second and fourth hold a border's own value only.
        steps = ((whole.low, low), (low, low), (low, high), (high, high), (high, whole.high))
        for step, (rows, (start, end)) in enumerate(zip(counts, steps)):
            ranks = tuple(rank for rank in borders[number, low, high] if below <= rank < below + rows)
            if step in (1, 3):
                settled |= {(whole.name, rank): start for rank in ranks}
            elif ranks:
                smaller.append(Range(whole.name, start, end, below, rows, ranks))
            below += rows
    return smaller, settled


def values_at_ranks(values: DataFrame, counts: Mapping[str, int], ranks: Mapping[str, Sequence[int]]) -> dict[tuple[str, int], float]:
    """The value at each rank (from 0, ascending) of each column.

    ``values`` holds ``name`` and ``value``, without null or NaN; ``counts``
    says how many values each name has.
    """
    checkpoint_root(values.sparkSession)
    settled: dict[tuple[str, int], float] = {}
    ranges = [Range(name, None, None, 0, counts[name], tuple(sorted(set(wanted)))) for name, wanted in ranks.items()]
    while ranges:
        few = [r for r in ranges if r.rows <= SORTED_ROWS]
        if few:
            for number, ordered in _inside(values, few).groupBy("range").agg(_at_ranks(few)).collect():
                settled |= {(few[number].name, rank): value for rank, value in zip(few[number].ranks, ordered)}
        ranges = [r for r in ranges if r.rows > SORTED_ROWS]
        if ranges:
            ranges, found = _narrowed(values, ranges)
            settled |= found
        if ranges:
            # Only rows that can still matter are kept for the next pass, each of them once.
            values = _inside(values, ranges, "left_semi").checkpoint()
    return settled


def _at_ranks(ranges: Sequence[Range]) -> Column:
    """The sorted values of a group at the ranks that its range wants."""
    places = F.array(*[F.array(*[F.lit(rank - r.below) for rank in r.ranks]) for r in ranges])
    ordered = F.sort_array(F.collect_list("value"))
    return F.transform(F.get(places, F.col("range")), lambda place: F.get(ordered, place.cast("int")))


def describe_columns(df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quantiles and maximum of numeric columns, one row each.

    Null and NaN count as missing.  ``quantiles`` maps output names to shares; a
    quantile between two values is interpolated.  Without values, the count is
    0 and the rest null.
    """
    cells = F.array(*[
        F.struct(F.lit(name).alias("name"), F.nanvl(F.col(f"`{name}`").cast("double"), F.lit(None)).alias("value")) for name in columns
    ])
    long = df.select(F.inline(cells))
    found = {row["name"]: row for row in long.groupBy("name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    ).collect()}
    counts = {name: row["count"] for name, row in found.items() if row["count"]}
    places = {(name, label): (count - 1) * share for name, count in counts.items() for label, share in quantiles.items()}
    ranks = {name: [rank for label in quantiles for rank in (floor(places[name, label]), ceil(places[name, label]))] for name in counts}
    at = values_at_ranks(long.where("value IS NOT NULL"), counts, ranks)

    def quantile(name: str, label: str) -> float | None:
        if name not in counts:
            return None
        place = places[name, label]
        low, high = at[name, floor(place)], at[name, ceil(place)]
        return low if low == high else low * (1 - place % 1) + high * (place % 1)

    rows = []
    for name in columns:
        stats = found[name].asDict() if name in found else {"count": 0}
        rows.append((
            name, stats["count"], stats.get("mean"), stats.get("std"), stats.get("min"),
            *[quantile(name, label) for label in quantiles], stats.get("max"),
        ))
    labels = ", ".join(f"{label} double" for label in quantiles)
    return df.sparkSession.createDataFrame(
        rows, f"column_name string, count bigint, mean double, std double, min double, {labels}, max double"
    )
