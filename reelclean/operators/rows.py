"""Row-level operators: keep-first deduplication, null-safe filters, slices, samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelclean.session import checkpoint_root


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key in ``order``; null keys form one group.

    Planned as ``row_number() = 1``, which Spark turns into a partial
    per-partition top-1 (``WindowGroupLimit``) before the shuffle, so a hot
    key (for example the null key) sends one row per map task, not all rows.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*[F.col(o) for o in order])
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def drop_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; a null predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def rows_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is definitely true (null counts as false)."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value lies outside an allowed set; nulls are violations."""
    return df.where(~F.coalesce(F.col(column).isin(list(allowed)), F.lit(False)))


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, counting a null on either side as a difference."""
    return ~F.coalesce(a == b, F.lit(False))


def slice_rows(df: DataFrame, order: Sequence[str], start: int, count: int) -> DataFrame:
    """Rows ``start`` to ``start + count - 1`` (0-based) in ``order``, with their position.

    Planned as a top-(start + count) per partition and a merge, so no task
    ever sorts the whole table.
    """
    taken = df.orderBy(*order).offset(start).limit(count)
    w = Window.orderBy(*order)
    return taken.select(
        (F.row_number().over(w) - 1 + F.lit(start)).cast("bigint").alias("position"), "*"
    )


def last_rows(df: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """The last ``count`` rows in ``order`` with their 0-based position; one top-k per partition and a count."""
    taken = df.orderBy(*[F.desc(name) for name in order]).limit(count)
    w = Window.orderBy(*[F.desc(name) for name in order])
    rows = df.agg(F.count(F.lit(1))).scalar()
    return taken.select((rows - F.row_number().over(w)).cast("bigint").alias("position"), "*")


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` rows of a file-based table, uniformly at random without replacement, repeatable for a seed.

    Each row draws a key from the seed and its place in its file, however the
    files are split; the ``n`` smallest keys win.  This is a top-n per
    partition, so it never moves the table.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return df.select("*", draw.alias("_draw")).orderBy("_draw").limit(n).drop("_draw")


def dense_index(df: DataFrame, column: str, name: str) -> DataFrame:
    """``(column, name)``: each distinct non-null value with its own whole number from 0 up, without gaps.

    Values are numbered inside their partitions; only the partitions' sizes
    reach Spark's driver, to shift each partition's numbers past the ones before.
    """
    checkpoint_root(df.sparkSession)
    values = df.select(column).dropna().distinct().checkpoint()
    placed = values.select(column, F.monotonically_increasing_id().alias("_place")).checkpoint()
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("part")).count().orderBy("part").collect()
    start, entries = 0, []
    for row in sizes:
        entries += [F.lit(row["part"]), F.lit(start)]
        start += row["count"]
    first = F.element_at(F.create_map(*entries), part) if entries else F.lit(0)
    return placed.select(column, (first + F.col("_place") - F.shiftleft(part, 33)).cast("int").alias(name))
