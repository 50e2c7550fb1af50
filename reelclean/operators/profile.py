"""Data-quality profiles that return tables.

Each profile is one or two aggregations over the whole table; only scalar
statistics (minimum and maximum for binning) ever reach the driver, and
column metadata (names, positions, types) comes from the schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelclean.session import checkpoint_root


def _unpivot_counts(df: DataFrame, per_column: Mapping[str, Sequence[Column]], names: Sequence[str]) -> DataFrame:
    """One aggregation, reshaped to one row per column with ``inline``."""
    aggs, structs = [], []
    for i, (col_name, exprs) in enumerate(per_column.items()):
        fields = []
        for j, e in enumerate(exprs):
            alias = f"_a{i}_{j}"
            aggs.append(e.alias(alias))
            fields.append(F.col(alias).alias(names[j]))
        structs.append(F.struct(F.lit(col_name).alias("column_name"), *fields))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def null_profile(df: DataFrame, with_type: bool = False) -> DataFrame:
    """Per column: 1-based position, (type), rows, non-null, nulls and an all-null flag."""
    cols = df.columns
    counts = _unpivot_counts(
        df,
        {c: [F.count(F.col(f"`{c}`")), F.count(F.lit(1))] for c in cols},
        ["non_null", "rows"],
    )
    meta = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)}
    position = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(meta[c][0]))])
    dtype = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(meta[c][1]))])
    out = [
        "column_name",
        position[F.col("column_name")].cast("int").alias("position"),
    ]
    if with_type:
        out.append(dtype[F.col("column_name")].alias("data_type"))
    return counts.select(
        *out,
        "rows",
        "non_null",
        (F.col("rows") - F.col("non_null")).alias("nulls"),
        (F.col("rows") == F.col("rows") - F.col("non_null")).alias("all_null"),
    )


def cardinality_profile(df: DataFrame) -> DataFrame:
    """Distinct non-null values per column (typed comparison), and whether it is not 2."""
    counts = _unpivot_counts(
        df, {c: [F.count_distinct(F.col(f"`{c}`"))] for c in df.columns}, ["distinct_values"]
    )
    return counts.select(
        "column_name",
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        (F.col("distinct_values") != 2).alias("not_two"),
    )


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding one value in every row, null counted as a value.

    A column is constant when it is entirely null, or has no nulls and its
    minimum equals its maximum (lists compare element by element).
    """
    counts = _unpivot_counts(
        df,
        {
            c: [
                F.count(F.lit(1)),
                F.count(F.col(f"`{c}`")),
                F.coalesce(F.min(F.col(f"`{c}`")) == F.max(F.col(f"`{c}`")), F.lit(False)),
            ]
            for c in df.columns
        },
        ["rows", "non_null", "same"],
    )
    constant = (F.col("rows") > 0) & (
        (F.col("non_null") == 0) | ((F.col("non_null") == F.col("rows")) & F.col("same"))
    )
    return counts.where(constant).select("column_name", (F.col("non_null") == 0).alias("all_null"))


def value_counts(df: DataFrame, column: Column, name: str, dropna: bool = False, count_name: str = "count") -> DataFrame:
    """Frequency table of one value, most frequent first; nulls optional."""
    base = df.select(column.alias(name))
    if dropna:
        base = base.where(F.col(name).isNotNull())
    return base.groupBy(name).agg(F.count(F.lit(1)).alias(count_name)).orderBy(
        F.desc(count_name), F.asc_nulls_first(name)
    )


def top_values(df: DataFrame, column: str, k: int, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values, ties broken by value, with their rank."""
    from pyspark.sql import Window

    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias(count_name)
    )
    order = [F.desc(count_name), F.asc(column)]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), column, count_name
    )


def describe_numeric(df: DataFrame, column: str, exact_quantiles: bool = True) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of a column.

    Exact quartiles use Spark's ``percentile`` (linear interpolation between
    closest ranks), whose buffer is a count per distinct value: ideal for
    low-cardinality measures such as ratings.  For high-cardinality columns
    pass ``exact_quantiles=False`` to use a bounded-error sketch.
    """
    c = F.col(column)
    if exact_quantiles:
        q = F.percentile(c, [0.25, 0.5, 0.75])
    else:
        q = F.percentile_approx(c, [0.25, 0.5, 0.75], 10000).cast("array<double>")
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).cast("double").alias("min"),
        q.alias("_q"),
        F.max(c).cast("double").alias("max"),
    ).select(
        "count", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        "max",
    )


def histogram(df: DataFrame, column: str, bins: int = 10, count_name: str = "count") -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the last bin is closed.

    When min equals max, bins span ``lo - 0.5`` to ``lo + 0.5`` and every value
    lands in the middle bin.  Empty bins are included.
    """
    c = F.col(column)
    lo, hi = df.agg(F.min(c).cast("double"), F.max(c).cast("double")).first()
    spark = df.sparkSession
    if lo is None:
        width, base = 1.0 / bins, 0.0
        bin_of = F.lit(None).cast("int")
    elif lo == hi:
        base, width = lo - 0.5, 1.0 / bins
        bin_of = F.lit(bins // 2)
    else:
        base, width = lo, None
        bin_of = F.least(F.floor(F.lit(float(bins)) * (c - F.lit(lo)) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
    counts = df.where(c.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias(count_name))
    b = F.col("bin")
    if width is None:
        lower = F.lit(lo) + b * F.lit(hi - lo) / F.lit(float(bins))
        upper = F.lit(lo) + (b + 1) * F.lit(hi - lo) / F.lit(float(bins))
    else:
        lower = F.lit(base) + b * F.lit(width)
        upper = F.lit(base) + (b + 1) * F.lit(width)
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        frame.join(counts, "bin", "left")
        .select("bin", lower.alias("lower"), upper.alias("upper"),
                F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))
        .orderBy("bin")
    )


def pair_density(df: DataFrame, pairs: Mapping[str, tuple[Column, Column]], bins: int = 10) -> DataFrame:
    """Two-dimensional bin counts for several (x, y) pairs of numeric columns.

    Rows with a null on either side of a pair are left out of that pair.
    Per pair and axis, bins span that axis's min to max; a constant axis
    puts every value in bin 0.  The values are written once and read for the
    bounds and for the bins.
    """
    cells = F.array(
        *[F.struct(F.lit(name).alias("pair"), x.cast("double").alias("x"), y.cast("double").alias("y"))
          for name, (x, y) in pairs.items()]
    )
    checkpoint_root(df.sparkSession)
    long = df.select(F.inline(cells)).where(F.col("x").isNotNull() & F.col("y").isNotNull()).checkpoint()
    bounds = {
        r["pair"]: r
        for r in long.groupBy("pair").agg(
            F.min("x").alias("xlo"), F.max("x").alias("xhi"), F.min("y").alias("ylo"), F.max("y").alias("yhi")
        ).collect()
    }

    def bin_expr(axis: str, lo_key: str, hi_key: str) -> Column:
        out = F.lit(0)
        for name, r in bounds.items():
            lo, hi = r[lo_key], r[hi_key]
            if hi == lo:
                b = F.lit(0)
            else:
                b = F.least(F.floor(F.lit(float(bins)) * (F.col(axis) - F.lit(lo)) / F.lit(hi - lo)), F.lit(bins - 1))
            out = F.when(F.col("pair") == name, b).otherwise(out)
        return out.cast("int")

    return long.groupBy(
        "pair", bin_expr("x", "xlo", "xhi").alias("x_bin"), bin_expr("y", "ylo", "yhi").alias("y_bin")
    ).agg(F.count(F.lit(1)).alias("rows"))


def pattern_coverage(df: DataFrame, column: Column, patterns: Mapping[str, str]) -> DataFrame:
    """How many values each named pattern matches, in one pass."""
    aggs = {name: [F.count_if(column.rlike(p))] for name, p in patterns.items()}
    return _unpivot_counts(df, aggs, ["matches"]).withColumnRenamed("column_name", "pattern")
