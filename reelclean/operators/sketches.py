"""Approximate aggregates that stay small per group whatever the group size.

* Distinct counts use Apache DataSketches HLL (``hll_sketch_agg``): a
  sketch starts as an exact list for small groups and grows to at most
  ``2^lg_k`` registers, so a hot group costs no more than any other and
  partial sketches merge across tasks.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary)
  whose rank error is bounded by ``1 / accuracy`` of the group size.
* Heavy hitters count per key with map-side partial aggregation, so the
  shuffle carries at most one row per key per task, and compare each count
  with their sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelclean.session import checkpoint_root


def approx_distinct(df: DataFrame, keys: list, column: str, lg_k: int = 14, name: str = "approx") -> DataFrame:
    """Exact row count and estimated distinct ``column`` values per key group.

    ``lg_k = 14`` gives a relative standard error near 0.8%.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double").alias(name),
    )


def approx_median(df: DataFrame, key: str, column: str, accuracy: int = 10000, name: str = "median") -> DataFrame:
    """Exact count and an approximate median per key, rank error at most ``n / accuracy``."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.percentile_approx(F.col(column), 0.5, accuracy).alias(name),
    )


def heavy_hitters(df: DataFrame, key: str, support: float, name: str = "count") -> DataFrame:
    """Keys holding at least ``support`` of all rows, with their row counts.

    The rows are read once: the total is the sum of the counts per key.
    """
    checkpoint_root(df.sparkSession)
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).checkpoint()
    total = counts.agg(F.sum(name)).scalar()
    return counts.where(F.col(name) >= F.lit(support) * total)
