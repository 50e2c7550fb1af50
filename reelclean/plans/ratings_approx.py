"""Cheap, bounded-error summaries of ratings for very large inputs.

Exact distinct counts and medians per film need a shuffle of every
(film, user) or (film, rating) pair; these jobs keep one small sketch per
group instead, which also bounds the memory of the hot film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.functions.time import utc_month
from reelclean.operators.sketches import approx_distinct, approx_median, heavy_hitters
from reelclean.plans import tables
from reelclean.plans.ratings import usable


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: exact ratings and an HLL estimate of distinct raters."""
    return approx_distinct(usable(tables.ratings(spark, tables_dir)), ["movieId"], "userId", name="approx_users")


def approx_film_rating_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film: exact ratings and a median rating with rank error at most 0.01% of n."""
    return approx_median(usable(tables.ratings(spark, tables_dir)), "movieId", "rating", name="median_rating")


def heavy_hitter_films(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Films holding at least 1% of all rows that name a film, with their row counts."""
    r = tables.ratings(spark, tables_dir).where(F.col("movieId").isNotNull())
    return heavy_hitters(r, "movieId", support, name="est_ratings")


def approx_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: exact rows and an HLL estimate of distinct active users."""
    r = tables.ratings(spark, tables_dir).withColumn("month", utc_month(F.col("timestamp")))
    return approx_distinct(r, ["month"], "userId", name="approx_users")
