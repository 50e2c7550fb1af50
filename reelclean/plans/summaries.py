"""Summaries that cover several tables or the whole life of a user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.functions.time import utc_month
from reelclean.operators.quantiles import describe_columns
from reelclean.plans import metadata, tables

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def numeric_columns_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, range and exact quartiles of each number column of the ratings and the cleaned metadata."""
    def described(name: str, table: DataFrame) -> DataFrame:
        numbers = [column for column, kind in table.dtypes if kind in ("bigint", "double")]
        return describe_columns(table, numbers, QUARTILES).select(F.lit(name).alias("table_name"), "*")

    return described("film_ratings", tables.ratings(spark, tables_dir)).union(
        described("metadata_clean", metadata.clean_metadata(spark, tables_dir))
    )


def user_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the users who started in a month that were active some months later.

    Each user's months are reduced to distinct ones first, so very active users
    cost no more than others.
    """
    active = tables.ratings(spark, tables_dir).select("userId", utc_month(F.col("timestamp")).alias("month")).distinct()
    months = active.groupBy("userId").agg(F.min("month").alias("cohort"), F.collect_list("month").alias("months"))
    counts = (
        months.select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_later"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    started = counts.where("months_later = 0").select("cohort", F.col("active_users").alias("cohort_users"))
    return counts.join(started, "cohort").select(
        "cohort", "months_later", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("share")
    )


# The same result, for checking against another database.
USER_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT userId, CAST(date_trunc('month', to_timestamp("timestamp") AT TIME ZONE 'UTC') AS DATE) AS month
  FROM film_ratings
), cohorts AS (
  SELECT userId, min(month) AS cohort FROM active GROUP BY userId
), sizes AS (
  SELECT cohort, count(*) AS cohort_users FROM cohorts GROUP BY cohort
)
SELECT cohort, months_later, cohort_users, active_users, active_users / cohort_users AS share
FROM (
  SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS active_users
  FROM active JOIN cohorts USING (userId) GROUP BY ALL
) JOIN sizes USING (cohort)
"""
