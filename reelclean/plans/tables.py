"""The three raw inputs of the film job, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelclean.session import table_path

PAGES = "film_pages"
METADATA = "film_metadata"
RATINGS = "film_ratings"

RATINGS_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint"

METADATA_COLUMNS = (
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id",
    "imdb_id", "original_language", "original_title", "overview", "popularity",
    "poster_path", "production_companies", "production_countries", "release_date",
    "revenue", "runtime", "spoken_languages", "status", "tagline", "title", "video",
    "vote_average", "vote_count",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped records: ``page_seq bigint`` (file order) and ``record`` JSON text."""
    return read_table(spark, tables_dir, PAGES)


def metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film metadata export, every cell as text."""
    return read_table(spark, tables_dir, METADATA)


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ratings with the fixed schema of :data:`RATINGS_SCHEMA`."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(tables_dir, RATINGS))
