"""The streaming jobs run over one table until every file present has arrived.

Each job keeps its checkpoint and output under a state folder keyed by the
source it reads, so running it again, in any session, resumes where it stopped
(and, with no new files, changes nothing), and different sources never share
state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelclean.plans.tables import PAGES, RATINGS, RATINGS_SCHEMA
from reelclean.session import state_folder, table_path
from reelclean.sources.store import point_table
from reelclean.streaming import catalog as cstream
from reelclean.streaming import ratings as rstream

_VERSION = "2"
STREAM_DATABASE = "film_stream"


def _ratings(spark: SparkSession, job: str, tables_dir: str) -> tuple[DataFrame, str]:
    """The ratings stream of a job and the folder that holds its state."""
    path = table_path(tables_dir, RATINGS)
    return rstream.ratings_stream(spark, path), state_folder(spark, job, _VERSION, path)


def ratings_stream_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (film, rating value) counts kept current from the ratings stream."""
    stream, folder = _ratings(spark, "ratings_stream_distribution", tables_dir)
    rstream.write_update_log(rstream.distribution_updates(stream), f"{folder}/out", f"{folder}/checkpoint")
    return rstream.read_update_log(spark, f"{folder}/out", ["movieId", "rating"], "movieId bigint, rating double, ratings bigint")


def ratings_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings stream appended exactly once to stored table ratings, read back."""
    stream, folder = _ratings(spark, "ratings_stream_load", tables_dir)
    rstream.append_stream(stream, f"{folder}/out", f"{folder}/checkpoint")
    point_table(spark, f"{STREAM_DATABASE}.ratings", f"{folder}/out")
    return spark.table(f"{STREAM_DATABASE}.ratings")


def ratings_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct rating row once, from the ratings stream."""
    stream, folder = _ratings(spark, "ratings_stream_dedup", tables_dir)
    rstream.write_first_arrivals(stream, f"{folder}/first_arrivals", f"{folder}/first_arrivals_checkpoint")
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{folder}/first_arrivals").select(*rstream.RATING_COLUMNS)


def ratings_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored table with the current rating per (user, film) and the number of versions received."""
    stream, folder = _ratings(spark, "ratings_stream_upsert", tables_dir)
    rstream.merge_current_ratings(stream, f"{folder}/out", f"{folder}/checkpoint")
    point_table(spark, f"{STREAM_DATABASE}.current_ratings", rstream.latest_version(spark, f"{folder}/out"))
    return spark.table(f"{STREAM_DATABASE}.current_ratings")


def ratings_daily_counts_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per UTC day from the stream, dropping rows later than a 2-day watermark."""
    stream, folder = _ratings(spark, "ratings_daily_counts_watermark", tables_dir)
    rstream.write_update_log(rstream.daily_counts(stream), f"{folder}/out", f"{folder}/checkpoint")
    return rstream.read_update_log(spark, f"{folder}/out", ["day"], "day date, ratings bigint")


def catalog_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped records parsed from a stream of page files; malformed ones quarantined."""
    path = table_path(tables_dir, PAGES)
    folder = state_folder(spark, "catalog_stream_ingest", _VERSION, path)
    stream = cstream.pages_stream(spark, path)
    cstream.ingest_records(stream, f"{folder}/parsed", f"{folder}/quarantine", f"{folder}/checkpoint")
    return cstream.read_ingested(spark, f"{folder}/parsed")
