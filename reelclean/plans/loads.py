"""Loading jobs: the end-to-end run, bulk and resumable ratings loads, increments, upserts.

Stored tables live in a Spark catalog database (``film_store`` by default)
or, for the end-to-end run, optionally in a JDBC database.
"""

from __future__ import annotations

import calendar
import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelclean.functions.time import utc_year
from reelclean.plans import reconcile, tables
from reelclean.plans.ratings import attach_rating_counts
from reelclean.session import checkpoint_root, path_exists, state_folder, table_path
from reelclean.sources import store
from reelclean.sources.delimited import read_dirty_csv, read_typed_csv
from reelclean.sources.records import read_record_arrays

DEFAULT_DATABASE = "film_store"
BATCHES_AT_A_TIME = 16
INCREMENTS_TABLE = "film_increments.ratings"
RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")


class LoadStopped(RuntimeError):
    """A resumable load stopped before every batch was committed."""


def _report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, stored_rows bigint")


def store_films(
    pages: DataFrame,
    raw_meta: DataFrame,
    ratings: DataFrame,
    database: str = DEFAULT_DATABASE,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
    store_rating_counts: bool = False,
) -> DataFrame:
    """Build movies from the three inputs, replace tables movies and ratings, report stored rows.

    Inputs are checked first: a missing input raises before anything is
    written.  Each table is replaced as a whole; counts are read back from
    storage.
    """
    spark = pages.sparkSession
    movies = reconcile.reconcile_frames(pages, raw_meta)
    outputs = [("movies", movies), ("ratings", ratings.select(*RATING_COLUMNS))]
    if store_rating_counts:
        outputs.append(("film_rating_counts", attach_rating_counts(movies, ratings)))
    counts = []
    for name, df in outputs:
        if jdbc_url:
            store.replace_rows_jdbc(df, jdbc_url, name, jdbc_properties)
            counts.append((name, store.stored_rows_jdbc(spark, jdbc_url, name, jdbc_properties)))
        else:
            full = f"{database}.{name}"
            store.replace_rows(df, full)
            counts.append((name, store.stored_rows(spark, full)))
    return _report(spark, counts)


def run_film_etl(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE, **options) -> DataFrame:
    """Run the film job on a folder of Parquet tables; ``options`` are those of :func:`store_films`."""
    return store_films(
        tables.pages(spark, tables_dir), tables.metadata(spark, tables_dir), tables.ratings(spark, tables_dir),
        database, **options,
    )


def run_film_etl_on_files(
    spark: SparkSession, records_json: str, metadata_csv: str, ratings_csv: str,
    database: str = DEFAULT_DATABASE, **options,
) -> DataFrame:
    """Run the film job on one JSON array of scraped records and two CSV files (or folders of them)."""
    return store_films(
        read_record_arrays(spark, records_json),
        read_dirty_csv(spark, metadata_csv, tables.METADATA_COLUMNS),
        read_typed_csv(spark, ratings_csv, tables.RATINGS_SCHEMA),
        database, **options,
    )


def film_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the film job end to end into the default catalog database."""
    return run_film_etl(spark, tables_dir)


def bulk_load(ratings: DataFrame, table: str, max_batch_rows: int = store.MAX_BATCH_ROWS) -> DataFrame:
    """Replace a table's rows with ``ratings`` unchanged; report rows read and stored.

    Rows read are counted by an observation on the write itself, so the
    input is scanned once.
    """
    spark = ratings.sparkSession
    seen = Observation("bulk_load")
    observed = ratings.observe(seen, F.count(F.lit(1)).alias("rows"))
    store.replace_rows(observed, table, max_batch_rows=max_batch_rows)
    rows_read = seen.get["rows"]
    return spark.createDataFrame(
        [(rows_read, store.stored_rows(spark, table))], "rows_read bigint, rows_stored bigint"
    )


def ratings_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the ratings input unchanged into table ratings, batches of at most 1,000,000 rows."""
    return bulk_load(tables.ratings(spark, tables_dir), f"{DEFAULT_DATABASE}.ratings")


def file_batches(spark: SparkSession, path: str, batches: int) -> dict[str, list[str]]:
    """The files of a Parquet table in at most ``batches`` groups of similar size, each under a stable name.

    A name depends on the files' paths, sizes and times, so a changed file
    makes another batch.  Only file names reach the driver.
    """
    # This format lists files without opening them.
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime").orderBy("path").collect()
    share = sum(file["length"] for file in files) / batches
    groups: dict[int, list] = {}
    before = 0
    for file in files:
        groups.setdefault(int(before / share), []).append(file)
        before += file["length"]
    return {
        hashlib.sha1(repr(group).encode()).hexdigest()[:16]: [file["path"] for file in group]
        for group in groups.values()
    }


def resumable_load(
    spark: SparkSession, path: str, table: str, stage: str, batches: int = 1000, stop_after: int | None = None
) -> DataFrame:
    """Load the ratings files at ``path`` into ``table`` so that a stopped load can be restarted safely.

    A batch is a group of input files, so every file is read once.  Each batch
    is written to its own folder under ``stage``, and Spark marks the folder
    when the write has committed.  A restart skips marked batches and writes
    the others again in full, whatever the number of batches was before.
    Several batches are written at a time, since one alone may have too few
    files to keep a cluster busy.
    When every batch is staged, the table is replaced from the staged rows in
    one job.  ``stop_after`` stops the load after so many new batches.
    """
    folders = {f"{stage}/{name}": files for name, files in file_batches(spark, path, batches).items()}
    waiting = [folder for folder in folders if not path_exists(spark, f"{folder}/_SUCCESS")]

    def write(folder: str) -> None:
        spark.read.schema(tables.RATINGS_SCHEMA).parquet(*folders[folder]).write.mode("overwrite").parquet(folder)

    with ThreadPoolExecutor(BATCHES_AT_A_TIME) as pool:
        list(pool.map(write, waiting[:stop_after]))
    if stop_after is not None and stop_after < len(waiting):
        raise LoadStopped(f"{len(folders) - len(waiting) + stop_after} batches committed")
    staged = spark.read.schema(tables.RATINGS_SCHEMA)
    rows = staged.parquet(*folders) if folders else no_ratings(spark)
    store.replace_rows(rows, table)
    return spark.createDataFrame(
        [(rows.count(), store.stored_rows(spark, table))], "rows_read bigint, rows_stored bigint"
    )


def no_ratings(spark: SparkSession) -> DataFrame:
    """A ratings table without rows."""
    return spark.createDataFrame([], tables.RATINGS_SCHEMA)


def ratings_load_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resumable ratings load into table ratings; a rerun after a stop neither loses nor doubles rows."""
    path = table_path(tables_dir, tables.RATINGS)
    return resumable_load(spark, path, f"{DEFAULT_DATABASE}.ratings", state_folder(spark, "ratings_load", path))


def load_increments(increments: list[tuple[int, DataFrame]], table: str, fresh: bool = True) -> DataFrame:
    """Apply increments in order: the first creates (or, with ``fresh``, replaces) the table, the rest append.

    Returns one row per increment with its rows and the stored count read back.
    """
    spark = increments[0][1].sparkSession if increments else None
    out = []
    for i, (label, df) in enumerate(increments):
        seen = Observation(f"increment_{label}")
        observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        if i == 0 and fresh:
            store.replace_rows(observed, table)
        else:
            store.append_rows(observed, table)
        out.append((label, seen.get["rows"], store.stored_rows(spark, table)))
    return spark.createDataFrame(out, "year int, rows_appended bigint, rows_after bigint")


def _year_start(year: int) -> int:
    return calendar.timegm((year, 1, 1, 0, 0, 0))


def ratings_append_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ratings year by year (UTC), creating the table with the first year and appending the rest.

    Each increment is selected by an epoch-second range on ``timestamp``, a
    predicate that reaches the Parquet scan and skips row groups of other
    years (ratings arrive roughly in time order), so increments do not each
    rescan the whole input.
    """
    ratings = tables.ratings(spark, tables_dir).select(*RATING_COLUMNS)
    years = [r[0] for r in ratings.select(utc_year(F.col("timestamp")).alias("y")).distinct().orderBy("y").collect()]
    ts = F.col("timestamp")
    increments = [
        (y, ratings.where((ts >= F.lit(_year_start(y))) & (ts < F.lit(_year_start(y + 1)))))
        for y in years
    ]
    return load_increments(increments, INCREMENTS_TABLE)


def upsert_by_key(batch: DataFrame, table: str, key: str) -> DataFrame:
    """Merge ``batch`` into ``table`` by ``key`` (null keys are one key) and return the stored table.

    Result: every batch row, plus stored rows whose key is not in the batch.
    The batch is computed once.  The merged table is written in full before it
    takes the old one's place, so a failed merge changes nothing and merging
    the same batch again gives the same table.
    """
    spark = batch.sparkSession
    merged = batch
    if store.table_exists(spark, table):
        checkpoint_root(spark)
        batch = batch.checkpoint()
        current = spark.table(table)
        keys = batch.select(F.col(key).alias("_k")).distinct()
        merged = batch.unionByName(current.join(keys, current[key].eqNullSafe(keys["_k"]), "left_anti"))
    store.replace_rows(merged, table)
    return spark.table(table)
