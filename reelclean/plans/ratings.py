"""Ratings analytics: the large table, so every job here is shaped for skew.

Ratings are the big input (tens of millions of rows per unit of scale, one
film holding about a tenth of them, heavy users).  Every aggregation here
is a ``groupBy`` whose partial (map-side) aggregation collapses a hot key
before the shuffle; distinct counts are planned by Spark as a two-level
aggregation whose first shuffle is on (key, distinct value), which spreads
a hot key over many tasks.  Joins to film tables happen after ratings have
been reduced to one row per film.

Each job's expected-result SQL (DuckDB dialect, over tables registered under
their names) sits beside it as a constant; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelclean.functions.casts import integer_text
from reelclean.functions.time import utc_date, utc_month, utc_wall_clock, utc_year
from reelclean.operators.profile import describe_numeric, histogram
from reelclean.operators.rows import dense_index
from reelclean.plans import film_rules as R
from reelclean.plans import metadata, reconcile, tables
from reelclean.session import checkpoint_root
from reelclean.sources import store

CHECKED_DATABASE = "film_checked"


def usable(ratings: DataFrame) -> DataFrame:
    """Rows that name a film and carry a rating."""
    return ratings.where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())


# ---------------------------------------------------------------- conversion and validation

RATING_TIME_CONVERT_SQL = """
SELECT userId, movieId, rating, "timestamp",
       make_timestamp("timestamp" * 1000000) AS rated_at
FROM film_ratings
"""


def rating_time_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with epoch seconds converted to UTC wall-clock timestamps."""
    r = tables.ratings(spark, tables_dir)
    return r.select("userId", "movieId", "rating", "timestamp", utc_wall_clock(F.col("timestamp")).alias("rated_at"))


RATINGS_ROW_VALIDATION_SQL = """
SELECT userId, movieId, rating, "timestamp",
       CASE WHEN movieId IS NULL THEN 'null_movie'
            WHEN rating IS NULL THEN 'null_rating'
            ELSE 'off_scale' END AS reason
FROM film_ratings
WHERE movieId IS NULL OR rating IS NULL
   OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
"""


def rejection_reason() -> F.Column:
    """First failing check of a rating row, or null when it passes."""
    return (
        F.when(F.col("movieId").isNull(), F.lit("null_movie"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~F.col("rating").isin(list(R.RATING_SCALE)), F.lit("off_scale"))
    )


def split_valid(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows unchanged, rejected rows with a ``reason`` column)."""
    tagged = ratings.withColumn("reason", rejection_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def ratings_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rating rows (missing film, missing rating, off the half-star scale) with the reason.

    Accepted rows go unchanged to table ratings of the checked database,
    rejected ones to its quarantine, which is returned.
    """
    accepted, rejected = split_valid(tables.ratings(spark, tables_dir))
    store.replace_rows(accepted, f"{CHECKED_DATABASE}.ratings")
    store.replace_rows(rejected, f"{CHECKED_DATABASE}.ratings_quarantine")
    return spark.table(f"{CHECKED_DATABASE}.ratings_quarantine")


RATINGS_EXACT_DUPLICATES_SQL = """
SELECT userId, movieId, rating, "timestamp", count(*) AS copies
FROM film_ratings
GROUP BY userId, movieId, rating, "timestamp"
HAVING count(*) >= 2
"""


def ratings_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows delivered more than once with identical values, with their copy count."""
    r = tables.ratings(spark, tables_dir)
    return (
        r.groupBy("userId", "movieId", "rating", "timestamp")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


# ---------------------------------------------------------------- per film, per user, per period

FILM_RATING_SUMMARY_SQL = """
SELECT movieId, count(*) AS ratings, count(DISTINCT userId) AS users,
       avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating,
       min(rating) AS min_rating, max(rating) AS max_rating,
       make_timestamp(min("timestamp") * 1000000) AS first_rated_at,
       make_timestamp(max("timestamp") * 1000000) AS last_rated_at
FROM film_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY movieId
"""


def film_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated film: ratings, distinct raters, mean, spread, range and first/last rating time."""
    r = usable(tables.ratings(spark, tables_dir))
    return r.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("userId").alias("users"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("std_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        utc_wall_clock(F.min("timestamp")).alias("first_rated_at"),
        utc_wall_clock(F.max("timestamp")).alias("last_rated_at"),
    )


RATINGS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', make_timestamp("timestamp" * 1000000)) AS DATE) AS month,
       count(*) AS ratings, avg(rating) AS mean_rating,
       count(DISTINCT userId) AS users, count(DISTINCT movieId) AS films
FROM film_ratings
WHERE rating IS NOT NULL
GROUP BY 1
"""


def ratings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC calendar month: ratings, mean rating, active users and rated films."""
    r = tables.ratings(spark, tables_dir).where(F.col("rating").isNotNull())
    return r.groupBy(utc_month(F.col("timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("userId").alias("users"),
        F.count_distinct("movieId").alias("films"),
    )


USER_ACTIVITY_SQL = """
SELECT userId, count(*) AS "rows", count(rating) AS rated,
       count(DISTINCT movieId) AS films, avg(rating) AS mean_rating,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT floor("timestamp" / 86400)) AS active_days
FROM film_ratings
GROUP BY userId
"""


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: rows, rated rows, distinct films, mean rating, first/last time and active days.

    Users are dealt out before anything is counted: their films and days hardly
    repeat within a file, so a task would hold nearly all rows of its file.
    """
    r = tables.ratings(spark, tables_dir).repartition("userId")
    return r.groupBy("userId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("rating").alias("rated"),
        F.count_distinct("movieId").alias("films"),
        F.avg("rating").alias("mean_rating"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_distinct(utc_date(F.col("timestamp"))).alias("active_days"),
    )


FILM_YEARLY_RATINGS_SQL = """
SELECT movieId, CAST(year(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS year,
       count(*) AS ratings, avg(rating) AS mean_rating, count(DISTINCT userId) AS users
FROM film_ratings
WHERE movieId IS NOT NULL AND rating IS NOT NULL
GROUP BY 1, 2
"""


def film_yearly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film and UTC calendar year: ratings, mean rating and distinct raters."""
    r = usable(tables.ratings(spark, tables_dir))
    return r.groupBy("movieId", utc_year(F.col("timestamp")).alias("year")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("userId").alias("users"),
    )


RATING_VALUE_SHARE_BY_YEAR_SQL = """
SELECT year, rating, ratings, ratings / sum(ratings) OVER (PARTITION BY year) AS share
FROM (
  SELECT CAST(year(make_timestamp("timestamp" * 1000000)) AS INTEGER) AS year, rating, count(*) AS ratings
  FROM film_ratings WHERE rating IS NOT NULL GROUP BY 1, 2
)
"""


def rating_value_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC year and rating value: count and share of that year's ratings.

    The window runs over the already aggregated (year, value) rows, a few
    dozen per year, never over raw ratings.
    """
    r = tables.ratings(spark, tables_dir).where(F.col("rating").isNotNull())
    counts = r.groupBy(utc_year(F.col("timestamp")).alias("year"), "rating").agg(
        F.count(F.lit(1)).alias("ratings")
    )
    return counts.withColumn(
        "share", F.col("ratings") / F.sum("ratings").over(Window.partitionBy("year"))
    )


LATEST_RATING_PER_USER_FILM_SQL = """
SELECT userId, movieId, rating, "timestamp", versions FROM (
  SELECT userId, movieId, rating, "timestamp",
         row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY userId, movieId) AS versions
  FROM film_ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL
) WHERE rn = 1
"""


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Current rating per (user, film): largest timestamp, then largest rating.

    A ``max`` over ``struct(timestamp, rating)`` is an ordinary aggregate
    with partial aggregation, so no sort or window is needed.
    """
    return (
        usable(ratings)
        .groupBy("userId", "movieId")
        .agg(F.max(F.struct("timestamp", "rating")).alias("_latest"), F.count(F.lit(1)).alias("versions"))
        .select("userId", "movieId", "_latest.rating", "_latest.timestamp", "versions")
    )


def latest_rating_per_user_film(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's current rating of each film, with the number of versions received."""
    return latest_per_pair(tables.ratings(spark, tables_dir))


# ---------------------------------------------------------------- whole-table statistics

RATING_DESCRIBE_SQL = """
SELECT count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS std,
       min(rating) AS min, quantile_cont(rating, 0.25) AS p25, quantile_cont(rating, 0.5) AS p50,
       quantile_cont(rating, 0.75) AS p75, max(rating) AS max
FROM film_ratings
"""


def rating_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of all ratings."""
    return describe_numeric(tables.ratings(spark, tables_dir), "rating")


RATING_HISTOGRAM_SQL = """
WITH b AS (SELECT min(rating) AS lo, max(rating) AS hi FROM film_ratings),
c AS (
  SELECT CASE WHEN b.hi = b.lo THEN 5
              ELSE least(CAST(floor(10.0 * (r.rating - b.lo) / (b.hi - b.lo)) AS INTEGER), 9) END AS bin,
         count(*) AS n
  FROM film_ratings r, b WHERE r.rating IS NOT NULL GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN b.hi = b.lo THEN b.lo - 0.5 + g.bin * 0.1 ELSE b.lo + g.bin * (b.hi - b.lo) / 10.0 END AS lower,
       CASE WHEN b.hi = b.lo THEN b.lo - 0.5 + (g.bin + 1) * 0.1 ELSE b.lo + (g.bin + 1) * (b.hi - b.lo) / 10.0 END AS upper,
       coalesce(c.n, 0) AS ratings
FROM range(10) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings in 10 equal-width bins between the smallest and largest rating."""
    return histogram(tables.ratings(spark, tables_dir), "rating", 10, count_name="ratings")


# ---------------------------------------------------------------- ratings against films

ORPHAN_RATINGS_SQL = """
SELECT movieId, count(*) AS ratings, count(DISTINCT userId) AS users
FROM film_ratings
WHERE movieId IS NOT NULL AND movieId NOT IN (
  SELECT CAST(id AS BIGINT) FROM film_metadata
  WHERE adult = 'False' AND regexp_full_match(id, '-?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL)
GROUP BY movieId
"""


def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated film ids with no cleaned metadata film, with their ratings and raters.

    Ratings are reduced to one row per film id first; only that small table
    meets the metadata ids in the anti-join.
    """
    r = tables.ratings(spark, tables_dir).where(F.col("movieId").isNotNull())
    per_film = r.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("userId").alias("users")
    )
    ids = metadata.clean_metadata(spark, tables_dir).where(F.col("id").isNotNull()).select(F.col("id").alias("movieId")).distinct()
    return per_film.join(ids, "movieId", "left_anti")


def rated_films(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull() & F.col("movieId").isNotNull()).select("movieId").distinct()


def films_without_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled films whose id has no rating (or that have no id)."""
    movies = reconcile.reconcile(spark, tables_dir)
    rated = rated_films(tables.ratings(spark, tables_dir))
    return movies.join(rated, movies["kaggle_id"] == rated["movieId"], "left_anti").select(
        "imdb_id", "kaggle_id", "title"
    )


def rating_counts_long(ratings: DataFrame) -> DataFrame:
    """``(movieId, rating, count)``: how many ratings of each value each film got."""
    return usable(ratings).groupBy("movieId", "rating").agg(F.count("userId").alias("n"))


def rating_column(value: float) -> str:
    return f"rating_{value!r}"


def attach_rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies with one ``rating_<value>`` count column per rating value, zero-filled.

    The ratings are read once, to count them per (film, value).  That small
    table gives the values, one column each, and is pivoted to one row per
    film before the join.
    """
    checkpoint_root(movies.sparkSession)
    long = rating_counts_long(ratings).checkpoint()
    values = [row["rating"] for row in long.select("rating").distinct().orderBy("rating").collect()]
    names = [rating_column(value) for value in values]
    wide = long.groupBy("movieId").pivot("rating", values).agg(F.first("n")).toDF("movieId", *names)
    joined = movies.join(wide, movies["kaggle_id"] == wide["movieId"], "left").drop("movieId")
    return joined.select(
        *[F.col(f"`{c}`") for c in movies.columns],
        *[F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias(n) for n in names],
    )


def film_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movies table with each film's rating distribution as columns."""
    return attach_rating_counts(reconcile.reconcile(spark, tables_dir), tables.ratings(spark, tables_dir))


def genre_yearly_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre and UTC year: ratings, films, users and mean rating; films without a genre under null.

    Ratings are summed per film and year, so only those sums are repeated for
    each genre of a film.  Users are counted apart: a rating travels to its user
    with the number of its film's set of genres, and unfolds there.
    """
    checkpoint_root(spark)
    nested = metadata.metadata_nested_values(spark, tables_dir)
    genres = (
        nested.where((F.col("field") == "genres") & F.col("name").isNotNull())
        .groupBy(F.col("kaggle_id").alias("movieId")).agg(F.collect_set("name").alias("genres"))
    )
    genres = genres.withColumn("genres", F.array_sort("genres")).checkpoint()
    sets = dense_index(genres, "genres", "set").checkpoint()
    film_sets = genres.join(sets, "genres").select("movieId", "set")
    rated = usable(tables.ratings(spark, tables_dir)).withColumn("year", utc_year(F.col("timestamp")))
    films = (
        rated.groupBy("movieId", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
        .join(genres, "movieId", "left")
        .select(F.explode_outer("genres").alias("genre"), "year", "n", "s", F.lit(1).alias("film"), F.lit(0).alias("user"))
    )
    users = (
        rated.where(F.col("userId").isNotNull()).join(film_sets, "movieId", "left").select("userId", "year", "set")
        .repartition("userId").distinct()
        .join(F.broadcast(sets), "set", "left").select("userId", "year", F.explode_outer("genres").alias("genre")).distinct()
        .select("genre", "year", F.lit(0).alias("n"), F.lit(0.0).alias("s"), F.lit(0).alias("film"), F.lit(1).alias("user"))
    )
    return films.unionByName(users).groupBy("genre", "year").agg(
        F.sum("n").alias("ratings"), F.sum("film").alias("films"), F.sum("user").alias("users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def language_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per original language of reconciled films: films, total ratings and mean rating.

    Equal to summing the rating-distribution columns per language; computed
    from per-film totals (count and value-weighted sum) so that no pivot is
    needed.
    """
    movies = reconcile.reconcile(spark, tables_dir)
    per_film = usable(tables.ratings(spark, tables_dir)).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    joined = movies.join(per_film, movies["kaggle_id"] == per_film["movieId"], "left")
    return joined.groupBy("original_language").agg(
        F.count(F.lit(1)).alias("films"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
    )


def top_rated_films(spark: SparkSession, tables_dir: str, k: int = 20, m: int = 50) -> DataFrame:
    """The ``k`` best-rated films with at least ``m`` ratings, with a title.

    Ratings reduce to one row per film, the top ``k`` is taken per partition
    and merged, and only those ``k`` rows meet the titles.
    """
    per_film = usable(tables.ratings(spark, tables_dir)).groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")
    ).where(F.col("ratings") >= m)
    order = [F.desc("mean_rating"), F.desc("ratings"), F.asc("movieId")]
    checkpoint_root(spark)
    top = per_film.orderBy(*order).limit(k).checkpoint()
    # Only metadata rows of these films are reconciled.
    raw = tables.metadata(spark, tables_dir)
    rows = raw.join(top, integer_text(raw["id"]) == top["movieId"], "left_semi")
    titles = (
        reconcile.reconcile_frames(tables.pages(spark, tables_dir), rows)
        .where(F.col("kaggle_id").isNotNull())
        .groupBy(F.col("kaggle_id").alias("movieId"))
        .agg(F.min("title").alias("title"))
    )
    ranked = top.join(titles, "movieId", "left")
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "movieId", "title", "ratings", "mean_rating",
    )
