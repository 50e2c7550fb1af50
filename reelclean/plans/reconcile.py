"""Reconciliation jobs: join the cleaned catalog and metadata into the movies table.

The join is an inner equi-join on the film key in which null keys match
each other (null-safe equality, planned as a hash join).  Repeated metadata
keys multiply rows, as a relational join does.  Bad matches (catalog release
after 1996, metadata release before 1965) are removed; a missing date on
either side keeps the row.  Metadata values win, except that a metadata 0
(unknown) in runtime, budget or revenue takes the catalog value.

The join's build side is chosen at run time by adaptive execution from the
measured sizes, so a small side is broadcast and a large one is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelclean.functions.text import parse_release_date
from reelclean.functions.variants import is_array, variant_kind, variant_string
from reelclean.operators.profile import constant_columns, null_profile, pair_density, top_values, value_counts
from reelclean.operators.records import filter_by_keys
from reelclean.operators.rows import differs, drop_where, rows_where
from reelclean.operators.spelling import similar_texts
from reelclean.plans import catalog, metadata, tables
from reelclean.plans import film_rules as R


def join_sources(cat: DataFrame, meta: DataFrame) -> DataFrame:
    """Null-safe inner join of catalog (prefix ``c_``) and metadata (prefix ``m_``) rows."""
    c = cat.select([F.col(f"`{n}`").alias(f"c_{n}") for n in cat.columns])
    m = meta.select([F.col(f"`{n}`").alias(f"m_{n}") for n in meta.columns])
    return c.join(m, c["c_imdb_id"].eqNullSafe(m["m_imdb_id"]), "inner")


def bad_match(joined: DataFrame) -> Column:
    return (F.col("c_release_date") > F.lit(R.BAD_MATCH_CATALOG_AFTER).cast("date")) & (
        F.col("m_release_date") < F.lit(R.BAD_MATCH_METADATA_BEFORE).cast("date")
    )


def prefer_metadata(m: Column, c: Column) -> Column:
    """The metadata value unless it is exactly 0, then the catalog value."""
    return F.when(m == 0, c).otherwise(m)


def movies_from_join(joined: DataFrame) -> DataFrame:
    """The 31-column movies table from join rows that survived bad-match removal."""
    cols = {
        "imdb_id": F.col("c_imdb_id"),
        "kaggle_id": F.col("m_id"),
        "title": F.col("m_title"),
        "original_title": F.col("m_original_title"),
        "tagline": F.col("m_tagline"),
        "belongs_to_collection": F.col("m_belongs_to_collection"),
        "wikipedia_url": F.col("c_url"),
        "imdb_link": F.col("c_imdb_link"),
        "runtime": prefer_metadata(F.col("m_runtime"), F.col("c_running_time")),
        "budget": prefer_metadata(F.col("m_budget").cast("double"), F.col("c_budget")),
        "revenue": prefer_metadata(F.col("m_revenue"), F.col("c_box_office")),
        "release_date": F.col("m_release_date"),
        "popularity": F.col("m_popularity"),
        "vote_average": F.col("m_vote_average"),
        "vote_count": F.col("m_vote_count"),
        "genres": F.col("m_genres"),
        "original_language": F.col("m_original_language"),
        "overview": F.col("m_overview"),
        "spoken_languages": F.col("m_spoken_languages"),
        "country": F.col("c_country"),
        "production_companies": F.col("m_production_companies"),
        "production_countries": F.col("m_production_countries"),
        "distributor": F.col("c_distributor"),
        "producers": F.col("c_producers"),
        "director": F.col("c_director"),
        "starring": F.col("c_starring"),
        "cinematography": F.col("c_cinematography"),
        "editors": F.col("c_editors"),
        "writers": F.col("c_writers"),
        "composers": F.col("c_composers"),
        "based_on": F.col("c_based_on"),
    }
    return joined.select(*[cols[n].alias(n) for n in R.MOVIES_COLUMNS])


def join_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join rows of cleaned catalog and metadata, before bad-match removal."""
    return join_sources(catalog.clean_catalog(spark, tables_dir), metadata.clean_metadata(spark, tables_dir))


def kept_join_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    joined = join_rows(spark, tables_dir)
    return drop_where(joined, bad_match(joined))


def reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movies table: cleaned catalog joined with cleaned metadata."""
    return movies_from_join(kept_join_rows(spark, tables_dir))


def reconcile_frames(pages: DataFrame, raw_metadata: DataFrame) -> DataFrame:
    """The movies table from a pages table and a raw metadata table."""
    joined = join_sources(catalog.clean_catalog_from(pages), metadata.type_metadata(raw_metadata))
    return movies_from_join(drop_where(joined, bad_match(joined)))


# ---------------------------------------------------------------- registered jobs


def films_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 31-column movies table."""
    return reconcile(spark, tables_dir)


def bad_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join rows removed as bad matches, with both release dates."""
    joined = join_rows(spark, tables_dir)
    return rows_where(joined, bad_match(joined)).select(
        F.col("c_imdb_id").alias("imdb_id"),
        F.col("c_page_seq").alias("page_seq"),
        F.col("m_id").alias("kaggle_id"),
        F.col("c_release_date").alias("catalog_date"),
        F.col("m_release_date").alias("metadata_date"),
    )


MISMATCH_PAIRS = (
    ("title", "c_title", "m_title"),
    ("release_date", "c_release_date", "m_release_date"),
    ("runtime", "c_running_time", "m_runtime"),
    ("budget", "c_budget", "m_budget"),
    ("revenue", "c_box_office", "m_revenue"),
)


def source_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join rows and value pairs where catalog and metadata disagree (nulls count)."""
    joined = join_rows(spark, tables_dir)
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("pair"),
                differs(F.col(a), F.col(b)).alias("differs"),
            )
            for name, a, b in MISMATCH_PAIRS
        ]
    )
    return (
        joined.select(
            F.col("c_imdb_id").alias("imdb_id"),
            F.col("c_page_seq").alias("page_seq"),
            F.col("m_id").alias("kaggle_id"),
            F.inline(cells),
        )
        .where("differs")
        .drop("differs")
    )


SENTINEL_FIELDS = (
    ("runtime", "m_runtime", "c_running_time"),
    ("budget", "m_budget", "c_budget"),
    ("revenue", "m_revenue", "c_box_office"),
)


def sentinel_fill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often metadata holds the 0 sentinel and how often the catalog fills it."""
    kept = kept_join_rows(spark, tables_dir)
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("field"), F.col(m).cast("double").alias("m"), F.col(c).alias("c"))
            for name, m, c in SENTINEL_FIELDS
        ]
    )
    zero = F.col("m") == 0
    return (
        kept.select(F.inline(cells))
        .groupBy("field")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("m").isNull()).alias("metadata_null"),
            F.count_if(zero).alias("metadata_zero"),
            F.count_if(zero & F.col("c").isNotNull()).alias("filled"),
            F.count_if(zero & F.col("c").isNull()).alias("left_null"),
        )
    )


def source_pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-dimensional bin counts of catalog against metadata values per field."""
    joined = join_rows(spark, tables_dir)
    zero = F.lit(0.0)
    pairs = {
        "runtime": (F.coalesce(F.col("c_running_time"), zero), F.coalesce(F.col("m_runtime"), zero)),
        "budget": (F.coalesce(F.col("c_budget"), zero), F.coalesce(F.col("m_budget").cast("double"), zero)),
        "revenue": (F.coalesce(F.col("c_box_office"), zero), F.coalesce(F.col("m_revenue"), zero)),
        "release_date": (F.unix_date(F.col("c_release_date")), F.unix_date(F.col("m_release_date"))),
    }
    return pair_density(joined, pairs)


def source_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rows per source, joined, bad matches, movies and unmatched on each side.

    Each source is read once and reduced to counts per film key.  Joined rows
    are then sums of products, since a bad match is any late catalog row with
    any early metadata row of the same key.
    """
    late = F.col("release_date") > F.lit(R.BAD_MATCH_CATALOG_AFTER).cast("date")
    early = F.col("release_date") < F.lit(R.BAD_MATCH_METADATA_BEFORE).cast("date")

    def per_key(rows: DataFrame, side: str, dated: Column) -> DataFrame:
        return rows.groupBy(F.col("imdb_id").alias(f"{side}_key")).agg(
            F.count(F.lit(1)).alias(side), F.count_if(dated).alias(f"{side}_dated")
        )

    c = per_key(catalog.clean_catalog(spark, tables_dir), "c", late)
    m = per_key(metadata.clean_metadata(spark, tables_dir), "m", early)
    both = c.join(m, c["c_key"].eqNullSafe(m["m_key"]), "full")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    return both.agg(
        total("c").alias("catalog_rows"),
        total("m").alias("metadata_rows"),
        total(F.col("c") * F.col("m")).alias("joined_rows"),
        total(F.col("c_dated") * F.col("m_dated")).alias("bad_matches"),
        total(F.col("c") * F.col("m") - F.col("c_dated") * F.col("m_dated")).alias("movies_rows"),
        total(F.when(F.col("m").isNull(), F.col("c"))).alias("catalog_unmatched"),
        total(F.when(F.col("c").isNull(), F.col("m"))).alias("metadata_unmatched"),
    )


def catalog_unmatched_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalog films with no metadata row of the same key (null matches null)."""
    cat = catalog.clean_catalog(spark, tables_dir)
    mk = metadata.clean_metadata(spark, tables_dir).select(F.col("imdb_id").alias("k")).distinct()
    return cat.join(mk, cat["imdb_id"].eqNullSafe(mk["k"]), "left_anti").select("imdb_id", "page_seq", "title")


def plain_title(title: Column) -> Column:
    """A title for comparison: lower case, single spaces, without a final "(film)"; null when nothing is left."""
    joined = F.trim(F.regexp_replace(F.lower(title), r"(?U)\s+", " "))
    short = F.regexp_replace(joined, r" ?\(film\)\z", "")
    return F.when(short != "", short)


def unmatched_titles(pages: DataFrame, meta: DataFrame) -> DataFrame:
    """``page_seq, title, plain, year`` of scraped films whose key finds no metadata."""
    record, year = F.col("record"), F.element_at("record", F.lit(R.YEAR_KEY))
    number = F.when(variant_kind(year) == "number", F.try_variant_get(year, "$", "double"))
    films = filter_by_keys(catalog.parse_pages(pages).records, any_of=R.DIRECTOR_KEYS, none_of=(R.SERIES_KEY,)).select(
        "page_seq", catalog.film_key(record).alias("imdb_id"),
        variant_string(F.element_at(record, F.lit("title"))).alias("title"), number.alias("year"),
    )
    keys = meta.where(F.col("imdb_id").isNotNull()).select("imdb_id").distinct()
    return films.join(keys, "imdb_id", "left_anti").select("page_seq", "title", plain_title(F.col("title")).alias("plain"), "year")


def metadata_titles(meta: DataFrame) -> DataFrame:
    """``kaggle_id, imdb_id, metadata_title, plain, year`` of metadata rows with an id."""
    return meta.where(F.col("id").isNotNull()).select(
        F.col("id").alias("kaggle_id"), "imdb_id", F.col("title").alias("metadata_title"),
        plain_title(F.col("title")).alias("plain"), F.year("release_date").cast("double").alias("year"),
    )


def film_title_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata films with the title and year of scraped films whose key finds no metadata."""
    meta = metadata.clean_metadata(spark, tables_dir)
    lost, known = unmatched_titles(tables.pages(spark, tables_dir), meta), metadata_titles(meta)
    matches = lost.join(known, ["plain", "year"]).groupBy("page_seq", "title", "kaggle_id").agg(F.min("imdb_id").alias("imdb_id"))
    candidates = F.count(F.lit(1)).over(Window.partitionBy("page_seq"))
    return matches.select("page_seq", "kaggle_id", "imdb_id", "title", candidates.alias("candidates"))


def film_title_near_matches(spark: SparkSession, tables_dir: str, edits: int = 2) -> DataFrame:
    """Metadata films of the same year whose title is spelt slightly differently from an unmatched scraped film's.

    A film that has the very same title under one of its rows is left to
    :func:`film_title_matches`.
    """
    meta = metadata.clean_metadata(spark, tables_dir)
    lost, known = unmatched_titles(tables.pages(spark, tables_dir), meta), metadata_titles(meta)
    near = similar_texts(lost, known, "plain", ["year"], edits)
    pairs = (
        lost.withColumnRenamed("plain", "left_text").join(near, ["left_text", "year"])
        .join(known.withColumnRenamed("plain", "right_text"), ["right_text", "year"])
    )
    best = pairs.groupBy("page_seq", "title", "kaggle_id").agg(F.min(F.struct("distance", "metadata_title")).alias("best"))
    return best.where("best.distance > 0").select("page_seq", "kaggle_id", "best.distance", "title", "best.metadata_title")


def language_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of the catalog's Language value over reconciled films; lists count as one value."""
    record, language = F.col("record"), F.element_at("record", F.lit(R.LANGUAGE_KEY))
    cat = catalog.kept_films(spark, tables_dir).select(
        "imdb_id",
        parse_release_date(catalog.release_text(record))["release_date"].alias("release_date"),
        variant_string(language).alias("value_text"),
        F.when(is_array(language), F.try_variant_get(language, "$", "array<string>")).alias("value_list"),
    )
    joined = join_sources(cat, metadata.clean_metadata(spark, tables_dir).select("imdb_id", "release_date"))
    kept = drop_where(joined, bad_match(joined))
    return (
        kept.groupBy(F.col("c_value_text").alias("value_text"), F.col("c_value_list").alias("value_list"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), "value_text", "value_list")
    )


def original_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of the metadata's original language over reconciled films, nulls included."""
    return value_counts(reconcile(spark, tables_dir), F.col("original_language"), "original_language", count_name="films")


def top_original_languages(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-null original languages of reconciled films."""
    return top_values(reconcile(spark, tables_dir), "original_language", k, count_name="films")


def movies_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movies column: position, rows, non-null and null counts."""
    return null_profile(reconcile(spark, tables_dir))


def movies_constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies columns holding one value in every row (null counted as a value)."""
    return constant_columns(reconcile(spark, tables_dir))


CREDIT_ROLES = ("director", "writers", "producers", "composers", "editors", "starring", "cinematography")


def credit_people(movies: DataFrame) -> DataFrame:
    """One row per film row, credit role and listed name, with its place in the list."""
    cells = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("people")) for r in CREDIT_ROLES])
    return (
        movies.select("imdb_id", "kaggle_id", F.inline(cells))
        .select("imdb_id", "kaggle_id", "role", F.posexplode("people").alias("position", "person"))
        .where(F.col("person").isNotNull())
        .select("imdb_id", "kaggle_id", "role", F.col("position").cast("int").alias("position"), "person")
    )


def movies_credit_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciled films' credit lists flattened to one row per film, role and name."""
    return credit_people(reconcile(spark, tables_dir))


def director_film_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credited director: distinct films, credits and mean vote average."""
    movies = reconcile(spark, tables_dir)
    directors = movies.select(
        "imdb_id", "vote_average", F.explode("director").alias("person")
    ).where(F.col("person").isNotNull())
    return directors.groupBy("person").agg(
        F.count_distinct("imdb_id").alias("films"),
        F.count(F.lit(1)).alias("credits"),
        F.avg("vote_average").alias("mean_vote"),
    )


def release_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per release year: films, known budgets, mean budget, total revenue, mean runtime."""
    movies = reconcile(spark, tables_dir)
    pos_budget = F.when(F.col("budget") > 0, F.col("budget"))
    pos_revenue = F.when(F.col("revenue") > 0, F.col("revenue"))
    pos_runtime = F.when(F.col("runtime") > 0, F.col("runtime"))
    return movies.groupBy(F.year("release_date").alias("year")).agg(
        F.count(F.lit(1)).alias("films"),
        F.count(pos_budget).alias("budget_known"),
        F.avg(pos_budget).alias("mean_budget"),
        F.sum(pos_revenue).alias("revenue_total"),
        F.avg(pos_runtime).alias("mean_runtime"),
    )
