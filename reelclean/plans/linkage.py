"""Links scraped films to metadata films by what both say about them, without the film key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.functions.text import parse_release_date, parse_running_time
from reelclean.functions.variants import variant_kind, variant_string, variant_string_list
from reelclean.operators.linkage import link_rows
from reelclean.operators.records import filter_by_keys
from reelclean.plans import catalog, metadata, tables
from reelclean.plans import film_rules as R
from reelclean.plans.reconcile import plain_title

# A pair of films is compared if it agrees in all columns of one of these.
BLOCKS = (("plain", "year"), ("plain", "minutes"), ("released", "minutes"), ("released", "first_words"))


def scraped_films(pages: DataFrame) -> DataFrame:
    """What a scraped record says about its film, under names shared with :func:`known_films`."""
    record, year = F.col("record"), F.element_at("record", F.lit(R.YEAR_KEY))
    released = parse_release_date(catalog.release_text(record))["release_date"]
    number = F.when(variant_kind(year) == "number", F.try_variant_get(year, "$", "double")).cast("int")
    films = filter_by_keys(catalog.parse_pages(pages).records, any_of=R.DIRECTOR_KEYS, none_of=(R.SERIES_KEY,)).select(
        F.col("page_seq").alias("left_id"), plain_title(variant_string(F.element_at(record, F.lit("title")))).alias("plain"),
        released.alias("released"), F.coalesce(number, F.year(released)).alias("year"),
        parse_running_time(catalog.running_text(record))["minutes"].cast("int").alias("minutes"),
        variant_string_list(catalog.canonical(record, "Country")).alias("countries"),
        variant_string_list(catalog.raw(record, R.LANGUAGE_KEY)).alias("languages"),
    )
    return films.withColumn("first_words", F.substring_index("plain", " ", 2))


def known_films(meta: DataFrame) -> DataFrame:
    """The same about each metadata film; countries and languages stay literal text."""
    films = meta.where(F.col("id").isNotNull()).select(
        F.col("id").alias("right_id"), plain_title(F.col("title")).alias("plain"), plain_title(F.col("original_title")).alias("original"),
        F.col("release_date").alias("released"), F.year("release_date").alias("year"),
        F.when(F.col("runtime") > 0, F.col("runtime")).cast("int").alias("minutes"),
        F.col("production_countries").alias("countries"), F.col("spoken_languages").alias("languages"),
    )
    return films.distinct().withColumn("first_words", F.substring_index("plain", " ", 2))


def same_title(film: Column, known: Column) -> Column:
    a, b = film["plain"], known["plain"]
    return F.when(a.isNull() | b.isNull(), None).when(a == b, 3).when(a == known["original"], 2).when(
        F.levenshtein(a, b, 2) >= 0, 1).otherwise(0)


def same_release(film: Column, known: Column) -> Column:
    apart = F.abs(film["year"] - known["year"])
    return F.when(film["released"] == known["released"], 3).when(apart.isNull(), None).when(apart == 0, 2).when(apart == 1, 1).otherwise(0)


def same_length(film: Column, known: Column) -> Column:
    apart = F.abs(film["minutes"] - known["minutes"])
    return F.when(apart.isNull(), None).when(apart == 0, 2).when(apart <= 3, 1).otherwise(0)


def names_shared(column: str):
    """Whether a name that the record lists starts a quoted name in the metadata's literal."""
    def compare(film: Column, known: Column) -> Column:
        literal = known[column]
        named = F.exists(film[column], lambda name: literal.contains(F.concat(F.lit("'"), name)))
        return F.when((F.size(film[column]) > 0) & literal.contains("'name'"), F.coalesce(named, F.lit(False)).cast("int"))

    return compare


FIELDS = {
    "title": same_title, "release": same_release, "length": same_length,
    "country": names_shared("countries"), "language": names_shared("languages"),
}


def film_record_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metadata film that each scraped film most likely is, by title, release, length, country and language."""
    films = scraped_films(tables.pages(spark, tables_dir))
    links = link_rows(films, known_films(metadata.clean_metadata(spark, tables_dir)), BLOCKS, FIELDS)
    return links.select(F.col("left_id").alias("page_seq"), F.col("right_id").alias("kaggle_id"), "probability")
