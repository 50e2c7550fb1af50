"""Metadata jobs: the all-text metadata export to a typed table, plus its reports.

Every cell is read as text, so nothing is lost to type inference.  Rows
whose adult flag is not exactly ``False`` are dropped (this also removes
shifted, corrupt rows); each typed column is converted on its own with a
shape check, so one bad cell never fails the job or another column.
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.functions import casts
from reelclean.operators.profile import cardinality_profile, null_profile
from reelclean.operators.rows import domain_violations, sample_rows
from reelclean.plans import film_rules as R
from reelclean.plans import tables

# How each typed metadata column is converted from text.
TYPED_COLUMNS = {
    "id": "integer",
    "budget": "integer",
    "popularity": "decimal",
    "revenue": "decimal",
    "runtime": "decimal",
    "vote_average": "decimal",
    "vote_count": "count",
    "release_date": "iso_date",
}

CLEAN_COLUMNS = tuple(c for c in tables.METADATA_COLUMNS if c != "adult")


def kept_rows(raw: DataFrame) -> DataFrame:
    """Rows whose adult flag is exactly ``False``."""
    return raw.where(F.col("adult") == F.lit(R.ADULT_KEEP))


def type_metadata(raw: DataFrame) -> DataFrame:
    """Drop adult and corrupt rows, type the numeric, date and flag columns."""
    kept = kept_rows(raw)
    out = []
    for c in CLEAN_COLUMNS:
        if c in TYPED_COLUMNS:
            out.append(casts.CASTS[TYPED_COLUMNS[c]](F.col(c)).alias(c))
        elif c == "video":
            out.append(casts.flag_text(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return kept.select(*out)


def clean_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_metadata(tables.metadata(spark, tables_dir))


def metadata_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed metadata, one row per kept input row (repeats kept)."""
    return clean_metadata(spark, tables_dir)


def metadata_row_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose adult flag is neither ``True`` nor ``False``: shifted or corrupt rows."""
    raw = tables.metadata(spark, tables_dir)
    return domain_violations(raw, "adult", R.ADULT_ALLOWED).select("adult", "id", "imdb_id", "title")


def metadata_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per typed column: non-null cells, cells that fail their shape, and the smallest failure."""
    kept = kept_rows(tables.metadata(spark, tables_dir))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).alias("text"),
                (F.col(c).isNotNull() & casts.CASTS[kind](F.col(c)).isNull()).alias("failed"),
            )
            for c, kind in TYPED_COLUMNS.items()
        ]
    )
    return (
        kept.select(F.inline(cells))
        .groupBy("column_name")
        .agg(
            F.count("text").alias("non_null"),
            F.count_if("failed").alias("failed"),
            F.min(F.when(F.col("failed"), F.col("text"))).alias("example"),
        )
    )


def metadata_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film keys on more than one kept metadata row, with distinct ids and whether rows are identical."""
    kept = kept_rows(tables.metadata(spark, tables_dir)).where(F.col("imdb_id").isNotNull())
    row_image = F.to_json(F.struct(*[F.col(c) for c in tables.METADATA_COLUMNS]))
    return (
        kept.groupBy("imdb_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            (F.min(row_image) == F.max(row_image)).alias("identical"),
        )
        .where(F.col("rows") >= 2)
        .select("imdb_id", "rows", "distinct_ids", "identical")
    )


def metadata_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept metadata rows whose film key is null, empty or white space only."""
    kept = kept_rows(tables.metadata(spark, tables_dir))
    blank = F.col("imdb_id").isNull() | (F.regexp_replace("imdb_id", r"(?U)\s", "") == "")
    return kept.where(blank).select("id", "imdb_id", "title")


def metadata_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw metadata column: position, type, non-null and null counts."""
    return null_profile(tables.metadata(spark, tables_dir), with_type=True)


def metadata_cardinality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null values per cleaned metadata column, flagging non-binary ones."""
    return cardinality_profile(clean_metadata(spark, tables_dir))


def metadata_sample(spark: SparkSession, tables_dir: str, n: int = 5, seed: int = 17) -> DataFrame:
    """A small uniform random sample of raw metadata rows, repeatable for a seed."""
    return sample_rows(tables.metadata(spark, tables_dir), n, seed)


def metadata_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata ids linked through shared film keys, with each component's size.

    Ids and film keys form a bipartite graph (one link per row); each id
    gets the smallest id of its connected component, plus the number of
    distinct ids and film keys in that component.
    """
    from reelclean.operators.graph import bipartite_components

    links = (
        clean_metadata(spark, tables_dir)
        .where(F.col("id").isNotNull() & F.col("imdb_id").isNotNull())
        .select("id", "imdb_id")
        .distinct()
    )
    comp = bipartite_components(links, "id", "imdb_id")
    sizes = links.join(comp, "id").groupBy("component").agg(
        F.count_distinct("id").alias("ids"), F.count_distinct("imdb_id").alias("imdb_ids")
    )
    return comp.join(sizes, "component").select("id", "component", "ids", "imdb_ids")


# Columns that hold a list of dictionaries, or one dictionary, as a Python literal, and each one's code member.
NESTED_COLUMNS = {
    "genres": "id", "production_companies": "id", "production_countries": "iso_3166_1",
    "spoken_languages": "iso_639_1", "belongs_to_collection": "id",
}
COLLECTION_COLUMN = "belongs_to_collection"


def literal_entries(text: str | None, field: str) -> list[dict]:
    """``position, code, name`` of the dictionaries in a literal; one empty entry for any other text."""
    if text is None:
        return []
    unreadable = [{"position": None, "code": None, "name": None}]
    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return unreadable
    entries = [value] if field == COLLECTION_COLUMN else value
    if not isinstance(entries, list) or not all(isinstance(entry, dict) for entry in entries):
        return unreadable
    text_of = lambda member: None if member is None else str(member)
    return [
        {"position": at, "code": text_of(entry.get(NESTED_COLUMNS[field])), "name": text_of(entry.get("name"))}
        for at, entry in enumerate(entries)
    ]


def nested_values(cleaned: DataFrame) -> DataFrame:
    """One row per metadata row, nested column and dictionary in it."""
    cells = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("text")) for name in NESTED_COLUMNS])

    @F.pandas_udf("array<struct<position: int, code: string, name: string>>")
    def entries(texts: pd.Series, fields: pd.Series) -> pd.Series:
        return pd.Series([literal_entries(text, field) for text, field in zip(texts, fields)], dtype=object)

    return (
        cleaned.select(F.col("id").alias("kaggle_id"), F.inline(cells)).where(F.col("text").isNotNull())
        .select("kaggle_id", "field", F.inline(entries("text", "field")))
    )


def metadata_nested_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres, companies, countries, languages and collections of the metadata as rows."""
    return nested_values(clean_metadata(spark, tables_dir))
