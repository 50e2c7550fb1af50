"""Catalog jobs: scraped infobox records to one typed row per film key.

The pipeline is: parse each record as a JSON object (quarantining the rest),
keep film records, fold alternative titles, merge alias keys, extract the
film key, keep the first record per key in page order, and parse money,
dates and running times.  Reports on the same records (key usage, sparse
fields, unkeyed and duplicated films, type problems, parse coverage) are
built from the same steps so they always agree with the cleaned table.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelclean.functions import text
from reelclean.functions.variants import (
    is_array,
    is_string,
    variant_kind,
    variant_scalar_text,
    variant_string,
    variant_string_list,
    variant_text,
)
from reelclean.operators.records import (
    alias_source,
    alias_value,
    column_names,
    filter_by_keys,
    fold_keys,
    key_presence,
    records_to_columns,
    rename_aliases,
)
from reelclean.operators.rows import keep_first, last_rows, slice_rows
from reelclean.plans import film_rules as R
from reelclean.plans import tables
from reelclean.session import checkpoint_root
from reelclean.sources import store
from reelclean.sources.records import ParsedRecords, parse_records, record_keys


CATALOG_DATABASE = "film_catalog"

# ---------------------------------------------------------------- building blocks


def parse_pages(pages: DataFrame, keep_text: bool = False) -> ParsedRecords:
    """Parse ``record`` text; the quarantine holds ``page_seq`` and the raw text."""
    return parse_records(pages, "record", "page_seq", keep_text=keep_text)


def film_records(records: DataFrame) -> DataFrame:
    """Keep film records: a director key, a link, and no episode count."""
    return filter_by_keys(
        records, any_of=R.DIRECTOR_KEYS, all_of=(R.LINK_KEY,), none_of=(R.SERIES_KEY,)
    )


def canonical(record: Column, target: str) -> Column:
    """Value (variant) of a canonical field after alias renaming."""
    return alias_value(record, R.ALIASES.get(target, (target,)))


def raw(record: Column, key: str) -> Column:
    return F.element_at(record, F.lit(key))


def film_key(record: Column) -> Column:
    """The film key taken from the record's link, or null."""
    return text.extract_key(variant_string(raw(record, R.LINK_KEY)))


def keyed_films_from(pages: DataFrame, keep_text: bool = False) -> DataFrame:
    """Film records with ``imdb_id``, before deduplication."""
    parsed = parse_pages(pages, keep_text=keep_text)
    films = film_records(parsed.records)
    return films.withColumn("imdb_id", film_key(F.col("record")))


def keyed_films(spark: SparkSession, tables_dir: str, keep_text: bool = False) -> DataFrame:
    return keyed_films_from(tables.pages(spark, tables_dir), keep_text=keep_text)


def kept_films_from(pages: DataFrame) -> DataFrame:
    """The first film record per ``imdb_id`` in page order (null keys are one group)."""
    return keep_first(keyed_films_from(pages), ["imdb_id"], ["page_seq"])


def kept_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_films_from(tables.pages(spark, tables_dir))


def box_office_text(record: Column) -> Column:
    return text.money_text(variant_text(raw(record, R.BOX_OFFICE_KEY)), text.RANGE_BOX_OFFICE)


def budget_text(record: Column, citations: bool = False) -> Column:
    return text.money_text(
        variant_text(raw(record, R.BUDGET_KEY)), text.RANGE_BUDGET, citations=citations
    )


def release_text(record: Column) -> Column:
    return variant_text(canonical(record, R.RELEASE_KEY))


def running_text(record: Column) -> Column:
    return variant_text(canonical(record, R.RUNNING_TIME_KEY))


def alt_titles(record: Column) -> Column:
    """Map of present alternative-title keys to their text; null when none."""
    _, folded = fold_keys(record, R.ALT_TITLE_KEYS)
    return F.transform_values(
        folded, lambda k, v: F.coalesce(variant_text(v), variant_scalar_text(v))
    )


def clean_films(films: DataFrame) -> DataFrame:
    """Typed catalog columns for film records that already carry ``imdb_id``.

    Two projections: the first pulls each field out of the record map once
    (text and list columns), the second parses the texts.  Keeping them
    apart lets each regular expression read a plain string column instead
    of re-evaluating the map lookups inside every match.
    """
    m = F.col("record")
    fields = films.select(
        "imdb_id",
        "page_seq",
        variant_string(raw(m, "title")).alias("title"),
        variant_string(raw(m, "url")).alias("url"),
        variant_string(raw(m, R.LINK_KEY)).alias("imdb_link"),
        *[
            variant_string_list(canonical(m, key)).alias(name)
            for name, key in R.LIST_FIELDS.items()
        ],
        box_office_text(m).alias("_box_office"),
        budget_text(m).alias("_budget"),
        release_text(m).alias("_release"),
        running_text(m).alias("_running"),
        alt_titles(m).alias("alt_titles"),
    )
    return fields.select(
        "imdb_id",
        "page_seq",
        "title",
        "url",
        "imdb_link",
        *R.LIST_FIELDS.keys(),
        text.parse_money(F.col("_box_office"))["amount"].alias("box_office"),
        text.parse_money(F.col("_budget"))["amount"].alias("budget"),
        text.parse_release_date(F.col("_release"))["release_date"].alias("release_date"),
        text.parse_running_time(F.col("_running"))["minutes"].alias("running_time"),
        "alt_titles",
    )


def clean_catalog_from(pages: DataFrame) -> DataFrame:
    """The cleaned catalog built from a pages table."""
    return clean_films(kept_films_from(pages))


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_catalog_from(tables.pages(spark, tables_dir))


# ---------------------------------------------------------------- registered jobs


def catalog_records_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records with their key count and sorted key names."""
    parsed = parse_pages(tables.pages(spark, tables_dir))
    keys = record_keys(F.col("record"))
    return parsed.records.select(
        "page_seq", F.size(keys).cast("int").alias("n_keys"), keys.alias("keys")
    )


def catalog_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that are not one JSON object: ``page_seq`` and the original text."""
    return parse_pages(tables.pages(spark, tables_dir)).quarantine


def alias_key_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each film record, the raw key that supplies each canonical field."""
    parsed = parse_pages(tables.pages(spark, tables_dir))
    m = F.col("record")
    return film_records(parsed.records).select(
        "page_seq",
        *[
            alias_source(m, R.ALIASES[target]).alias(name)
            for target, name in R.ALIAS_REPORT_NAMES.items()
        ],
    )


def catalog_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per film key, first record in page order."""
    return clean_catalog(spark, tables_dir)


def _parse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_pages(tables.pages(spark, tables_dir))
    return film_records(parsed.records)


def box_office_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box office text of every film record as a dollar amount and its form."""
    p = text.parse_money(box_office_text(F.col("record")))
    return _parse_rows(spark, tables_dir).select("page_seq", p["amount"].alias("amount"), p["form"].alias("form"))


def budget_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget text of every film record as a dollar amount (upper bound of ranges)."""
    p = text.parse_money(budget_text(F.col("record")))
    return _parse_rows(spark, tables_dir).select("page_seq", p["amount"].alias("amount"), p["form"].alias("form"))


def budget_parse_no_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget parsing with footnote marks such as ``[1]`` removed first."""
    p = text.parse_money(budget_text(F.col("record"), citations=True))
    return _parse_rows(spark, tables_dir).select("page_seq", p["amount"].alias("amount"), p["form"].alias("form"))


def release_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First of four date forms in the release-date text, as a date and its form."""
    p = text.parse_release_date(release_text(F.col("record")))
    return _parse_rows(spark, tables_dir).select(
        "page_seq", p["release_date"].alias("release_date"), p["form"].alias("form")
    )


def running_time_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running-time text in minutes, from hours-and-minutes or minutes forms."""
    p = text.parse_running_time(running_text(F.col("record")))
    return _parse_rows(spark, tables_dir).select(
        "page_seq", p["minutes"].alias("minutes"), p["form"].alias("form")
    )


def catalog_key_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-level key with how often it is present, null or a list."""
    parsed = parse_pages(tables.pages(spark, tables_dir))
    return key_presence(parsed.records)


def field_cells(kept: DataFrame) -> DataFrame:
    """``(page_seq, field, value)`` for every field present in a record; JSON null gives null.

    Fields are the keys after renaming, ``imdb_id`` and ``alt_titles``; one
    pass over the records.
    """
    rest, folded = fold_keys(F.col("record"), R.ALT_TITLE_KEYS)
    titles = F.concat(
        F.lit("{"),
        F.array_join(
            F.filter(
                F.array(*[
                    F.when(F.map_contains_key(folded, F.lit(key)),
                           F.concat(F.lit(json.dumps(key, ensure_ascii=False) + ":"), F.to_json(F.element_at(folded, F.lit(key)))))
                    for key in R.ALT_TITLE_KEYS
                ]),
                lambda cell: cell.isNotNull(),
            ),
            ",",
        ),
        F.lit("}"),
    )
    texts = F.transform_values(rename_aliases(rest, R.ALIASES), lambda key, value: variant_scalar_text(value))
    derived = F.create_map(
        F.lit("imdb_id"), F.col("imdb_id"), F.lit("alt_titles"), F.when(folded.isNotNull(), titles)
    )
    return kept.select("page_seq", F.explode(F.map_concat(texts, derived)).alias("field", "value"))


def field_fill(cells: DataFrame) -> DataFrame:
    """Per field: rows, missing cells, and whether under 90% of the rows miss it."""
    # Every record has an imdb_id cell, filled or not, so its cells count the records.
    counts = cells.groupBy("field").agg(F.count("value").alias("filled"), F.count(F.lit(1)).alias("cells"))
    rows = F.max(F.when(F.col("field") == "imdb_id", F.col("cells"))).over(Window.partitionBy())
    return (
        counts.withColumn("rows", rows)
        .where((F.col("filled") > 0) | ~F.col("field").isin("imdb_id", "alt_titles"))
        .select(
            "field", "rows", (F.col("rows") - F.col("filled")).alias("missing"),
            (F.col("rows") - F.col("filled") < F.col("rows") * F.lit(0.9)).alias("kept"),
        )
    )


def sparse_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field after renaming and deduplication: rows, missing, and the 90% rule."""
    return field_fill(field_cells(kept_films(spark, tables_dir)))


def catalog_drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the deduplicated records with only the fields that the 90% rule keeps; return the filled cells.

    The table has a column per kept field; its metadata holds the field's name
    as written.
    """
    checkpoint_root(spark)
    cells = field_cells(kept_films(spark, tables_dir)).checkpoint()
    fields = [row["field"] for row in field_fill(cells).where("kept").orderBy("field").collect()]
    names = column_names(["page_seq", *fields])[1:]
    records = cells.groupBy("page_seq").agg(F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("cells"))
    table = f"{CATALOG_DATABASE}.records"
    store.replace_rows(
        records.select("page_seq", *[F.col("cells")[field].alias(name) for field, name in zip(fields, names)]), table
    )
    pairs = [F.struct(F.lit(field).alias("field"), F.col(f"`{name}`").alias("value")) for field, name in zip(fields, names)]
    stored = spark.table(table)
    if not pairs:
        return cells.limit(0)
    return stored.select("page_seq", F.inline(F.array(*pairs))).where("value IS NOT NULL")


def catalog_unkeyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film records whose link yields no film key."""
    films = keyed_films(spark, tables_dir)
    m = F.col("record")
    return films.where(F.col("imdb_id").isNull()).select(
        "page_seq",
        variant_string(raw(m, "title")).alias("title"),
        variant_string(raw(m, R.LINK_KEY)).alias("imdb_link"),
    )


def catalog_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Film keys held by several records, with the kept record and the discarded count."""
    films = keyed_films(spark, tables_dir, keep_text=True)
    return (
        films.groupBy("imdb_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("page_seq").alias("kept_page_seq"),
            (F.min("record_text") == F.max("record_text")).alias("identical"),
        )
        .where(F.col("records") >= 2)
        .select(
            "imdb_id", "records", "kept_page_seq", (F.col("records") - 1).alias("dropped"), "identical"
        )
    )


TYPED_TEXT_FIELDS = (
    ("Box office", R.BOX_OFFICE_KEY, False),
    ("Budget", R.BUDGET_KEY, False),
    ("Language", R.LANGUAGE_KEY, False),
    ("Release date", R.RELEASE_KEY, True),
    ("Running time", R.RUNNING_TIME_KEY, True),
)


def catalog_type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text fields of film records that hold lists, numbers, objects or booleans."""
    m = F.col("record")
    cells = F.array(
        *[
            F.struct(
                F.lit(label).alias("field"),
                (canonical(m, key) if aliased else raw(m, key)).alias("value"),
            )
            for label, key, aliased in TYPED_TEXT_FIELDS
        ]
    )
    exploded = _parse_rows(spark, tables_dir).select("page_seq", F.inline(cells))
    kind = variant_kind(F.col("value"))
    return exploded.where(kind.isin("array", "number", "object", "boolean")).select(
        "page_seq",
        "field",
        kind.alias("value_type"),
        F.when(kind == "array", F.size(F.try_variant_get("value", "$", "array<variant>")))
        .cast("int")
        .alias("n_elements"),
    )


def money_pattern_residue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money texts that neither amount form matches, after range collapse."""
    m = F.col("record")
    cells = F.array(
        F.struct(F.lit("Box office").alias("field"), box_office_text(m).alias("value")),
        F.struct(F.lit("Budget").alias("field"), budget_text(m).alias("value")),
    )
    exploded = _parse_rows(spark, tables_dir).select("page_seq", F.inline(cells))
    return exploded.where(
        F.col("value").isNotNull() & ~text.has_money_form(F.col("value"))
    ).select("page_seq", "field", "value")


def running_time_residue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running-time texts that are not just minutes, with the parse form that still takes them."""
    value = running_text(F.col("record"))
    rows = _parse_rows(spark, tables_dir).select("page_seq", value.alias("value"))
    return rows.where(F.col("value").isNotNull() & ~F.col("value").rlike(r"(?iU)^[0-9]*\s*minutes\z")).select(
        "page_seq", "value", F.col("value").rlike(r"(?iU)^[0-9]*\s*m").alias("starts_as_minutes"),
        text.parse_running_time(F.col("value"))["form"].alias("form"),
    )


def first_box_office_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first box office text with a hyphen, before ranges are collapsed."""
    value = variant_text(raw(F.col("record"), R.BOX_OFFICE_KEY)).alias("value")
    rows = _parse_rows(spark, tables_dir).select("page_seq", value)
    return rows.where(F.col("value").contains("-")).orderBy("page_seq").limit(1)


def catalog_scrape_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that were added, removed or changed since the previous record of the same film."""
    order = Window.partitionBy("imdb_id").orderBy("page_seq")
    pairs = (
        keyed_films(spark, tables_dir).where(F.col("imdb_id").isNotNull())
        .select(
            "imdb_id", "page_seq", F.lag("page_seq").over(order).alias("previous_page_seq"),
            F.col("record").alias("new"), F.lag("record").over(order).alias("old"),
        )
        .where(F.col("previous_page_seq").isNotNull())
        .withColumn("key_name", F.explode(F.array_union(F.map_keys("new"), F.map_keys("old"))))
    )
    in_old, in_new = (F.map_contains_key(side, F.col("key_name")) for side in ("old", "new"))
    old, new = F.col("old")[F.col("key_name")], F.col("new")[F.col("key_name")]
    change = F.when(~in_old, "added").when(~in_new, "removed").when(F.to_json(old) != F.to_json(new), "changed")
    return pairs.select(
        "imdb_id", "page_seq", "previous_page_seq", "key_name", change.alias("change"),
        variant_scalar_text(old).alias("old_value"), variant_scalar_text(new).alias("new_value"),
    ).where(F.col("change").isNotNull())


def parse_form_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed field and form, how many string or list values it matched."""
    m = F.col("record")
    box = raw(m, R.BOX_OFFICE_KEY)
    bud = raw(m, R.BUDGET_KEY)
    rel = canonical(m, R.RELEASE_KEY)
    run = canonical(m, R.RUNNING_TIME_KEY)

    def textual(v: Column) -> Column:
        return is_string(v) | is_array(v)

    cells = F.array(
        F.struct(
            F.lit("box_office").alias("field"), textual(box).alias("ok"),
            text.parse_money(box_office_text(m))["form"].alias("form"),
        ),
        F.struct(
            F.lit("budget").alias("field"), textual(bud).alias("ok"),
            text.parse_money(budget_text(m))["form"].alias("form"),
        ),
        F.struct(
            F.lit("release_date").alias("field"), textual(rel).alias("ok"),
            text.parse_release_date(release_text(m))["form"].cast("string").alias("form"),
        ),
        F.struct(
            F.lit("running_time").alias("field"), textual(run).alias("ok"),
            text.parse_running_time(running_text(m))["form"].alias("form"),
        ),
    )
    exploded = _parse_rows(spark, tables_dir).select(F.inline(cells)).where("ok")
    return exploded.groupBy("field", F.coalesce("form", F.lit("none")).alias("form")).agg(
        F.count(F.lit(1)).alias("values")
    )


def catalog_record_slice(
    spark: SparkSession, tables_dir: str, start: int = 100, count: int = 20
) -> DataFrame:
    """Raw records at positions ``start`` to ``start + count - 1`` in page order."""
    return slice_rows(tables.pages(spark, tables_dir), ["page_seq"], start, count).select(
        "position", "page_seq", "record"
    )


def catalog_record_tail(spark: SparkSession, tables_dir: str, count: int = 5) -> DataFrame:
    """The last raw records in page order, with their positions."""
    return last_rows(tables.pages(spark, tables_dir), ["page_seq"], count).select("position", "page_seq", "record")


def film_alternative_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept film and alternative-title key."""
    kept = clean_catalog(spark, tables_dir)
    return kept.select(
        "imdb_id", "page_seq", F.explode("alt_titles").alias("title_key", "alt_title")
    )


def catalog_records_to_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records widened to one text column per distinct key, in first-seen order."""
    parsed = parse_pages(tables.pages(spark, tables_dir))
    return records_to_columns(parsed.records, "page_seq")
