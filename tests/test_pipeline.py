"""End to end on a small made-up film fixture written as the three input tables."""

import json

import pytest
from pyspark.sql import functions as F

from reelclean.plans import catalog, loads, metadata, ratings, reconcile, tables

# Made-up records for the test; keys vary the way scraped infoboxes do.
RECORDS = [
    {"title": "Alpha", "url": "u1", "imdb_link": "/title/tt0000001/", "Directed by": "D1",
     "Screenplay by": "W1", "Written by": "W2", "French": "Alphe", "Box office": "$2.5 million",
     "Budget": ["$1–2 million", "[3]"], "Release date": "March 14, 1999",
     "Running time": "1 hour 42 minutes", "Language": "English", "Country": "US",
     "Distributed by": "X", "Produced by": ["P1", "P2"], "Starring": ["S1", "S2"],
     "Cinematography": "C", "Edited by": "E", "Music by": "M", "Based on": "B",
     "Productioncompany ": "PC"},
    {"title": "Duplicate", "imdb_link": "/title/tt0000001/", "Director": "D9"},
    {"title": "Series", "imdb_link": "/title/tt0000002/", "Director": "D2", "No. of episodes": 8},
    {"title": "No director", "imdb_link": "/title/tt0000003/"},
    {"title": "Bad match", "imdb_link": "/title/tt0000004/", "Director": "D4", "Release date": "2005"},
    {"title": "Undated", "imdb_link": "/title/tt0000005/", "Director": "D5", "Running time": "90 min"},
    {"title": "Filtered", "imdb_link": "/title/tt0000006/", "Director": "D6"},
]
BROKEN = '{"title": "Cut off", "imdb_link": "/title/tt00'

META_ROWS = [
    dict(adult="False", video="False", id="10", imdb_id="tt0000001", title="Alpha (1999)", budget="0",
         revenue="0", runtime="0", popularity="1.5", release_date="1999-03-14"),
    dict(adult="False", video="False", id="40", imdb_id="tt0000004", title="Old", budget="5",
         revenue="5", runtime="80", popularity="0.5", release_date="1950-06-01"),
    dict(adult="False", video="False", id="50", imdb_id="tt0000005", title="Undated", budget="0",
         revenue="700", runtime=None, popularity="0.1", release_date="1950-06-01"),
    dict(adult="True", video="False", id="60", imdb_id="tt0000006", title="Filtered", budget="1",
         revenue="1", runtime="60", popularity="0.2", release_date="2001-01-01"),
    dict(adult="stray text", video=None, id="1997-08-20", imdb_id="0", title=None, budget="/x.jpg",
         revenue=None, runtime=None, popularity=None, release_date="1"),
]

RATINGS = [(1, 10, 4.0, 1000000000), (2, 10, 4.0, 1000000060), (3, 10, 0.5, 1000000120), (1, 99, 5.0, 1000000180)]


@pytest.fixture(scope="module")
def fixture_dir(spark, scratch):
    d = f"{scratch}/film_fixture"
    pages = [(i * 10, json.dumps(r, ensure_ascii=False)) for i, r in enumerate(RECORDS)] + [(99, BROKEN)]
    spark.createDataFrame(pages, "page_seq bigint, record string").write.mode("overwrite").parquet(f"{d}/film_pages.parquet")
    meta = [tuple(row.get(c) for c in tables.METADATA_COLUMNS) for row in META_ROWS]
    schema = ", ".join(f"{c} string" for c in tables.METADATA_COLUMNS)
    spark.createDataFrame(meta, schema).write.mode("overwrite").parquet(f"{d}/film_metadata.parquet")
    spark.createDataFrame(RATINGS, tables.RATINGS_SCHEMA).write.mode("overwrite").parquet(f"{d}/film_ratings.parquet")
    return d


def test_counts(spark, fixture_dir):
    assert catalog.catalog_clean(spark, fixture_dir).count() == 4
    assert catalog.catalog_quarantine(spark, fixture_dir).count() == 1
    assert metadata.metadata_clean(spark, fixture_dir).count() == 3
    assert reconcile.join_rows(spark, fixture_dir).count() == 3
    assert reconcile.films_reconcile(spark, fixture_dir).count() == 2
    assert reconcile.bad_match_rows(spark, fixture_dir).count() == 1


def test_enriched_values(spark, fixture_dir):
    df = ratings.film_rating_counts(spark, fixture_dir)
    rows = {r["kaggle_id"]: r for r in df.collect()}
    alpha, undated = rows[10], rows[50]
    assert alpha["title"] == "Alpha (1999)"
    assert (alpha["runtime"], alpha["budget"], alpha["revenue"]) == (102.0, 2000000.0, 2500000.0)
    assert alpha["director"] == ["D1"] and alpha["writers"] == ["W2"]
    assert (alpha["rating_0.5"], alpha["rating_4.0"], alpha["rating_5.0"]) == (1, 2, 0)
    assert (undated["runtime"], undated["budget"], undated["revenue"]) == (None, None, 700.0)
    assert undated["director"] == ["D5"] and undated["writers"] is None
    assert (undated["rating_0.5"], undated["rating_4.0"], undated["rating_5.0"]) == (0, 0, 0)
    assert df.columns[:31] == list(reconcile.R.MOVIES_COLUMNS)


def test_alias_report_and_alt_titles(spark, fixture_dir):
    keys = {r["page_seq"]: r for r in catalog.alias_key_merge(spark, fixture_dir).collect()}
    assert keys[0]["writer_key"] == "Written by"
    assert keys[0]["company_key"] == "Productioncompany "
    assert keys[10]["director_key"] == "Director"
    alt = catalog.film_alternative_titles(spark, fixture_dir).collect()
    assert [(r["title_key"], r["alt_title"]) for r in alt] == [("French", "Alphe")]


def test_reports_add_up(spark, fixture_dir):
    summary = reconcile.source_match_summary(spark, fixture_dir).first()
    assert summary["movies_rows"] == summary["joined_rows"] - summary["bad_matches"]
    assert (summary["catalog_rows"], summary["metadata_rows"], summary["joined_rows"]) == (4, 3, 3)
    dup = catalog.catalog_duplicate_keys(spark, fixture_dir).collect()
    assert [(r["imdb_id"], r["records"], r["kept_page_seq"], r["identical"]) for r in dup] == [("tt0000001", 2, 0, False)]
    rejects = metadata.metadata_row_rejects(spark, fixture_dir).collect()
    assert [r["adult"] for r in rejects] == ["stray text"]


def test_etl_run_twice(spark, fixture_dir):
    first = {r[0]: r[1] for r in loads.run_film_etl(spark, fixture_dir, database="fixture_store").collect()}
    second = {r[0]: r[1] for r in loads.run_film_etl(spark, fixture_dir, database="fixture_store").collect()}
    assert first == second == {"movies": 2, "ratings": 4}
    stored = spark.table("fixture_store.movies")
    assert dict(stored.dtypes)["director"] == "array<string>"


def test_etl_run_to_jdbc(spark, fixture_dir):
    url = "jdbc:derby:memory:films;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    for _ in range(2):
        report = {r[0]: r[1] for r in loads.run_film_etl(spark, fixture_dir, jdbc_url=url, jdbc_properties=props).collect()}
        assert report == {"movies": 2, "ratings": 4}
    back = spark.read.jdbc(url, "movies", properties=props)
    assert back.where(F.col("kaggle_id") == 10).first()["director"] == '["D1"]'


def test_missing_input_raises(spark, scratch):
    with pytest.raises(Exception):
        loads.run_film_etl(spark, f"{scratch}/no_such_folder", database="fixture_store")
