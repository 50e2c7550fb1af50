"""Links without keys, held against the films whose keys are known."""

import random

import pytest
from pyspark.sql import functions as F

from reelclean.operators.linkage import learn_weights, link_rows
from reelclean.plans import catalog, linkage, metadata, tables
from reelclean.plans import film_rules as R


def judged(spark, folder):
    """Precision over the judged records' links, recall over judged records with an id, and the latter's number."""
    ids = metadata.clean_metadata(spark, folder).where("imdb_id IS NOT NULL").groupBy("imdb_id").agg(F.collect_set("id").alias("ids"))
    films = linkage.filter_by_keys(catalog.parse_pages(tables.pages(spark, folder)).records, any_of=R.DIRECTOR_KEYS, none_of=(R.SERIES_KEY,))
    keyed = films.select("page_seq", catalog.film_key(F.col("record")).alias("imdb_id")).where("imdb_id IS NOT NULL")
    rows = keyed.join(ids, "imdb_id", "left").where("ids IS NULL OR size(ids) < 2").join(
        linkage.film_record_linkage(spark, folder), "page_seq", "left"
    ).select("ids", "kaggle_id").collect()
    right = sum(bool(row["ids"]) and row["kaggle_id"] == row["ids"][0] for row in rows)
    with_id = sum(bool(row["ids"]) for row in rows)
    return right / max(sum(row["kaggle_id"] is not None for row in rows), 1), right / with_id, with_id


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_links_agree_with_known_keys(spark, data_dir, sf):
    precision, recall, with_id = judged(spark, f"{data_dir}/{sf}")
    assert with_id >= 100 and precision >= 0.95 and recall >= 0.85, (precision, recall, with_id)


def test_learns_how_often_true_pairs_agree():
    """Made-up pairs: true ones agree in the fields with chances 0.8 and 0.95, others with 0.1 and 0.02."""
    draw = random.Random(4)
    compared, by_chance = {}, {}
    for number in range(60_000):
        true = number < 5_000
        levels = tuple(int(draw.random() < chance) for chance in ((0.8, 0.95, 0.9) if true else (0.1, 0.02, 0.05)))
        compared[levels] = compared.get(levels, 0) + 1
        if not true:
            by_chance[levels] = by_chance.get(levels, 0) + 1
    prior, weights = learn_weights(compared, by_chance, 60_000, 3_000)
    assert 2.718281828 ** prior * 60_000 == pytest.approx(5_000, rel=0.1)
    assert [2.718281828 ** w[1] for w in weights] == pytest.approx([8, 47.5, 18], rel=0.15)


def test_equal_partners_share_the_probability(spark):
    left = spark.createDataFrame([(n, f"name {n}", n % 7) for n in range(200)] + [(900, None, 1)], "left_id int, name string, size int")
    right = spark.createDataFrame([(n, f"name {n}", n % 7) for n in range(200)] + [(500, "name 5", 5)], "right_id int, name string, size int")
    same = lambda column: lambda a, b: (a[column] == b[column]).cast("int")
    fields = {"name": same("name"), "size": same("size")}
    got = {row["left_id"]: row["right_id"] for row in link_rows(left, right, [["name"]], fields, 0.6).collect()}
    assert got == {n: n for n in range(200) if n != 5}
    assert link_rows(left.limit(0), right, [["name"]], fields).count() == 0
