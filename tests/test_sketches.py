"""Approximate jobs against exact answers, components against a brute-force union-find, model against a baseline."""

import math

from pyspark.sql import functions as F

from reelclean.operators.graph import bipartite_components, connected_components
from reelclean.plans import metadata, ratings, ratings_approx, tables


def test_distinct_raters_within_five_percent(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    approx = {r["movieId"]: r for r in ratings_approx.approx_distinct_raters(spark, d).collect()}
    exact = {r["movieId"]: r for r in ratings.film_rating_summary(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert approx[k]["ratings"] == e["ratings"]
        assert abs(approx[k]["approx_users"] - e["users"]) <= 0.05 * e["users"]


def test_monthly_users_within_five_percent(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    approx = {r["month"]: r["approx_users"] for r in ratings_approx.approx_monthly_active_users(spark, d).collect()}
    r = tables.ratings(spark, d)
    from reelclean.functions.time import utc_month
    exact = {x[0]: x[1] for x in r.groupBy(utc_month(F.col("timestamp"))).agg(F.count_distinct("userId")).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(approx[k] - e) <= 0.05 * e


def test_median_rank_error(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    med = {r["movieId"]: r["median_rating"] for r in ratings_approx.approx_film_rating_median(spark, d).collect()}
    vals = ratings.usable(tables.ratings(spark, d)).groupBy("movieId").agg(F.collect_list("rating").alias("v"))
    for row in vals.collect():
        v, n, m = row["v"], len(row["v"]), med[row["movieId"]]
        assert m in v
        assert sum(x < m for x in v) <= 0.51 * n and sum(x > m for x in v) <= 0.51 * n


def test_heavy_hitters_exact_band(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    got = {r["movieId"]: r["est_ratings"] for r in ratings_approx.heavy_hitter_films(spark, d).collect()}
    r = tables.ratings(spark, d).where(F.col("movieId").isNotNull())
    n = r.count()
    counts = {x[0]: x[1] for x in r.groupBy("movieId").count().collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got and abs(got[k] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert k not in got
    assert 17 in got


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(("id", a)), find(("key", b))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("id", a)), set()).add(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_components_match_union_find(spark):
    edges = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (6, "d"), (7, "e"), (8, "f"), (7, "f"), (9, "f")]
    df = spark.createDataFrame(edges, "id bigint, imdb_id string")
    got = {r["id"]: r["component"] for r in bipartite_components(df, "id", "imdb_id").collect()}
    assert got == _union_find(edges)


def test_long_chains_have_no_limit(spark):
    chain = spark.range(1000).selectExpr("(id * 389) % 1001 AS a", "((id + 1) * 389) % 1001 AS b")
    got = connected_components(chain, "a", "b").collect()
    assert len(got) == 1001 and {r["component"] for r in got} == {0}


def test_identity_components_on_tables(spark, data_dir):
    d = f"{data_dir}/odd"
    got = {r["id"]: r for r in metadata.metadata_identity_components(spark, d).collect()}
    links = [
        (r["id"], r["imdb_id"])
        for r in metadata.clean_metadata(spark, d).where("id is not null and imdb_id is not null").select("id", "imdb_id").distinct().collect()
    ]
    expected = _union_find(links)
    assert {k: v["component"] for k, v in got.items()} == expected
