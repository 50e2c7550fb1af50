"""Exact search for the vectors with the largest inner products, by ball trees.

Vectors are dealt over shards by a hash of their ids, and each shard gets a
ball tree.  A ball's centre and radius bound the inner product of everything
inside, so whole branches are skipped that cannot reach a query's current
k-th score.  Every query first searches one shard; the k-th score found there
is then shared with all other shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelclean.session import checkpoint_root, table_path

SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 4_096, 8_192, 64
LOWEST = -(2**62)


@dataclass
class Ball:
    """Rows ``start`` to ``end`` of the ordered vectors lie within ``radius`` of ``centre``."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    inside: tuple[Ball, Ball] | None = None


def build(vectors: np.ndarray, order: np.ndarray, start: int, end: int) -> Ball:
    """Split at the median along the line between two far points until few rows are left."""
    rows = vectors[order[start:end]]
    centre = rows.mean(0)
    distance = np.linalg.norm(rows - centre, axis=1)
    ball = Ball(start, end, centre, float(distance.max()))
    if end - start > LEAF_ROWS and ball.radius > 0:
        far = rows[distance.argmax()]
        other = rows[np.linalg.norm(rows - far, axis=1).argmax()]
        order[start:end] = order[start:end][np.argsort(rows @ (other - far), kind="stable")]
        middle = (start + end) // 2
        ball.inside = build(vectors, order, start, middle), build(vectors, order, middle, end)
    return ball


class Search:
    """Best matches of many queries in one shard, searched together."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 floors: np.ndarray, k: int) -> None:
        order = np.arange(len(ids))
        self.tree = build(vectors.astype(float), order, 0, len(ids))
        self.ids, self.vectors = ids[order], vectors[order]
        self.query_ids, self.queries, self.floors, self.k = query_ids, queries, floors, k
        self.lengths = np.linalg.norm(queries.astype(float), axis=1)
        self.scores = np.full((len(queries), k), LOWEST)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        largest = max(np.abs(vectors).max(initial=0), np.abs(queries).max(initial=0))
        # Floating-point products are exact up to 2**53 and much faster.
        if float(largest) ** 2 * vectors.shape[1] < 2**53:
            self.vectors, self.queries = self.vectors.astype(float), queries.astype(float)

    def bound(self, ball: Ball, who: np.ndarray) -> np.ndarray:
        """No vector in the ball has a larger inner product with these queries."""
        product = self.queries[who].astype(float) @ ball.centre + self.lengths[who] * ball.radius
        return product + 1 + 1e-9 * np.abs(product)

    def visit(self, ball: Ball, who: np.ndarray) -> None:
        """Search a ball for the queries that it may still serve, the more promising half first."""
        worst = np.maximum(self.scores[who, -1], self.floors[who])
        who = who[self.bound(ball, who) >= worst]
        if not len(who):
            return
        if ball.inside is None:
            self.scan(ball, who)
            return
        left, right = ball.inside
        left_first = self.bound(left, who) >= self.bound(right, who)
        self.visit(left, who[left_first])
        self.visit(right, who)
        self.visit(left, who[~left_first])

    def scan(self, ball: Ball, who: np.ndarray) -> None:
        ids = self.ids[ball.start : ball.end]
        scores = (self.queries[who] @ self.vectors[ball.start : ball.end].T).astype(np.int64)
        scores[self.query_ids[who][:, None] == ids] = LOWEST
        better = (scores >= np.maximum(self.scores[who, -1], self.floors[who])[:, None]).any(1)
        who, scores = who[better], scores[better]
        scores = np.hstack([self.scores[who], scores])
        found = np.hstack([self.found[who], np.broadcast_to(ids, (len(who), len(ids)))])
        best = np.lexsort((found, -scores))[:, : self.k]
        self.scores[who] = np.take_along_axis(scores, best, 1)
        self.found[who] = np.take_along_axis(found, best, 1)

    def matches(self) -> pd.DataFrame:
        self.visit(self.tree, np.arange(len(self.queries)))
        query, place = np.nonzero(self.scores > LOWEST)
        return pd.DataFrame({
            "query_id": self.query_ids[query], "id": self.found[query, place], "score": self.scores[query, place]
        })


def search_shards(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Best ``k`` of every shard for the queries sent there; both sides carry ``shard``, ``block`` and ``size``."""

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)
        return Search(
            rows["id"].to_numpy(), np.stack(rows["vector"]), asked["id"].to_numpy(), np.stack(asked["vector"]),
            asked["floor"].to_numpy(), k,
        ).matches()

    keys = ["shard", "block", "size"]
    # Queries may come from the vectors themselves; new names keep the two sides apart.
    queries = queries.select([F.col(name).alias(name) for name in queries.columns])
    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        search, "query_id long, id long, score long"
    )


def best_of(matches: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products.

    Both inputs have ``id long`` and ``vector array<long>``; a vector never
    matches a query with its own id, and only vectors of equal length are
    compared.  Equal rows count once.  Returns ``query_id``, ``rank`` from 1,
    ``id`` and ``score``; fewer than ``k`` rows where there are fewer vectors,
    none for an empty table.  Rows with a null id or vector take no part.
    """
    checkpoint_root(vectors.sparkSession)
    usable = lambda rows: rows.select("id", "vector", F.size("vector").alias("size")).dropna().distinct()
    vectors, queries = usable(vectors).checkpoint(), usable(queries).checkpoint()
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    spread = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int"))
    home = F.pmod(F.xxhash64("id"), F.lit(shards))
    first = search_shards(
        spread, queries.withColumn("shard", home).withColumn("floor", F.lit(LOWEST)), k
    ).checkpoint()
    # The k-th score at home holds everywhere; fewer than k matches there give no floor.
    floors = (
        first.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n"))
        .where(F.col("n") >= k).select(F.col("query_id").alias("id"), "floor")
    )
    others = (
        queries.join(floors, "id", "left").fillna(LOWEST, "floor")
        .withColumn("home", home)
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
        .where("shard != home").drop("home")
    )
    return best_of(first.union(search_shards(spread, others, k)), k)


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The 5 best matches among all embeddings for every fiftieth one, on components in steps of 1/256."""
    rows = spark.read.parquet(table_path(tables_dir, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return top_products(vectors, vectors.where(F.col("id") % 50 == 0), k).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score"
    )
