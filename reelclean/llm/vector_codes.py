"""Compress vectors to a few bytes with learnt codebooks, exactly and repeatably.

A vector is cut into parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  Codebooks are learnt by repeated
assignment: every entry moves to the mean of its parts, rounded down.  All
components are whole numbers, so results don't depend on how rows are dealt.

The nearest entry is found with a geometric near-neighbour access tree over
the entries.  A node's split points keep the range of their distances to the
entries below every other split point.  With a query's distance to a split
point, ranges that it cannot reach rule out whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.session import checkpoint_root, table_path

PARTS, ENTRIES, ROUNDS = 4, 256, 4
SPLIT_POINTS = 12
BLOCK_ROWS = 4_096
# Distances are rounded by less than this share, so ranges widened by it never rule out too much.
MARGIN = 1e-9


def squares(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-numbered rows and entries, as long as they fit 64 bits."""
    largest = max(np.abs(rows).max(initial=0), np.abs(entries).max(initial=0))
    if 4.0 * float(largest) ** 2 * rows.shape[1] < 2**53:
        rows, entries = rows.astype(float), entries.astype(float)
        products = (rows**2).sum(1)[:, None] - 2 * (rows @ entries.T) + (entries**2).sum(1)
        return products.astype(np.int64)
    return np.stack([((rows - entry) ** 2).sum(1) for entry in entries], 1)


@dataclass
class Node:
    """Split points in ascending order; ``low`` and ``high`` bound their distances (rows) to each branch (columns)."""

    points: np.ndarray
    branches: list[Node]
    low: np.ndarray
    high: np.ndarray


def grow(entries: np.ndarray, members: np.ndarray) -> Node:
    """Take split points far from each other, and put every other entry below the nearest one."""
    points = [0]
    gap = squares(entries[members], entries[members[:1]])[:, 0]
    while len(points) < min(SPLIT_POINTS, len(members)):
        gap[points] = -1
        points.append(int(gap.argmax()))
        gap = np.minimum(gap, squares(entries[members], entries[members[points[-1:]]])[:, 0])
    rest, points = np.delete(members, points), np.sort(members[points])
    away = squares(entries[rest], entries[points])
    owner = away.argmin(1)
    below = [owner == branch for branch in np.unique(owner)]
    distance = np.sqrt(away)
    bounds = np.array([(distance[own].min(0), distance[own].max(0)) for own in below]).reshape(-1, 2, len(points))
    return Node(
        points, [grow(entries, rest[own]) for own in below],
        bounds[:, 0].T * (1 - MARGIN), bounds[:, 1].T * (1 + MARGIN),
    )


class Codebook:
    """Entries of one part with their tree."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.tree = grow(entries, np.arange(len(entries)))

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's nearest entry, the smallest of equally near ones, and the squared distance."""
        found = np.full(len(rows), len(self.entries))
        best = np.full(len(rows), np.iinfo(np.int64).max)

        def visit(node: Node, who: np.ndarray) -> None:
            away = squares(rows[who], self.entries[node.points])
            first = away.argmin(1)
            gap, number = away[np.arange(len(who)), first], node.points[first]
            better = (gap < best[who]) | ((gap == best[who]) & (number < found[who]))
            best[who[better]], found[who[better]] = gap[better], number[better]
            distance = np.sqrt(away)
            for branch, low, high in zip(node.branches, node.low.T, node.high.T, strict=True):
                reach = np.sqrt(best[who])[:, None] * (1 + MARGIN)
                near = who[((distance - reach <= high) & (distance + reach >= low)).all(1)]
                if len(near):
                    visit(branch, near)

        for start in range(0, len(rows), BLOCK_ROWS):
            visit(self.tree, np.arange(start, min(start + BLOCK_ROWS, len(rows))))
        return found, best


def in_parts(column: pa.Array, parts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors fill ``parts`` times ``width`` places, and those as ``row, part, position``.

    A length that is no multiple of ``parts`` is filled up with zeros.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    fits = (sizes > 0) & (-(-sizes // parts) == width)
    rows = np.zeros((int(fits.sum()), parts * width), np.int64)
    rows[np.arange(parts * width) < sizes[fits][:, None]] = column.filter(pa.array(fits)).flatten()
    return fits, rows.reshape(len(rows), parts, width)


def learn_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> np.ndarray:
    """Codebooks as ``part, entry, position``, learnt from every row of ``id, vector array<long>``.

    They start as the vectors of the rows with the smallest ids.  Only sums per
    entry leave the tasks, so what reaches the driver depends on the codebooks'
    size alone.  Empty vectors and those of another length than the first take
    no part; a table without vectors has no entries.
    """
    first = vectors.where(F.size("vector") > 0).orderBy("id", "vector").limit(entries).select("vector").toPandas()
    width = -(-len(first["vector"].iloc[0]) // parts) if len(first) else 0
    books = in_parts(pa.array(first["vector"], pa.list_(pa.int64())), parts, width)[1].transpose(1, 0, 2)
    if not width:
        return books
    for _ in range(rounds):
        trees = [Codebook(book) for book in books]

        def add_up(batches: Iterator[pa.RecordBatch], trees=trees, books=books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # the last column counts
            for batch in batches:
                rows = np.pad(in_parts(batch.column(0), parts, width)[1], ((0, 0), (0, 0), (0, 1)), constant_values=1)
                for part, tree in enumerate(trees):
                    np.add.at(sums[part], tree.nearest(rows[:, part, :-1])[0], rows[:, part])
            place = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.flat[place])], names=["place", "total"])

        totals = (
            vectors.select("vector").mapInArrow(add_up, "place long, total long")
            .groupBy("place").agg(F.sum("total").alias("total")).toPandas()
        )
        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        sums.flat[totals["place"].to_numpy()] = totals["total"]
        used = sums[:, :, -1:]
        books = np.where(used > 0, sums[:, :, :-1] // np.maximum(used, 1), books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Add to ``id, vector array<long>`` a ``code`` of one byte a part and the squared ``error``; drop the vector.

    Both are null for vectors whose length doesn't match the codebooks.
    """
    parts, entries, width = books.shape
    trees = [Codebook(book) for book in books] if entries else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, rows = in_parts(batch.column(1), parts, width)
            codes, errors = np.zeros((len(fits), parts), np.uint8), np.zeros(len(fits), np.int64)
            for part, tree in enumerate(trees):
                codes[fits, part], error = tree.nearest(rows[:, part])
                errors[fits] += error
            packed = pa.array([bytes(code) if fit else None for code, fit in zip(codes, fits)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), packed, pa.array(errors, mask=~fits)], names=["id", "code", "error"]
            )

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInArrow(encode, f"id {kind}, code binary, error long")


def embedding_codes(spark: SparkSession, tables_dir: str, scale: int = 1024) -> DataFrame:
    """Code and error of every embedding in steps of 1/1024, the error of its label, and a digest of the codebooks."""
    checkpoint_root(spark)
    rows = spark.read.parquet(table_path(tables_dir, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    # The label is carried beside the id, so repeated ids keep their own.
    vectors = rows.where(finite).select(F.struct("vec_id", "label").alias("id"), whole.alias("vector"))
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = encode_vectors(vectors, books).select("id.*", "code", "error").checkpoint()
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
