"""Near-duplicate documents by DartMinHash on weighted word shingles.

A text is a weighted set of 5-word shingles, each weighing as much as it
occurs.  Hashed darts fall on the strip of every shingle, whose height is its
weight, at rising ranks.  A text keeps darts up to a rank that makes about
``k log k + 2 k`` of them however long it is, deals them over ``k``
coordinates and keeps the earliest dart of each.  Two texts agree in a
coordinate with a probability equal to their weighted Jaccard similarity.

Bands of coordinates give candidates.  They are short enough that two texts with a
similarity of 0.8 share none of them only once in about seven million pairs.
Within a band, texts are first linked to the smallest one, their hub, and every link
is checked on the full shingle sets.  Where one fails, all texts of the hub are compared
with each other, once for all its bands.  Connected components of the similar pairs are
the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelclean.operators.graph import connected_components
from reelclean.session import checkpoint_root, table_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 30, 4
COORDINATES = BANDS * BAND_ROWS
DARTS = COORDINATES * (np.log(COORDINATES) + 2)
BATCH_ROWS = 500
TILE_TEXTS, TILE_BYTES, CHUNK_CELLS = 1_024, 1 << 25, 1 << 22


def mix(value: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    spread = np.asarray(salt, np.uint64).reshape(-1) * np.uint64(0x9E3779B97F4A7C15)
    value = (value ^ spread) * np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(31)
    value *= np.uint64(0x94D049BB133111EB)
    value ^= value >> np.uint64(29)
    return value


def strips(text: str | None) -> np.ndarray:
    """Sorted 64-bit ids of the unit strips of a text: one for each occurrence of a shingle."""
    words = (text or "").encode().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - SHINGLE_WORDS + 1, 1)
    shingles = np.zeros(count, np.uint64)
    for at in range(min(SHINGLE_WORDS, len(words))):
        shingles = mix(shingles, 1) + hashes[at : at + count]
    shingles.sort()
    starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
    occurrence = np.arange(count) - np.repeat(starts, np.diff(np.r_[starts, count]))
    return np.sort(mix(shingles, occurrence.astype(np.uint64)))


def signatures(texts: list[np.ndarray]) -> np.ndarray:
    """Earliest dart of every coordinate for each text; all texts need at least one strip."""
    result = np.zeros((len(texts), COORDINATES), np.uint64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    highest = DARTS / sizes
    waiting = np.arange(len(texts))
    while len(waiting):
        strip = np.concatenate([texts[at] for at in waiting.tolist()])
        owner = np.repeat(np.arange(len(waiting)), sizes[waiting])
        rank, turn = np.zeros(len(strip)), 0
        cells, ranks, darts = [], [], []
        while len(strip):
            turn += 1
            dart = mix(strip, turn)
            rank = rank - np.log((dart >> np.uint64(11)).astype(float) * 2.0**-53 + 2.0**-54)
            inside = rank <= highest[waiting[owner]]
            strip, owner, rank, dart = strip[inside], owner[inside], rank[inside], mix(dart[inside], 3)
            cells.append(owner * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64))
            ranks.append(rank)
            darts.append(dart)
        cell, rank, dart = np.concatenate(cells), np.concatenate(ranks), np.concatenate(darts)
        order = np.lexsort((rank, cell))
        cell = cell[order]
        first = np.r_[True, cell[1:] != cell[:-1]] if len(cell) else np.zeros(0, bool)
        found = np.zeros((len(waiting), COORDINATES), np.uint64)
        found.flat[cell[first]] = dart[order][first]
        full = np.bincount(cell[first] // COORDINATES, minlength=len(waiting)) == COORDINATES
        result[waiting[full]] = found[full]
        # A text with an empty coordinate throws more darts; the earlier ones stay the same.
        waiting = waiting[~full]
        highest[waiting] *= 2
    return result


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash for each band of coordinates."""
    parts = signature.reshape(len(signature), BANDS, BAND_ROWS)
    result = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2]).copy()
    for at in range(BAND_ROWS):
        result = mix(result, 5) + parts[:, :, at]
    return result.view(np.int64)


def sketch(texts: DataFrame) -> DataFrame:
    """``(key, bands)`` for rows of ``(key, text)``; no bands for a text without words."""

    def convert(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                rows = [strips(text) for text in part.column(1).to_pylist()]
                worded = [at for at, row in enumerate(rows) if len(row)]
                hashes = bands(signatures([rows[at] for at in worded])) if worded else np.zeros((0, BANDS), np.int64)
                sizes = np.zeros(len(rows), np.int32)
                sizes[worded] = BANDS
                offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
                column = pa.ListArray.from_arrays(offsets, hashes.ravel())
                yield pa.RecordBatch.from_arrays([part.column(0), column], names=["key", "bands"])

    return texts.mapInArrow(convert, "key binary, bands array<long>")


def candidate_links(sketches: DataFrame) -> DataFrame:
    """``(a, b)``: every text with the smallest text, ``b``, of each band that it shares."""
    # A running minimum needs one shuffle and never holds a whole band.
    in_band = Window.partitionBy("band").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    members = sketches.select("key", F.explode("bands").alias("band"))
    return (
        members.select(F.col("key").alias("a"), F.first("key").over(in_band).alias("b"))
        .where("a != b").distinct()
    )


def shingle_sets(texts: DataFrame, chosen: DataFrame, links: DataFrame) -> DataFrame:
    """``(key, strips)`` for every text that has a link.

    ``chosen`` names one row of ``texts`` for each key by its ``mark``.  Joining
    on both spreads the copies of a common text over all tasks.
    """

    def shingle(batches):
        for batch in batches:
            rows = [strips(text).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["key", "strips"])

    linked = links.select(F.col("a").alias("key")).union(links.select("b")).distinct()
    wanted = chosen.join(linked, "key", "left_semi")
    return (
        texts.join(wanted, ["key", "mark"], "left_semi").select("key", "text")
        .mapInArrow(shingle, "key binary, strips binary").dropDuplicates(["key"])
    )


def similar_links(links: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links whose texts have at least the given weighted Jaccard similarity."""

    def compare(batches):
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                both = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(both >= similarity * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(kept))

    left = sets.select(F.col("key").alias("a"), F.col("strips").alias("left"))
    right = sets.select(F.col("key").alias("b"), F.col("strips").alias("right"))
    return links.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        compare, "a binary, b binary"
    )


def spanning_links(texts: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Compare every pair of texts; enough of the similar pairs to connect all that they connect."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    _, column, uses = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(texts)), sizes), uses > 1
    row, column = row[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both, width = np.zeros((len(texts), len(texts)), np.float32), max(CHUNK_CELLS // len(texts), 1)
    for start in range(0, int(common.sum()), width):
        low, high = np.searchsorted(column, [start, start + width])
        cells = np.zeros((len(texts), min(width, int(common.sum()) - start)), np.float32)
        cells[row[low:high], column[low:high] - start] = 1
        both += cells @ cells.T
    alike = both >= similarity * (sizes[:, None] + sizes - both)
    links, waiting = [], np.ones(len(texts), bool)
    for first in range(len(texts)):
        reached = [first] if waiting[first] else []
        waiting[first] = False
        for text in reached:
            found = np.flatnonzero(alike[text] & waiting).tolist()
            waiting[found] = False
            reached += found
            links += [(text, other) for other in found]
    return links


def dealt_around_hubs(links: DataFrame, similar: DataFrame, sizes: DataFrame) -> DataFrame:
    """``(hub, key, low, high)``: the texts to compare around each hub that some text is not similar to.

    Many texts are dealt over tiles, and every two tiles meet in one group, ``low`` and ``high``.
    """
    crowded = links.groupBy("b").agg(F.count("*").alias("n")).where("n > 1")
    hubs = links.join(similar, ["a", "b"], "left_anti").select("b").distinct().join(crowded, "b", "left_semi").checkpoint()
    around = links.join(hubs, "b", "left_semi").select(F.col("b").alias("hub"), F.col("a").alias("key"))
    members = around.union(hubs.select("b", "b")).join(sizes, "key")
    needed = F.greatest(F.count("*") / TILE_TEXTS, F.sum("size") / TILE_BYTES)
    tiles = members.groupBy("hub").agg(F.ceil(needed).cast("int").alias("tiles"))
    own, other = F.pmod(F.xxhash64("key"), F.col("tiles")).cast("int"), F.col("other")
    return (
        members.drop("size").join(tiles, "hub")
        .select("hub", "key", "tiles", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .where((F.col("own") != other) | (F.col("tiles") == 1))
        .select("hub", "key", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"))
    )


def links_around_hubs(links: DataFrame, similar: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between texts with the same hub where some text is not similar to it.

    Such texts may still be similar to each other, so all pairs around the hub are compared.
    """

    def compare(group: pa.Table) -> pa.Table:
        keys = group.column("key").to_pylist()
        texts = [np.frombuffer(row, np.uint64) for row in group.column("strips").to_pylist()]
        links = spanning_links(texts, similarity)
        return pa.table(
            {"a": pa.array([keys[a] for a, _ in links], pa.binary()), "b": pa.array([keys[b] for _, b in links], pa.binary())}
        )

    dealt = dealt_around_hubs(links, similar, sets.select("key", F.octet_length("strips").alias("size")))
    return dealt.join(sets, "key").groupBy("hub", "low", "high").applyInArrow(compare, "a binary, b binary").distinct()


def group_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """Group documents that repeat each other exactly or nearly.

    Returns one row per input row: the id column, ``text_key`` (a digest of
    the text), ``class_id`` (the smallest id in the group) and ``class_key``
    (the digest of that document's text).  Texts without words, null ones
    included, are nobody's copies, and their ``class_id`` is their own id.
    Texts of fewer than five words are one shingle, so they match exactly or
    not at all.  Further input columns are not carried.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(
        F.col(id_column).alias("id"), F.unhex(F.md5(F.coalesce(text_column, F.lit("")))).alias("key"),
        F.xxhash64(F.col(id_column)).alias("mark"), F.col(text_column).alias("text"),
    )
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    members = texts.select("id", "key", "mark", worded.alias("worded")).checkpoint()
    chosen = members.where("worded").groupBy("key").agg(F.min("mark").alias("mark"), F.min("id").alias("id")).checkpoint()

    sketches = sketch(texts.select("key", "text")).where(F.size("bands") > 0).dropDuplicates(["key"]).checkpoint()
    links = candidate_links(sketches).checkpoint()
    sets = shingle_sets(texts, chosen.select("key", "mark"), links).checkpoint()
    similar = similar_links(links, sets, similarity).checkpoint()
    similar = similar.union(links_around_hubs(links, similar, sets, similarity))
    groups = connected_components(similar, "a", "b").withColumnRenamed("node", "key")

    # Groups are settled on distinct texts.  Written results keep the joins free of
    # aggregations, so Spark can split a large group over several tasks.
    placed = chosen.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key")).checkpoint()
    first = placed.groupBy("component").agg(F.min(F.struct("id", "key")).alias("first")).checkpoint()
    classes = placed.join(first, "component").select("key", "first").checkpoint()
    own = F.col("worded")
    return members.join(classes, "key", "left").select(
        F.col("id").alias(id_column), F.col("key").alias("text_key"),
        F.when(own, F.col("first.id")).otherwise(F.col("id")).alias("class_id"),
        F.when(own, F.col("first.key")).otherwise(F.col("key")).alias("class_key"),
    )


def stays(id_column: str) -> Column:
    """Whether a row of :func:`group_copies` is its group's first document; true for every repeat of that row."""
    return F.col(id_column).eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_key"))


def keep_one_copy(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One document of every group, the one with the smallest id, with all its columns.

    Rows that agree in id and text are one document.
    """
    # A key without nulls lets the join and the removal of repeated rows share one shuffle.
    row_key = lambda name, key: F.concat_ws(" ", F.coalesce(F.col(name).cast("string"), F.lit("-")), key)
    groups = group_copies(docs, id_column, text_column, similarity)
    kept = groups.where(stays(id_column))
    digest = F.md5(F.coalesce(text_column, F.lit("")))
    return (
        docs.withColumn("_row_key", row_key(id_column, digest))
        .join(kept.select(row_key(id_column, F.lower(F.hex("text_key"))).alias("_row_key")), "_row_key", "left_semi")
        .dropDuplicates(["_row_key"]).drop("_row_key")
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document, and whether it is the one that stays."""
    groups = group_copies(spark.read.parquet(table_path(tables_dir, "documents")))
    return groups.select("doc_id", "class_id", stays("doc_id").alias("kept"))
