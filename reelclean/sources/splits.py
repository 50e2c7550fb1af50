"""Read records that may cross the borders of a file's splits, with many tasks for each file.

A file is read in pieces that end with a mark, such as lines.  Whether a piece
ends a record depends on what came before it: an open quote, or nested
brackets.  So a first pass finds, for every split, how it changes the state
that it starts with.  These changes are chained in file order, which gives each
split its true start.  The second pass joins pieces to records; only the few
records that cross a border are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# How many brackets are open, and whether a quote is.
State = tuple[int, bool]
BEGIN: State = (0, False)
FILE_BITS = 44
IN_FILE = (1 << FILE_BITS) - 1
WHOLE, STARTS, CONTINUES = 0, 1, 2


@dataclass(frozen=True)
class Layout:
    """Pieces end with ``mark``; ``scan`` gives the state after a piece, and a record ends where it equals ``between``.

    A file that doesn't end in the state ``last``, if given, is damaged or something else.
    """

    name: str
    mark: str
    scan: Callable[[str, State], State]
    between: State
    last: State | None = None


def _pieces(spark: SparkSession, path: str, mark: str) -> tuple[DataFrame, list[str]]:
    pieces = spark.read.option("lineSep", mark).text(path)
    rows = pieces.select("value", F.xxhash64(F.input_file_name()).alias("file"), F.input_file_block_start().alias("split"))
    return rows, sorted(pieces.inputFiles())


def _in_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, tuple[int, int]]]:
    """Pieces in order, each with its file and split."""
    for batch in batches:
        texts, files, splits = (column.to_pylist() for column in batch.columns)
        yield from zip(texts, zip(files, splits, strict=True), strict=True)


def _start_states(pieces: DataFrame, layout: Layout) -> tuple[dict[tuple[int, int], State], dict[int, State]]:
    """The state at the start of every split, and at the end of every file."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends: dict[tuple[int, int], list[State]] = {}
        for text, split in _in_splits(batches):
            closed, quoted = ends.get(split, ((0, False), (0, True)))
            # The two cases mostly soon agree but for the number of brackets.
            after = layout.scan(text, closed)
            other = (after[0] + quoted[0] - closed[0], after[1]) if closed[1] == quoted[1] else layout.scan(text, quoted)
            ends[split] = [after, other]
        rows = [(*split, *closed, *quoted) for split, (closed, quoted) in ends.items()]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.bool_())
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["file", "split", "a", "b", "c", "d"])

    changes = pieces.mapInArrow(follow, "file long, split long, a long, b boolean, c long, d boolean")
    starts, now = {}, {}
    for file, split, *after in sorted(map(tuple, changes.collect())):
        level, quoted = starts[file, split] = now.get(file, BEGIN)
        now[file] = (level + after[2 * quoted], after[2 * quoted + 1])
    return starts, now


def read_records(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """``(place, record)``: the text of every record, without the mark that ends it.

    ``place`` rises with file names and positions, and :data:`IN_FILE` of it is
    0 for a file's first record.  What follows the last record of a file counts
    as one more.  A few numbers for each split reach Spark's driver.
    """
    pieces, names = _pieces(spark, path, layout.mark)
    starts, ends = _start_states(pieces, layout)
    hashes = [row[0] for row in spark.createDataFrame([(name,) for name in names], "name string").select(F.xxhash64("name")).collect()]
    places = {file: place for place, file in enumerate(hashes)}
    wrong = [name for name, file in zip(names, hashes, strict=True) if layout.last and ends.get(file) != layout.last]
    if wrong:
        raise ValueError(f"no {layout.name}: {wrong[0]}")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, str]] = []
        held: list[str] = []
        current, state, at, first, role = None, BEGIN, 0, 0, WHOLE

        def batch() -> pa.RecordBatch:
            columns = zip(*found, strict=True) if found else [[]] * 3
            kinds = (pa.int64(), pa.int32(), pa.string())
            out = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["place", "role", "record"])
            found.clear()
            return out

        for text, split in _in_splits(batches):
            if split != current:
                if held:
                    found.append((first, CONTINUES if role == CONTINUES else STARTS, layout.mark.join(held)))
                    held = []
                current, state = split, starts[split]
                # A later split leaves its first characters to the one before, so its places stay behind those.
                at = (places[split[0]] << FILE_BITS) + split[1] + (split[1] > 0)
                role = WHOLE if split[1] == 0 or state == layout.between else CONTINUES
            if not held:
                first = at
            held.append(text)
            at += len(text) + 1
            state = layout.scan(text, state)
            if state == layout.between:
                found.append((first, role, layout.mark.join(held)))
                held, role = [], WHOLE
            if len(found) >= 10_000:
                yield batch()
        if held:
            found.append((first, CONTINUES if role == CONTINUES else STARTS, layout.mark.join(held)))
        yield batch()

    records = pieces.mapInArrow(join, "place long, role int, record string")
    # Of each split only its first and last record can be in parts.
    file = F.shiftright("place", FILE_BITS)
    in_order = Window.partitionBy("file").orderBy("place")
    parts = records.where(F.col("role") != WHOLE).withColumn("file", file)
    crossing = (
        parts.withColumn("number", F.count_if(F.col("role") == STARTS).over(in_order)).groupBy("file", "number")
        .agg(F.min("place").alias("place"), F.array_sort(F.collect_list(F.struct("place", "record"))).alias("parts"))
        .select("place", F.array_join(F.col("parts")["record"], layout.mark).alias("record"))
    )
    return records.where(F.col("role") == WHOLE).select("place", "record").union(crossing)
