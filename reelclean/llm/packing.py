"""Pack documents into training sequences of equal length with balanced attention cost.

A piece of ``n`` tokens costs ``linear * n + quadratic * n ** 2``, because
attention stays inside a document.  Documents are taken by descending cost and
go to the sequence with the lowest cost so far that has room for them.  A
document is cut only where it fills whole sequences by itself or where no
sequence has room for the rest of it.

Every task packs its own documents in groups of bounded size, so nothing is
shuffled and at most one sequence a group is padded.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.llm.byte_tokens import byte_tokens
from reelclean.session import table_path

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
GROUP_TOKENS = 1 << 22


def balance(
    lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS, linear: float = 1.0, quadratic: float = 1 / 512
) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` of documents with the given token counts."""
    pieces, sequence = [], 0
    for document in np.flatnonzero(lengths >= capacity).tolist():
        for start in range(0, int(lengths[document]) - capacity + 1, capacity):
            pieces.append((document, start, capacity, sequence, 0))
            sequence += 1
    rest = lengths % capacity
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    for document in np.argsort(-rest, kind="stable").tolist():
        left = int(rest[document])
        while left:
            target = int(np.where(room >= left, cost, np.inf).argmin())
            if room[target] < left:
                target = int(np.where(room > 0, cost, np.inf).argmin())
            length = min(left, int(room[target]))
            start, offset = int(lengths[document]) - left, capacity - int(room[target])
            pieces.append((document, start, length, sequence + target, offset))
            room[target] -= length
            cost[target] += linear * length + quadratic * length**2
            left -= length
    return pieces


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = SEQUENCE_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise every whole text, end it with :data:`END_TOKEN` and pack all tokens.

    Returns one row per piece: the id column, ``start`` (the document's tokens
    before it), ``length``, ``tokens`` (little-endian 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  A null or
    empty text is its end token alone.  Repeated rows and null ids are packed
    like any other; further input columns are not carried.
    """

    def packed(first_sequence: int, names: list, tokens: list[bytes]) -> tuple[int, pa.RecordBatch]:
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        pieces = balance(lengths, capacity)
        document, start, length, sequence, offset = (
            np.array(column, np.int64) for column in zip(*pieces, strict=True)
        )
        parts = [tokens[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces]
        columns = [
            pa.concat_arrays(names).take(pa.array(document)),
            pa.array(start), pa.array(length), pa.array(parts, pa.binary()),
            pa.array(lengths[document]), pa.array(first_sequence + sequence), pa.array(offset),
        ]
        batch = pa.RecordBatch.from_arrays(
            columns, names=["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
        )
        return first_sequence + int(sequence.max()) + 1, batch

    def pack(batches):
        vocabulary, end = byte_tokens(vocabulary_path), np.array([END_TOKEN], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 36
        names, tokens, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                new = [vocabulary.encode(text) + end for text in part.column(1).to_pylist()]
                names.append(part.column(0))
                tokens += new
                size += sum(map(len, new)) // 4
                if size >= GROUP_TOKENS:
                    sequence, out = packed(sequence, names, tokens)
                    yield out
                    names, tokens, size = [], [], 0
        if tokens:
            yield packed(sequence, names, tokens)[1]

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where every token of every document lies, with a checksum of each piece's ids."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
