"""Encode and decode text with a merge-type SentencePiece vocabulary.

Encoding keeps an agenda of adjacent symbol pairs, ordered by the score of the
piece they form and then by position, and merges the best pair until none is
left.  Pieces never join certain neighbours (a space mark after a letter, a
letter and a comma), so text is cut there first and every distinct segment is
encoded once per Python worker.  Each new segment is checked against the
``sentencepiece`` library in the Arrow batch that brings it.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.session import table_path

SPACE = "▁"
CACHED_SEGMENTS = 1 << 20


class PieceCodec:
    """One vocabulary with the segments encoded so far; one per Python worker."""

    def __init__(self, model_path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_file=model_path)
        ids = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in ids]
        plain = [
            i for i in ids
            if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))
        ]
        self.ids = {pieces[i]: i for i in plain}
        self.order = {pieces[i]: -self.library.get_score(i) for i in plain}
        self.byte_ids = {int(pieces[i][3:5], 16): i for i in ids if self.library.is_byte(i)}
        self.unknown = self.library.unk_id()
        self.surface = [b""] * len(pieces)
        for i in plain:
            self.surface[i] = pieces[i].replace(SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.surface[i] = bytes([value])
        self.surface[self.unknown] = " ⁇ ".encode()
        self.segments = self._segments()
        self.known: dict[str, bytes] = {}

    def _segments(self) -> re.Pattern[str]:
        """Pattern that cuts text only where no piece of the vocabulary reaches across."""
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids):
            return re.compile(r"[\s\S]+")
        mixed = set()
        for piece in self.ids:
            for found in re.finditer(rf"(?=(\w)[^\w{SPACE}]|[^\w{SPACE}](\w))", piece):
                mixed.add(found[1] or found[2])
        odd = "".join(map(re.escape, sorted(mixed)))
        return re.compile(rf"{SPACE}*(?:[^\W{odd}]+|(?:(?!{SPACE})[\W{odd}])+)|{SPACE}+")

    def merge(self, segment: str) -> list[int]:
        """Ids of one segment: merge the best-scored adjacent pair, leftmost first, until none is left."""
        order, symbols = self.order, list(segment)
        end = len(symbols)
        agenda = [
            (order[pair], at, at + 1, pair)
            for at, pair in enumerate(map("".join, zip(symbols, symbols[1:])))
            if pair in order
        ]
        heapify(agenda)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while agenda:
            _, left, right, pair = heappop(agenda)
            if symbols[left] + symbols[right] != pair or not symbols[left] or after[left] != right:
                continue
            symbols[left], symbols[right] = pair, ""
            follower = after[left] = after[right]
            if follower < end:
                before[follower] = left
                if (wider := pair + symbols[follower]) in order:
                    heappush(agenda, (order[wider], left, follower, wider))
            leader = before[left]
            if leader >= 0 and (wider := symbols[leader] + pair) in order:
                heappush(agenda, (order[wider], leader, left, wider))
        found: list[int] = []
        for symbol in filter(None, symbols):
            if symbol in self.ids:
                found.append(self.ids[symbol])
            elif self.byte_ids:
                found.extend(self.byte_ids[value] for value in symbol.encode())
            elif not found or found[-1] != self.unknown:
                found.append(self.unknown)
        return found

    def learn(self, segments: set[str]) -> None:
        """Encode segments not seen before and hold them against the library."""
        if len(self.known) > CACHED_SEGMENTS:
            self.known.clear()
        new = [segment for segment in segments if segment not in self.known]
        # The library puts a space mark before a text; a line break keeps it apart from the segment.
        expected = self.library.encode(["\n" + s.replace(SPACE, " ") for s in new], num_threads=1)
        lead = len(self.library.encode("\n"))
        for segment, theirs in zip(new, expected, strict=True):
            ours = self.merge(segment)
            if ours != theirs[lead:]:
                raise ValueError(f"segment {segment!r} encodes to {ours}, the library gives {theirs[lead:]}")
            self.known[segment] = np.array(ours, "<i4").tobytes()

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; none for a null or empty text."""
        cut = self.segments.findall
        parts = [cut(self.library.normalize(text)) if text else [] for text in texts]
        self.learn(set().union(*parts))
        known = self.known.__getitem__
        return [b"".join(map(known, part)) for part in parts]

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, without the space mark that encoding puts first."""
        joined = b"".join(map(self.surface.__getitem__, ids))
        return joined.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def piece_codec(model_path: str) -> PieceCodec:
    return PieceCodec(model_path)


def encode_and_decode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per input row: the id column, ``ids`` (array<int>) and
    ``decoded``.  A null or empty text has no ids and decodes to an empty
    text.  Repeated rows stay, and other input columns are not carried, so
    their names cannot clash.  Nothing is shuffled.
    """

    def convert(batches):
        codec = piece_codec(model_path)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                packed = codec.encode_batch(part.column(1).to_pylist())
                sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
                values = np.frombuffer(b"".join(packed), "<i4")
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                every = values.tolist()
                decoded = [codec.decode(every[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(offsets, values), pa.array(decoded, pa.string())],
                    names=["id", "ids", "decoded"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(convert, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_and_decode(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
