"""Statistics of whole texts that tell prose from junk, one compact row per document.

A word is a run of characters other than ASCII white space.  Counting works on
the UTF-8 bytes of a text in Arrow batches: a byte histogram answers every
question about characters, and hashed 5-word windows find repeated passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
ENDINGS = tuple(b".!?:;\"')")

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_same_as_last", "n_upper", "n_digits", "n_marks", "n_ended_lines",
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in 5-word windows found at least twice, the first one included."""
    windows = len(words) - WINDOW_WORDS + 1
    if windows < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = hashes[:windows].copy()
    for at in range(1, WINDOW_WORDS):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[at : at + windows]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(mixed, twice)
    steps = np.zeros(len(words) + 1, np.int64)
    steps[:windows] += starts
    steps[WINDOW_WORDS:] -= starts
    return int(np.count_nonzero(np.cumsum(steps)))


def count(text: str | None) -> tuple[int, ...]:
    """The values of :data:`COUNTS` for one whole text; all 0 for a null text."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0,) * len(COUNTS)
    octets = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    spaces = octets[9:14].sum() + octets[32]
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        int(octets.sum() - octets[128:192].sum() - spaces),
        int(octets[SYMBOLS].sum()),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        sum(map(bytes.__eq__, words, words[1:])),
        int(octets[65:91].sum()),
        int(octets[48:58].sum()),
        int(octets[33]),
        sum(line.rstrip()[-1] in ENDINGS for line in lines),
    )


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: the id column and the long columns of :data:`COUNTS`.

    Null and empty texts count 0 everywhere.  Repeated rows stay; further
    input columns are not carried, so their names cannot clash.
    """

    def convert(batches):
        for batch in batches:
            table = np.array([count(text) for text in batch.column(1).to_pylist()], np.int64)
            columns = table.reshape(-1, len(COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["id", *COUNTS])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = ", ".join([f"id {kind}", *(f"{name} long" for name in COUNTS)])
    return rows.mapInArrow(convert, schema).withColumnRenamed("id", id_column)


def features(counts: np.ndarray) -> np.ndarray:
    """Bounded features of texts from rows of :data:`COUNTS`: shares, ratios and a log length."""
    column = dict(zip(COUNTS, np.asarray(counts, float).T, strict=True))
    words, chars = np.maximum(column["n_words"], 1), np.maximum(column["word_chars"], 1)
    lines = np.maximum(column["n_lines"], 1)
    return np.column_stack([
        np.log1p(column["n_words"]) / 10,
        np.minimum(column["word_chars"] / words, 40) / 10,
        np.sqrt(column["n_symbols"] / chars),
        column["n_dup_lines"] / lines,
        column["n_repeat_words"] / words,
        column["n_distinct_words"] / words,
        column["n_same_as_last"] / words,
        column["n_upper"] / chars,
        column["n_digits"] / chars,
        np.sqrt(column["n_marks"] / chars),
        column["n_ended_lines"] / lines,
    ])
