"""Readers for schemaless JSON records.

Scraped records are JSON objects whose keys vary per record; key presence
carries meaning (a JSON null still counts as present).  Keys may differ only
by case or by trailing spaces, which rules out schema inference, so a record
is kept as ``map<string, variant>`` until its fields get safe names.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.sources.splits import Layout, State, read_records

RECORD_TYPE = "map<string,variant>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Closes the object that a record is wrapped in; text after the record would come before it.
CLOSING_KEY = "end of record"


def last_of_repeated_keys(record: Column) -> Column:
    """The record with each key once, holding the last value written for it."""
    keys = F.map_keys(record)
    last = lambda entry, at: at == F.size(keys) - F.array_position(F.reverse(keys), entry.key)
    single = F.map_from_entries(F.filter(F.map_entries(record), last))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), single).otherwise(record)


def one_object(text: Column) -> Column:
    """The record in a text that is exactly one JSON object, else null.

    The parser stops at the end of the first value, so the text is put inside
    another object whose last key is only reached if nothing else follows.
    """
    wrapped = F.concat(F.lit('{"record":'), text, F.lit(f',"{CLOSING_KEY}":1}}'))
    parsed = F.from_json(wrapped, f"record {RECORD_TYPE}, `{CLOSING_KEY}` int", STRICT_JSON)
    return F.when(parsed[CLOSING_KEY] == 1, parsed["record"])


@dataclass(frozen=True)
class ParsedRecords:
    """Records split by whether they parse as one JSON object."""

    records: DataFrame
    quarantine: DataFrame


def parse_records(
    df: DataFrame,
    text_col: str = "record",
    ordinal_col: str = "page_seq",
    keep_text: bool = False,
) -> ParsedRecords:
    """Parse a text column of JSON objects into ``(ordinal, record map)``.

    Rows whose text is not exactly one JSON object (truncated, invalid, an
    array or a scalar) go to the quarantine with their ordinal and text.
    The two outputs together hold every input row once.  With ``keep_text``
    the parsed rows also carry the original text as ``record_text``.
    """
    parsed = df.select(
        F.col(ordinal_col),
        F.col(text_col).alias("_text"),
        one_object(F.col(text_col)).alias("record"),
    ).withColumn("record", last_of_repeated_keys(F.col("record")))
    good_cols = [ordinal_col, "record"] + ([F.col("_text").alias("record_text")] if keep_text else [])
    good = parsed.where(F.col("record").isNotNull()).select(*good_cols)
    bad = parsed.where(F.col("record").isNull()).select(
        ordinal_col, F.col("_text").alias(text_col)
    )
    return ParsedRecords(good, bad)


def record_keys(record: Column) -> Column:
    """Distinct top-level key names of a record, sorted by code point."""
    return F.array_sort(F.array_distinct(F.map_keys(record)))


# A JSON string, or the rest of a text inside one.
STRING = re.compile(r'"[^"\\]*+(?:\\.[^"\\]*+)*+("|\\?\Z)', re.DOTALL)


def after_brace(text: str, state: State) -> State:
    """Open brackets, and whether a string is open, after a text and the closing brace that follows it."""
    level, quoted = state
    last = None
    for last in STRING.finditer(f'"{text}' if quoted else text):
        pass
    quoted = last is not None and last[1] != '"'
    outside = STRING.sub("", f'"{text}' if state[1] else text)
    opened = sum(map(outside.count, "[{")) - sum(map(outside.count, "]}"))
    return level + opened - (not quoted), quoted


# The array's own bracket is open between its elements.  No brace follows its end, so one is counted too many.
ELEMENTS = Layout("JSON array", "}", after_brace, (1, False), (-1, False))


def read_record_arrays(spark: SparkSession, path: str) -> DataFrame:
    """``(page_seq, record)`` from files that each hold one JSON array: the elements as JSON text.

    Each file is read by many tasks.  ``page_seq`` follows file names and
    positions.  A file that is no array raises an error.
    """
    # An element comes with the comma or bracket before it; elements that are no objects come with the next one.
    found = read_records(spark, path, ELEMENTS)
    array = F.concat(F.regexp_replace("record", r"\A\s*[\[,]", "["), F.lit("}]"))
    ending = F.concat(F.lit("["), F.col("record"))
    items = F.when(F.col("record").rlike(r"\A\s*[\[,]"), F.from_json(array, "array<string>", STRICT_JSON)).when(
        F.col("record").rlike(r"\A\s*\]"), F.from_json(ending, "array<string>", STRICT_JSON)
    )
    checked = F.coalesce(items, F.raise_error(F.concat(F.lit("no JSON array: "), F.left("record", F.lit(80)))).cast("array<string>"))
    return found.select("place", F.posexplode(checked).alias("at", "record")).select(
        (F.col("place") + F.col("at")).alias("page_seq"), "record"
    )


def read_json_lines(spark: SparkSession, path: str) -> ParsedRecords:
    """Read JSON Lines files (one object per line), splittable at any size.

    The ordinal is ``(file, block start, row id)`` taken at the scan, before
    any shuffle, so it follows file order.
    """
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value"),
    )
    parsed = raw.select("file", "block", "row", "value", last_of_repeated_keys(one_object(F.col("value"))).alias("record"))
    good = parsed.where(F.col("record").isNotNull()).drop("value")
    bad = parsed.where(F.col("record").isNull()).select("file", "block", "row", F.col("value").alias("record"))
    return ParsedRecords(good, bad)
