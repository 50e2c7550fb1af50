"""Readers for CSV files: dirty exports as text, clean ones with a fixed schema.

Both take a file or a folder and read each file with many tasks.  In exports,
quoted cells may hold commas, quotes (doubled) and line breaks.  A missing path
raises an error at once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.sources.splits import IN_FILE, Layout, State, read_records

# Cells that stand for a missing value when they hold exactly this text.
NULL_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "n/a", "nan", "null",
)


# A row that ends inside a quoted cell; quotes count only at the start of a cell.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
OPEN_ROW = re.compile(rf'(?:(?:{QUOTED}"[^,]*+|[^,"][^,]*+|),)*+{QUOTED}')


def after_line(line: str, state: State) -> State:
    """Whether a quoted cell is open after a line."""
    if '"' not in line:
        return state
    return 0, OPEN_ROW.fullmatch(f'"{line}' if state[1] else line) is not None


ROWS = Layout("CSV file", "\n", after_line, (0, False))


def read_dirty_csv(
    spark: SparkSession, path: str, columns: Sequence[str], null_texts: Sequence[str] = NULL_TEXTS
) -> DataFrame:
    """Every cell as text, exactly as written, or null where it is one of ``null_texts``.

    The first row of each file is its header.  Rows with fewer cells than
    ``columns`` are kept, their missing cells null; empty lines are not rows.
    """
    rows = read_records(spark, path, ROWS).where(F.col("place").bitwiseAND(IN_FILE) != 0)
    text = F.regexp_replace("record", r"\r\z", "")
    schema = ", ".join(f"`{name}` string" for name in columns)
    cells = rows.where(text != "").select(F.from_csv(text, schema, {"escape": '"', "multiLine": "true"}).alias("row")).select("row.*")
    missing = lambda name: F.col(f"`{name}`").isin(list(null_texts))
    return cells.select([F.when(~missing(name), F.col(f"`{name}`")).alias(name) for name in columns])


def read_typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows with the types of ``schema``; empty cells are null, and a cell of another type raises an error.

    Cells hold no line breaks, so any line starts a row.
    """
    return spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST").schema(schema).csv(path)
