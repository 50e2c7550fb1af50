"""From raw documents to training sequences: quality, toxicity, near duplicates, packing.

Each stage takes ``(spark, docs, tables_dir)``.  Its result is written as
Parquet and read again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelclean.llm import near_duplicates, packing, quality, toxicity
from reelclean.session import checkpoint_root, table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like prose."""
    return quality.keep_good(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without toxic language."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of exact and near copies."""
    return near_duplicates.keep_one_copy(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokens of all documents in sequences of equal length."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; results of a run lie in its own folder on shared storage."""
    folder = f"{checkpoint_root(spark)}/corpus_pipeline/{uuid.uuid4()}"
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
