"""Labelled documents split into folds by a checksum of their id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_column: str, folds: int, fold: int) -> Column:
    """Whether an id falls into one of ``folds`` equal parts; false for a null id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(False))


def one_label_per_id(labels: DataFrame, label: str, id_column: str = "doc_id") -> DataFrame:
    """``(id, label double)`` without null ids or labels; of differing labels the smallest counts."""
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")).dropna()
    return known.groupBy("id").agg(F.min("label").alias("label"))


def draw(rows: DataFrame, expected: int, id_column: str = "id") -> DataFrame:
    """About ``expected`` rows, all of them if there are fewer, chosen by a hash of their ids."""
    share = min(1.0, expected / max(rows.count(), 1))
    place = F.pmod(F.xxhash64(F.col(id_column), F.lit("draw")), F.lit(1 << 30))
    return rows.where(F.coalesce(place, F.lit(0)) < int(share * (1 << 30)))
