"""Quality scores from a Gaussian kernel over document statistics.

Random Fourier features approximate the kernel, so kernel ridge regression
becomes linear: every partition sums its part of the normal equations, and
only those sums, whose size does not depend on the data, reach Spark's driver.
Isotonic regression on binned training scores turns the result into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.llm.labels import in_fold, one_label_per_id
from reelclean.llm.text_statistics import COUNTS, count, document_statistics, features
from reelclean.session import checkpoint_root, table_path

FOURIER_FEATURES = 160
BANDWIDTH = 3.0
RIDGE = 1e-4
SCORE_BINS = 1000
FOLDS, HELD_OUT_FOLD = 4, 2
KEPT_FROM = 0.7


@dataclass
class KernelScorer:
    """A fitted scorer: scaling, random frequencies, ridge weights and calibration steps."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None
    seed: int = 7

    def lift(self, counts: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of counts, and a constant."""
        scaled = np.clip((features(counts) - self.mean) / self.spread, -8, 8)
        random = np.random.default_rng(self.seed)
        frequencies = random.normal(0, 1 / BANDWIDTH, (scaled.shape[1], FOURIER_FEATURES))
        waves = np.cos(scaled @ frequencies + random.uniform(0, 2 * np.pi, FOURIER_FEATURES))
        return np.column_stack([waves * np.sqrt(2 / FOURIER_FEATURES), np.ones(len(scaled))])

    def raw(self, counts: np.ndarray) -> np.ndarray:
        return np.clip(self.lift(counts) @ self.weights, 0, 1)

    def score(self, counts: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(counts), *self.steps), 0, 1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            high, low = blocks.pop(), blocks[-1]
            total = low[1] + high[1]
            blocks[-1] = [(low[0] * low[1] + high[0] * high[1]) / total, total, low[2] + high[2]]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def fit(labelled: DataFrame) -> KernelScorer | None:
    """Fit on rows of counts with a ``label``; None where no row is labelled."""

    def moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = features(frame[list(COUNTS)].to_numpy())
            yield pd.DataFrame({"place": np.arange(x.shape[1]), "n": len(x), "s": x.sum(0), "q": (x**2).sum(0)})

    sums = (
        labelled.mapInPandas(moments, "place int, n double, s double, q double")
        .groupBy("place").agg(F.sum("n"), F.sum("s"), F.sum("q")).orderBy("place").collect()
    )
    if not sums:
        return None
    _, n, total, squares = np.array(sums, float).T
    mean = total / n
    scorer = KernelScorer(mean, np.sqrt(np.maximum(squares / n - mean**2, 0)) + 1e-3)

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = FOURIER_FEATURES + 1
        part = np.zeros((size, size + 1))
        for frame in frames:
            lifted = scorer.lift(frame[list(COUNTS)].to_numpy())
            part += lifted.T @ np.column_stack([lifted, frame["label"]])
        yield pd.DataFrame({"place": np.arange(part.size), "value": part.ravel()})

    summed = labelled.mapInPandas(equations, "place int, value double").groupBy("place").agg(F.sum("value"))
    system = np.zeros((FOURIER_FEATURES + 1, FOURIER_FEATURES + 2))
    for place, value in summed.collect():
        system.flat[place] = value
    penalty = RIDGE * n[0] * np.eye(len(system))
    scorer.weights = np.linalg.solve(system[:, :-1] + penalty, system[:, -1])

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            bins = np.rint(scorer.raw(frame[list(COUNTS)].to_numpy()) * SCORE_BINS).astype(int)
            yield pd.DataFrame({"bin": bins, "label": frame["label"]})

    bins = (
        labelled.mapInPandas(binned, "bin int, label double")
        .groupBy("bin").agg(F.avg("label"), F.count("*")).orderBy("bin").collect()
    )
    place, share, weight = np.array(bins, float).T
    scorer.steps = place / SCORE_BINS, isotonic(share, weight)
    return scorer


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[DataFrame, KernelScorer | None]:
    """Counts of every document under ``id``, and the scorer learnt from the labelled ones."""
    checkpoint_root(docs.sparkSession)
    counts = document_statistics(docs, id_column, text_column).withColumnRenamed(id_column, "id").checkpoint()
    known = one_label_per_id(labels, "quality", id_column)
    return counts, fit(counts.where(~in_fold("id", FOLDS, HELD_OUT_FOLD)).join(known, "id").drop("id").checkpoint())


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document from 0 to 1; a higher score makes label 1 likelier.

    ``labels`` has the id column and ``quality`` (0 or 1).  Documents in the
    held-out fold are scored but never learnt from, and only the text's
    statistics enter a score.  Returns one row per input row with the id
    column, ``held_out`` and ``score``.  Null and empty texts are scored like
    any other text without words; without any label every score is 1.
    """
    counts, scorer = learn_quality(docs, labels, id_column, text_column)

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "score": scorer.score(frame[list(COUNTS)].to_numpy())})

    kind = counts.schema["id"].dataType.simpleString()
    result = (
        counts.mapInPandas(scored, f"id {kind}, score double") if scorer
        else counts.select("id", F.lit(1.0).alias("score"))
    )
    return result.select(
        F.col("id").alias(id_column), in_fold("id", FOLDS, HELD_OUT_FOLD).alias("held_out"), "score"
    )


def keep_good(
    docs: DataFrame, labels: DataFrame, least: float = KEPT_FROM, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents with a quality score of at least ``least``, with all their columns; all without any label."""
    _, scorer = learn_quality(docs, labels, id_column, text_column)
    if scorer is None:
        return docs

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scorer.score(np.array([count(text) for text in texts])) if len(texts) else [], dtype=float)

    return docs.where(score(F.col(text_column)) >= least)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and 1 where it is good enough to keep."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return score_quality(docs, labels).withColumn("predicted", (F.col("score") >= KEPT_FROM).cast("int"))
