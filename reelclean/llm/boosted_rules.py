"""Quality rules learnt as gradient-boosted trees over document statistics.

The trees are grown with NumPy on binned features of a bounded sample of
labelled documents.  Chosen features can only lower a score: more symbols or
more repetition never makes a text better.  All trees together are three flat
node arrays, so a batch of documents walks down every tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.llm.labels import draw, in_fold, one_label_per_id
from reelclean.llm.text_statistics import COUNTS, document_statistics, features
from reelclean.session import checkpoint_root, table_path

LABELLED_ROWS = 50_000
FOLDS, HELD_OUT_FOLD = 4, 2
TREES, DEPTH, RATE, BINS = 60, 3, 0.2, 64
LEAST_HESSIAN, SHRINKAGE = 1.0, 1.0
# Directions by place in features(): 0 free, -1 a higher value never raises the score.
DIRECTIONS = (0, 0, -1, -1, -1, 0, -1, 0, 0, -1, 0)
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20


@dataclass
class FlatTrees:
    """Complete binary trees: node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        trees, rows = np.arange(len(self.feature)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), int)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-self.start - self.value[trees, node].sum(1)))


def best_split(
    binned: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, low: float, high: float
) -> tuple[float, int, int, float, float]:
    """Gain, feature, bin and both leaf values of the best split that keeps to the directions."""
    best = (1e-6, -1, 0, 0.0, 0.0)
    weight = lambda g, h: np.clip(-g / (h + SHRINKAGE), low, high)
    profit = lambda g, h, w: -(g * w + 0.5 * (h + SHRINKAGE) * w**2)
    total_g, total_h = gradient.sum(), hessian.sum()
    unsplit = profit(total_g, total_h, weight(total_g, total_h))
    for feature, direction in enumerate(DIRECTIONS):
        left_g = np.cumsum(np.bincount(binned[:, feature], gradient, BINS))[:-1]
        left_h = np.cumsum(np.bincount(binned[:, feature], hessian, BINS))[:-1]
        left, right = weight(left_g, left_h), weight(total_g - left_g, total_h - left_h)
        gain = profit(left_g, left_h, left) + profit(total_g - left_g, total_h - left_h, right) - unsplit
        allowed = (np.minimum(left_h, total_h - left_h) >= LEAST_HESSIAN) & (direction * (right - left) >= 0)
        gain = np.where(allowed, gain, -np.inf)
        at = int(gain.argmax())
        if gain[at] > best[0]:
            best = (float(gain[at]), feature, at, float(left[at]), float(right[at]))
    return best


def grow(x: np.ndarray, label: np.ndarray) -> FlatTrees:
    """Boost trees on the logistic loss."""
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.column_stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(x.shape[1])])
    share = (label.sum() + 1) / (len(label) + 2)
    nodes = 2 ** (DEPTH + 1) - 1
    forest = FlatTrees(
        float(np.log(share / (1 - share))),
        np.zeros((TREES, nodes), int), np.full((TREES, nodes), np.inf), np.zeros((TREES, nodes)),
    )
    margin = np.full(len(label), forest.start)
    for tree in range(TREES):
        guess = 1 / (1 + np.exp(-margin))
        gradient, hessian = guess - label, guess * (1 - guess)
        place = np.zeros(len(label), int)
        bounds = {0: (-np.inf, np.inf)}
        value = np.zeros(nodes)
        for node in range(2**DEPTH - 1):
            low, high = bounds[node]
            inside = np.flatnonzero(place == node)
            gain, feature, at, left, right = best_split(
                binned[inside], gradient[inside], hessian[inside], low, high
            )
            bounds[2 * node + 1] = bounds[2 * node + 2] = (low, high)
            if feature < 0:  # rows pass to the left child, which keeps the value
                value[2 * node + 1] = value[node]
                place[inside] = 2 * node + 1
                continue
            forest.feature[tree, node], forest.threshold[tree, node] = feature, cuts[at, feature]
            value[2 * node + 1], value[2 * node + 2] = left, right
            place[inside] = 2 * node + 1 + (binned[inside, feature] > at)
            if DIRECTIONS[feature]:
                middle = (left + right) / 2
                bounds[2 * node + 1], bounds[2 * node + 2] = (middle, high), (low, middle)
        forest.value[tree] = RATE * value
        margin += forest.value[tree, place]
    return forest


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    labelled_rows: int = LABELLED_ROWS,
) -> DataFrame:
    """Decide for every document whether fixed limits and learnt rules keep it.

    The trees learn from about ``labelled_rows`` labelled documents outside
    the held-out fold, chosen by a hash of their ids.  Returns one row per
    input row: the id column, the columns of ``COUNTS``, ``base_failed`` (too
    few words or too much repetition), ``score`` and ``kept``.  Null and empty
    texts have no words, so they fail.  Without labels only the limits decide.
    """
    checkpoint_root(docs.sparkSession)
    counts = document_statistics(docs, id_column, text_column).withColumnRenamed(id_column, "id").checkpoint()
    known = one_label_per_id(labels, "quality", id_column)
    labelled = counts.where(~in_fold("id", FOLDS, HELD_OUT_FOLD)).join(known, "id")
    sample = draw(labelled, labelled_rows).toPandas().sort_values(["id", *COUNTS])
    forest = grow(features(sample[list(COUNTS)].to_numpy()), sample["label"].to_numpy()) if len(sample) else None

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(score=forest.score(features(frame[list(COUNTS)].to_numpy())) if forest else 1.0)

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in counts.schema)
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    return (
        counts.mapInPandas(scored, f"{schema}, score double")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5))
        .withColumnRenamed("id", id_column)
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, limits and verdict for every document."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return judge_documents(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
