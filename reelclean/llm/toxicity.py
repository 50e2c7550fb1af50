"""Toxicity scores learnt from confirmed toxic texts and unlabelled text.

Unlabelled text holds toxic documents too, so treating it as clean would teach
the wrong thing.  The non-negative positive-unlabelled risk corrects for that
with the share of toxic documents (the class prior): it subtracts the positive
examples' part from the unlabelled loss and never lets the rest fall below 0.

Features are words, and the beginnings of words, that are more common in
confirmed toxic texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.llm.labels import draw, in_fold, one_label_per_id
from reelclean.session import checkpoint_root, table_path

POSITIVE_ROWS, UNLABELLED_ROWS = 8_000, 24_000
VOCABULARY = 8_192
STEM = 6
LEAST_SURPRISE = 6.0  # log-likelihood ratio of a term's count among toxic texts against chance
LEAST_RELATED = 1.0
FOLDS, HELD_OUT_FOLD = 4, 2
TOXIC_FROM = 0.3
STEPS, RATE, DECAY = 600, 0.1, 1e-4

NOT_LETTERS = bytes(value if value >= 128 or chr(value).isalpha() else 32 for value in range(256))


def terms(text: str | None) -> set[bytes]:
    """Distinct lower-case words of a text and, marked by a hyphen, the beginnings of long ones."""
    words = set((text or "").lower().encode().translate(NOT_LETTERS).split())
    return words | {word[:STEM] + b"-" for word in words if len(word) > STEM}


@dataclass
class TermScorer:
    """Logistic weights of the terms that count, and the score of a text with none of them."""

    places: dict[bytes, int]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0

    def active(self, text: str | None) -> list[int]:
        return [self.places[term] for term in terms(text) & self.places.keys()]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-self.bias - self.weights[self.active(text)].sum())))


def learn(scorer: TermScorer, active: list[np.ndarray], positive: np.ndarray, prior: float) -> None:
    """Minimise the non-negative positive-unlabelled logistic risk by Adam steps."""
    rows = np.repeat(np.arange(len(active)), [len(a) for a in active])
    columns = np.concatenate(active).astype(int)
    size = len(scorer.places)
    positives, unlabelled = max(positive.sum(), 1), max((~positive).sum(), 1)
    weights = np.zeros(size + 1)
    weights[-1] = np.log(prior / (1 - prior))
    speed, force = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        margin = np.bincount(rows, weights[columns], len(active)) + weights[-1]
        guess = 1 / (1 + np.exp(-margin))
        as_clean = np.logaddexp(0, margin)
        clean_risk = as_clean[~positive].sum() / unlabelled - prior * as_clean[positive].sum() / positives
        from_clean = np.where(positive, -prior / positives, 1 / unlabelled) * guess
        from_toxic = np.where(positive, prior / positives, 0) * (guess - 1)
        slope = from_toxic + from_clean if clean_risk >= 0 else -from_clean
        gradient = np.append(np.bincount(columns, slope[rows], size), slope.sum())
        gradient[:-1] += DECAY * weights[:-1]
        speed = 0.9 * speed + 0.1 * gradient
        force = 0.999 * force + 0.001 * gradient**2
        weights -= RATE * (speed / (1 - 0.9**step)) / (np.sqrt(force / (1 - 0.999**step)) + 1e-8)
    scorer.weights, scorer.bias = weights[:-1], float(weights[-1])


def training_rows(docs: DataFrame, known: DataFrame, positive_rows: int, unlabelled_rows: int) -> DataFrame:
    """``(positive, text)``: confirmed toxic documents and a draw from all, both bounded, chosen by a hash of the id.

    A confirmed document that is also drawn counts in both parts, since the
    unlabelled part has to be as toxic as all text is.
    """
    usable = docs.where(~in_fold("id", FOLDS, HELD_OUT_FOLD))
    confirmed = known.where("label = 1").where(~in_fold("id", FOLDS, HELD_OUT_FOLD))
    chosen = draw(confirmed, positive_rows).select("id", F.lit(True).alias("positive"))
    share = min(1.0, unlabelled_rows / max(usable.count(), 1))
    drawn = F.pmod(F.xxhash64("id", F.lit("unlabelled")), F.lit(1 << 30)) < int(share * (1 << 30))
    # About ``positive_rows`` ids of a few bytes, so this side is small at any scale.
    return (
        usable.join(F.broadcast(chosen), "id", "left")
        .withColumn("parts", F.array_compact(F.array("positive", F.when(drawn, F.lit(False)))))
        .select(F.explode("parts").alias("positive"), "text")
    )


def fit(training: DataFrame, prior: float) -> TermScorer:
    """Choose the vocabulary and learn its weights."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, other = Counter(), Counter()
        for frame in frames:
            for positive, text in zip(frame["positive"], frame["text"], strict=True):
                (toxic if positive else other).update(terms(text))
        names = list(toxic | other)
        yield pd.DataFrame({"term": names, "toxic": [toxic[n] for n in names], "other": [other[n] for n in names]})

    rows = {row["positive"]: row["count"] for row in training.groupBy("positive").count().collect()}
    expected = (F.sum("other") + 0.5) * rows.get(True, 0) / (rows.get(False, 0) + 1)
    surprise = F.col("toxic") * F.log(F.col("toxic") / F.col("expected")) - F.col("toxic") + F.col("expected")
    counts = (
        training.mapInPandas(count, "term binary, toxic long, other long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), expected.alias("expected"))
        .checkpoint()
    )
    telling = (
        counts.where(F.col("toxic") > 2 * F.col("expected")).withColumn("surprise", surprise)
        .where(F.col("surprise") > LEAST_SURPRISE)
        .orderBy(F.desc("surprise"), "term").limit(VOCABULARY)
    )
    # A harmless word may begin like toxic ones, so common words with a telling beginning count as well.
    stem = F.concat(F.substring("term", 1, STEM), F.lit(b"-"))
    related = (
        counts.where(F.col("toxic") + F.col("expected") >= LEAST_RELATED).withColumn("stem", stem)
        .join(telling.select(F.col("term").alias("stem")), "stem", "left_semi")
        .orderBy(F.desc("expected"), "term").limit(VOCABULARY)
    )
    found = [row["term"] for row in telling.select("term").union(related.select("term")).distinct().collect()]
    scorer = TermScorer({term: place for place, term in enumerate(sorted(map(bytes, found)))})

    def lookup(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            active = pd.Series([scorer.active(text) for text in frame["text"]], dtype=object)
            yield pd.DataFrame({"positive": frame["positive"].to_numpy(), "active": active})

    examples = training.mapInPandas(lookup, "positive boolean, active array<int>").toPandas()
    learn(scorer, list(examples["active"]), examples["positive"].to_numpy(bool), prior)
    return scorer


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    positive_rows: int = POSITIVE_ROWS,
    unlabelled_rows: int = UNLABELLED_ROWS,
) -> TermScorer | None:
    """A scorer learnt outside the held-out fold; None without any confirmed toxic label there."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    known = one_label_per_id(labels, "toxic", id_column)
    share, rated = known.where(~in_fold("id", FOLDS, HELD_OUT_FOLD)).agg(F.avg("label"), F.count("*")).first()
    if not share:
        return None
    # Too high a prior turns the corrected loss negative, so take the low end of its confidence interval.
    prior = min(max(share - 2 * (share / rated) ** 0.5, share / 4), 0.9)
    return fit(training_rows(rows, known, positive_rows, unlabelled_rows).checkpoint(), prior)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    positive_rows: int = POSITIVE_ROWS,
    unlabelled_rows: int = UNLABELLED_ROWS,
) -> DataFrame:
    """Score every document from 0 to 1; a higher score makes toxicity likelier.

    ``labels`` has the id column and ``toxic`` (0 or 1).  The classifier sees
    about ``positive_rows`` confirmed toxic texts and about
    ``unlabelled_rows`` others, none from the held-out fold; labels only give
    the class prior beyond that.  Returns one row per input row with the id
    column, ``held_out`` and ``score``.  Null and empty texts have no toxic
    words; without any confirmed toxic text every score is 0.
    """
    scorer = learn_toxicity(docs, labels, id_column, text_column, positive_rows, unlabelled_rows)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    held_out = in_fold("id", FOLDS, HELD_OUT_FOLD).alias("held_out")
    if scorer is None:
        return rows.select(F.col("id").alias(id_column), held_out, F.lit(0.0).alias("score"))

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "score": [scorer.score(text) for text in frame["text"]]})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(scored, f"id {kind}, score double").select(F.col("id").alias(id_column), held_out, "score")


def drop_toxic(
    docs: DataFrame, labels: DataFrame, least: float = TOXIC_FROM, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The documents with a toxicity score below ``least``, with all their columns; all without a toxic label."""
    scorer = learn_toxicity(docs, labels, id_column, text_column)
    if scorer is None:
        return docs

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([scorer.score(text) for text in texts], dtype=float)

    return docs.where(score(F.col(text_column)) < least)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and 1 where it counts as toxic."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "labels"))
    return score_toxicity(docs, labels).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
