"""Tell the language of texts by their character sequences.

Sequences of one to three characters are hashed into buckets and weighted by
TF-IDF.  A multinomial logistic regression is learnt from them by following the
regularised leader with an elastic-net penalty, which leaves most weights at
zero.  A temperature, set on texts kept aside, makes the scores honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.llm.labels import in_fold
from reelclean.session import checkpoint_root, table_path

TRAINING_ROWS = 4_000
FOLDS, HELD_OUT_FOLD = 5, 0
LONGEST, BUCKET_BITS, BLOCK_CHARACTERS = 3, 16, 1 << 20
ROUNDS, RATE, SMOOTH, LASSO, RIDGE = 4, 0.5, 1.0, 1e-3, 1e-3
UNKNOWN = "und"


def sequences(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's character sequences in ascending order, and how often each occurs."""
    letters = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for start in range(0, len(letters), BLOCK_CHARACTERS):
        code, codes = np.zeros(BLOCK_CHARACTERS, np.uint32), []
        for ahead in range(start, start + LONGEST):
            more = letters[ahead : ahead + BLOCK_CHARACTERS]
            code = (code[: len(more)] + more + np.uint32(1)) * np.uint32(2654435761)
            codes.append(code >> np.uint32(32 - BUCKET_BITS))
        counts += np.bincount(np.concatenate(codes), minlength=len(counts))
    found = np.flatnonzero(counts)
    return found, counts[found]


def chances(margins: np.ndarray) -> np.ndarray:
    raised = np.exp(margins - margins.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


@dataclass
class LanguageScorer:
    """Weights of each bucket (rows) for each language (columns)."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found, counts = sequences(text)
        values = np.log1p(counts) * self.rarity[found]
        return found, values / max(np.linalg.norm(values), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        found, values = self.features(text)
        chance = chances(values @ self.weights[found] / self.temperature)
        return self.languages[int(chance.argmax())], float(chance.max())


def document_rarity(rows: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = np.zeros((1 << BUCKET_BITS) + 1, np.int64)  # the last place counts texts
        for batch in batches:
            for text in batch.column(0).to_pylist():
                documents[sequences(text)[0]] += 1
            documents[-1] += batch.num_rows
        bucket = np.flatnonzero(documents)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(documents[bucket])], names=["bucket", "documents"])

    found = (
        rows.select("text").mapInArrow(count, "bucket long, documents long")
        .groupBy("bucket").agg(F.sum("documents").alias("documents")).toPandas()
    )
    documents = np.zeros((1 << BUCKET_BITS) + 1)
    documents[found["bucket"].to_numpy(np.int64)] = found["documents"]
    return np.log((documents[-1] + 1) / (documents[:-1] + 1)) + 1


def follow_leader(examples: list[tuple[np.ndarray, np.ndarray]], answers: np.ndarray, kinds: int) -> np.ndarray:
    """Weights after a few passes over the examples, each of which moves the buckets that it holds."""
    pull, force = np.zeros((2, 1 << BUCKET_BITS, kinds))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        free = np.sign(pull[at]) * np.maximum(np.abs(pull[at]) - LASSO, 0)
        return -free / ((SMOOTH + np.sqrt(force[at])) / RATE + RIDGE)

    order = np.random.default_rng(3)
    for _ in range(ROUNDS):
        for number in order.permutation(len(examples)):
            found, values = examples[number]
            now = weights(found)
            missed = chances(values @ now)
            missed[answers[number]] -= 1
            slope = values[:, None] * missed
            grown = force[found] + slope**2
            pull[found] += slope - (np.sqrt(grown) - np.sqrt(force[found])) / RATE * now
            force[found] = grown
    return weights(slice(None))


def best_temperature(margins: np.ndarray, answers: np.ndarray) -> float:
    """The temperature at which the answers are likeliest, from 1/20 to 20."""
    tried = np.geomspace(0.05, 20, 200)
    loss = [-np.log(chances(margins / t)[np.arange(len(answers)), answers] + 1e-12).sum() for t in tried]
    return float(tried[int(np.argmin(loss))])


def learn_languages(rows: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageScorer:
    """Learn from ``text, lang`` rows without nulls: frequencies from all, weights from about ``training_rows``.

    Each language gives equally many examples, or all that it has.
    """
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    scorer = LanguageScorer(languages, document_rarity(rows), np.zeros((1 << BUCKET_BITS, len(languages))))
    if not languages:
        return scorer
    quota = -(-training_rows // len(languages))
    share = F.create_map(*[F.lit(part) for lang in languages for part in (lang, quota / sizes[lang])])
    drawn = rows.withColumn("place", F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30))

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scorer.features(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), batch.column(2), pa.array([at for at, _ in found], pa.list_(pa.int32())),
                 pa.array([values for _, values in found], pa.list_(pa.float64()))],
                names=["lang", "place", "found", "values"],
            )

    sample = (
        drawn.where(F.col("place") < share[F.col("lang")])
        .mapInArrow(prepare, "lang string, place double, found array<int>, values array<double>")
        .toArrow().to_pandas().sort_values("place", ignore_index=True)
    )
    examples = list(zip(sample["found"], sample["values"], strict=True))
    answers = np.searchsorted(languages, sample["lang"].to_numpy(object))
    aside = np.arange(len(examples)) % 5 == 4
    scorer.weights = follow_leader([examples[at] for at in np.flatnonzero(~aside)], answers[~aside], len(languages))
    if aside.any():
        margins = np.array([examples[at][1] @ scorer.weights[examples[at][0]] for at in np.flatnonzero(aside)])
        scorer.temperature = best_temperature(margins, answers[aside])
    return scorer


def identify_languages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Predict the language of every whole text.

    Learns from documents outside the held-out fold that have a language.
    Returns one row per input row: the id column, ``held_out``, ``lang_pred``
    and ``score`` from 0 to 1.  Texts that are null or have no letter get
    ``und`` and 0, as do all texts if there is nothing to learn from.
    Repeated rows and null ids are treated like any other; further columns are
    not carried.
    """
    checkpoint_root(docs.sparkSession)
    held_out = in_fold("id", FOLDS, HELD_OUT_FOLD)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    scorer = learn_languages(rows.where(~held_out).select("text", "lang").dropna(), training_rows)

    def predict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [scorer.predict(None if pd.isna(text) else text) for text in frame["text"]]
            yield pd.DataFrame({
                "id": frame["id"], "lang_pred": [lang for lang, _ in found], "score": [score for _, score in found],
            })

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "text").mapInPandas(predict, f"id {kind}, lang_pred string, score double").select(
        F.col("id").alias(id_column), held_out.alias("held_out"), "lang_pred", "score"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(spark.read.parquet(table_path(tables_dir, "documents")))
