"""Likelihood of whole texts under a suffix-tree language model and a word-count baseline.

Two trees make the model.  One spells words: it is grown on the distinct words
of all training documents with their counts, and every distinct word is scored
once.  Texts then look up common words in a table of bounded size; their other
words are joined with the full table.  The other tree is grown on the training
texts themselves and predicts each word from the words before it, starting from
what the first tree and the counts give the word alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelclean.llm.labels import in_fold
from reelclean.llm.phrase_tree import PhraseTree
from reelclean.llm.suffix_tree import END, SuffixTree
from reelclean.session import checkpoint_root, table_path

FOLDS, HELD_OUT_FOLD = 7, 2
LEVELS, LEAST_SHARE = 8, 2e-6
COMMON_WORDS = 1 << 18
COUNTED_WORDS = 1 << 19
EARLIER_WORDS, LEAST_PHRASE_SHARE = 4, 1e-5
SLOTS, BATCH_ROWS = 1 << 18, 1_000


def tokens(text: str | None) -> list[bytes]:
    """Words of a text with A to Z in lower case, then the end of the text."""
    return [*(text or "").encode().lower().split(), END]


def count_words(rows: DataFrame) -> DataFrame:
    """``(word, seen, uses)``: occurrences in training texts and in all texts."""

    def count(batches):
        seen, uses = Counter(), Counter()

        def part():
            words = list(uses)
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array([seen[w] for w in words], pa.int64()), pa.array(list(uses.values()), pa.int64())],
                names=["word", "seen", "uses"],
            )

        for batch in batches:
            for held_out, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = tokens(text)
                uses.update(words)
                if not held_out:
                    seen.update(words)
                if len(uses) > COUNTED_WORDS:
                    yield part()
                    seen.clear(), uses.clear()
        yield part()

    counted = rows.mapInArrow(count, "word binary, seen long, uses long")
    return counted.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("uses").alias("uses"))


def grow_tree(words: DataFrame, levels: int = LEVELS, least_share: float = LEAST_SHARE) -> SuffixTree:
    """Grow the tree on distinct words with their counts in ``seen``.

    Contexts that precede less than ``least_share`` of all bytes are dropped,
    so no level has more than ``1 / least_share`` of them at any scale.
    """
    known = words.where("seen > 0").select("word", "seen")
    total = known.agg(F.sum(F.col("seen") * (F.length("word") + 1))).first()[0] or 0
    tree = SuffixTree()
    for level in range(levels + 1):

        def count(batches, tree=tree):
            for batch in batches:
                keys, counts = tree.longer_contexts(batch.column(0).to_pylist(), batch.column(1).to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "n"])

        sums = known.mapInArrow(count, "key long, n double").groupBy("key").agg(F.sum("n").alias("n"))
        contexts = (
            sums.groupBy(F.shiftright("key", 8).alias("context"))
            .agg(F.sum("n").alias("size"), F.collect_list(F.struct("key", "n")).alias("next"))
            .where(F.col("size") >= max(2.0, least_share * total) if level else F.lit(True))
            .select(F.explode("next").alias("next")).select("next.*").where("n > 0")
        )
        found = contexts.toPandas().sort_values("key")
        keys, counts = found["key"].to_numpy(np.int64), found["n"].to_numpy(float)
        if not level:
            tree.add_root(keys, counts)
        elif not len(keys) or not tree.add_level(keys, counts, total):
            break
    return tree


def score_words(words: DataFrame, tree: SuffixTree, total: int, distinct: int) -> DataFrame:
    """Add ``chance``, the log10 probability of each distinct word.

    The longest context of a word is its whole spelling, so the word's own
    count is smoothed with what the tree gives its bytes.
    """

    def score(batches):
        for batch in batches:
            spelled = 10 ** tree.score(batch.column(0).to_pylist())
            chance = np.log10((batch.column(1).to_numpy() + distinct * spelled) / (total + distinct))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(chance)], names=["word", "seen", "uses", "chance"]
            )

    return words.mapInArrow(score, "word binary, seen long, uses long, chance double")


def common_words(words: DataFrame, most: int) -> DataFrame:
    """The most used words, at most ``most`` of them."""
    size = F.floor(F.log2("uses") * 8).alias("size")
    left, least = most, None
    for row in words.groupBy(size).count().orderBy(F.desc("size")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["size"]
    return words.where(F.lit(False) if least is None else size >= least)


def numbered_texts(batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Small batches whose last column holds the numbered words of each text: the batch, all words in a row and sizes."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(start, BATCH_ROWS)
            words = part.columns[-1]
            yield part, words.flatten().to_numpy().astype(np.int64), words.value_lengths().to_numpy().astype(np.int64)


def grow_phrases(texts: DataFrame, chances: np.ndarray, total: int, least: float) -> PhraseTree:
    """Grow the tree of earlier words on the numbered ``words`` of training texts.

    Only phrases that occur ``least`` times count, so no level has more than
    ``total / least`` of them.  All phrases are first added up in a fixed
    number of slots; those in a slot below ``least`` need no count of their own.
    """
    tree = PhraseTree(chances)
    slot = lambda keys: ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)
    for _ in range(EARLIER_WORDS):

        def fill(batches, tree=tree):
            sums = np.zeros(SLOTS, np.int64)
            for _, words, sizes in numbered_texts(batches):
                sums += np.bincount(slot(tree.longer_phrases(words, sizes)), minlength=SLOTS)
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], names=["key", "n"])

        def often(counts):
            sums = texts.select("words").mapInArrow(counts, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
            return sums.where(F.col("n") >= least).toPandas().sort_values("key")

        full = np.zeros(SLOTS, bool)
        full[often(fill)["key"].to_numpy(np.int64)] = True

        def count(batches, tree=tree, full=full):
            for _, words, sizes in numbered_texts(batches):
                keys = tree.longer_phrases(words, sizes)
                keys, counts = np.unique(keys[full[slot(keys)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "n"])

        found = often(count)
        if not tree.add_level(found["key"].to_numpy(np.int64), found["n"].to_numpy(float), total):
            break
    return tree


def score_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_common: int = COMMON_WORDS
) -> DataFrame:
    """Log10 probability of every whole text under the suffix tree and under smoothed word counts.

    Documents in the held-out fold are scored but not learnt from.  Returns
    one row per input row: the id column, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score``.  A null or empty text is its end alone.
    Repeated rows count each time; further input columns are not carried.
    """
    checkpoint_root(docs.sparkSession)
    held_out = in_fold(id_column, FOLDS, HELD_OUT_FOLD).alias("held_out")
    rows = docs.select(F.col(id_column).alias("id"), held_out, F.col(text_column).alias("text"))
    counted = count_words(rows).checkpoint()
    train_tokens, vocabulary = counted.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count_if(F.col("seen") > 0)).first()
    words = score_words(counted, grow_tree(counted), max(train_tokens, 1), vocabulary + 1).checkpoint()
    common = common_words(words, most_common).toPandas().sort_values(["seen", "word"], ascending=False)
    places = dict(zip(map(bytes, common["word"]), range(len(common))))
    # The last row stands for words that are not in the table.
    values = np.zeros((len(common) + 1, 3))
    values[:-1] = np.column_stack([common["seen"] > 0, np.log10(common["seen"].to_numpy(float) + 1), common["chance"]])
    shared = docs.sparkSession.sparkContext.broadcast((places, values))
    # A phrase is no more frequent than its words, so only frequent words keep a number of their own.
    least = max(2.0, LEAST_PHRASE_SHARE * train_tokens)
    frequent = int((common["seen"] >= least).sum())

    def look_up(batches):
        places, values = shared.value
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            sums, sizes, rare, numbers = [], [], [], []
            for text in batch.column(2).to_pylist():
                words = tokens(text)
                found = np.fromiter(map(places.get, words, repeat(len(places))), np.int32, len(words))
                sums.append(values[found].sum(0))
                sizes.append(len(words))
                rare.append([words[at] for at in np.flatnonzero(found == len(places)).tolist()])
                numbers.append(np.minimum(found, frequent))
            known, base, chance = np.array(sums).reshape(-1, 3).T
            row = pa.array(number + np.arange(len(sizes)))
            number += len(sizes)
            yield pa.RecordBatch.from_arrays(
                [row, batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(known), pa.array(base),
                 pa.array(chance), pa.array(rare, pa.list_(pa.binary())), pa.array(numbers, pa.list_(pa.int32()))],
                names=["row", "id", "held_out", "n_tokens", "known", "base", "chance", "rare", "words"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    schema = (
        f"row long, id {kind}, held_out boolean, n_tokens long, known double, base double, chance double, "
        "rare array<binary>, words array<int>"
    )
    texts = rows.mapInArrow(look_up, schema).checkpoint()
    tree = grow_phrases(texts.where("NOT held_out"), values[:frequent, 2], max(train_tokens, 1), least)

    def add_contexts(batches):
        for part, words, sizes in numbered_texts(batches):
            chance = part.column("chance").to_numpy() + tree.text_gains(words, sizes)
            yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(chance)], names=part.schema.names[:-1])

    rest = (
        texts.select("row", F.explode("rare").alias("word")).join(words, "word")
        .groupBy("row").agg(
            F.count_if(F.col("seen") > 0).alias("more_known"),
            F.sum(F.log10(F.col("seen") + 1)).alias("more_base"),
            F.sum("chance").alias("more_chance"),
        )
    )
    in_context = texts.select("row", "id", "held_out", "n_tokens", "known", "base", "chance", "words").mapInArrow(
        add_contexts, schema.partition(", rare")[0]
    )
    unit = float(np.log10(train_tokens + vocabulary + 1))
    plus = lambda name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
    return in_context.join(rest, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        plus("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (plus("base") - F.col("n_tokens") * unit).alias("base_score"),
        plus("chance").alias("score"),
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document, learnt from six sevenths of them."""
    return score_texts(spark.read.parquet(table_path(tables_dir, "documents")))
