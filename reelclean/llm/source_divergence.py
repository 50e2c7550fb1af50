"""Audit how the words of each source differ from other sources and from its language.

A first pass over the texts finds the terms that enough documents of a language
use, exactly.  They are dealt over shards of bounded size, each with a minimal
perfect hash.  The second pass counts again with these hashes at hand: terms
become slot numbers, and every source's counts are added up in dense rows of
slots, shard by shard.  Smoothed shares are compared in these rows.

All arithmetic is on whole numbers, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelclean.llm.term_slots import TermSlots, place_terms
from reelclean.session import checkpoint_root, table_path

LEAST_DOCUMENTS, TOP_TERMS = 10, 10
SHARD_TERMS, SHARD_BYTES, PASS_BYTES = 8_192, 1 << 20, 1 << 26
BLOCK_SOURCES = 128
COUNTED_TERMS = 1 << 19
LANGUAGE_PARTS = 32

# ASCII letters in lower case and all bytes of other characters; anything else separates terms.
TERM_BYTES = bytes(value if value >= 128 or chr(value).isalpha() else 32 for value in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def kept_terms(rows: DataFrame, least_documents: int) -> DataFrame:
    """``(lang, term)`` of all terms that enough documents of the language use."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[str, Counter] = defaultdict(Counter)
        held = 0

        def part() -> Iterator[pa.RecordBatch]:
            for lang, uses in found.items():
                columns = [pa.array([lang] * len(uses), pa.string()), pa.array(uses, pa.binary()), pa.array(uses.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "documents"])
            found.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                uses = found[lang]
                held -= len(uses)
                uses.update(set(terms(text)))
                held += len(uses)
                if held > COUNTED_TERMS:
                    yield from part()
                    held = 0
        yield from part()

    counts = rows.select("lang", "text").mapInArrow(count, "lang string, term binary, documents long")
    return counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(
        F.col("documents") >= least_documents
    ).drop("documents")


def join_language(rows: DataFrame, of_language: DataFrame, spread_by: str) -> DataFrame:
    """Join on the language, with the rows of each language spread over many tasks."""
    rows = rows.withColumn("part", F.pmod(F.xxhash64(spread_by), F.lit(LANGUAGE_PARTS)).cast("int"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(LANGUAGE_PARTS - 1)))
    return rows.join(of_language.withColumn("part", parts), ["lang", "part"]).drop("part")


def place_shards(kept: DataFrame) -> DataFrame:
    """One row per shard: ``lang``, ``shards`` and ``kept`` of the language, ``shard``, ``held`` terms in it, ``terms``, ``shifts``.

    The terms are joined by spaces in the order of their slots.
    """
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum(F.length("term")).alias("bytes"))
    shards = F.ceil(F.greatest(F.col("kept") / SHARD_TERMS, F.col("bytes") / SHARD_BYTES))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        placed, shifts = place_terms(rows["term"].tolist())
        return rows.iloc[:1].drop(columns="term").assign(
            held=len(placed), terms=b" ".join(placed), shifts=shifts.tobytes()
        )

    return (
        join_language(kept, sizes.select("lang", "kept", shards.alias("shards")), "term")
        .withColumn("shard", F.crc32("term") % F.col("shards"))
        .groupBy("lang", "shard")
        .applyInPandas(place, "lang string, kept long, shards long, shard long, held long, terms binary, shifts binary")
    )


def count_slots(rows: DataFrame, held: dict[str, TermSlots]) -> DataFrame:
    """Uses of the held terms: ``(lang, source, shard, slots, uses, total)``, a null source for the whole language."""
    shared = rows.sparkSession.sparkContext.broadcast(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: defaultdict[str, defaultdict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))
        kept = 0

        def part() -> Iterator[pa.RecordBatch]:
            for lang, sources in found.items():
                slots = shared.value[lang]
                whole = np.zeros(len(slots.stored), np.int64)
                results: list[tuple] = []
                for source, counter in sources.items():
                    at, places = slots.find(list(counter))
                    uses = np.fromiter(counter.values(), np.int64, len(counter))[at]
                    whole[places] += uses
                    results.append((source, places, uses))
                results.append((None, np.flatnonzero(whole), whole[whole > 0]))
                for source, places, uses in results:
                    rows = slots.by_shard(places, uses)
                    names = [pa.array([name] * rows.num_rows, pa.string()) for name in (lang, source)]
                    yield pa.RecordBatch.from_arrays([*names, *rows.columns], names=["lang", "source", *rows.schema.names])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if lang in shared.value:
                    counter = found[lang][source]
                    kept -= len(counter)
                    counter.update(terms(text))
                    kept += len(counter)
                    if kept > COUNTED_TERMS:
                        yield from part()
                        kept = 0
        yield from part()

    return rows.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, shard long, slots array<int>, uses array<long>, total long"
    )


def shares(uses: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 and the smoothed share of each use in billionths, rounded down; exact for totals below 10**14."""
    whole, rest = np.divmod((uses + 2) * 31_250, total)
    return 1 + whole * 32_000 + rest * 32_000 // total


def divergence(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a - b) ** 2 // (a + b)


def compare_sources(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Divergences within one shard of a language, for the sources of one block or between those of two.

    Rows with a ``size`` name the groups that take part (no source: the whole
    language); the others hold uses.  Pairs are summed over the shard's terms.
    """
    lang, _, low, high = key
    is_group = rows["size"].notna()
    groups, counted = rows[is_group], rows[~is_group]
    names = [None if pd.isna(name) else name for name in groups["source"]]
    place = {name: at for at, name in enumerate(names)}
    language = place.pop(None, None)
    uses = np.zeros((len(groups), int(groups["held"].iloc[0])), np.int64)
    for source, slots, found in zip(counted["source"], counted["slots"], counted["uses"], strict=True):
        np.add.at(uses[language if pd.isna(source) else place[source]], slots, found)
    total = groups["size"].to_numpy(np.int64) + 2 * groups["kept"].to_numpy(np.int64)
    share = shares(uses, np.maximum(total, 1)[:, None])
    out = []
    sides = groups["block"].to_numpy()
    for at in place.values():
        others = [to for to in place.values() if to > at and (low == high or sides[to] != sides[at])]
        for to, value in zip(others, divergence(share[others], share[at]).sum(1).tolist()):
            out += [(names[at], "pair", names[to], value), (names[to], "pair", names[at], value)]
    if language is not None:
        words = groups["terms"].iloc[language].split()
        order = np.argsort(np.argsort(np.array(words, object)))
        for at in place.values():
            more = np.flatnonzero((uses[at] > 0) & (share[at] > share[language]))
            value = divergence(share[at][more], share[language][more])
            best = np.lexsort((order[more], -value))[:TOP_TERMS]
            out += [(names[at], "term", words[more[top]].decode(), int(value[top])) for top in best]
    return pd.DataFrame([(lang, *row) for row in out], columns=["lang", "source", "part", "item", "value"])


def in_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """Deal sources over blocks and repeat rows for every two blocks to compare; languages meet each block alone."""
    own, other = F.pmod(F.xxhash64("source"), F.lit(blocks)), F.col("other")
    side = lambda of_two: F.when(F.col("source").isNull(), other).otherwise(of_two(own, other))
    return rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))).select(
        *rows.columns, own.alias("block"), side(F.least).alias("low"), side(F.greatest).alias("high")
    )


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """How far the sources of each language differ in the terms they use.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty
    strings, repeated rows count each time, and further columns are ignored.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has every other source of the language with the divergence
    summed over all terms that ``least_documents`` documents of the language
    use, 0 where there are none.  Part ``term`` has the 10 terms that the
    source uses more than its language does, by divergence.

    The texts are read once more for every 64 MB of terms that are kept.
    """
    checkpoint_root(docs.sparkSession)
    known = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = docs.select(known("lang"), known("source"), F.col("text").cast("binary").alias("text"))
    shards = place_shards(kept_terms(rows, least_documents).checkpoint()).checkpoint()
    held_bytes = shards.agg(F.sum(F.length("terms") + F.length("shifts"))).first()[0] or 0
    passes = -(-held_bytes // PASS_BYTES) or 1
    counted = None
    for number in range(passes):
        held: defaultdict[tuple, dict] = defaultdict(dict)
        for row in shards.where(F.pmod(F.xxhash64("lang", "shard"), F.lit(passes)) == number).toLocalIterator():
            held[row["lang"], row["shards"]][row["shard"]] = row["terms"].split(), np.frombuffer(row["shifts"], np.int32)
        slots = {lang: TermSlots.of(size, placed) for (lang, size), placed in held.items()}
        part = count_slots(rows, slots).checkpoint()
        counted = counted.union(part) if counted else part

    both = F.explode(F.array("source", F.lit(None))).alias("source")
    groups = (
        rows.select("lang", "source").distinct().select("lang", both, F.lit(0).alias("total"))
        .union(counted.select("lang", "source", "total"))
        .groupBy("lang", "source").agg(F.sum("total").alias("size")).checkpoint()
    )
    most = groups.groupBy("lang").count().agg(F.max("count")).first()[0] or 1
    # A language without kept terms still has pairs of sources, so it gets an empty shard.
    without = groups.select("lang").distinct().join(shards, "lang", "left_anti")
    nothing = without.select("lang", F.lit(0).alias("shard"), F.lit(0).alias("kept"), F.lit(0).alias("held"), F.lit(b"").alias("terms"))
    every = shards.select("lang", "shard", "kept", "held", "terms").union(nothing)
    taking_part = join_language(every, groups, "shard").withColumn("terms", F.when(F.col("source").isNull(), F.col("terms")))
    dense = in_blocks(taking_part.unionByName(counted.drop("total"), allowMissingColumns=True), -(-most // BLOCK_SOURCES))
    compared = dense.groupBy("lang", "shard", "low", "high").applyInPandas(
        compare_sources, "lang string, source string, part string, item string, value long"
    )
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))
    )


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ, by language."""
    return audit_sources(spark.read.parquet(table_path(tables_dir, "documents")))
