"""Linking the rows of two tables that describe the same things without a common key.

Pairs that share a blocking key are compared field by field, each comparison
giving a small level of agreement.  How much a level speaks for a link is the
ratio of two chances: that true pairs reach it, and that random pairs do.  The
second comes from a sample of random pairs, the first from expectation
maximisation over the compared pairs, so no known links are needed.  Spark
compares, counts and scores the pairs; only the counts per combination of levels
reach the driver, whose number depends on the fields and not on the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelclean.session import checkpoint_root

# Random pairs that show how often fields agree by chance.
RANDOM_PAIRS = 1_000_000
LEARNING_ROUNDS = 100

# Builds the level of agreement of one field from the two rows: 0 for none, null where either side lacks it.
Comparison = Callable[[Column, Column], Column]
Weights = list[dict[int, float]]


def _compared(left: DataFrame, right: DataFrame, keys: Sequence[str], fields: Mapping[str, Comparison]) -> DataFrame:
    """Pairs that agree in all keys, with their ids and levels; rows that lack a key take no part."""
    sides = [
        table.dropna(subset=list(keys)).select(*[F.col(k).alias(f"_key{n}") for n, k in enumerate(keys)], F.struct("*").alias(name))
        for table, name in ((left, "l"), (right, "r"))
    ]
    pairs = sides[0].join(sides[1], [f"_key{n}" for n in range(len(keys))])
    levels = [compare(F.col("l"), F.col("r")).cast("int").alias(name) for name, compare in fields.items()]
    return pairs.select(F.col("l.left_id"), F.col("r.right_id"), *levels)


def _combinations(pairs: DataFrame, fields: Sequence[str]) -> dict[tuple, int]:
    return {tuple(row[:-1]): row[-1] for row in pairs.groupBy(*fields).count().collect()}


def _shares(combinations: Mapping[tuple, float], levels: Sequence[set[int]]) -> list[dict[int, float]]:
    """Per field, the share of each level among pairs where the field is known; no share is 0."""
    found = []
    for place, known in enumerate(levels):
        sums = dict.fromkeys(known, 0.5)
        for combination, count in combinations.items():
            if combination[place] is not None:
                sums[combination[place]] += count
        total = sum(sums.values())
        found.append({level: count / total for level, count in sums.items()})
    return found


def learn_weights(compared: Mapping[tuple, int], random: Mapping[tuple, int], all_pairs: int, expected: int) -> tuple[float, Weights]:
    """Log odds of a link before any comparison, and what each field's levels add to them.

    ``compared`` and ``random`` count pairs by their levels; ``all_pairs`` is
    the number of possible pairs, of which ``expected`` are first taken as links.
    """
    fields = len(next(iter(compared)))
    levels = [{c[place] for c in (*compared, *random) if c[place] is not None} | {0} for place in range(fields)]
    by_chance = _shares(random, levels)
    # At first, a true pair is taken to reach a field's highest level nine times in ten.
    linked = [{level: 0.9 if level == max(known) else 0.1 / max(len(known) - 1, 1) for level in known} for known in levels]
    links = float(expected)
    for _ in range(LEARNING_ROUNDS):
        prior = log(max(links, 0.5) / all_pairs)
        weights = [{level: log(true[level] / chance[level]) for level in true} for true, chance in zip(linked, by_chance)]
        likely = {}
        for combination, count in compared.items():
            odds = prior + sum(weight[level] for weight, level in zip(weights, combination) if level is not None)
            likely[combination] = count / (1 + exp(-max(min(odds, 50.0), -50.0)))
        before, links = links, sum(likely.values())
        linked = _shares(likely, levels)
        if abs(links - before) < 1e-6 * before:
            break
    return prior, weights


def link_rows(
    left: DataFrame, right: DataFrame, blocks: Sequence[Sequence[str]], fields: Mapping[str, Comparison], certainty: float = 0.9
) -> DataFrame:
    """``left_id, right_id, probability``: the row of ``right`` that each row of ``left`` most likely describes.

    Both tables have their id (``left_id``, ``right_id``) and the columns of
    ``blocks``; a pair is compared if it agrees in all columns of one block.
    Since a row has one true partner at most, equally good partners share the
    probability.  Links less likely than ``certainty`` are left out.
    """
    names = list(fields)
    checkpoint_root(left.sparkSession)
    left, right = left.checkpoint(), right.checkpoint()
    sizes = left.count(), right.count()
    pairs = None
    for keys in blocks:
        found = _compared(left, right, keys, fields)
        pairs = found if pairs is None else pairs.union(found)
    pairs = pairs.distinct().checkpoint()
    compared = _combinations(pairs, names)
    if not compared:
        return pairs.select("left_id", "right_id", F.lit(0.0).alias("probability"))

    groups = max(sizes[0] * sizes[1] // RANDOM_PAIRS, 1)
    dealt = [
        table.withColumn("_group", F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(groups)))
        for seed, (table, id_column) in enumerate(((left, "left_id"), (right, "right_id")))
    ]
    random = _combinations(_compared(*dealt, ["_group"], fields), names)
    prior, weights = learn_weights(compared, random, sizes[0] * sizes[1], min(sizes))

    odds = F.lit(prior)
    for name, weight in zip(names, weights):
        levels = F.create_map(*[F.lit(part) for item in weight.items() for part in item])
        odds += F.coalesce(F.element_at(levels, F.col(name)), F.lit(0.0))
    scored = pairs.groupBy("left_id", "right_id").agg(F.max(F.exp(odds)).alias("odds"))
    best = scored.groupBy("left_id").agg(F.max(F.struct("odds", "right_id")).alias("best"), F.sum("odds").alias("all"))
    return best.select("left_id", "best.right_id", (F.col("best.odds") / (1 + F.col("all"))).alias("probability")).where(F.col("probability") >= certainty)
