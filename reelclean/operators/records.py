"""Operators on schemaless records held as ``map<string, variant>``.

All of them are map expressions evaluated per row in the JVM; none needs a
shuffle except the key discovery of :func:`records_to_columns` and the key
statistics of :func:`key_presence`, which are ordinary aggregations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelclean.functions.variants import is_array, variant_scalar_text


def has_key(record: Column, key: str) -> Column:
    """True when the key is present, whatever its value (a JSON null counts)."""
    return F.map_contains_key(record, F.lit(key))


def filter_by_keys(
    df: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
    record: str = "record",
) -> DataFrame:
    """Keep records having any of ``any_of``, all of ``all_of`` and none of ``none_of``."""
    m = F.col(record)
    cond = F.lit(True)
    if any_of:
        any_cond = F.lit(False)
        for k in any_of:
            any_cond = any_cond | has_key(m, k)
        cond = cond & any_cond
    for k in all_of:
        cond = cond & has_key(m, k)
    for k in none_of:
        cond = cond & ~has_key(m, k)
    return df.where(cond)


def _in_list(keys: Sequence[str]):
    values = list(keys)
    return lambda k: k.isin(values) if values else F.lit(False)


def fold_keys(record: Column, keys: Sequence[str]) -> tuple[Column, Column]:
    """Split a record into (record without ``keys``, map of the present ``keys``).

    The folded map is null when none of the keys is present.
    """
    member = _in_list(keys)
    kept = F.map_filter(record, lambda k, v: ~member(k))
    folded = F.map_filter(record, lambda k, v: member(k))
    return kept, F.when(F.cardinality(folded) > 0, folded)


def alias_source(record: Column, priority: Sequence[str]) -> Column:
    """Name of the highest-priority key present in the record, else null.

    Presence decides, even when the value is a JSON null, matching a rename
    that overwrites its target whenever the old key exists.
    """
    out = F.lit(None).cast("string")
    for key in reversed(priority):
        out = F.when(has_key(record, key), F.lit(key)).otherwise(out)
    return out


def alias_value(record: Column, priority: Sequence[str]) -> Column:
    """Value of the highest-priority present key (a variant; JSON null kept)."""
    out = F.lit(None).cast("variant")
    for key in reversed(priority):
        out = F.when(has_key(record, key), F.element_at(record, F.lit(key))).otherwise(out)
    return out


def rename_aliases(record: Column, rules: Mapping[str, Sequence[str]]) -> Column:
    """Apply alias renames to a record map.

    ``rules`` maps each canonical key to its source keys, highest priority
    first (the canonical key itself is usually the last source).  Every
    source key is removed and each canonical key present in the result takes
    the value of its highest-priority source.
    """
    sources = [k for keys in rules.values() for k in keys]
    member = _in_list(sources)
    rest = F.map_filter(record, lambda k, v: ~member(k))
    entries = F.filter(
        F.array(
            *[
                F.when(
                    alias_source(record, keys).isNotNull(),
                    F.struct(F.lit(target).alias("key"), alias_value(record, keys).alias("value")),
                )
                for target, keys in rules.items()
            ]
        ),
        lambda e: e.isNotNull(),
    )
    return F.map_concat(rest, F.map_from_entries(entries))


def key_presence(df: DataFrame, record: str = "record") -> DataFrame:
    """Per distinct key: records holding it, JSON nulls, lists, and all records.

    One aggregation over the exploded keys; the total record count is a
    scalar subquery, so no join is needed.
    """
    entries = df.select(
        F.explode(F.col(record)).alias("key_name", "value")
    ).select(
        "key_name",
        F.is_variant_null("value").alias("is_null"),
        is_array(F.col("value")).alias("is_list"),
    )
    per_key = entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("is_null").alias("null_values"),
        F.count_if("is_list").alias("list_values"),
    )
    total = df.agg(F.count(F.lit(1))).scalar()
    return per_key.select(
        "key_name", "records", "null_values", "list_values", total.alias("all_records")
    )


def column_names(keys: Sequence[str]) -> list[str]:
    """A column name for each key, unique whatever the case of letters: a repeated one gets a number."""
    taken, names = {key.lower() for key in keys}, []
    used: set[str] = set()
    for key in keys:
        name, number = key, 2
        while name.lower() in used or (name != key and name.lower() in taken):
            name, number = f"{key} ({number})", number + 1
        used.add(name.lower())
        names.append(name)
    return names


def records_to_columns(
    df: DataFrame,
    ordinal: str,
    record: str = "record",
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Widen records into one column per key, null where a record lacks the key.

    Without ``keys`` the key list is discovered with one aggregation (only
    the distinct key names reach Spark's driver, and each becomes a column),
    ordered by first appearance.  Keys that differ only by case get numbered
    column names; every column's metadata holds its ``key`` as written.
    Values are text: strings as written, other JSON as JSON text, JSON null
    as null.
    """
    if keys is None:
        firsts = (
            df.select(ordinal, F.explode(F.map_keys(F.col(record))).alias("k"))
            .groupBy("k")
            .agg(F.min(ordinal).alias("first"))
            .orderBy("first", "k")
        )
        keys = [r["k"] for r in firsts.collect()]
    m = F.col(record)
    names = column_names([ordinal, *keys])[1:]
    return df.select(
        F.col(ordinal),
        *[
            variant_scalar_text(F.element_at(m, F.lit(key))).alias(name, metadata={"key": key})
            for key, name in zip(keys, names, strict=True)
        ],
    )
