"""Expressions over semi-structured cells held as ``VARIANT``.

A scraped record is ``map<string, variant>``: a key can be absent, hold a
JSON null, a string, a list or another JSON type.  These helpers turn such
cells into plain Spark types without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def variant_kind(v: Column) -> Column:
    """Coarse JSON type of a variant: string, array, object, number, boolean or null.

    Absent cells (SQL NULL) give SQL NULL; a JSON null gives ``'null'``.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def variant_string(v: Column) -> Column:
    """The string held by a cell; anything that is not a JSON string gives null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def variant_text(v: Column) -> Column:
    """Text of a free-text cell: a string as is, a list joined with single spaces.

    Absent cells, JSON nulls and other JSON types give null.  Null list
    elements are skipped.
    """
    return F.when(is_string(v), F.try_variant_get(v, "$", "string")).when(
        is_array(v), F.array_join(F.try_variant_get(v, "$", "array<string>"), " ")
    )


def variant_string_list(v: Column) -> Column:
    """A credit-style cell as ``array<string>``: a string becomes one element."""
    return F.when(is_string(v), F.array(F.try_variant_get(v, "$", "string"))).when(
        is_array(v), F.try_variant_get(v, "$", "array<string>")
    )


def variant_scalar_text(v: Column) -> Column:
    """Text of any cell for display: strings raw, other JSON as JSON text, JSON null as null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string")).when(
        v.isNotNull() & ~F.is_variant_null(v), F.to_json(v)
    )
