"""Keyed aggregations used by the curation jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last_key(columns: Sequence[str]) -> list[Column]:
    """Struct fields that order ``columns`` ascending with NULLs last."""
    fields: list[Column] = []
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"__n{i}"))
        fields.append(F.col(c).alias(f"__v{i}"))
    return fields


def smallest_row_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One whole row per key: the smallest by ``order`` (ascending, NULLs last).

    ``min`` over a struct is an ordinary hash aggregate with a map-side
    partial step, and it returns the values of one row, never a mix.
    Strings compare by code point.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*nulls_last_key(order), *[F.col(c).alias(c) for c in rest])
    return df.groupBy(*keys).agg(F.min(packed).alias("__w")).select(
        *keys, *[F.col(f"__w.`{c}`").alias(c) for c in rest]
    )


def count_copies(df: DataFrame, out: str = "n_copies") -> DataFrame:
    """One row per distinct row (NULLs equal) with how often it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(out))
