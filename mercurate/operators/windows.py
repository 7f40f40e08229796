"""Newest row per key.

``row_number() = 1`` over a key window lets Spark insert a partial
group limit before the shuffle (``WindowGroupLimit``), so each task keeps at
most one row per key before exchanging; a hot key does not ship all its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc_nulls_last(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def asc_nulls_first(name: str) -> Column:
    return F.col(name).asc_nulls_first()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first row by ``order_by`` (NULL keys form a group)."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order_by)
    return df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") == 1).drop("__rank")
