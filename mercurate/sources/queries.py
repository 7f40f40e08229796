"""Query results as job inputs."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def scan_query(spark: SparkSession, sql: str, params: Mapping[str, Any] | None = None,
               **tables: DataFrame) -> DataFrame:
    """Run ``sql`` in Spark's dialect as a lazy input.

    ``{name}`` placeholders refer to the DataFrames passed as keyword
    arguments; ``:name`` markers are bound from ``params`` as typed values,
    never spliced into the text, so a value holding a quote cannot change
    the query.
    """
    return spark.sql(sql, args=dict(params or {}), **tables)
