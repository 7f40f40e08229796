"""Rendering rows as text: SQL value tuples, row text for error reports, JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sql_literal(col: Column | str) -> Column:
    """A SQL literal: bare ``NULL`` for NULL, else single-quoted with quotes doubled.

    For export files only; database writes bind values instead.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("NULL")).otherwise(
        F.concat(F.lit("'"), F.replace(text, F.lit("'"), F.lit("''")), F.lit("'"))
    )


def format_values(columns: Sequence[Column | str]) -> Column:
    """``(v1,v2,...)`` with each value rendered by :func:`sql_literal`."""
    return F.concat(F.lit("("), F.concat_ws(",", *[sql_literal(c) for c in columns]), F.lit(")"))


def value_text(field: T.StructField) -> Column:
    """One value as report text: NULL, text as is, digits, two-decimal amounts, µs timestamps."""
    c = F.col(f"`{field.name}`")
    dtype = field.dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(dtype, T.DecimalType):
        text = c.cast(T.DecimalType(38, 2)).cast("string")
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("NULL"))


def row_text(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """``(v1, v2, ...)``: the row's values in column order joined by ``', '``."""
    fields = [df.schema[c] for c in (columns or df.columns)]
    return F.concat(F.lit("("), F.concat_ws(", ", *[value_text(f) for f in fields]), F.lit(")"))
