"""Row filters: required keys and the newest load day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(columns: Sequence[str]) -> Column:
    """True when every named column is non-NULL (NaN is a value, not missing)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``columns`` are non-NULL; empty text is kept."""
    return df.where(all_not_null(columns))


def global_max(df: DataFrame, expr: Column | str):
    """Table-wide maximum of ``expr`` as a Python value (None on empty input).

    One small aggregation job; only the referenced column is read.
    """
    expr = F.col(expr) if isinstance(expr, str) else expr
    return df.agg(F.max(expr).alias("m")).first()["m"]


#: Days before an expected time in which the greatest time is looked for, one range after the other.
SEARCHED_DAYS = (2, 32)


def latest_time(df: DataFrame, ts: str, near: dt.datetime | None = None) -> dt.datetime | None:
    """The greatest non-NULL ``ts`` over the whole table.

    With a time ``near`` which it is expected, later rows and those of a few
    days before are tried first. That filter reaches the parquet scan, whose
    tasks then read only the footers of files, and row groups that can hold
    such times. If any row is found, the greatest time is among them, so the
    result never depends on ``near``, nor on files having statistics.
    """
    for days in SEARCHED_DAYS if near is not None else ():
        latest = global_max(df.where(F.col(ts) >= _time(near - dt.timedelta(days=days))), ts)
        if latest is not None:
            return latest
    return global_max(df, ts)


def latest_load_day(df: DataFrame, ts: str, near: dt.datetime | None = None) -> dt.date | None:
    """Calendar day of the greatest non-NULL ``ts`` over the whole table."""
    latest = latest_time(df, ts, near)
    return None if latest is None else latest.date()


def _time(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def on_day(ts: str, day: dt.date) -> Column:
    """``ts`` falls on ``day``, written as a range so parquet can skip row groups."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return (F.col(ts) >= _time(start)) & (F.col(ts) < _time(end))


def latest_batch(df: DataFrame, ts: str, day_col: str | None = None, near: dt.datetime | None = None) -> DataFrame:
    """Rows loaded on the newest load day of the whole table.

    The day is taken over all rows before any other filter, so a day that
    holds only unusable rows still wins. No rows when no time is set.

    Without ``day_col`` the filter is a range on ``ts``, which parquet uses
    to skip row groups. When the table is partitioned by a load-day column,
    pass it as ``day_col``: the newest day then comes from that column and
    the filter prunes whole partitions. It must equal ``to_date(ts)``.
    ``near`` helps to find the newest day without a scan of the whole column
    (see :func:`latest_time`).
    """
    if day_col is not None:
        day = global_max(df.where(F.col(ts).isNotNull()), day_col)
        if day is None:
            return df.limit(0)
        return df.where((F.col(day_col) == F.lit(day)) & on_day(ts, day))
    day = latest_load_day(df, ts, near)
    if day is None:
        return df.limit(0)
    return df.where(on_day(ts, day))
