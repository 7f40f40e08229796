"""Shared pieces of the curation jobs: the run clock and result publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurate.session import scratch_path
from mercurate.sources.tables import load, publish, scan_table, table_exists

#: Run time used when a job is called without one: midnight closing the
#: sample load window (loads run from 2024-01-01 to 2024-06-30). Scheduled
#: runs pass their own ``now``.
DEFAULT_RUN_TIME = dt.datetime(2024, 7, 1)


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A zone-free timestamp literal (the tables store ``timestamp_ntz``)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.datetime | dt.date) -> Column:
    day = value.date() if isinstance(value, dt.datetime) else value
    return F.lit(day.isoformat()).cast("date")


def stored(spark: SparkSession, root: str, name: str, target: str | None) -> DataFrame:
    """The table a job updates: as its last run left it in ``target``, or ``root``'s table before the first run."""
    return scan_table(spark, target) if target and table_exists(spark, target) else load(spark, root, name)


def publish_and_read(spark: SparkSession, df: DataFrame, target: str | None, name: str) -> DataFrame:
    """Publish ``df`` as the next version of ``target`` and return it read back.

    Without a ``target`` the result goes to a fresh table under the session's
    checkpoint folder.
    """
    target = target or scratch_path(spark, name)
    publish(df, target)
    return scan_table(spark, target)
