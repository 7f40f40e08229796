"""Profit-and-loss history: newest raw value per (account, period) into stage.

Tables
------
``raw_pl_history``   raw P&L values, several versions per key over time.
``stage_pl_history`` stored P&L values keyed by (internal_mid, period).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercurate.operators.merge import merge_into, s
from mercurate.operators.windows import asc_nulls_first, desc_nulls_last, latest_per_key
from mercurate.plans.common import publish_and_read, stored
from mercurate.sources.tables import load

PL_KEYS = ["internal_mid", "period"]
RAW_PL_COLUMNS = ["internal_mid", "period", "value", "meta_file_name", "meta_insert_timestamp", "meta_validation_errors"]
STAGE_PL_COLUMNS = ["internal_mid", "period", "value"]



def pl_order() -> list:
    """Newest first: load time (NULL last), then value (NULL last), file name, error text (NULL first)."""
    return [
        desc_nulls_last("meta_insert_timestamp"),
        desc_nulls_last("value"),
        desc_nulls_last("meta_file_name"),
        asc_nulls_first("meta_validation_errors"),
    ]


def latest_pl_rows(raw: DataFrame) -> DataFrame:
    """One raw row per (internal_mid, period), NULL keys grouping together."""
    return latest_per_key(raw.select(*RAW_PL_COLUMNS), PL_KEYS, pl_order())


def latest_pl_value_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Keep the newest raw P&L row per account and period."""
    return latest_pl_rows(load(spark, root, "raw_pl_history"))


def upsert_pl(stage: DataFrame, source: DataFrame) -> DataFrame:
    """Stage rows of a source key take its value; other source rows are inserted.

    NULL keys never match, so a NULL-key source row is always inserted.
    """
    return merge_into(
        stage.select(*STAGE_PL_COLUMNS),
        source.select(*STAGE_PL_COLUMNS),
        PL_KEYS,
        update={"value": s("value")},
        insert={c: s(c) for c in STAGE_PL_COLUMNS},
        check_unique=False,  # one source row per key
        broadcast_rows=0,  # the source grows with the raw history
    )


def load_pl_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert the newest raw P&L value per account and period into the stored table."""
    raw, stage = load(spark, root, "raw_pl_history"), stored(spark, root, "stage_pl_history", target)
    return publish_and_read(spark, upsert_pl(stage, latest_pl_rows(raw)), target, "stage_pl_history")
