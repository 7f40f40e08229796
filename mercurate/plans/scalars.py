"""Column functions the curation jobs rely on, shown over the raw tables.

Each query applies one family of built-in expressions to a whole table:
calendar days of load times, the run clock, NULL defaults and markers, and
the string handling used for sort codes and hierarchy labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurate.plans.common import DEFAULT_RUN_TIME, date_lit, ts_lit
from mercurate.sources.tables import load


def scalar_dates(spark: SparkSession, root: str) -> DataFrame:
    """Load times truncated to their day, and as calendar dates."""
    raw = load(spark, root, "raw_outlet_fees")
    return raw.select(
        "meta_file_name", "meta_insert_timestamp",
        F.date_trunc("day", "meta_insert_timestamp").cast("timestamp_ntz").alias("load_day_start"),
        F.to_date("meta_insert_timestamp").alias("load_date"),
    )


def scalar_clock(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Stage rows against the run clock: its time, its date, and whether the insert is dated by then."""
    stage = load(spark, root, "stage_outlet_fees")
    return stage.select(
        "internal_mid", "period", "fee_id", "insert_timestamp",
        ts_lit(now).alias("run_time"),
        date_lit(now).alias("run_date"),
        (F.to_date("insert_timestamp") <= date_lit(now)).alias("dated_by_run"),
    )


def scalar_nulls(spark: SparkSession, root: str) -> DataFrame:
    """NULL defaults, choices and the text-marker round trip on manager rows.

    ``name_marker`` writes NULL as the text ``NULL``; reading it back with
    ``nullif`` cannot tell that marker from a real name ``NULL``, which is
    why loads bind values instead.
    """
    raw = load(spark, root, "raw_relationship_managers")
    marker = F.coalesce(F.col("name"), F.lit("NULL"))
    return raw.select(
        "relationship_manager_id", "name", "team",
        F.coalesce("team", F.lit("unassigned")).alias("team_or_default"),
        F.when(F.col("meta_validation_errors").isNotNull(), F.lit("rejected")).otherwise(F.lit("clean")).alias("state"),
        marker.alias("name_marker"),
        F.nullif(marker, F.lit("NULL")).alias("name_from_marker"),
    )


def scalar_strings(spark: SparkSession, root: str) -> DataFrame:
    """Sort-code prefixes, type tests and label arithmetic on yesterday's snapshot."""
    prev = load(spark, root, "account_attributes_previous")
    accounts = load(spark, root, "account_attributes").select("internal_mid", "settlement_sort_code")
    label = F.col("current_standard_mid_type")
    level = F.expr("substring(current_standard_mid_type, 8)").try_cast("int")
    joined = prev.join(accounts, "internal_mid", "left")
    return joined.select(
        "internal_mid", "settlement_sort_code", "account_type", "current_standard_mid_type",
        F.substring("settlement_sort_code", 1, 2).alias("sort_code_head"),
        F.col("account_type").contains("OUT").alias("type_mentions_out"),
        F.col("current_standard_mid_type").startswith("Chain_L").alias("is_chain"),
        F.when(label.startswith("Chain_L"), F.concat(F.lit("Chain_L"), (level + 1).cast("string")))
        .alias("next_chain_label"),
        F.replace(F.replace(F.lit("account {id} of type {type}"), F.lit("{id}"), F.col("internal_mid")), F.lit("{type}"), F.col("account_type"))
        .alias("template"),
    )
