"""Checks of the stored fees: against the raw history, for gaps, for outliers, and night by night."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercurate.functions.rules import MONTH
from mercurate.operators.filters import require_not_null
from mercurate.operators.sizing import broadcast_if_bounded, materialize
from mercurate.plans.accounts import OUTLET_TYPES
from mercurate.plans.common import publish_and_read
from mercurate.plans.fees import FEE_KEYS, LOAD_TIME, winning_fee_per_key
from mercurate.sources.tables import load

# --------------------------------------------------------------------------
# Stored fees against the raw history
# --------------------------------------------------------------------------


def audit_fees(raw: DataFrame, stage: DataFrame) -> DataFrame:
    """Fees that the stored table lacks, cannot explain or holds with another value."""
    expected = winning_fee_per_key(require_not_null(raw, [*FEE_KEYS, LOAD_TIME])).select(
        *FEE_KEYS, F.col("fee_value").alias("expected_value"), F.lit(True).alias("__expected"))
    stored = stage.select(*FEE_KEYS, F.col("fee_value").alias("stored_value"), F.lit(True).alias("__stored"))
    issue = (
        F.when(F.col("__stored").isNull(), "missing")
        .when(F.col("__expected").isNull(), "unexpected")
        .when(~F.col("expected_value").eqNullSafe(F.col("stored_value")), "different")
    )
    both = expected.join(stored, FEE_KEYS, "full").withColumn("issue", issue)
    return both.where("issue IS NOT NULL").select(*FEE_KEYS, "issue", "expected_value", "stored_value")


def audit_stage_fees(spark: SparkSession, root: str) -> DataFrame:
    """Audit the stored fee table against the whole raw load history."""
    return audit_fees(load(spark, root, "raw_outlet_fees"), load(spark, root, "stage_outlet_fees"))


# --------------------------------------------------------------------------
# Outliers
# --------------------------------------------------------------------------


def fee_bounds(stage: DataFrame) -> DataFrame:
    """Usual range per fee code: three interquartile ranges beyond the quartiles, as exact decimals.

    Equal values are counted first, so the running count per fee code
    goes over distinct amounts and not over rows.
    """
    counts = stage.where("fee_value IS NOT NULL").groupBy("fee_id", "fee_value").agg(F.count(F.lit(1)).alias("n"))
    code = Window.partitionBy("fee_id")
    reached = 4 * F.sum("n").over(code.orderBy("fee_value"))
    ranked = counts.select("fee_id", "fee_value", reached.alias("reached"), F.sum("n").over(code).alias("total"))
    quartiles = ranked.groupBy("fee_id").agg(*(
        F.min(F.when(F.col("reached") >= k * F.col("total"), F.col("fee_value"))).alias(f"q{k}") for k in (1, 3)))
    reach = 3 * (F.col("q3") - F.col("q1"))
    return quartiles.select(
        "fee_id", (F.col("q1") - reach).cast("decimal(20,2)").alias("lower_bound"),
        (F.col("q3") + reach).cast("decimal(20,2)").alias("upper_bound"))


def tag_outliers(stage: DataFrame) -> DataFrame:
    """Every stored fee with the bounds of its fee code, tagged ``low`` or ``high`` if outside them.

    The bounds are a row per fee code. They are written first, so that their
    size is known and the stored fees need not be moved to meet them.
    """
    bounds, _ = broadcast_if_bounded(materialize(fee_bounds(stage)))
    outlier = F.when(F.col("fee_value") < F.col("lower_bound"), "low").when(F.col("fee_value") > F.col("upper_bound"), "high")
    return stage.select(*FEE_KEYS, "fee_value").join(bounds, "fee_id", "left").select(
        *FEE_KEYS, "fee_value", "lower_bound", "upper_bound", outlier.alias("outlier"))


def tag_fee_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Tag stored fees far outside the usual range of their fee code."""
    return tag_outliers(load(spark, root, "stage_outlet_fees"))


# --------------------------------------------------------------------------
# Months without fees
# --------------------------------------------------------------------------


def _period(month: Column) -> Column:
    return F.concat(F.lpad(F.floor(month / 12).cast("string"), 4, "0"), F.lpad((month % 12 + 1).cast("string"), 2, "0"))


def missing_months(stage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Runs of months in which an open outlet has no stored fee.

    Months are counted from year 0, so a gap is the distance between one billed
    month and the next, and no calendar has to be laid out per outlet. Outlets
    are checked from their first billed month, or from the table's oldest month
    if never billed, to the table's newest month.
    """
    number = F.substring("period", 1, 4).cast("int") * 12 + F.substring("period", 5, 2).cast("int") - 1
    billed = stage.where(F.col("period").rlike(MONTH)).select("internal_mid", number.alias("month")).distinct()
    oldest, newest = billed.agg(F.min("month"), F.max("month")).first()
    outlets = accounts.where(F.col("account_type").isin(OUTLET_TYPES) & (F.col("open_closed") == "Open") & ~F.col("test_account"))
    following = F.lead("month").over(Window.partitionBy("internal_mid").orderBy("month"))
    runs = outlets.select("internal_mid").join(billed, "internal_mid", "left").select(
        "internal_mid", "month",
        F.coalesce(F.col("month") + 1, F.lit(oldest).cast("int")).alias("first"),
        (F.coalesce(following, F.lit(newest).cast("int") + 1) - 1).alias("last"))
    return runs.where(F.col("first") <= F.col("last")).select(
        "internal_mid", _period(F.col("first")).alias("first_missing_period"), _period(F.col("last")).alias("last_missing_period"),
        (F.col("last") - F.col("first") + 1).alias("n_months"), _period(F.col("month")).alias("last_billed_period"))


def missing_outlet_fees(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Find open outlets that were not billed, and write the missing months to their own table."""
    missing = missing_months(load(spark, root, "stage_outlet_fees"), load(spark, root, "account_attributes"))
    return publish_and_read(spark, missing, target, "missing_outlet_fees")


# --------------------------------------------------------------------------
# Nightly versions
# --------------------------------------------------------------------------


#: Raw rows, about, whose keys one task compares with the stored rows; more rows take more tasks, not more memory.
ROWS_PER_TASK = 250_000


def history_versions(raw: DataFrame, stage: DataFrame) -> DataFrame:
    """What each nightly load adds to and updates in the stage table, without replaying the nights.

    A night's winner updates every stored row of its key whose insert date is
    not after the night. If there is none on the key's first load day, the key
    is inserted then, and each later load day updates that row as well. The
    number of tasks that hold keys grows with the raw table.
    """
    loads = raw.where(F.col(LOAD_TIME).isNotNull()).withColumn("load_day", F.to_date(LOAD_TIME))
    parts = raw.count() // ROWS_PER_TASK + 1
    winners = require_not_null(loads, FEE_KEYS).select(*FEE_KEYS, "load_day").distinct().repartition(parts, *FEE_KEYS)
    stored = stage.groupBy(*FEE_KEYS, F.to_date("insert_timestamp").alias("insert_day")).agg(F.count(F.lit(1)).alias("n")).repartition(parts, *FEE_KEYS)
    in_time = F.when(F.col("insert_day") <= F.date_add("load_day", 1), F.col("n"))
    matched = winners.join(stored, FEE_KEYS, "left").groupBy(*FEE_KEYS, "load_day").agg(F.coalesce(F.sum(in_time), F.lit(0)).alias("matched"))
    first = F.min(F.struct("load_day", "matched")).over(Window.partitionBy(*FEE_KEYS))
    nights = matched.withColumn("first", first).select(
        "load_day", "matched", (F.col("first.matched") == 0).alias("added"), (F.col("load_day") == F.col("first.load_day")).alias("is_first"))
    changes = nights.groupBy("load_day").agg(
        F.count_if(F.col("added") & F.col("is_first")).alias("n_inserted"),
        (F.sum("matched") + F.count_if(F.col("added") & ~F.col("is_first"))).alias("n_updated"))
    runs = loads.select("load_day").distinct().join(changes, "load_day", "left")
    start = stage.agg(F.lit(None).cast("date").alias("load_day"), F.count(F.lit(1)).alias("added"), F.lit(0).cast("long").alias("n_inserted"), F.lit(0).cast("long").alias("n_updated"))
    versions = start.unionByName(runs.select(
        "load_day", F.coalesce("n_inserted", F.lit(0)).alias("added"), F.coalesce("n_inserted", F.lit(0)).alias("n_inserted"),
        F.coalesce("n_updated", F.lit(0)).alias("n_updated")))
    # One row per load day: small enough for a window over all of them.
    order = Window.orderBy(F.col("load_day").asc_nulls_first())
    return versions.select(
        (F.row_number().over(order) - 1).alias("version"), "load_day", F.sum("added").over(order).alias("n_rows"), "n_inserted", "n_updated")


def stage_fee_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every nightly version of the stage fee table with its row count and changes."""
    return history_versions(load(spark, root, "raw_outlet_fees"), load(spark, root, "stage_outlet_fees"))
