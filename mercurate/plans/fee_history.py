"""How fees changed from load to load, and how to take faulty deliveries back.

All is derived from ``raw_outlet_fees``, whose rows are never removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercurate.operators.filters import require_not_null
from mercurate.plans.common import publish_and_read
from mercurate.plans.fees import FEE_KEYS, LOAD_TIME, rebuild_from_history, winner_order
from mercurate.sources.tables import load, scan_table, table_exists

VERSION_COLUMNS = [*FEE_KEYS, "fee_value", "valid_from", "valid_to"]


def loaded_values(raw: DataFrame) -> DataFrame:
    """One value per fee key and load time: the greatest of those loaded together."""
    rows = require_not_null(raw, [*FEE_KEYS, LOAD_TIME])
    return rows.groupBy(*FEE_KEYS, F.col(LOAD_TIME).alias("valid_from")).agg(F.max("fee_value").alias("fee_value"))


def value_versions(values: DataFrame) -> DataFrame:
    """The values of each fee that differ from the one before, with the times between which they held."""
    times = Window.partitionBy(*FEE_KEYS).orderBy("valid_from")
    before = F.lag(F.struct("fee_value")).over(times)
    starts = values.withColumn("__before", before).where(F.col("__before").isNull() | ~F.col("__before.fee_value").eqNullSafe(F.col("fee_value")))
    return starts.withColumn("valid_to", F.lead("valid_from").over(times)).select(*VERSION_COLUMNS)


def extended_history(history: DataFrame, raw: DataFrame) -> DataFrame:
    """A history with the raw rows that were loaded after its newest version began.

    Closed versions stay as they are. Those still valid are compared with the
    new values, and end where these differ.
    """
    newest = history.agg(F.max("valid_from")).first()[0]
    later = loaded_values(raw if newest is None else raw.where(F.col(LOAD_TIME) > F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz")))
    valid = history.where("valid_to IS NULL").select(*FEE_KEYS, "valid_from", "fee_value")
    return history.where("valid_to IS NOT NULL").select(*VERSION_COLUMNS).unionByName(value_versions(valid.unionByName(later)))


def fee_value_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every value that a fee ever had and when it was valid.

    A ``target`` that was written before is extended by later loads.
    """
    raw = load(spark, root, "raw_outlet_fees")
    written = target and table_exists(spark, target)
    history = extended_history(scan_table(spark, target), raw) if written else value_versions(loaded_values(raw))
    return publish_and_read(spark, history, target, "fee_value_history")


def restatements(raw: DataFrame) -> DataFrame:
    """Per period and load day: fees new and changed, the period's total after the day, and by how much the day moved it.

    A fee's last value of a day is compared with that of its previous load day,
    so a total is a running sum of differences and no day looks at all fees.
    """
    last = F.max(F.struct("valid_from", F.struct("fee_value"))).alias("last")
    days = loaded_values(raw).groupBy(*FEE_KEYS, F.to_date("valid_from").alias("load_day")).agg(last)
    value = F.col("last.col2.fee_value")
    before = F.lag(F.struct(value.alias("v"))).over(Window.partitionBy(*FEE_KEYS).orderBy("load_day"))
    moved = days.select("period", "load_day", value.alias("value"), before.alias("before"))
    amount = F.coalesce("value", F.lit(0)) - F.coalesce("before.v", F.lit(0))
    per_day = moved.groupBy("period", "load_day").agg(
        F.count_if(F.col("before").isNull()).alias("n_new"),
        F.count_if(F.col("before").isNotNull() & ~F.col("before.v").eqNullSafe(F.col("value"))).alias("n_changed"),
        F.sum(amount).cast("decimal(28,2)").alias("restated"))
    total = F.sum("restated").over(Window.partitionBy("period").orderBy("load_day")).cast("decimal(28,2)")
    return per_day.select("period", "load_day", "n_new", "n_changed", total.alias("total"), "restated")


def fee_total_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How later loads kept changing each month's fee total after it was first reported."""
    return restatements(load(spark, root, "raw_outlet_fees"))


def withdrawn_changes(raw: DataFrame, prefix: str) -> DataFrame:
    """Fees whose value changes if the files starting with ``prefix`` are taken back.

    Both winners of a key, with and without these files, come from one pass.
    """
    rows = require_not_null(raw, [*FEE_KEYS, LOAD_TIME])
    remains = ~F.coalesce(F.startswith(F.col("meta_file_name"), F.lit(prefix)), F.lit(False))
    winners = rows.groupBy(*FEE_KEYS).agg(F.max(winner_order()).alias("old"), F.max(F.when(remains, winner_order())).alias("new"))
    changed = winners.where(F.col("new").isNull() | ~F.col("old.v").eqNullSafe(F.col("new.v")))
    return changed.select(
        *FEE_KEYS, F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("action"), F.col("old.v").alias("old_value"), F.col("new.v").alias("new_value"))


def withdraw_fee_files(spark: SparkSession, root: str, prefix: str = "CN_OUTLET_FEES_202406", target: str | None = None) -> DataFrame:
    """Write the stage fee table as it is without the files starting with ``prefix``, and list the fees that this changes."""
    raw, dim = load(spark, root, "raw_outlet_fees"), load(spark, root, "fee_categories")
    remaining = raw.where(~F.coalesce(F.startswith(F.col("meta_file_name"), F.lit(prefix)), F.lit(False)))
    publish_and_read(spark, rebuild_from_history(remaining, dim), target, "stage_outlet_fees")
    return withdrawn_changes(raw, prefix)
