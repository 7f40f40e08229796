"""Stored fees and P&L values summed for reporting: up the account hierarchy and per merchant.

Tables
------
``stage_outlet_fees``  curated fees keyed by (internal_mid, period, fee_id); a key may be stored twice.
``stage_pl_history``   stored P&L values per account and period.
``account_attributes`` today's account snapshot, one row per MID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurate.functions.rules import MONTH
from mercurate.operators.groups import linked_groups
from mercurate.operators.hierarchy import ancestor_paths
from mercurate.plans.accounts import latest_rate_changes, top_ancestors
from mercurate.plans.common import publish_and_read
from mercurate.plans.fees import FEE_KEYS
from mercurate.sources.tables import load

MONEY = "decimal(28,2)"


def hierarchy_paths(accounts: DataFrame) -> DataFrame:
    """Each account's ids upwards, its own first, and whether its path runs into a cycle."""
    return ancestor_paths(accounts, "internal_mid", "parent_internal_mid").withColumnRenamed("id", "internal_mid")


def merchant_hierarchy_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each account's full parent path as an array, with cycles marked."""
    return hierarchy_paths(load(spark, root, "account_attributes"))


def counted_fees(stage: DataFrame) -> DataFrame:
    """One value per stored fee key: of repeated keys the latest update, then the greatest value."""
    newest = F.max(F.struct("update_timestamp", "fee_value"))
    return stage.groupBy(*FEE_KEYS).agg(newest.alias("__w")).select(*FEE_KEYS, F.col("__w.fee_value").alias("fee_value"))


def roll_up_fees(stage: DataFrame, accounts: DataFrame) -> DataFrame:
    """Own and total fees per account and period, the total over the account and all below it.

    Fees are summed per account and period first. Each sum then goes to every
    account on its path, where Spark adds them up in every task before the
    shuffle, so the top of a large group is no hot key. Paths hold an id once:
    on a cycle, too, no account counts twice.
    """
    own = counted_fees(stage).groupBy("internal_mid", "period").agg(F.sum("fee_value").alias("fees"))
    paths = hierarchy_paths(accounts).select("internal_mid", "path")
    above = own.join(paths, "internal_mid", "left").select(
        F.explode(F.coalesce("path", F.array("internal_mid"))).alias("account"), "period", "internal_mid", "fees"
    )
    def total(fees):
        return F.coalesce(F.sum(fees), F.lit(0)).cast(MONEY)

    return above.groupBy(F.col("account").alias("internal_mid"), "period").agg(
        total(F.when(F.col("account") == F.col("internal_mid"), F.col("fees"))).alias("own_fees"),
        total(F.col("fees")).alias("total_fees"),
        F.count(F.lit(1)).alias("n_accounts"),
    )


def chain_fee_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Stored fees rolled up the account hierarchy, per account and period."""
    return roll_up_fees(load(spark, root, "stage_outlet_fees"), load(spark, root, "account_attributes"))


def performance(stage: DataFrame, pl: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fees, P&L value and number of billed accounts per merchant and period.

    Rows of unknown accounts, and of accounts without a merchant, belong to
    merchant NULL. Both tables are summed per account before the merchant is
    looked up, so each account is one row per period there.
    """
    fees = counted_fees(stage).select("internal_mid", "period", "fee_value", F.col("internal_mid").alias("billed"))
    values = pl.select("internal_mid", "period", "value").distinct()
    per_account = fees.unionByName(values, allowMissingColumns=True).groupBy("internal_mid", "period").agg(
        F.sum("fee_value").alias("fees"), F.sum("value").alias("value"), F.max("billed").alias("billed")
    )
    merchants = accounts.select("internal_mid", "merchant_internal_mid")
    return per_account.join(merchants, "internal_mid", "left").groupBy("merchant_internal_mid", "period").agg(
        F.sum("fees").cast(MONEY).alias("fee_total"),
        F.sum("value").cast(MONEY).alias("pl_total"),
        F.count("billed").alias("n_billed_accounts"),
    )


def merchant_performance(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the monthly merchant performance table, replacing all its rows."""
    tables = (load(spark, root, n) for n in ("stage_outlet_fees", "stage_pl_history", "account_attributes"))
    return publish_and_read(spark, performance(*tables), target, "merchant_performance")


def moved_accounts(today: DataFrame, previous: DataFrame, stage: DataFrame) -> DataFrame:
    """Accounts that changed their top account since the previous snapshot, and their fees, per old and new top."""
    tops = [top_ancestors(t).select("internal_mid", F.col("top_internal_mid").alias(name)) for t, name in ((previous, "previous_top"), (today, "current_top"))]
    moved = tops[0].join(tops[1], "internal_mid", "full").where(~F.col("previous_top").eqNullSafe(F.col("current_top")))
    fees = counted_fees(stage).groupBy("internal_mid").agg(F.sum("fee_value").alias("fees"))
    return moved.join(fees, "internal_mid", "left").groupBy("previous_top", "current_top").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.coalesce(F.sum("fees"), F.lit(0)).cast(MONEY).alias("fee_total"))


def hierarchy_move_impact(spark: SparkSession, root: str) -> DataFrame:
    """Explain jumps in group totals by accounts that moved to another top account, and the fees they took along."""
    return moved_accounts(*(load(spark, root, n) for n in ("account_attributes", "account_attributes_previous", "stage_outlet_fees")))


def fees_around_rate_changes(accounts: DataFrame, stage: DataFrame) -> DataFrame:
    """Each merchant's average monthly fees before and after the month of its latest rate change."""
    changes = latest_rate_changes(accounts).where("merchant_internal_mid IS NOT NULL").withColumnRenamed("max_rate_change_date", "rate_change_date")
    no_values = stage.select("internal_mid", "period", F.lit(None).cast("decimal(18,2)").alias("value")).where(F.lit(False))
    monthly = performance(stage, no_values, accounts).where(F.col("fee_total").isNotNull() & F.col("period").rlike(MONTH))
    month = F.date_format("rate_change_date", "yyyyMM")
    joined = changes.join(monthly.select("merchant_internal_mid", "period", "fee_total"), "merchant_internal_mid", "left")

    def fees(side: Column, name: str) -> list[Column]:
        total = F.when(side, F.col("fee_total"))
        return [F.count(total).alias(f"n_{name}"), (F.sum(total).cast("double") / F.nullif(F.count(total), F.lit(0))).alias(f"avg_{name}")]

    averages = joined.groupBy("merchant_internal_mid", "rate_change_date").agg(*fees(F.col("period") < month, "before"), *fees(F.col("period") > month, "after"))
    return averages.withColumn("ratio", F.col("avg_after") / F.nullif(F.col("avg_before"), F.lit(0.0)))


def check_rate_changes(spark: SparkSession, root: str) -> DataFrame:
    """Check whether each merchant's latest service-charge rate change shows in its fees."""
    return fees_around_rate_changes(*(load(spark, root, n) for n in ("account_attributes", "stage_outlet_fees")))


def account_groups(accounts: DataFrame) -> DataFrame:
    """The group of accounts that share an id or an external id, directly or through others, and its size."""
    ids = F.array(*(F.concat(F.lit("id "), c) for c in ("internal_mid", "parent_internal_mid", "merchant_internal_mid")), F.concat(F.lit("external "), F.col("external_mid")))
    groups = linked_groups(accounts.select(F.col("internal_mid").alias("id"), F.explode(ids).alias("value")))
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("n_accounts"))
    return groups.join(sizes, "group").select(F.col("id").alias("internal_mid"), F.col("group").alias("group_id"), "n_accounts")


def link_account_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group all accounts of one customer, even where parent links are broken."""
    return account_groups(load(spark, root, "account_attributes"))
