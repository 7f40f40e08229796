"""Account-side curation: hierarchy labels, flags and merchant rate dates.

Tables
------
``account_attributes``          today's account snapshot, one row per MID.
``account_attributes_previous`` yesterday's snapshot with its role labels.
``outlet_pricing_tariff``       tariff-list flag per outlet.
``paydit_mids``                 external MIDs on the tariff list.
``stage_settlement``            stored in-house settlement flags.
``merchant_status``             one row per merchant with its last rate change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurate.functions.rules import leading_digits_valid, prefix_flag, role_label
from mercurate.operators.hierarchy import cycle_members, propagate_levels, resolve_tops
from mercurate.operators.joins import bridge_flag, mark_members, reconcile_snapshots
from mercurate.operators.merge import merge_into, s, t
from mercurate.plans.common import DEFAULT_RUN_TIME, date_lit, publish_and_read, stored, ts_lit
from mercurate.session import scratch_path
from mercurate.sources.tables import load, path_exists, publish
from mercurate.sources.queries import scan_query

HIERARCHY_COLUMNS = ["parent_internal_mid", "merchant_internal_mid", "account_type"]
LABELLED_COLUMNS = ["internal_mid", *HIERARCHY_COLUMNS, "previous_standard_mid_type", "current_standard_mid_type"]
OUTLET_TYPES = ["OUT", "SING"]
SETTLEMENT_COLUMNS = [
    "internal_mid", "parent_internal_mid", "merchant_internal_mid", "account_type", "settlement_sort_code",
    "lbg_settlement",
]


def _inputs(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load(spark, root, n) for n in names]


# --------------------------------------------------------------------------
# Hierarchy
# --------------------------------------------------------------------------


def reconcile_accounts(today: DataFrame, previous: DataFrame) -> DataFrame:
    """One row per MID of either snapshot; today's non-NULL values win per column."""
    return reconcile_snapshots(
        today, previous, "internal_mid", HIERARCHY_COLUMNS,
        carry=[("current_standard_mid_type", "previous_standard_mid_type")],
    )


def reconcile_account_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Combine today's and yesterday's snapshots and carry yesterday's label forward."""
    today, previous = _inputs(spark, root, "account_attributes", "account_attributes_previous")
    return reconcile_accounts(today, previous)


def with_outlet_parent_flag(accounts: DataFrame, out: str = "is_outlet_parent") -> DataFrame:
    """Flag accounts that are the direct parent of an ``OUT`` or ``SING`` account."""
    outlets = accounts.where(F.col("account_type").isin(OUTLET_TYPES)).select("parent_internal_mid")
    return mark_members(accounts, "internal_mid", outlets, "parent_internal_mid", out)


def with_base_role(accounts: DataFrame, out: str) -> DataFrame:
    flagged = with_outlet_parent_flag(accounts, "__outlet_parent")
    return flagged.withColumn(
        out, role_label("account_type", "internal_mid", "merchant_internal_mid", "__outlet_parent")
    ).drop("__outlet_parent")


def mark_outlet_parents(spark: SparkSession, root: str) -> DataFrame:
    """Each account of today's snapshot and whether it directly parents an outlet."""
    (today,) = _inputs(spark, root, "account_attributes")
    return with_outlet_parent_flag(today).select("internal_mid", "is_outlet_parent")


def label_account_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role label of each account today: the first matching rule, else NULL."""
    (today,) = _inputs(spark, root, "account_attributes")
    return with_base_role(today, "role").select("internal_mid", "role")


def label_hierarchy(today: DataFrame, previous: DataFrame, rounds: int | None = 5,
                    keep_presence: bool = False) -> DataFrame:
    """Reconcile snapshots, assign base roles, then chain levels up the tree.

    ``rounds=5`` reproduces the daily job (levels up to ``Chain_L6``);
    ``rounds=None`` continues until no label changes.
    """
    combined = reconcile_accounts(today, previous)
    based = with_base_role(combined, "current_standard_mid_type")
    labelled = propagate_levels(
        based, "internal_mid", "parent_internal_mid", "current_standard_mid_type", rounds=rounds
    )
    cols = LABELLED_COLUMNS + (["in_today", "in_previous"] if keep_presence else [])
    return labelled.select(*cols)


def label_account_hierarchy(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Label every account's role and chain level; publish to its own output table."""
    today, previous = _inputs(spark, root, "account_attributes", "account_attributes_previous")
    return publish_and_read(spark, label_hierarchy(today, previous), target, "labelled_accounts")


def label_hierarchy_full_depth(spark: SparkSession, root: str) -> DataFrame:
    """Label the hierarchy like the daily job, continuing levels until nothing changes."""
    today, previous = _inputs(spark, root, "account_attributes", "account_attributes_previous")
    return label_hierarchy(today, previous, rounds=None)


def label_changes(labelled: DataFrame) -> DataFrame:
    """Accounts whose label differs from yesterday's (NULL-safe), with the kind of change."""
    changed = ~F.col("previous_standard_mid_type").eqNullSafe(F.col("current_standard_mid_type"))
    return labelled.where(changed).select(
        "internal_mid",
        F.col("previous_standard_mid_type").alias("previous_label"),
        F.col("current_standard_mid_type").alias("current_label"),
        F.when(~F.col("in_previous"), F.lit("new")).when(~F.col("in_today"), F.lit("gone"))
        .otherwise(F.lit("changed")).alias("change"),
    )


def account_label_changes(spark: SparkSession, root: str) -> DataFrame:
    """Report accounts whose hierarchy label today differs from yesterday's."""
    today, previous = _inputs(spark, root, "account_attributes", "account_attributes_previous")
    return label_changes(label_hierarchy(today, previous, keep_presence=True))


SNAPSHOT_COLUMNS = ["internal_mid", *HIERARCHY_COLUMNS, "current_standard_mid_type"]


def previous_snapshot_for(spark: SparkSession, snapshots: str, run_day: dt.date, initial: DataFrame) -> DataFrame:
    """The snapshot rolled on the latest day before ``run_day`` (else ``initial``)."""
    if path_exists(spark, snapshots):
        rolled = spark.read.parquet(snapshots)
        latest = rolled.where(F.col("snapshot_day") < date_lit(run_day)).agg(F.max("snapshot_day")).first()[0]
        if latest is not None:
            return rolled.where(F.col("snapshot_day") == date_lit(latest)).select(*SNAPSHOT_COLUMNS)
    return initial.select(*SNAPSHOT_COLUMNS)


def label_and_roll(spark: SparkSession, today: DataFrame, initial_previous: DataFrame, run_day: dt.date,
                   labelled_target: str, snapshots: str) -> DataFrame:
    """Daily run: label, publish the labels, then roll them into the snapshot history.

    ``snapshots`` is a table partitioned by ``snapshot_day``. The run for a
    day reads the latest partition *before* that day, so a rerun reads the
    same input; its own partition is replaced by dynamic partition overwrite
    only after the labelled table is published.
    """
    previous = previous_snapshot_for(spark, snapshots, run_day, initial_previous)
    labelled = publish_and_read(spark, label_hierarchy(today, previous), labelled_target, "labelled_accounts")
    rolled = labelled.select(*SNAPSHOT_COLUMNS).withColumn("snapshot_day", date_lit(run_day))
    (
        rolled.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_day")
        .parquet(snapshots)
    )
    return spark.read.parquet(snapshots).where(F.col("snapshot_day") == date_lit(run_day)).select(*SNAPSHOT_COLUMNS)


def label_and_roll_account_snapshot(spark: SparkSession, root: str, run_day: dt.date | None = None,
                                    labelled_target: str | None = None,
                                    snapshots: str | None = None) -> DataFrame:
    """Label accounts, publish the labels and make them the next previous snapshot."""
    today, previous = _inputs(spark, root, "account_attributes", "account_attributes_previous")
    run_day = run_day or (DEFAULT_RUN_TIME.date() - dt.timedelta(days=1))
    return label_and_roll(
        spark, today, previous, run_day,
        labelled_target or scratch_path(spark, "labelled_accounts"),
        snapshots or scratch_path(spark, "account_snapshots"),
    )


def top_ancestors(accounts: DataFrame) -> DataFrame:
    """Each account's topmost ancestor and depth, or ``in_cycle`` when its path loops."""
    edges = accounts.select("internal_mid", "parent_internal_mid")
    tops, unresolved = resolve_tops(edges, "internal_mid", "parent_internal_mid")
    resolved = tops.select(
        F.col("id").alias("internal_mid"), F.col("top").alias("top_internal_mid"),
        F.col("depth").cast("int").alias("depth"), F.lit(False).alias("in_cycle"),
    )
    cyclic = unresolved.select(
        F.col("id").alias("internal_mid"), F.lit(None).cast("string").alias("top_internal_mid"),
        F.lit(None).cast("int").alias("depth"), F.lit(True).alias("in_cycle"),
    )
    return resolved.unionByName(cyclic)


def account_top_ancestor(spark: SparkSession, root: str) -> DataFrame:
    """Follow parent links in today's snapshot to each account's topmost ancestor."""
    (today,) = _inputs(spark, root, "account_attributes")
    return top_ancestors(today)


def integrity_issues(accounts: DataFrame) -> DataFrame:
    """One row per (account, issue): ``self_parent``, ``missing_parent`` or ``cycle``."""
    edges = accounts.select("internal_mid", "parent_internal_mid")
    self_parent = edges.where(F.col("parent_internal_mid") == F.col("internal_mid")).select(
        "internal_mid", F.lit("self_parent").alias("issue")
    )
    ids = edges.select(F.col("internal_mid").alias("__known")).distinct()
    missing = (
        edges.where(F.col("parent_internal_mid").isNotNull())
        .join(ids, F.col("parent_internal_mid") == F.col("__known"), "left_anti")
        .select("internal_mid", F.lit("missing_parent").alias("issue"))
    )
    _, unresolved = resolve_tops(edges, "internal_mid", "parent_internal_mid")
    on_cycle = cycle_members(unresolved)
    cycle = (
        edges.join(on_cycle, edges["internal_mid"] == on_cycle["id"], "left_semi")
        .where(~F.col("parent_internal_mid").eqNullSafe(F.col("internal_mid")))
        .select("internal_mid", F.lit("cycle").alias("issue"))
    )
    return self_parent.unionByName(missing).unionByName(cycle)


def hierarchy_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Report self-parents, parents that are not accounts, and accounts on cycles."""
    (today,) = _inputs(spark, root, "account_attributes")
    return integrity_issues(today)


# --------------------------------------------------------------------------
# Settlement flags
# --------------------------------------------------------------------------


def sort_code_flags(accounts: DataFrame) -> DataFrame:
    """Sort-code validity and the in-house settlement flag for each account."""
    code = F.col("settlement_sort_code")
    return accounts.select(
        "internal_mid", "settlement_sort_code",
        leading_digits_valid(code).alias("code_valid"),
        prefix_flag(code).alias("lbg_settlement"),
    )


def flag_lbg_sort_codes(spark: SparkSession, root: str) -> DataFrame:
    """Flag accounts settled in-house by sort-code prefix and mark malformed codes."""
    (today,) = _inputs(spark, root, "account_attributes")
    return sort_code_flags(today)


def settlement_incoming(accounts: DataFrame) -> DataFrame:
    """Accounts with the settlement flag as text and whether the code is valid."""
    code = F.col("settlement_sort_code")
    return accounts.select(
        *SETTLEMENT_COLUMNS[:5],
        F.when(prefix_flag(code), F.lit("TRUE")).otherwise(F.lit("FALSE")).alias("lbg_settlement"),
        leading_digits_valid(code).alias("__valid"),
    )


def next_settlement(stage: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored rows of incoming MIDs take all incoming values; new MIDs are appended."""
    values = {c: s(c) for c in SETTLEMENT_COLUMNS}
    return merge_into(
        stage.select(*SETTLEMENT_COLUMNS), valid.select(*SETTLEMENT_COLUMNS), ["internal_mid"],
        update={c: v for c, v in values.items() if c != "internal_mid"}, insert=values,
        check_unique=False,  # one account row per internal_mid
        broadcast_rows=0,  # incoming is the whole account snapshot
    )


def curate_settlement_flags(spark: SparkSession, root: str, target: str | None = None,
                            quarantine: str | None = None) -> DataFrame:
    """Flag in-house settlement, quarantine malformed codes, update or append stored rows."""
    (today,) = _inputs(spark, root, "account_attributes")
    stage = stored(spark, root, "stage_settlement", target)
    incoming = settlement_incoming(today)
    publish(
        incoming.where(~F.col("__valid")).drop("__valid"),
        quarantine or scratch_path(spark, "settlement_quarantine"),
    )
    return publish_and_read(spark, next_settlement(stage, incoming.where("__valid")), target, "stage_settlement")


# --------------------------------------------------------------------------
# Tariff list flags
# --------------------------------------------------------------------------


def listed_flags(accounts: DataFrame, listed: DataFrame) -> DataFrame:
    """``listed``: the account's external MID is on the list (exact text, never NULL)."""
    return mark_members(accounts.select("internal_mid", "external_mid"), "external_mid", listed, "external_mid", "listed")


def flag_listed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Flag each account whose external MID appears on the tariff list."""
    today, listed = _inputs(spark, root, "account_attributes", "paydit_mids")
    return listed_flags(today, listed).select("internal_mid", "listed")


def tariff_flags(tariffs: DataFrame, accounts: DataFrame, listed: DataFrame) -> DataFrame:
    """Each tariff row's flag recomputed from the list; the stored value is ignored."""
    return bridge_flag(
        tariffs.select("internal_mid"), accounts, listed,
        on="internal_mid", via="external_mid", member_column="external_mid", out="pricing_tariff_paydit",
    )


def refresh_paydit_tariff_flags(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Set each outlet's tariff-list flag from the listed external MIDs and publish."""
    accounts, listed = _inputs(spark, root, "account_attributes", "paydit_mids")
    tariffs = stored(spark, root, "outlet_pricing_tariff", target)
    return publish_and_read(spark, tariff_flags(tariffs, accounts, listed), target, "outlet_pricing_tariff")


# --------------------------------------------------------------------------
# Merchant rate-change dates
# --------------------------------------------------------------------------


def eligible_rate_changes(accounts: DataFrame) -> DataFrame:
    """Open (exactly ``'Open'``), dated, non-test accounts; a NULL test flag is excluded."""
    return accounts.where(
        (F.col("open_closed") == "Open")
        & F.col("last_msc_rate_change_date").isNotNull()
        & (F.col("test_account") == F.lit(False))
    )


def latest_rate_changes(accounts: DataFrame) -> DataFrame:
    """Latest rate-change date per merchant over eligible accounts (NULL is a group)."""
    return eligible_rate_changes(accounts).groupBy("merchant_internal_mid").agg(
        F.max(F.to_date("last_msc_rate_change_date")).alias("max_rate_change_date")
    )


def latest_rate_change_per_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Latest service-charge rate change date per merchant over open, non-test accounts."""
    (today,) = _inputs(spark, root, "account_attributes")
    return latest_rate_changes(today)


def advance_rate_dates(status: DataFrame, accounts: DataFrame, now: dt.datetime) -> DataFrame:
    """Move each merchant's stored date forward when it is NULL or older (update only)."""
    return merge_into(
        status.select("merchant_internal_mid", "merch_msc_rate_change_date", "update_timestamp"),
        latest_rate_changes(accounts),
        ["merchant_internal_mid"],
        guard=t("merch_msc_rate_change_date").isNull()
        | (t("merch_msc_rate_change_date") < s("max_rate_change_date")),
        update={"merch_msc_rate_change_date": s("max_rate_change_date"), "update_timestamp": ts_lit(now)},
        check_unique=False,  # grouped by merchant
        broadcast_rows=0,  # one row per merchant: as large as the target
    )


def advance_merchant_rate_dates(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_RUN_TIME,
                                target: str | None = None) -> DataFrame:
    """Move merchants' last rate-change dates forward and publish the status table."""
    (today,) = _inputs(spark, root, "account_attributes")
    status = stored(spark, root, "merchant_status", target)
    return publish_and_read(spark, advance_rate_dates(status, today, now), target, "merchant_status")


def merchants_without_status(spark: SparkSession, root: str) -> DataFrame:
    """Merchants with eligible rate changes that the status table lacks."""
    today, status = _inputs(spark, root, "account_attributes", "merchant_status")
    per_merchant = (
        eligible_rate_changes(today).where(F.col("merchant_internal_mid").isNotNull())
        .groupBy("merchant_internal_mid")
        .agg(
            F.max(F.to_date("last_msc_rate_change_date")).alias("max_rate_change_date"),
            F.count(F.lit(1)).alias("n_accounts"),
        )
    )
    return per_merchant.join(status.select("merchant_internal_mid"), "merchant_internal_mid", "left_anti")


OPEN_ACCOUNTS_SQL = """
SELECT internal_mid, merchant_internal_mid, last_msc_rate_change_date
FROM {accounts}
WHERE open_closed = :status
  AND test_account = FALSE
  AND to_date(last_msc_rate_change_date) >= :since
"""


def scan_open_accounts_query(spark: SparkSession, root: str, status: str = "Open",
                             since: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Open, non-test accounts whose rate changed on or after ``since`` (bound parameters)."""
    (today,) = _inputs(spark, root, "account_attributes")
    return scan_query(spark, OPEN_ACCOUNTS_SQL, {"status": status, "since": since}, accounts=today)


# --------------------------------------------------------------------------
# The night's account run
# --------------------------------------------------------------------------


def nightly_account_curation(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_RUN_TIME,
                             out: str | None = None) -> DataFrame:
    """Run the account jobs of one night in order and report what each published.

    Order: hierarchy labels, tariff flags, settlement flags, merchant rate
    dates. Each step publishes its table before the next starts; the result
    has one row per step with its output location and row count.
    """
    out = out or scratch_path(spark, "nightly_accounts")
    steps = [
        ("label_account_hierarchy", lambda tgt: label_account_hierarchy(spark, root, target=tgt)),
        ("refresh_paydit_tariff_flags", lambda tgt: refresh_paydit_tariff_flags(spark, root, target=tgt)),
        ("curate_settlement_flags", lambda tgt: curate_settlement_flags(
            spark, root, target=tgt, quarantine=f"{out}/settlement_quarantine")),
        ("advance_merchant_rate_dates", lambda tgt: advance_merchant_rate_dates(spark, root, now, target=tgt)),
    ]
    reports = []
    for order, (name, run) in enumerate(steps, start=1):
        location = f"{out}/{name}"
        result = run(location)
        reports.append(
            result.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(order).alias("step"), F.lit(name).alias("job"), F.lit(location).alias("output"), "n_rows"
            )
        )
    summary = reports[0]
    for r in reports[1:]:
        summary = summary.unionByName(r)
    return summary
