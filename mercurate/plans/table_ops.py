"""Table maintenance jobs: overwrite or append by column name, and truncate.

Each job works on a versioned table (see :mod:`mercurate.sources.tables`).
The runnable forms first copy the named sample table into a new table, so
the operation can be shown end to end without touching the source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercurate.session import scratch_path
from mercurate.sources.tables import create_table, load, scan_table, truncate_table, write_append, write_overwrite

#: The account columns written into the settlement table, in a deliberately
#: different order from the table's own: the sinks match them by name.
ACCOUNT_SETTLEMENT_COLUMNS = [
    "settlement_sort_code", "account_type", "merchant_internal_mid", "parent_internal_mid", "internal_mid",
]


def _settlement_target(spark: SparkSession, root: str, target: str | None) -> str:
    target = target or scratch_path(spark, "stage_settlement")
    create_table(load(spark, root, "stage_settlement"), target)
    return target


def overwrite_table_by_name(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace a settlement table's rows with today's accounts, columns matched by name.

    The new rows are read from the target itself as well, to show that the
    old version stays intact until the new one is committed.
    """
    target = _settlement_target(spark, root, target)
    new_rows = load(spark, root, "account_attributes").select(*ACCOUNT_SETTLEMENT_COLUMNS)
    still_there = scan_table(spark, target).limit(0).select(*ACCOUNT_SETTLEMENT_COLUMNS)
    write_overwrite(new_rows.unionByName(still_there), target)
    return scan_table(spark, target)


def append_table_by_name(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append today's accounts to a settlement table, columns matched by name."""
    target = _settlement_target(spark, root, target)
    write_append(load(spark, root, "account_attributes").select(*ACCOUNT_SETTLEMENT_COLUMNS), target)
    return scan_table(spark, target)


def truncate_stage_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Remove every row of a stage fee table and keep its schema."""
    target = target or scratch_path(spark, "stage_outlet_fees")
    create_table(load(spark, root, "stage_outlet_fees"), target)
    truncate_table(spark, target)
    return scan_table(spark, target)
