"""Jobs over a whole warehouse: a schema of named tables in the session's catalog.

Each job takes the schema's name. It also takes a folder of tables, which it
then enters into a schema of its own: the folder's files are only read, and
what the job writes goes to that schema.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from mercurate.functions.render import value_text
from mercurate.operators.sizing import materialize
from mercurate.plans import accounts, fees, pl_history
from mercurate.plans.common import DEFAULT_RUN_TIME
from mercurate.sources import catalog
from mercurate.sources.tables import current_version_path, load, scan_table, table_in, write_overwrite

#: The nightly jobs in order: the table each gives its next state, and the job. All take the schema, the table's name and the run time.
NIGHT: dict[str, Callable[[SparkSession, str, str, dt.datetime], object]] = {
    "stage_outlet_fees": lambda spark, wh, table, now: fees.daily_fee_refresh(spark, wh, now, table),
    "stage_pl_history": lambda spark, wh, table, now: pl_history.load_pl_history(spark, wh, table),
    "account_attributes_previous": lambda spark, wh, table, now: write_overwrite(accounts.label_and_roll_account_snapshot(spark, wh), table),
    "stage_settlement": lambda spark, wh, table, now: accounts.curate_settlement_flags(spark, wh, table),
    "outlet_pricing_tariff": lambda spark, wh, table, now: accounts.refresh_paydit_tariff_flags(spark, wh, table),
    "merchant_status": lambda spark, wh, table, now: accounts.advance_merchant_rate_dates(spark, wh, now, table),
}
NIGHT_INPUTS = ["raw_outlet_fees", "fee_categories", "raw_pl_history", "account_attributes", "paydit_mids"]
WAREHOUSE_TABLES = ["raw_outlet_fees", "fee_categories", "raw_pl_history", "account_attributes", "paydit_mids", "raw_relationship_managers", *NIGHT]


def enter_tables(spark: SparkSession, root: str, names: Sequence[str]) -> str:
    """The schema that holds the tables ``names``: ``root`` itself, or a new one over the files of folder ``root``."""
    if catalog.is_name(root):
        return root
    schema = f"warehouse_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA {schema}")
    for name in names:
        path = table_in(root, name)
        spark.catalog.createTable(f"{schema}.{name}", path=current_version_path(spark, path) or path, source="parquet")
    return schema


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows two states of a table have, and how many of each lack an equal row in the other.

    Equal rows are paired one to one, NULL being equal to NULL. They are counted
    in every task first, so repeated rows are not moved one by one.
    """
    columns = [F.col(f"`{c}`") for c in before.columns]
    sides = before.select(*columns, F.lit(1).alias("__old"), F.lit(0).alias("__new")).unionByName(
        after.select(*columns, F.lit(0).alias("__old"), F.lit(1).alias("__new")))
    counts = sides.groupBy(*columns).agg(F.sum("__old").alias("__old"), F.sum("__new").alias("__new"))
    surplus = F.col("__old") - F.col("__new")
    sums = {"rows_before": F.col("__old"), "rows_after": F.col("__new"), "rows_gone": F.greatest(surplus, F.lit(0)), "rows_new": F.greatest(-surplus, F.lit(0))}
    return counts.agg(*(F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in sums.items()))


def nightly_warehouse_run(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Give six tables of a warehouse their next state, and tell what each gained and lost.

    No job reads a table that an earlier one has changed. A job that fails
    leaves its own table and those after it as they were, and the run can be
    repeated with the same ``now``.
    """
    schema = enter_tables(spark, root, [*NIGHT_INPUTS, *NIGHT])
    changes = []
    for name, job in NIGHT.items():
        table = table_in(schema, name)
        before = scan_table(spark, table)
        if catalog.partition_columns(spark, table):
            before = materialize(before)  # partitions are changed in place
        job(spark, schema, table, now)
        changes.append(row_changes(before, scan_table(spark, table)).select(F.lit(name).alias("table_name"), "*"))
    return materialize(reduce(DataFrame.unionByName, changes))


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, about how many different values, and the least and greatest as text.

    All columns are profiled in one pass, which keeps a fixed-size sketch of
    each in every task. The estimate's standard error is below 1%.
    """
    fields = table.schema.fields
    found = [F.count(F.lit(1)).alias("n_rows")]
    for i, field in enumerate(fields):
        column = F.col(f"`{field.name}`")
        value = F.concat(F.lit("="), column.cast("string"))  # the sketch leaves out empty text
        distinct = F.hll_sketch_estimate(F.hll_sketch_agg(value, F.lit(15)))
        found += [F.count(column).alias(f"filled_{i}"), distinct.alias(f"distinct_{i}"), F.min(column).alias(f"min_{i}"), F.max(column).alias(f"max_{i}")]

    def text(name: str, field: StructField):
        return F.when(F.col(name).isNotNull(), value_text(StructField(name, field.dataType)))

    rows = [F.struct(
        F.lit(field.name).alias("column_name"), F.col("n_rows"), (F.col("n_rows") - F.col(f"filled_{i}")).alias("n_nulls"),
        F.when(F.col(f"filled_{i}") > 0, F.col(f"distinct_{i}")).otherwise(0).alias("n_distinct"),
        text(f"min_{i}", field).alias("min_value"), text(f"max_{i}", field).alias("max_value")) for i, field in enumerate(fields)]
    return table.agg(*found).select(F.inline(F.array(*rows)))


def profile_warehouse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of a warehouse's tables, to notice missing, constant or out-of-range values."""
    schema = enter_tables(spark, root, WAREHOUSE_TABLES)
    profiles = [profile_columns(load(spark, schema, name)).select(F.lit(name).alias("table_name"), "*") for name in WAREHOUSE_TABLES]
    return reduce(DataFrame.unionByName, profiles)
