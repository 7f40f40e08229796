"""Cross-table reports over the raw layer: union, rejected rows, error summary.

The raw layer is every table of a folder whose name starts with a prefix
(``raw_`` by default). Each table is rendered with its own columns before
anything is combined, so rows never pick up other tables' columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercurate.functions.render import row_text
from mercurate.plans.common import DEFAULT_RUN_TIME, ts_lit
from mercurate.session import scratch_path
from mercurate.sources import catalog
from mercurate.sources.catalog import is_name
from mercurate.sources.tables import create_table, list_names, load, scan_table, table_exists, write_append, write_overwrite

ERROR_COLUMN = "meta_validation_errors"
REPORT_COLUMNS = ["table_name", "value", ERROR_COLUMN, "timestamp"]


def list_tables(spark: SparkSession, root: str, prefix: str = "raw_") -> list[str]:
    """Names of the tables in ``root`` (a folder or a schema of the catalog) starting with ``prefix`` (case-sensitive), sorted."""
    if is_name(root):
        return catalog.list_tables(spark, root, prefix)
    names = []
    for name in list_names(spark, root):
        if name.endswith(".parquet"):
            name = name[: -len(".parquet")]
        if name.startswith(prefix):
            names.append(name)
    return sorted(names)


def union_tables(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """Stack tables by column name, tagging each row with its table; missing columns are NULL.

    Columns follow their first appearance, with ``meta_`` load metadata last.
    """
    order: list[str] = []
    for df in tables.values():
        order += [c for c in df.columns if c not in order]
    order = [c for c in order if not c.startswith("meta_")] + [c for c in order if c.startswith("meta_")]
    stacked: DataFrame | None = None
    for name, df in tables.items():
        tagged = df.select(F.lit(name).alias(name_col), *df.columns)
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    return stacked.select(name_col, *order)


def union_raw_tables(spark: SparkSession, root: str, prefix: str = "raw_") -> DataFrame:
    """Stack all raw-layer tables into one, tagged with the source table name."""
    return union_tables({n: load(spark, root, n) for n in list_tables(spark, root, prefix)})


def rejected_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row with a validation error, rendered from its own table's columns."""
    out: DataFrame | None = None
    for name, df in tables.items():
        if ERROR_COLUMN not in df.columns:
            continue
        part = df.where(F.col(ERROR_COLUMN).isNotNull()).select(
            F.lit(name).alias("table_name"), row_text(df).alias("row_text"), F.col(ERROR_COLUMN)
        )
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("no table has a validation error column")
    return out


def rejected_rows_by_table(spark: SparkSession, root: str, prefix: str = "raw_") -> DataFrame:
    """List every rejected row of the raw tables as text, with its table and error."""
    return rejected_rows({n: load(spark, root, n) for n in list_tables(spark, root, prefix)})


def error_summary(rejected: DataFrame, now: dt.datetime, chunks: int | None = None) -> DataFrame:
    """One row per table: its rejected rows sorted by code point and joined by ``' | '``.

    The sort and concatenation run in two levels: rows are range-partitioned
    by (table, text) into ``chunks`` contiguous slices, each slice is sorted
    and joined by its own task, and only the slices' strings meet per table.
    The final value of a table is still one string, so its size is the size
    of that table's rejected rows.
    """
    n = chunks or int(rejected.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = rejected.repartitionByRange(n, "table_name", "row_text").withColumn("__slice", F.spark_partition_id())
    parts = sliced.groupBy("table_name", "__slice").agg(
        F.min("row_text").alias("__first"),
        F.array_join(F.array_sort(F.collect_list("row_text")), " | ").alias("__part"),
        F.min(ERROR_COLUMN).alias("__err"),
    )
    return parts.groupBy("table_name").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("__first", "__part"))), lambda p: p["__part"]), " | "
        ).alias("value"),
        F.min("__err").alias(ERROR_COLUMN),
    ).select("table_name", "value", ERROR_COLUMN, ts_lit(now).alias("timestamp"))


def validation_error_report(spark: SparkSession, root: str, now: dt.datetime = DEFAULT_RUN_TIME,
                            report_table: str | None = None, prefix: str = "raw_") -> DataFrame:
    """Append one summary row per raw table with rejected rows to the error report table.

    Returns this run's rows. Repeating a run with the same ``now`` replaces
    what it reported before.
    """
    tables = {n: load(spark, root, n) for n in list_tables(spark, root, prefix)}
    summary = error_summary(rejected_rows(tables), now)
    report_table = report_table or scratch_path(spark, "validation_error_report")
    if not table_exists(spark, report_table):
        create_table(spark.createDataFrame([], summary.schema), report_table)
    reported, this_run = scan_table(spark, report_table), F.col("timestamp") == ts_lit(now)
    if reported.where(this_run).isEmpty():
        write_append(summary, report_table)
    else:
        write_overwrite(reported.where(~this_run).unionByName(summary), report_table)
    return scan_table(spark, report_table).where(F.col("timestamp") == ts_lit(now))
