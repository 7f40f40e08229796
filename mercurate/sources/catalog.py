"""Tables of the session's catalog, read and written by name.

A name has neither a slash nor a colon: ``fees`` or ``warehouse.fees``. The
functions in :mod:`mercurate.sources.tables` take such names wherever they take
folders, so most callers need this module only to set a warehouse up.

* A table without partitions gets its next rows in a new folder, which then
  becomes the table's location. Readers see the old rows or the new ones, and
  queries that began earlier finish on the old files.
* A table with partitions is changed in place, partition by partition (Spark's
  dynamic partition overwrite): files are written aside and moved once all
  tasks have succeeded. A merge whose keys include the partition column thus
  reads and writes only partitions that its source has rows for.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Whether an overwrite leaves partitions without new rows alone.
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def is_name(table: str) -> bool:
    """Whether ``table`` names a table (or a schema) of the catalog and not a folder."""
    return re.search("[/:]", table) is None


def quoted(name: str) -> str:
    """``name`` for use in a SQL statement."""
    return ".".join(f"`{part}`" for part in name.split("."))


def data_folder(spark: SparkSession, name: str) -> str:
    """The folder that holds the files of table ``name``, in the folder of its schema."""
    schema, _, table = name.rpartition(".")
    return f"{spark.catalog.getDatabase(schema or spark.catalog.currentDatabase()).locationUri.rstrip('/')}/{table}"


def list_tables(spark: SparkSession, schema: str, prefix: str = "") -> list[str]:
    """Names of the tables in ``schema`` that start with ``prefix``, sorted."""
    return sorted(t.name for t in spark.catalog.listTables(schema) if t.name.startswith(prefix))


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Columns by which the table's files are split; none for a folder or an unknown table."""
    if not is_name(name) or not spark.catalog.tableExists(name):
        return []
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def create_partitioned(df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
    """Create table ``name`` from ``df``, with its files split by ``partition_by``.

    Partition columns come last. An empty text in one of them reads back as NULL.
    """
    df.write.partitionBy(*partition_by).format("parquet").saveAsTable(name)


def point_to(spark: SparkSession, name: str, folder: str, schema: StructType) -> None:
    """Make ``folder`` the location of table ``name``, which is created if it is new."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION '{folder}'")
    else:
        spark.catalog.createTable(name, path=folder, source="parquet", schema=schema)


def replace_partitions(df: DataFrame, name: str) -> None:
    """Replace the partitions of table ``name`` that ``df`` has rows for; ``df`` may be computed from them."""
    conf = df.sparkSession.conf
    before = conf.get(_OVERWRITE_MODE)
    conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        df.select(df.sparkSession.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        conf.set(_OVERWRITE_MODE, before)


def drop_other_partitions(df: DataFrame, name: str) -> None:
    """Remove the partitions of table ``name`` that ``df`` has no rows for."""
    spark = df.sparkSession
    columns = partition_columns(spark, name)
    stored, wanted = (t.select(*(F.col(c).cast("string") for c in columns)).distinct() for t in (spark.table(name), df))
    for row in stored.exceptAll(wanted).collect():
        values = ", ".join(f"`{c}` = " + ("NULL" if v is None else "'" + v.replace("'", "\\'") + "'") for c, v in zip(columns, row))
        spark.sql(f"ALTER TABLE {quoted(name)} DROP PARTITION ({values})")


def merge_partitions(name: str, source: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> list:
    """Apply ``merge`` to the partitions of ``name`` that ``source`` has rows for; return their values.

    The table is split by one column, which must be among the merge keys:
    rows of other partitions can then neither match nor change.
    """
    spark = source.sparkSession
    (column,) = partition_columns(spark, name)
    touched = [row[0] for row in source.select(column).distinct().collect()]
    if touched:
        replace_partitions(merge(spark.table(name).where(F.col(column).isin(touched))), name)
    return touched
