"""Reading and publishing tables.

A *table* here is a name in the session's catalog (see
:mod:`mercurate.sources.catalog`) or a folder on any Hadoop-compatible file
system. Two layouts of folders are understood:

* a plain parquet folder or file, as delivered by upstream systems;
* a versioned folder written by :func:`publish`, holding hidden version
  folders ``_v00000001``, ``_v00000002`` ... each completed by a
  ``_COMMITTED`` marker.

Publishing never modifies the version that readers currently see: the next
state is written to a new version folder and only becomes current once its
marker exists. That makes a merge whose input is the target itself safe, keeps
the old rows when a write fails, and lets a rerun read the same input again.
Old versions are left in place; pruning them is a retention decision for the
table's owner.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mercurate.operators.sizing import materialize
from mercurate.sources import catalog
from mercurate.sources.catalog import is_name

VERSION_PREFIX = "_v"
COMMIT_MARKER = "_COMMITTED"
OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


# --------------------------------------------------------------------------
# File-system helpers (Hadoop FileSystem through the session's JVM gateway)
# --------------------------------------------------------------------------


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop ``FileSystem`` serving ``path``, and the path as a Hadoop ``Path``."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder``."""
    fs, jpath = hadoop_fs(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def current_version_path(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest committed version, or None for a plain table.

    Versions are tried newest first, so old ones cost nothing.
    """
    fs, jpath = hadoop_fs(spark, table)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return None
    for name in sorted((n for n in list_names(spark, table) if n.startswith(VERSION_PREFIX)), reverse=True):
        version = f"{table.rstrip('/')}/{name}"
        if path_exists(spark, f"{version}/{COMMIT_MARKER}"):
            return version
    return None


def table_exists(spark: SparkSession, table: str) -> bool:
    if is_name(table):
        return spark.catalog.tableExists(table)
    return current_version_path(spark, table) is not None or path_exists(spark, table)


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a whole table: by name, or from its folder, plain or versioned.

    Column pruning and filter pushdown reach the parquet scan as usual,
    because this is an ordinary ``spark.table`` or ``spark.read.parquet``.
    """
    if is_name(table):
        return spark.table(table)
    version = current_version_path(spark, table)
    return spark.read.parquet(version or table)


def table_in(root: str, name: str) -> str:
    """Table ``name`` of a folder of tables, or of a schema of the catalog."""
    return f"{root}.{name}" if is_name(root) else f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of tables (``<root>/<name>.parquet``) or a schema (``<root>.<name>``)."""
    return scan_table(spark, table_in(root, name))


# --------------------------------------------------------------------------
# Schema alignment
# --------------------------------------------------------------------------


def align_to(df: DataFrame, schema: StructType, fill_missing: bool = True) -> DataFrame:
    """Reorder and cast ``df`` to ``schema`` by column name.

    Input columns the target lacks raise ``ValueError``; target columns the
    input lacks become typed NULLs when ``fill_missing`` is set.
    """
    target_names = {f.name.lower() for f in schema.fields}
    unknown = [c for c in df.columns if c.lower() not in target_names]
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            if not fill_missing:
                raise ValueError(f"input lacks target column {field.name!r}")
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


# --------------------------------------------------------------------------
# Sinks
# --------------------------------------------------------------------------


def next_version_name(spark: SparkSession, table: str) -> str:
    """Name of the folder that the next published version will have."""
    fs, jpath = hadoop_fs(spark, table)
    highest = 0
    if fs.exists(jpath):
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
                highest = max(highest, int(name[len(VERSION_PREFIX):]))
    return f"{VERSION_PREFIX}{highest + 1:08d}"


@contextmanager
def open_partitions(spark: SparkSession) -> Iterator[None]:
    """Let tasks write to a few partitions at once, unless the session says how many.

    Otherwise a task sorts all its rows by partition first, which takes memory for
    all of them. Rows of further partitions are still sorted.
    """
    if int(spark.conf.get(OPEN_WRITERS, "0")) > 0:
        yield
        return
    spark.conf.set(OPEN_WRITERS, "4")
    try:
        yield
    finally:
        spark.conf.unset(OPEN_WRITERS)


def publish(df: DataFrame, table: str, *, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of ``table`` and make it current.

    The data lands in a new hidden version folder; the commit marker is
    written only after Spark's job commit succeeded, so readers switch from
    the complete old state to the complete new one. Returns the version path.

    For a table name the new folder becomes the table's location. A named table
    with partitions is changed in place instead, and its name is returned.
    """
    spark = df.sparkSession
    if is_name(table):
        return _publish_name(df, table)
    version = f"{table.rstrip('/')}/{next_version_name(spark, table)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with open_partitions(spark) if partition_by else nullcontext():
        writer.parquet(version)
    fs, _ = hadoop_fs(spark, version)
    marker = spark._jvm.org.apache.hadoop.fs.Path(version, COMMIT_MARKER)
    fs.create(marker, False).close()
    return version


def _publish_name(df: DataFrame, name: str) -> str:
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        df = align_to(df, spark.table(name).schema)
    if catalog.partition_columns(spark, name):
        df = materialize(df)
        catalog.replace_partitions(df, name)
        catalog.drop_other_partitions(df, name)
        return name
    version = publish(df, catalog.data_folder(spark, name))
    catalog.point_to(spark, name, version, df.schema)
    return version


def create_table(df: DataFrame, table: str) -> str:
    """Create a versioned table holding ``df``; the location must be new."""
    if table_exists(df.sparkSession, table):
        raise FileExistsError(f"table already exists: {table}")
    return publish(df, table)


def _require_table(spark: SparkSession, table: str) -> DataFrame:
    if not table_exists(spark, table):
        raise FileNotFoundError(f"target table does not exist: {table}")
    return scan_table(spark, table)


def write_overwrite(df: DataFrame, table: str) -> str:
    """Replace all rows of an existing table, matching columns by name.

    The input may be computed from the target itself: the old version is
    never touched, and a failed write leaves it current.
    """
    target = _require_table(df.sparkSession, table)
    return publish(align_to(df, target.schema), table)


def write_append(df: DataFrame, table: str) -> str:
    """Add rows to an existing table, matching columns by name.

    Rows are appended to the current version with Spark's file committer:
    new files become visible only when the whole job commits.
    """
    spark = df.sparkSession
    target = _require_table(spark, table)
    aligned = align_to(df, target.schema)
    if is_name(table):
        aligned.write.insertInto(table)
        return table
    location = current_version_path(spark, table) or table
    aligned.write.mode("append").parquet(location)
    return location


def truncate_table(spark: SparkSession, table: str) -> str:
    """Remove all rows of an existing table and keep its column names and types."""
    target = _require_table(spark, table)
    return publish(spark.createDataFrame([], target.schema), table)
