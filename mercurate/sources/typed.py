"""Reading delivered files against a declared schema.

A parquet reader given a schema turns a missing column into NULLs, and
schema merging only catches type conflicts between files. Delivered files
are therefore checked one by one before they are read: every declared
column must exist with exactly the declared type. Only file footers are
read for the check.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from mercurate.sources.tables import hadoop_fs


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_AMOUNT = T.DecimalType(18, 2)

#: Declared schema of a delivered raw fee file.
RAW_FEE_SCHEMA = _schema(
    ("internal_mid", T.StringType()), ("period", T.StringType()), ("fee_id", T.LongType()),
    ("fee_value", _AMOUNT), ("meta_file_name", T.StringType()),
    ("meta_insert_timestamp", T.TimestampNTZType()), ("meta_validation_errors", T.StringType()),
)

#: Declared schema of a delivered raw P&L file.
RAW_PL_SCHEMA = _schema(
    ("internal_mid", T.StringType()), ("period", T.StringType()), ("value", _AMOUNT),
    ("meta_file_name", T.StringType()), ("meta_insert_timestamp", T.TimestampNTZType()),
    ("meta_validation_errors", T.StringType()),
)

#: Declared schema of a delivered raw relationship-manager file.
RAW_MANAGER_SCHEMA = _schema(
    ("relationship_manager_id", T.StringType()), ("name", T.StringType()), ("team", T.StringType()),
    ("meta_insert_timestamp", T.TimestampNTZType()), ("meta_validation_errors", T.StringType()),
)


class SchemaMismatch(ValueError):
    """A delivered file does not fit its declared schema."""


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files under ``path`` (a file or folder), hidden names excluded."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.getFileStatus(jpath).isFile():
        return [fs.makeQualified(jpath).toString()]
    found = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        p = it.next().getPath()
        if not p.getName().startswith(("_", ".")):
            found.append(p.toString())
    return sorted(found)


def check_files(spark: SparkSession, files: Iterable[str], schema: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every file holds every declared column and type."""
    for f in files:
        actual = {fld.name: fld.dataType for fld in spark.read.parquet(f).schema.fields}
        for field in schema.fields:
            if field.name not in actual:
                raise SchemaMismatch(f"{f}: missing column {field.name}")
            if actual[field.name] != field.dataType:
                raise SchemaMismatch(
                    f"{f}: column {field.name} is {actual[field.name].simpleString()}, "
                    f"declared {field.dataType.simpleString()}"
                )


def scan_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read parquet files with a declared schema after checking every file against it."""
    check_files(spark, data_files(spark, path), schema)
    return spark.read.schema(schema).parquet(path)


def scan_raw_fees_typed(spark: SparkSession, root: str) -> DataFrame:
    """Read the raw fee table with its declared schema; files that do not fit fail the job."""
    return scan_typed(spark, f"{root.rstrip('/')}/raw_outlet_fees.parquet", RAW_FEE_SCHEMA)
