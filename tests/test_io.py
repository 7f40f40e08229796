"""Sinks, typed scans, JDBC round trips and batching."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from mercurate.operators.batching import batch_rows
from mercurate.sources import tables, typed


def test_overwrite_from_itself_aligns_by_name_and_keeps_old_on_failure(spark, tmp_path):
    target = str(tmp_path / "t")
    tables.create_table(spark.createDataFrame([(1, "a")], "id int, v string"), target)
    current = tables.scan_table(spark, target)
    tables.write_overwrite(current.select("v", (F.col("id") + 1).alias("id")), target)
    assert [tuple(r) for r in tables.scan_table(spark, target).collect()] == [(2, "a")]
    with pytest.raises(ValueError):
        tables.write_overwrite(spark.createDataFrame([(1, "x", "y")], "id int, v string, extra string"), target)
    failing = tables.scan_table(spark, target).select("id", F.raise_error(F.lit("boom")).cast("string").alias("v"))
    with pytest.raises(Exception):
        tables.write_overwrite(failing, target)
    assert [tuple(r) for r in tables.scan_table(spark, target).collect()] == [(2, "a")]


def test_append_and_truncate_need_an_existing_target(spark, tmp_path):
    missing = str(tmp_path / "missing")
    with pytest.raises(FileNotFoundError):
        tables.write_append(spark.createDataFrame([(1,)], "id int"), missing)
    with pytest.raises(FileNotFoundError):
        tables.truncate_table(spark, missing)
    target = str(tmp_path / "t")
    tables.create_table(spark.createDataFrame([(1, "a")], "id int, v string"), target)
    tables.write_append(spark.createDataFrame([("b",)], "v string"), target)
    assert sorted((tuple(r) for r in tables.scan_table(spark, target).collect()), key=str) == sorted([(1, "a"), (None, "b")], key=str)
    tables.truncate_table(spark, target)
    back = tables.scan_table(spark, target)
    assert back.count() == 0 and back.schema.simpleString() == "struct<id:int,v:string>"


def test_typed_scan_rejects_missing_and_mistyped_columns(spark, tmp_path):
    good = [("m", "202401", 8, decimal.Decimal("1.00"), "f", dt.datetime(2024, 1, 1), None)]
    spark.createDataFrame(good, typed.RAW_FEE_SCHEMA).write.parquet(str(tmp_path / "ok"))
    assert typed.scan_typed(spark, str(tmp_path / "ok"), typed.RAW_FEE_SCHEMA).count() == 1
    spark.createDataFrame(good, typed.RAW_FEE_SCHEMA).drop("period").write.parquet(str(tmp_path / "missing"))
    with pytest.raises(typed.SchemaMismatch, match="missing column period"):
        typed.scan_typed(spark, str(tmp_path / "missing"), typed.RAW_FEE_SCHEMA)
    spark.createDataFrame(good, typed.RAW_FEE_SCHEMA).withColumn("fee_id", F.col("fee_id").cast("string")) \
        .write.parquet(str(tmp_path / "typed"))
    with pytest.raises(typed.SchemaMismatch, match="fee_id"):
        typed.scan_typed(spark, str(tmp_path / "typed"), typed.RAW_FEE_SCHEMA)


def test_batches_of_three(spark):
    df = spark.createDataFrame([("k", i) for i in range(7)], "k string, i int").repartition(4)
    got = sorted((r["i"], r["batch_no"], r["slot"]) for r in batch_rows(df, 3, [F.col("k"), F.col("i")]).collect())
    assert got == [(0, 0, 0), (1, 0, 1), (2, 0, 2), (3, 1, 0), (4, 1, 1), (5, 1, 2), (6, 2, 0)]
