import datetime as dt

from pyspark.sql import functions as F

from mercurate.operators import filters
from mercurate.plans import fees
from mercurate.plans.sql import reference_sql

from support import assert_same_rows, duckdb_rows


def test_flagship_matches_reference_sql(spark, medium):
    result = fees.load_latest_outlet_fees(spark, medium)
    assert_same_rows(result, duckdb_rows(reference_sql()["load_latest_outlet_fees"], medium))


def test_newest_day_is_found_from_row_group_statistics(spark, tmp_path):
    day = dt.datetime(2024, 3, 1)
    rows = spark.range(0, 40_000, 1, 4).select(
        "id", (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.floor(F.col("id") / 1000))).alias("loaded"))
    for name, statistics in (("with", "true"), ("without", "false")):
        rows.write.option("parquet.column.statistics.enabled", statistics).parquet(f"{tmp_path}/{name}")
        stored = spark.read.parquet(f"{tmp_path}/{name}")
        for near in (None, day, dt.datetime(2024, 2, 9), dt.datetime(2024, 1, 5), dt.datetime(2030, 1, 1)):
            assert filters.latest_time(stored, "loaded", near) == dt.datetime(2024, 2, 9)
    assert filters.latest_time(stored.where("id < 0"), "loaded", day) is None
    # The filter reaches the scan, which skips row groups by it.
    recent = spark.read.parquet(f"{tmp_path}/with").where(F.col("loaded") >= F.lit("2024-02-07").cast("timestamp_ntz"))
    assert "GreaterThanOrEqual(loaded" in recent._jdf.queryExecution().executedPlan().toString()
