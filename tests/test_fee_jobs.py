"""Fee jobs: the day-by-day replay, rerun safety and the approximate profiles."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from mercurate.operators.filters import on_day
from mercurate.plans import fees
from mercurate.sources.tables import load, publish, scan_table

from support import assert_same_rows


def night_by_night(spark, root):
    """Brute force: the newest-day merge run once per load day, in order."""
    raw, dim = load(spark, root, "raw_outlet_fees"), load(spark, root, "fee_categories")
    state = load(spark, root, "stage_outlet_fees").select(*fees.STAGE_FEE_COLUMNS)
    for day in fees.load_days(raw):
        day_rows = raw.where(on_day(fees.LOAD_TIME, day))
        now = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        state = fees.merge_fee_load(state, fees.fee_load_source(day_rows, dim), now).checkpoint()
    return state


def test_backfill_equals_night_by_night_replay(spark, small):
    expected = night_by_night(spark, small).collect()
    assert_same_rows(fees.backfill_outlet_fee_loads(spark, small), expected)


def test_backfill_resumes_after_a_stop(spark, small, tmp_path):
    raw, dim, stage = (load(spark, small, n) for n in ("raw_outlet_fees", "fee_categories", "stage_outlet_fees"))
    target = str(tmp_path / "stage")
    days = fees.load_days(raw)
    stop_after = days[len(days) // 2]
    first_part = raw.where(F.to_date(fees.LOAD_TIME) <= F.lit(stop_after))
    fees.backfill_fee_loads(spark, first_part, dim, stage, target, days_per_commit=30)
    resumed = fees.backfill_fee_loads(spark, raw, dim, stage, target, days_per_commit=45)
    assert_same_rows(resumed, fees.backfill_outlet_fee_loads(spark, small).collect())
    progress = scan_table(spark, target + "_progress").agg(F.max("last_completed_day")).first()[0]
    assert progress == days[-1]


def test_rerun_with_same_clock_changes_nothing(spark, small, tmp_path):
    target = str(tmp_path / "stage")
    first = fees.load_latest_outlet_fees(spark, small, target=target).collect()
    assert_same_rows(fees.load_latest_outlet_fees(spark, small, target=target), first)


def test_daily_refresh_is_load_then_refresh(spark, small, tmp_path):
    loaded = fees.load_latest_outlet_fees(spark, small)
    dim = load(spark, small, "fee_categories")
    assert_same_rows(fees.daily_fee_refresh(spark, small), fees.refresh_categories(loaded, dim).collect())


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_profile_counts_exact_and_outlets_within_five_percent(spark, tables, request):
    medium = request.getfixturevalue(tables)
    got = {r["load_day"]: r for r in fees.profile_fee_loads_approx(spark, medium).collect()}
    exact = duckdb.sql(
        f"""SELECT CAST(meta_insert_timestamp AS DATE), COUNT(*), COUNT(meta_validation_errors),
                   COUNT(DISTINCT internal_mid)
            FROM '{medium}/raw_outlet_fees.parquet' WHERE meta_insert_timestamp IS NOT NULL GROUP BY 1"""
    ).fetchall()
    assert len(got) == len(exact)
    for day, n, rejected, outlets in exact:
        row = got[day]
        assert (row["n_rows"], row["n_rejected"]) == (n, rejected)
        assert abs(row["approx_outlets"] - outlets) <= 0.05 * outlets


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_quantiles_have_ranks_within_one_percent(spark, tables, request):
    medium = request.getfixturevalue(tables)
    got = {r["fee_id"]: r for r in fees.approx_fee_value_quantiles(spark, medium).collect()}
    values = duckdb.sql(
        f"""SELECT fee_id, list(fee_value ORDER BY fee_value) FROM '{medium}/raw_outlet_fees.parquet'
            WHERE fee_id IS NOT NULL AND fee_value IS NOT NULL GROUP BY fee_id"""
    ).fetchall()
    assert len(got) == len(values)
    for fee_id, ordered in values:
        n = len(ordered)
        assert got[fee_id]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[fee_id][col]
            lo = sum(1 for x in ordered if x < v)
            hi = sum(1 for x in ordered if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (fee_id, col)


def test_quarantine_writes_two_folders(spark, small, tmp_path):
    target = str(tmp_path / "q")
    out = fees.quarantine_invalid_fee_rows(spark, small, target)
    statuses = {r["status"] for r in out.select("status").distinct().collect()}
    assert statuses == {"valid", "rejected"}
    rejected = out.where("status = 'rejected'")
    assert rejected.where(F.size("reasons") == 0).count() == 0


def test_folders_are_written_without_sorting_rows_first(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter

    seen, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")), write(self, *a, **k)))
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    df = spark.range(100).withColumn("status", F.col("id") % 7)
    publish(df, str(tmp_path / "t"), partition_by=["status"])
    assert int(seen[0]) > 0 and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert sorted(map(tuple, scan_table(spark, str(tmp_path / "t")).select("id", "status").collect())) == [(i, i % 7) for i in range(100)]


def test_latest_batch_with_a_load_day_partition(spark, small, tmp_path):
    from mercurate.operators.filters import latest_batch

    raw = load(spark, small, "raw_outlet_fees")
    raw.withColumn("load_day", F.to_date(fees.LOAD_TIME)).write.partitionBy("load_day").parquet(str(tmp_path / "p"))
    parted = spark.read.parquet(str(tmp_path / "p"))
    by_partition = latest_batch(parted, fees.LOAD_TIME, day_col="load_day").drop("load_day")
    assert_same_rows(by_partition, latest_batch(raw, fees.LOAD_TIME).collect())


def test_backfill_resumed_in_one_merge_matches(spark, small, tmp_path):
    raw, dim, stage = (load(spark, small, n) for n in ("raw_outlet_fees", "fee_categories", "stage_outlet_fees"))
    target = str(tmp_path / "stage")
    days = fees.load_days(raw)
    first_part = raw.where(F.to_date(fees.LOAD_TIME) <= F.lit(days[40]))
    fees.backfill_fee_loads(spark, first_part, dim, stage, target)
    resumed = fees.backfill_fee_loads(spark, raw, dim, stage, target)
    assert_same_rows(resumed, fees.backfill_outlet_fee_loads(spark, small, days_per_commit=60).collect())
