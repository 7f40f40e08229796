"""Jobs that run night after night on one target keep what earlier nights stored. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercurate.operators.sizing import broadcast_if_bounded
from mercurate.plans import accounts, fees, pl_history, reports
from mercurate.sources.typed import RAW_FEE_SCHEMA

FIRST, SECOND = dt.datetime(2024, 1, 6), dt.datetime(2024, 1, 7)


@pytest.fixture
def nights(spark, tmp_path):
    """Two folders of raw fees: the second night's holds only the second day."""
    dim = spark.createDataFrame([(7, "a", "b", "c")], "fee_id long, rate_fee_category_l1 string, rate_fee_category_l2 string, fee_category_l3 string")
    stage = spark.createDataFrame([], "internal_mid string, period string, fee_id long, fee_value decimal(18,2), fee_category_l1 string, "
                                      "fee_category_l2 string, fee_category_l3 string, insert_timestamp timestamp_ntz, update_timestamp timestamp_ntz")
    for night, mid in (("one", "M1"), ("two", "M2")):
        day = dt.datetime(2024, 1, 5 if night == "one" else 6, 12)
        raw = spark.createDataFrame([(mid, "202401", 7, Decimal("5.00"), "f", day, "late")], RAW_FEE_SCHEMA)
        for name, df in (("raw_outlet_fees", raw), ("fee_categories", dim), ("stage_outlet_fees", stage)):
            df.write.parquet(f"{tmp_path}/{night}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [fees.load_latest_outlet_fees, fees.daily_fee_refresh, fees.curate_outlet_fees, fees.curate_outlet_fees_keep])
def test_fee_jobs_keep_the_first_nights_rows(spark, nights, job):
    job(spark, f"{nights}/one", FIRST, target=f"{nights}/stage")
    stored = job(spark, f"{nights}/two", SECOND, target=f"{nights}/stage")
    assert sorted((r["internal_mid"], r["insert_timestamp"]) for r in stored.collect()) == [("M1", FIRST), ("M2", SECOND)]
    refreshed = fees.refresh_fee_categories(spark, f"{nights}/two", target=f"{nights}/stage")
    assert refreshed.count() == 2


def test_history_and_account_jobs_start_from_the_target(spark, small, tmp_path):
    for job, column in ((pl_history.load_pl_history, "internal_mid"), (accounts.curate_settlement_flags, "internal_mid"),
                        (accounts.refresh_paydit_tariff_flags, "internal_mid"), (accounts.advance_merchant_rate_dates, "merchant_internal_mid")):
        target = f"{tmp_path}/{job.__name__}"
        first = job(spark, small, target=target)
        first.where(F.col(column).isNotNull()).limit(1).withColumn(column, F.lit("kept from before")).write.parquet(f"{target}/_v00000009")
        (tmp_path / job.__name__ / "_v00000009" / "_COMMITTED").touch()
        assert job(spark, small, target=target).where(F.col(column) == "kept from before").count() == 1, job.__name__


def test_a_repeated_error_report_has_one_row_per_table(spark, nights):
    for _ in range(2):
        report = reports.validation_error_report(spark, f"{nights}/one", FIRST, f"{nights}/report")
        assert [r["table_name"] for r in report.collect()] == ["raw_outlet_fees"]
    reports.validation_error_report(spark, f"{nights}/two", SECOND, f"{nights}/report")
    assert reports.scan_table(spark, f"{nights}/report").count() == 2


def test_few_rows_of_long_texts_are_not_broadcast(spark):
    few = spark.range(4).select("id", F.repeat(F.lit("x"), 4 << 20).alias("text"))
    assert not broadcast_if_bounded(few)[1] and broadcast_if_bounded(few.select("id"))[1]
