"""Edge cases of the building blocks, on rows built by the tests."""

import datetime as dt
import decimal

from mercurate.operators.filters import latest_batch
from mercurate.operators.joins import lookup_overwrite
from mercurate.plans import fees, reports
from mercurate.sources.typed import RAW_FEE_SCHEMA

D = decimal.Decimal
STAGE = ("internal_mid string, period string, fee_id bigint, fee_value decimal(18,2), fee_category_l1 string, "
         "fee_category_l2 string, fee_category_l3 string, insert_timestamp timestamp_ntz, update_timestamp timestamp_ntz")
DIM = "fee_id bigint, rate_fee_category_l1 string, rate_fee_category_l2 string, fee_category_l3 string"


def test_latest_batch_of_empty_or_timeless_tables_is_empty(spark):
    empty = spark.createDataFrame([], RAW_FEE_SCHEMA)
    assert latest_batch(empty, "meta_insert_timestamp").count() == 0
    timeless = spark.createDataFrame([("m", "202401", 8, D("1.00"), "f", None, None)], RAW_FEE_SCHEMA)
    assert latest_batch(timeless, "meta_insert_timestamp").count() == 0


def test_newest_day_with_only_null_keys_changes_nothing(spark):
    t = dt.datetime
    raw = spark.createDataFrame([
        ("m", "202401", 8, D("1.00"), "f1", t(2024, 6, 1, 10), None),
        (None, "202401", 8, D("2.00"), "f2", t(2024, 6, 2, 10), None),
    ], RAW_FEE_SCHEMA)
    stage = spark.createDataFrame([("m", "202401", 8, D("0.00"), "a", "b", "c", t(2024, 1, 1), t(2024, 1, 1))], STAGE)
    dim = spark.createDataFrame([(8, "x", "y", "z")], DIM)
    out = fees.next_stage_after_load(raw, dim, stage, t(2024, 7, 1))
    assert [tuple(r) for r in out.collect()] == [tuple(r) for r in stage.collect()]


def test_dimension_miss_clears_categories_and_future_insert_adds_a_row(spark):
    t = dt.datetime
    raw = spark.createDataFrame([
        ("m", "202401", 99, D("5.00"), "f1", t(2024, 6, 30, 10), None),
        ("n", "202401", 8, D("6.00"), "f1", t(2024, 6, 30, 11), None),
    ], RAW_FEE_SCHEMA)
    stage = spark.createDataFrame([
        ("m", "202401", 99, D("0.00"), "a", "b", "c", t(2024, 1, 1), t(2024, 1, 1)),
        ("n", "202401", 8, D("0.00"), "a", "b", "c", t(2030, 1, 1), t(2024, 1, 1)),
    ], STAGE)
    dim = spark.createDataFrame([(8, "x", "y", "z"), (8, "w", None, None)], DIM)
    got = sorted(tuple(r) for r in fees.next_stage_after_load(raw, dim, stage, t(2024, 7, 1)).collect())
    now = t(2024, 7, 1)
    assert got == [
        ("m", "202401", 99, D("5.00"), None, None, None, t(2024, 1, 1), now),
        ("n", "202401", 8, D("0.00"), "a", "b", "c", t(2030, 1, 1), t(2024, 1, 1)),
        ("n", "202401", 8, D("6.00"), "w", None, None, now, now),
    ]


def test_lookup_overwrite_copies_nulls_on_hit_and_keeps_misses(spark):
    df = spark.createDataFrame([(1, "old"), (2, "old")], "k int, v string")
    dim = spark.createDataFrame([(1, None)], "k int, v string")
    got = sorted(tuple(r) for r in lookup_overwrite(df, dim, [("k", "k")], [("v", "v")]).collect())
    assert got == [(1, None), (2, "old")]


def test_clean_tables_and_other_prefixes_give_no_report_row(spark, tmp_path):
    t = dt.datetime
    clean = spark.createDataFrame([("a", t(2024, 1, 1), None)], "id string, meta_insert_timestamp timestamp_ntz, meta_validation_errors string")
    dirty = spark.createDataFrame([("b", t(2024, 1, 1), "bad"), ("c", None, "worse")],
                                  "id string, meta_insert_timestamp timestamp_ntz, meta_validation_errors string")
    for name, df in {"raw_clean": clean, "raw_dirty": dirty, "stage_dirty": dirty}.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = reports.validation_error_report(spark, str(tmp_path), now=t(2024, 7, 1), report_table=str(tmp_path / "report")).collect()
    assert [(r["table_name"], r["value"], r["meta_validation_errors"]) for r in rows] == [
        ("raw_dirty", "(b, 2024-01-01 00:00:00.000000, bad) | (c, NULL, worse)", "bad")]


def test_bridge_flag_is_one_row_per_account_and_never_null(spark):
    from mercurate.operators.joins import bridge_flag

    df = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    bridge = spark.createDataFrame([("a", "X1"), ("a", "X2"), ("b", None)], "id string, ext string")
    members = spark.createDataFrame([("X1",), ("X1",), ("X2 ",)], "ext string")
    got = sorted(tuple(r) for r in bridge_flag(df, bridge, members, "id", "ext", "ext", "listed").collect())
    assert got == [("a", True), ("b", False), ("c", False)]


def test_upsert_on_duplicate_updates_only_listed_columns(spark):
    from mercurate.operators.merge import upsert_on_duplicate

    target = spark.createDataFrame([("old", "a0", "x0")], "k string, a string, b string")
    rows = spark.createDataFrame([("k", "a", "x", 1), ("k", "b", "y", 2), ("old", "a1", "x1", 1)],
                                 "k string, a string, b string, seq int")
    got = sorted(tuple(r) for r in upsert_on_duplicate(target, rows, ["k"], ["a"], ["seq"]).collect())
    assert got == [("k", "b", "x"), ("old", "a1", "x0")]
