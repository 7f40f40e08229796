"""Streams resume after a stop without losing or repeating rows."""

import datetime as dt
import decimal
import os
import time

import pytest
from pyspark.sql import functions as F

from mercurate.plans import fees, pl_history
from mercurate.sources.tables import load
from mercurate.sources.typed import RAW_FEE_SCHEMA, RAW_MANAGER_SCHEMA, RAW_PL_SCHEMA
from mercurate.streaming import changes, jobs

from support import assert_same_rows

D = decimal.Decimal


def land(spark, folder, name, rows, schema, order):
    """Write one landing file with a modification time that orders it."""
    tmp = os.path.join(folder, "_tmp_" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    target = os.path.join(folder, name + ".parquet")
    os.rename(os.path.join(tmp, part), target)
    stamp = time.time() - 100_000 + order * 10
    os.utime(target, (stamp, stamp))


def pl_rows():
    t = dt.datetime
    return [
        [("a", "202401", D("1.00"), "f1", t(2024, 1, 1), None), (None, "202401", D("5.00"), "f1", t(2024, 1, 1), None)],
        [("a", "202401", D("2.00"), "f2", t(2024, 1, 2), "err"), ("b", "202402", D("3.00"), "f2", t(2024, 1, 2), None)],
        [("a", "202401", D("9.00"), "f3", None, None), (None, "202401", D("6.00"), "f3", t(2024, 1, 3), None)],
    ]


def test_pl_stream_restart_equals_one_batch_load(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    stage = spark.createDataFrame([("a", "202401", D("0.00")), (None, "202401", D("7.00"))], "internal_mid string, period string, value decimal(18,2)")
    batches = pl_rows()
    land(spark, landing, "f1", batches[0], RAW_PL_SCHEMA, 1)
    land(spark, landing, "f2", batches[1], RAW_PL_SCHEMA, 2)
    state = str(tmp_path / "state")
    jobs.stream_pl_history_upsert(spark, landing, stage, state, files_per_batch=1)
    land(spark, landing, "f3", batches[2], RAW_PL_SCHEMA, 3)
    result = jobs.stream_pl_history_upsert(spark, landing, stage, state, files_per_batch=1)
    everything = spark.createDataFrame([r for b in batches for r in b], RAW_PL_SCHEMA)
    expected = pl_history.upsert_pl(stage, pl_history.latest_pl_rows(everything)).collect()
    assert_same_rows(result, expected)


@pytest.mark.parametrize("fold_after", [1, 2, 32])
def test_repeated_pl_batches_change_nothing(spark, tmp_path, monkeypatch, fold_after):
    monkeypatch.setattr(changes, "FOLD_AFTER", fold_after)
    stage = spark.createDataFrame([("a", "202401", D("0.00"))], "internal_mid string, period string, value decimal(18,2)")
    streamed = changes.StreamedTable(spark, str(tmp_path / "pl"))
    for number, rows in enumerate(pl_rows()):
        newest = pl_history.latest_pl_rows(spark.createDataFrame(rows, RAW_PL_SCHEMA))
        seen = spark.createDataFrame([r for b in pl_rows()[:number + 1] for r in b], RAW_PL_SCHEMA)
        expected = pl_history.upsert_pl(stage, pl_history.latest_pl_rows(seen)).collect()
        for _ in range(2):
            streamed.add(newest, number, lambda waiting: (jobs.newest_pl_rows(streamed), None))
            assert_same_rows(jobs.stored_pl(streamed, stage), expected)


def test_manager_stream_keeps_newest_row_per_id_after_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    t = dt.datetime
    land(spark, landing, "m1", [("k", "new", "x", t(2024, 5, 1), None)], RAW_MANAGER_SCHEMA, 1)
    state = str(tmp_path / "state")
    jobs.stream_manager_changes(spark, landing, state)
    # A late row with an older time arrives after the restart.
    land(spark, landing, "m2", [("k", "late", "y", t(2024, 1, 1), None), ("j", None, "z", None, "err")], RAW_MANAGER_SCHEMA, 2)
    got = sorted(tuple(r) for r in jobs.stream_manager_changes(spark, landing, state).collect())
    assert got == [("j", None, "z", None), ("k", "new", "x", t(2024, 5, 1))]


def test_landed_file_missing_a_column_fails_the_stream(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    rows = [("k", "n", "t", dt.datetime(2024, 5, 1), None)]
    spark.createDataFrame(rows, RAW_MANAGER_SCHEMA).drop("team").coalesce(1).write.parquet(landing + "/_tmp")
    part = next(f for f in os.listdir(landing + "/_tmp") if f.endswith(".parquet"))
    os.rename(os.path.join(landing, "_tmp", part), os.path.join(landing, "m1.parquet"))
    with pytest.raises(Exception, match="missing column team"):
        jobs.stream_manager_changes(spark, landing, str(tmp_path / "state"))


def fee_days(count: int) -> list[list[tuple]]:
    """Made-up fee files, two a day: keys that return, change and come late."""
    t, files = dt.datetime, []
    for day in range(1, count + 1):
        for part in (0, 1):
            rows = [(f"m{k}", "202401", 1, D(day * 10 + k), f"f{day}{part}", t(2024, 1, day, 9 - part * 5 + k), None) for k in range(4) if (day + part + k) % 3]
            files.append(rows + [(None, "202401", 1, D(1), "f", t(2024, 1, day, 1), None), ("m9", "202401", 2, D(day), "f", None, None)])
    return files


@pytest.mark.parametrize("fold_after", [2, 3, 32])
def test_each_fee_day_shows_once_its_batch_is_done(spark, small, tmp_path, monkeypatch, fold_after):
    monkeypatch.setattr(changes, "FOLD_AFTER", fold_after)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    os.makedirs(landing)
    dim = load(spark, small, "fee_categories")
    stage = spark.createDataFrame(
        [("m1", "202401", 1, D(5), None, None, None, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 3))],
        "internal_mid string, period string, fee_id long, fee_value decimal(18,2), fee_category_l1 string, fee_category_l2 string, "
        "fee_category_l3 string, insert_timestamp timestamp_ntz, update_timestamp timestamp_ntz")
    files = fee_days(4)
    for stop in (3, 8):
        for k in range(0 if stop == 3 else 3, stop):
            land(spark, landing, f"f{k}", files[k], RAW_FEE_SCHEMA, k)
        got = jobs.stream_outlet_fee_loads(spark, landing, dim, stage, state)
        raw = spark.createDataFrame([r for f in files[:stop] for r in f], RAW_FEE_SCHEMA)
        assert_same_rows(got, fees.backfill_fee_loads(spark, raw, dim, stage, str(tmp_path / f"replay{stop}"), 1).collect())
    assert (changes.StreamedTable(spark, f"{state}/stage_outlet_fees").stored() is not None) == (fold_after < 8)


def test_streams_without_rows_give_empty_tables(spark, small, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    managers = jobs.stream_manager_changes(spark, landing, str(tmp_path / "managers"))
    assert (managers.count(), managers.columns) == (0, ["relationship_manager_id", "name", "team", "meta_insert_timestamp"])
    errors = jobs.stream_validation_errors(spark, {"raw_pl_history": (landing, RAW_PL_SCHEMA)}, str(tmp_path / "errors"), str(tmp_path / "state"))
    assert (errors.count(), errors.columns) == (0, ["table_name", "row_text", "meta_validation_errors"])
    stage = load(spark, small, "stage_outlet_fees")
    assert jobs.stream_outlet_fee_loads(spark, landing, load(spark, small, "fee_categories"), stage, str(tmp_path / "fees")).count() == stage.count()


def test_few_changes_do_not_rewrite_a_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "FOLD_AFTER", 2)
    table = changes.StreamedTable(spark, str(tmp_path / "t"))

    def fold(waiting):
        stored = table.stored()
        return (waiting if stored is None else stored.union(waiting)), None

    sizes = [50_000, *[1] * 8]
    for batch, size in enumerate(sizes):
        table.add(spark.range(size).withColumn("hash", F.xxhash64("id")), batch, fold)
    assert len(list((tmp_path / "t" / "stored").glob("_v*"))) == 1
    assert table.stored().count() + table.changes().count() == sum(sizes)
