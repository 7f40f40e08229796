"""Checks and roll-ups of stored fees: small tables built here, and laws that hold on the sample tables."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercurate.plans import fee_checks, fees, rollups
from mercurate.sources.tables import load


def test_a_rebuilt_table_passes_the_audit(spark, small):
    rebuilt = fees.rebuild_stage_fees_from_history(spark, small)
    assert fee_checks.audit_fees(load(spark, small, "raw_outlet_fees"), rebuilt).isEmpty()


def test_versions_take_more_tasks_for_more_rows(spark, small, monkeypatch):
    expected = fee_checks.stage_fee_history_versions(spark, small).collect()
    monkeypatch.setattr(fee_checks, "ROWS_PER_TASK", load(spark, small, "raw_outlet_fees").count() // 20)
    got = fee_checks.stage_fee_history_versions(spark, small)
    assert sorted(got.collect()) == sorted(expected)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin|ShuffledHashJoin|BroadcastHashJoin", plan) and re.search(r"hashpartitioning\(internal_mid#\d+, period#\d+, fee_id#\d+L, 21\)", plan)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_versions_equal_a_replay_of_the_nights(spark, tables, request):
    root = request.getfixturevalue(tables)
    raw, dim, state = (load(spark, root, n) for n in ("raw_outlet_fees", "fee_categories", "stage_outlet_fees"))
    got = fee_checks.stage_fee_history_versions(spark, root).orderBy("version").collect()
    days = fees.load_days(raw)
    assert [r.load_day for r in got] == [None, *days]
    assert [r.version for r in got] == list(range(len(days) + 1))
    assert got[-1].n_rows == fees.backfill_outlet_fee_loads(spark, root).count()
    for day, version in list(zip(days, got[1:]))[:4]:
        now = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        winners = fees.fee_load_source(raw.where(F.to_date(fees.LOAD_TIME) == F.lit(day)), dim)
        rows = state.count()
        matched = state.where(F.to_date("insert_timestamp") <= F.lit(now.date())).join(winners, fees.FEE_KEYS, "left_semi").count()
        state = fees.merge_fee_load(state, winners, now).checkpoint()
        assert (version.n_rows, version.n_inserted, version.n_updated) == (state.count(), state.count() - rows, matched)


def test_paths_stop_at_tops_unknown_parents_and_cycles(spark):
    parents = {"a": "b", "b": "c", "c": None, "d": "gone", "self": "self", "x": "y", "y": "z", "z": "x", "in": "x", "deep": "in"}
    chain = {f"n{i}": f"n{i + 1}" for i in range(40)} | {"n40": None}
    accounts = spark.createDataFrame(list((parents | chain).items()), "internal_mid string, parent_internal_mid string")
    got = {r.internal_mid: (r.path, r.in_cycle) for r in rollups.hierarchy_paths(accounts).collect()}
    assert got["a"] == (["a", "b", "c"], False)
    assert got["d"] == (["d"], False)
    assert got["self"] == (["self"], True)
    assert got["y"] == (["y", "z", "x"], True)
    assert got["deep"] == (["deep", "in", "x", "y", "z"], True)
    assert got["n0"] == ([f"n{i}" for i in range(41)], False)
    assert len(got) == len(parents | chain)


def test_bounds_are_exact_and_equal_values_are_no_outliers(spark):
    # Quartiles 10.00 and 20.00: the bounds are -20.00 and 50.00.
    values = ["-20.01", "10", "10", "10", "20", "20", "20", "50", "50.01", None]
    rows = [("m", "202401", 1, None if v is None else Decimal(v)) for v in values] + [("m", "202401", 2, None)]
    stage = spark.createDataFrame(rows, "internal_mid string, period string, fee_id long, fee_value decimal(18,2)")
    got = fee_checks.tag_outliers(stage).collect()
    assert {(r.lower_bound, r.upper_bound) for r in got if r.fee_id == 1} == {(Decimal("-20.00"), Decimal("50.00"))}
    assert sorted((str(r.fee_value), r.outlier) for r in got if r.outlier) == [("-20.01", "low"), ("50.01", "high")]
    assert [(r.lower_bound, r.upper_bound, r.outlier) for r in got if r.fee_id == 2] == [(None, None, None)]


def test_missing_months_cross_years_and_skip_other_periods(spark):
    rows = [("a", "202311"), ("a", "202402"), ("b", "202402"), ("b", "202413"), ("b", "202301\n"), ("closed", "202310")]
    stage = spark.createDataFrame(rows, "internal_mid string, period string")
    accounts = spark.createDataFrame(
        [("a", "OUT", "Open", False), ("b", "SING", "Open", False), ("never", "OUT", "Open", False), ("closed", "OUT", "Closed", False),
         ("test", "OUT", "Open", True), ("unsure", "OUT", "Open", None), ("chain", "CHN", "Open", False)],
        "internal_mid string, account_type string, open_closed string, test_account boolean")
    got = sorted(tuple(r) for r in fee_checks.missing_months(stage, accounts).collect())
    assert got == [("a", "202312", "202401", 2, "202311"), ("never", "202310", "202402", 5, None)]
    assert fee_checks.missing_months(stage.limit(0), accounts).isEmpty()
