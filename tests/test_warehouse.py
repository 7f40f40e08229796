"""A night's run over named tables, and column profiles, against plain counting."""

import uuid
from collections import Counter

import pytest

from mercurate.plans import accounts, fees, pl_history, warehouse
from mercurate.sources import catalog
from mercurate.sources.tables import load
from support import duckdb_rows


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_night_tells_what_each_table_gained_and_lost(spark, tables, request):
    root = request.getfixturevalue(tables)
    following = {
        "stage_outlet_fees": fees.daily_fee_refresh, "stage_pl_history": pl_history.load_pl_history,
        "account_attributes_previous": accounts.label_and_roll_account_snapshot, "stage_settlement": accounts.curate_settlement_flags,
        "outlet_pricing_tariff": accounts.refresh_paydit_tariff_flags, "merchant_status": accounts.advance_merchant_rate_dates}
    expected = set()
    for name, job in following.items():
        before = load(spark, root, name)
        old, new = Counter(map(tuple, before.collect())), Counter(map(tuple, job(spark, root).select(before.columns).collect()))
        expected.add((name, old.total(), new.total(), (old - new).total(), (new - old).total()))
    got = warehouse.nightly_warehouse_run(spark, root)
    assert set(map(tuple, got.collect())) == expected
    assert all(r["rows_after"] == r["rows_before"] - r["rows_gone"] + r["rows_new"] for r in got.collect())


def test_night_runs_on_a_schema_and_again_changes_little(spark, small):
    schema = warehouse.enter_tables(spark, small, [*warehouse.NIGHT_INPUTS, *warehouse.NIGHT])
    parts = f"parts_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {parts}")
    for name in [*warehouse.NIGHT_INPUTS, *warehouse.NIGHT]:
        if name == "stage_outlet_fees":
            catalog.create_partitioned(load(spark, schema, name), f"{parts}.{name}", ["period"])
        else:
            load(spark, schema, name).write.saveAsTable(f"{parts}.{name}")
    first = {r["table_name"]: tuple(r)[1:] for r in warehouse.nightly_warehouse_run(spark, schema).collect()}
    assert first == {r["table_name"]: tuple(r)[1:] for r in warehouse.nightly_warehouse_run(spark, parts).collect()}
    again = {r["table_name"]: r for r in warehouse.nightly_warehouse_run(spark, schema).collect()}
    for name in ("stage_outlet_fees", "stage_settlement", "outlet_pricing_tariff", "merchant_status"):
        assert (again[name]["rows_before"], again[name]["rows_gone"]) == (first[name][1], 0), name


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_profiles_equal_exact_counts(spark, tables, request):
    root = request.getfixturevalue(tables)
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in warehouse.profile_warehouse_columns(spark, root).collect()}
    assert len(got) == sum(len(load(spark, root, n).columns) for n in warehouse.WAREHOUSE_TABLES)
    for (table, column), (rows, nulls, distinct, least, greatest) in got.items():
        kind = dict(load(spark, root, table).dtypes)[column]
        text = f"strftime({{}}({column}), '%Y-%m-%d %H:%M:%S.%f')" if kind == "timestamp_ntz" else f"CAST({{}}({column}) AS VARCHAR)"
        (exact,) = duckdb_rows(f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}), {text.format('min')}, {text.format('max')} FROM {table}", root)
        assert (rows, nulls, least, greatest) == (*exact[:2], *exact[3:]), (table, column)
        assert abs(distinct - exact[2]) <= 0.05 * exact[2], (table, column)


def test_profile_of_columns_without_values(spark):
    rows = spark.createDataFrame([(None, True, "é"), (None, False, "")], "n int, b boolean, `t.x` string")
    assert sorted(map(tuple, warehouse.profile_columns(rows).collect())) == [
        ("b", 2, 0, 2, "false", "true"), ("n", 2, 2, 0, None, None), ("t.x", 2, 0, 2, "", "é")]
    assert {tuple(r)[1:] for r in warehouse.profile_columns(rows.limit(0)).collect()} == {(0, 0, 0, None, None)}
