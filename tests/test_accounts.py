"""Hierarchy labels, ancestors, integrity issues and flags on small built graphs."""

from collections import deque

import pytest
from pyspark.sql import functions as F

from mercurate.plans import accounts
from mercurate.sources.tables import load

TODAY = ("internal_mid string, parent_internal_mid string, merchant_internal_mid string, account_type string, "
         "settlement_sort_code string")
PREVIOUS = ("internal_mid string, parent_internal_mid string, merchant_internal_mid string, account_type string, "
            "current_standard_mid_type string")


def labels(spark, today_rows, previous_rows=(), rounds=5):
    today = spark.createDataFrame([r + (None,) for r in today_rows], TODAY)
    previous = spark.createDataFrame(list(previous_rows), PREVIOUS)
    return {r["internal_mid"]: r["current_standard_mid_type"]
            for r in accounts.label_hierarchy(today, previous, rounds=rounds).collect()}


def test_seven_ancestors_above_an_outlet(spark):
    chain = [("o", "c1", "m", "OUT")] + [(f"c{i}", f"c{i + 1}", "m", "CHN") for i in range(1, 8)] + [("c8", None, "m", "CHN")]
    got = labels(spark, chain)
    assert [got[f"c{i}"] for i in range(1, 9)] == [
        "Chain_L1", "Chain_L2", "Chain_L3", "Chain_L4", "Chain_L5", "Chain_L6", None, None]
    deep = labels(spark, chain, rounds=None)
    assert deep["c8"] == "Chain_L8"


def test_shortest_distance_wins_and_special_rows(spark):
    rows = [
        ("p", None, "m", "CHN"),
        ("a", "p", "m", "CHN"), ("o1", "a", "m", "OUT"),                      # p is 2 above an outlet
        ("b", "p2", "m", "CHN"), ("p2", "p3", "m", "CHN"), ("p3", "p", "m", "CHN"), ("o2", "b", "m", "SING"),
        ("s", "s", "s", "SING"),                                              # its own merchant: Outlet
        ("x", "y", "m", "CHN"), ("y", "x", "m", "CHN"),                       # a cycle with no outlet
        ("i", None, "m", "out"),                                              # lower case matches nothing
    ]
    got = labels(spark, rows)
    assert got["p"] == "Chain_L2" and got["a"] == "Chain_L1" and got["p3"] == "Chain_L3"
    assert got["s"] == "Outlet" and got["x"] is None and got["y"] is None and got["i"] is None


def test_yesterday_fills_null_columns(spark):
    today = [("o", None, "m", "OUT")]
    previous = [("o", "p", "m", "OUT", "Outlet"), ("p", None, "m", "CHN", "Chain_L1"), ("gone", None, "gone", "MER", "Merchant")]
    got = labels(spark, today, previous)
    assert got == {"o": "Outlet", "p": "Chain_L1", "gone": "Merchant"}


def bfs_levels(rows):
    """Plain breadth-first search from the level-1 rows through unlabelled parents."""
    typ = {r[0]: r[3] for r in rows}
    parent = {r[0]: r[1] for r in rows}
    merchant = {r[0]: r[2] for r in rows}
    outlet_parents = {parent[i] for i in typ if typ[i] in ("OUT", "SING")}
    base = {}
    for i in typ:
        t = typ[i]
        base[i] = ("Internal" if t == "INTL" else "Agency" if t == "AGNY" else "Outlet" if t in ("OUT", "SING")
                   else "Merchant" if i == merchant[i] else "Chain_L1" if i in outlet_parents else None)
    level = {i: 1 for i in typ if base[i] == "Chain_L1"}
    queue = deque(level)
    while queue:
        i = queue.popleft()
        p = parent[i]
        if p in typ and base[p] is None and p not in level:
            level[p] = level[i] + 1
            queue.append(p)
    return {i: base[i] or (f"Chain_L{level[i]}" if i in level else None) for i in typ}


def test_full_depth_equals_breadth_first_search(spark, medium):
    today = load(spark, medium, "account_attributes")
    previous = load(spark, medium, "account_attributes_previous")
    combined = accounts.reconcile_accounts(today, previous).collect()
    rows = [(r["internal_mid"], r["parent_internal_mid"], r["merchant_internal_mid"], r["account_type"]) for r in combined]
    got = {r["internal_mid"]: r["current_standard_mid_type"]
           for r in accounts.label_hierarchy(today, previous, rounds=None).collect()}
    assert got == bfs_levels(rows)


def test_top_ancestor_and_integrity(spark):
    rows = [("a", None), ("b", "a"), ("c", "b"), ("s", "s"), ("t", "s"), ("x", "y"), ("y", "x"), ("z", "x"),
            ("m", "nobody")]
    today = spark.createDataFrame([(i, p, None, None, None) for i, p in rows], TODAY)
    tops = {r["internal_mid"]: (r["top_internal_mid"], r["depth"], r["in_cycle"])
            for r in accounts.top_ancestors(today).collect()}
    assert tops == {
        "a": ("a", 0, False), "b": ("a", 1, False), "c": ("a", 2, False), "m": ("m", 0, False),
        "s": (None, None, True), "t": (None, None, True), "x": (None, None, True), "y": (None, None, True),
        "z": (None, None, True),
    }
    issues = sorted(tuple(r) for r in accounts.integrity_issues(today).collect())
    assert issues == [("m", "missing_parent"), ("s", "self_parent"), ("x", "cycle"), ("y", "cycle")]


def test_sort_code_flags(spark):
    codes = ["301234", "401234", None, "3", "ab1234", " 301234", "30-12-34", ""]
    df = spark.createDataFrame([(str(i), c) for i, c in enumerate(codes)], "internal_mid string, settlement_sort_code string")
    got = [(r["code_valid"], r["lbg_settlement"]) for r in accounts.sort_code_flags(df).orderBy(F.col("internal_mid").cast("int")).collect()]
    assert got == [(True, True), (True, False), (True, False), (False, False), (False, False), (False, False),
                   (True, True), (False, False)]


def test_roll_rerun_reads_the_original_previous_snapshot(spark, small, tmp_path):
    import datetime as dt
    snaps, day = str(tmp_path / "snaps"), dt.date(2024, 6, 30)
    first = accounts.label_and_roll_account_snapshot(spark, small, day, str(tmp_path / "l1"), snaps).collect()
    again = accounts.label_and_roll_account_snapshot(spark, small, day, str(tmp_path / "l2"), snaps).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    nxt = accounts.label_and_roll_account_snapshot(spark, small, day + dt.timedelta(days=1), str(tmp_path / "l3"), snaps)
    assert nxt.count() == len(first)


def test_nightly_run_reports_each_step(spark, small, tmp_path):
    steps = [r["job"] for r in accounts.nightly_account_curation(spark, small, out=str(tmp_path)).orderBy("step").collect()]
    assert steps == ["label_account_hierarchy", "refresh_paydit_tariff_flags", "curate_settlement_flags",
                     "advance_merchant_rate_dates"]


@pytest.mark.parametrize("value", ["Open' OR '1'='1"])
def test_query_parameters_are_bound(spark, small, value):
    assert accounts.scan_open_accounts_query(spark, small, status=value).count() == 0
