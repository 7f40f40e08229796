"""Fee histories written day by day, withdrawn files, and account groups."""

import pytest
from pyspark.sql import functions as F

from mercurate.operators import groups
from mercurate.operators.sizing import materialize
from mercurate.plans import fee_history, fees, rollups
from mercurate.sources.tables import load, publish
from support import assert_same_rows


def test_history_written_day_by_day_equals_one_pass(spark, small, tmp_path):
    raw = load(spark, small, "raw_outlet_fees")
    target = str(tmp_path / "history")
    for day in ("2024-03-01", "2024-05-15", "2024-05-16", "2024-07-01"):
        publish(raw.where(F.col(fees.LOAD_TIME) < F.lit(day).cast("timestamp_ntz")), str(tmp_path / "raw_outlet_fees.parquet"))
        got = fee_history.fee_value_history(spark, str(tmp_path), target)
    assert_same_rows(got, fee_history.fee_value_history(spark, small).collect())
    current = got.where("valid_to IS NULL").select(*fees.FEE_KEYS, "fee_value")
    assert_same_rows(current, fees.rebuild_stage_fees_from_history(spark, small).select(*fees.FEE_KEYS, "fee_value").collect())


def test_withdrawn_files_leave_the_stage_table(spark, small, tmp_path):
    target = str(tmp_path / "stage")
    changes = fee_history.withdraw_fee_files(spark, small, target=target)
    before = fees.rebuild_stage_fees_from_history(spark, small).select(*fees.FEE_KEYS, F.col("fee_value").alias("old"), F.lit(1).alias("was"))
    after = fee_history.scan_table(spark, target).select(*fees.FEE_KEYS, F.col("fee_value").alias("new"), F.lit(1).alias("is"))
    both = before.join(after, fees.FEE_KEYS, "full")
    assert both.where("was IS NULL").isEmpty()
    gone = both.where("is IS NULL OR NOT old <=> new").select(*fees.FEE_KEYS, F.when(F.col("is").isNull(), "removed").otherwise("restored"), "old", "new")
    assert_same_rows(changes, gone.collect())
    assert changes.count() > 0 and fee_history.withdraw_fee_files(spark, small, "no such file").isEmpty()


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_account_groups_equal_merging_one_by_one(spark, tables, request):
    accounts = load(spark, request.getfixturevalue(tables), "account_attributes")
    rows = accounts.select("internal_mid", "parent_internal_mid", "merchant_internal_mid", "external_mid").collect()
    leader = {}

    def top(value):
        while leader.setdefault(value, value) != value:
            leader[value] = value = leader[leader[value]]
        return value

    for own, parent, merchant, external in rows:
        for value in [("id", parent), ("id", merchant), ("external", external)]:
            if value[1] is not None:
                leader[top(value)] = top(("id", own))
    members = {}
    for own in {r[0] for r in rows}:
        members.setdefault(top(("id", own)), []).append(own)
    expected = [(own, min(group), len(group)) for group in members.values() for own in group]
    assert_same_rows(rollups.account_groups(accounts), expected)


def test_a_long_chain_of_accounts_is_one_group(spark):
    rows = [(f"{i:04}", f"{i + 1:04}" if i < 299 else None, None, None) for i in range(300)] + [("x", None, None, "0001"), ("y", None, None, "0001")]
    accounts = spark.createDataFrame(rows, "internal_mid string, parent_internal_mid string, merchant_internal_mid string, external_mid string")
    groups = {r[0]: (r[1], r[2]) for r in rollups.account_groups(accounts).collect()}
    assert {groups[f"{i:04}"] for i in range(300)} == {("0000", 300)} and groups["x"] == groups["y"] == ("x", 2)


def test_complete_groups_are_not_written_again(spark, monkeypatch):
    written = []

    def counted(df):
        written.append(df.count())
        return materialize(df)

    monkeypatch.setattr(groups, "materialize", counted)
    pairs = [(f"p{i}{end}", f"pair {i}") for i in range(100) for end in "ab"]
    chain = [(f"c{i:02d}", f"link {i + step}") for i in range(30) for step in (0, 1)]
    found = dict(map(tuple, groups.linked_groups(spark.createDataFrame(pairs + chain, "id string, value string")).select("id", "group").collect()))
    assert found == {i: i[:-1] + "a" for i, _ in pairs} | {i: "c00" for i, _ in chain}
    assert sum(written) < 4 * len(found)
