"""Edge cases of the merge primitive, in both its broadcast and shuffle plans."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mercurate.operators.merge import merge_into, s, t

TARGET = "k string, v string, note string"
SOURCE = "k string, v string"


@pytest.fixture(params=[2_000_000, 0], ids=["broadcast", "shuffle"])
def bound(request):
    return request.param


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def upsert(target, source, bound, **kw):
    return merge_into(target, source, ["k"], update={"v": s("v")}, insert={"k": s("k"), "v": s("v")},
                      broadcast_rows=bound, **kw)


def test_update_insert_and_keep(spark, bound):
    target = spark.createDataFrame([("a", "1", "x"), ("b", "2", "y")], TARGET)
    source = spark.createDataFrame([("a", "9"), ("c", "3")], SOURCE)
    assert rows(upsert(target, source, bound)) == [("a", "9", "x"), ("b", "2", "y"), ("c", "3", None)]


def test_null_keys_never_match(spark, bound):
    target = spark.createDataFrame([(None, "1", "x")], TARGET)
    source = spark.createDataFrame([(None, "2")], SOURCE)
    assert rows(upsert(target, source, bound)) == sorted([(None, "1", "x"), (None, "2", None)], key=str)


def test_duplicate_unmatched_source_rows_are_all_inserted(spark, bound):
    target = spark.createDataFrame([("a", "1", "x")], TARGET)
    source = spark.createDataFrame([("b", "2"), ("b", "3")], SOURCE)
    assert rows(upsert(target, source, bound)) == [("a", "1", "x"), ("b", "2", None), ("b", "3", None)]


def test_several_source_rows_for_one_target_row_fail(spark, bound):
    target = spark.createDataFrame([("a", "1", "x")], TARGET)
    source = spark.createDataFrame([("a", "2"), ("a", "3")], SOURCE)
    with pytest.raises(Exception, match="several source rows"):
        upsert(target, source, bound).collect()


def test_target_condition_failing_row_is_kept_and_source_inserted(spark, bound):
    target = spark.createDataFrame([("a", "1", "future")], TARGET)
    source = spark.createDataFrame([("a", "2")], SOURCE)
    out = upsert(target, source, bound, target_condition=t("note") != "future")
    assert rows(out) == [("a", "1", "future"), ("a", "2", None)]


def test_guard_updates_only_null_or_older(spark):
    schema = "k string, d date, u string"
    target = spark.createDataFrame(
        [("null", None, "old"), ("older", dt.date(2024, 1, 1), "old"), ("equal", dt.date(2024, 3, 1), "old"),
         ("newer", dt.date(2024, 9, 1), "old"), ("absent", dt.date(2024, 1, 1), "old")], schema)
    source = spark.createDataFrame(
        [(k, dt.date(2024, 3, 1)) for k in ("null", "older", "equal", "newer", "unknown")], "k string, d date")
    out = merge_into(target, source, ["k"], guard=t("d").isNull() | (t("d") < s("d")),
                     update={"d": s("d"), "u": F.lit("new")})
    got = {r["k"]: (r["d"], r["u"]) for r in out.collect()}
    assert got == {
        "null": (dt.date(2024, 3, 1), "new"), "older": (dt.date(2024, 3, 1), "new"),
        "equal": (dt.date(2024, 3, 1), "old"), "newer": (dt.date(2024, 9, 1), "old"),
        "absent": (dt.date(2024, 1, 1), "old"),
    }


def test_rerun_changes_nothing(spark, bound):
    target = spark.createDataFrame([("a", "1", "x")], TARGET)
    source = spark.createDataFrame([("a", "9"), ("c", "3")], SOURCE)
    once = upsert(target, source, bound)
    assert rows(upsert(once, source, bound)) == rows(once)
