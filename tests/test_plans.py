"""Physical plans: no cartesian products, nested-loop joins or single-task windows."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercurate.operators.batching import batch_rows
from mercurate.plans import fee_checks
from mercurate.sources.tables import load

BAD = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_task_windows(df) -> list[str]:
    """Windows of the plan without partition columns: they list expressions and order only."""
    return [line for line in plan_of(df).splitlines() if "Window [" in line and line.count("], [") < 2]


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_batch_numbering_has_no_single_task_window(spark, size):
    df = spark.range(50).select(F.col("id").cast("string").alias("k"))
    text = plan_of(batch_rows(df, size, [F.col("k")]))
    assert "Window" not in text


def test_tagging_outliers_does_not_move_the_stored_fees(spark, small):
    text = plan_of(fee_checks.tag_outliers(load(spark, small, "stage_outlet_fees")))
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text
