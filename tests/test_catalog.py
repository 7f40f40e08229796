"""Jobs and table operations on named tables of the session's catalog."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from mercurate.plans import fees, reports
from mercurate.sources import catalog
from mercurate.sources.tables import create_table, load, publish, scan_table, table_exists, truncate_table, write_append, write_overwrite
from support import assert_same_rows


@pytest.fixture()
def schema(spark):
    name = f"wh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE SCHEMA {name}")
    yield name
    spark.sql(f"DROP SCHEMA {name} CASCADE")


def test_rows_are_replaced_added_and_removed_by_name(spark, schema):
    table = f"{schema}.sums"
    assert not table_exists(spark, table)
    create_table(spark.range(3).select("id", (F.col("id") * 2).alias("twice")), table)
    begun = scan_table(spark, table)
    write_overwrite(scan_table(spark, table).select("twice", (F.col("id") + 10).alias("id")), table)
    assert sorted(map(tuple, scan_table(spark, table).collect())) == [(10, 0), (11, 2), (12, 4)]
    write_append(spark.createDataFrame([(7,)], "twice long"), table)
    assert sorted(map(str, (r["id"] for r in spark.table(table).collect()))) == ["10", "11", "12", "None"]
    assert begun.count() == 3 and begun.agg(F.max("id")).first()[0] == 2
    truncate_table(spark, table)
    assert scan_table(spark, table).count() == 0 and scan_table(spark, table).columns == ["id", "twice"]
    with pytest.raises(ValueError):
        write_append(spark.range(1).withColumn("other", F.lit(1)), table)


def test_partitions_without_new_rows_go_when_all_rows_are_replaced(spark, schema):
    table = f"{schema}.months"
    catalog.create_partitioned(spark.createDataFrame([(1, "it's"), (2, "b"), (3, None)], "n int, month string"), table, ["month"])
    publish(scan_table(spark, table).where("n = 2").union(spark.createDataFrame([(4, "c")], "n int, month string")), table)
    assert sorted(map(tuple, scan_table(spark, table).collect())) == [(2, "b"), (4, "c")]


def test_a_load_touches_only_the_periods_of_its_fees(spark, small, schema):
    # The day's rows are made up: two known periods, one new one.
    table, now = f"{schema}.stage_outlet_fees", dt.datetime(2024, 7, 2)
    stage = load(spark, small, "stage_outlet_fees")
    catalog.create_partitioned(stage, table, ["period"])
    known = stage.where("period IN ('202401', '202403')").select("internal_mid", "period", "fee_id", F.lit(5).cast("decimal(18,2)").alias("fee_value"))
    new = spark.createDataFrame([("m", "202407", 1, 7.0)], "internal_mid string, period string, fee_id long, v double").select(
        "internal_mid", "period", "fee_id", F.col("v").cast("decimal(18,2)").alias("fee_value"))
    raw = known.union(new).select("*", F.lit("f").alias("meta_file_name"), F.lit("2024-07-01 03:00:00").cast("timestamp_ntz").alias("meta_insert_timestamp"),
                                  F.lit(None).cast("string").alias("meta_validation_errors"))
    publish(raw, f"{schema}.raw_outlet_fees")
    publish(load(spark, small, "fee_categories"), f"{schema}.fee_categories")
    expected = fees.next_stage_after_load(raw, load(spark, small, "fee_categories"), stage, now).collect()

    def files() -> dict[str, set[str]]:
        rows = spark.table(table).select("period", F.input_file_name().alias("file")).distinct().collect()
        return {r["period"]: {x["file"] for x in rows if x["period"] == r["period"]} for r in rows}

    before = files()
    assert_same_rows(fees.load_latest_outlet_fees(spark, schema, now, table), expected)
    after = files()
    assert {p for p in after if after[p] != before.get(p)} == {"202401", "202403", "202407"}
    assert_same_rows(fees.load_latest_outlet_fees(spark, schema, now, table), expected)
    pruned = spark.table(table).where(F.col("period").isin(["202401"]))
    assert len(pruned.inputFiles()) == len(after["202401"])


def test_raw_tables_of_a_schema_are_found_by_prefix(spark, small, schema):
    for name in ("raw_pl_history", "raw_relationship_managers", "merchant_status"):
        publish(load(spark, small, name), f"{schema}.{name}")
    assert reports.list_tables(spark, schema) == ["raw_pl_history", "raw_relationship_managers"]
    assert reports.union_raw_tables(spark, schema).count() == sum(
        load(spark, small, n).count() for n in ("raw_pl_history", "raw_relationship_managers"))
