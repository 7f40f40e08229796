"""Long, missing and oddly named values come through writes, reads and streams unchanged."""

import datetime as dt
from decimal import Decimal

from mercurate.plans import fees
from mercurate.plans.documents import read_texts, write_texts
from mercurate.sources.files import scan_files
from mercurate.sources.typed import RAW_FEE_SCHEMA
from mercurate.streaming.jobs import stream_outlet_fee_loads


def test_missing_texts_and_numeric_source_names_survive(spark, tmp_path):
    rows = [("007", ""), ("007", None), ("a b", "x\ny\n")]
    write_texts(spark.createDataFrame(rows, "source string, text string"), f"{tmp_path}/texts")
    assert sorted(map(tuple, read_texts(spark, f"{tmp_path}/texts").collect()), key=lambda r: (r[0], r[1] is None)) == rows


def test_file_names_with_spaces_and_signs_are_found_once(spark, tmp_path):
    folder = tmp_path / "annual report"
    folder.mkdir()
    for name in ("été 100%.txt", "plain.txt"):
        (folder / name).write_bytes(name.encode())
    found = scan_files(spark, str(tmp_path)).collect()
    assert sorted(bytes(r["content"]).decode() for r in found) == ["plain.txt", "été 100%.txt"]


def test_fee_stream_picks_winners_over_all_files_of_a_day_and_restarts(spark, tmp_path):
    def land(number, hour, value):
        row = ("M1", "202401", 7, Decimal(value), f"f{number}", dt.datetime(2024, 1, 5, hour), None)
        spark.createDataFrame([row], RAW_FEE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")

    dim = spark.createDataFrame([], "fee_id long, rate_fee_category_l1 string, rate_fee_category_l2 string, fee_category_l3 string")
    stage = spark.createDataFrame([], "internal_mid string, period string, fee_id long, fee_value decimal(18,2), fee_category_l1 string, "
                                      "fee_category_l2 string, fee_category_l3 string, insert_timestamp timestamp_ntz, update_timestamp timestamp_ntz")
    results = []
    for number, hour, value in ((1, 12, "5.00"), (2, 9, "7.00")):
        land(number, hour, value)
        results.append(stream_outlet_fee_loads(spark, f"{tmp_path}/landing", dim, stage.select(*fees.STAGE_FEE_COLUMNS), f"{tmp_path}/state").collect())
    assert [[r["fee_value"] for r in rows] for rows in results] == [[Decimal("5.00")], [Decimal("5.00")]]
