"""Reruns, late arrivals and day-by-day merges give the same tables as one full run.

The streaming tests write small made-up extracts; the rest uses the odd tables.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlet.plans import mart, profiles, receipts, transactions
from martlet.plans.tables import PROFILES, RECEIPTS, TRANSACTIONS, Warehouse, read_table
from martlet.sources.readers import RECEIPT_COLUMNS, text_schema
from martlet.sources.writers import WarehouseTable, replace_partitions

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
NOON = dt.datetime(2024, 1, 1, 12)


def rows(df, drop=()):
    return sorted(map(tuple, df.drop(*drop).collect()), key=repr)


def txn(i, day, member="M1", points=1, at=NOON):
    return (i, member, points, 1.0, "PURCHASE", at, day)


def test_replace_partitions_empties_dates_without_rows(spark, tmp_root):
    path = f"{tmp_root}/t"
    replace_partitions(spark.createDataFrame([(1, D1), (2, D2), (3, D3)], "a INT, d DATE"), path, "d", [D1, D2, D3])
    replace_partitions(spark.createDataFrame([(4, D1)], "a INT, d DATE"), path, "d", [D1, D2])
    assert rows(spark.read.parquet(path)) == [(3, D3), (4, D1)]


def test_backfill_stopped_and_resumed_equals_a_full_run(spark, odd_dir, tmp_root):
    inputs = mart.MartInputs.from_tables(spark, odd_dir)
    days = sorted(r[0] for r in inputs.transactions.select("ins_dt").distinct().collect())
    mart.backfill_fact(spark, inputs, f"{tmp_root}/f", days[:20], run="a")
    first = spark.read.parquet(f"{tmp_root}/f").select("rtl_txn_key")
    kept = {r[0] for r in first.collect()}
    resumed = mart.fact_backfill(spark, odd_dir, f"{tmp_root}/f", run="a")
    assert kept <= {r[0] for r in resumed.select("rtl_txn_key").collect()}
    assert rows(resumed, ["rtl_txn_key"]) == rows(mart.fact_backfill(spark, odd_dir), ["rtl_txn_key"])


def test_fact_rebuilds_a_dimension_of_another_date(spark, small_dir, tmp_root):
    wh = Warehouse(f"{tmp_root}/wh")
    mart.regis_dim(spark, small_dir, "2024-02-01", wh)
    inputs = mart.MartInputs.from_tables(spark, small_dir)
    with pytest.raises(ValueError, match="regis_dim"):
        mart.build_target(spark, mart.RTL_TXN_FCT, inputs, wh, "2024-03-01")
    got = mart.retail_txn_fact(spark, small_dir, "2024-03-01", wh)
    assert rows(got, ["rtl_txn_key"]) == rows(mart.retail_txn_fact(spark, small_dir, "2024-03-01"), ["rtl_txn_key"])


def test_warehouse_takes_other_tables_and_sql_targets(spark, small_dir, tmp_root):
    other = WarehouseTable("cities", path=f"{tmp_root}/elsewhere")
    wh = Warehouse(f"{tmp_root}/wh", {"cities": other})
    sql = {"cities": "SELECT regis_city, count(*) AS n FROM {profiles} WHERE ins_dt = DATE(:load_date) GROUP BY 1"}
    inputs = mart.MartInputs.from_tables(spark, small_dir)
    report = mart.run_mart_load(spark, inputs, wh, "2024-03-01", ["cities"], sql=sql)
    assert report.first()["rows"] == other.query(spark, "SELECT * FROM {table}").count() > 0


MERGED = [
    (transactions.txn_current, TRANSACTIONS, False),
    (profiles.child_dim_upsert, PROFILES, False),
    (profiles.regis_dim_history, PROFILES, True),
]


@pytest.mark.parametrize("query,feed,in_order", MERGED, ids=["transactions", "children", "registrations"])
def test_merging_day_by_day_equals_one_merge(spark, odd_dir, tmp_root, query, feed, in_order):
    by_rows = read_table(spark, odd_dir, feed).groupBy("ins_dt").count().orderBy(F.desc("count"), "ins_dt").limit(5)
    days = sorted(str(r[0]) for r in by_rows.collect())
    chosen = f"{tmp_root}/data"
    read_table(spark, odd_dir, feed).where(F.col("ins_dt").cast("string").isin(days)).write.parquet(f"{chosen}/{feed}.parquet")
    table = WarehouseTable(feed, path=f"{tmp_root}/merged")
    for day in [*(days if in_order else reversed(days)), days[1], days[-1]]:
        merged = query(spark, chosen, table, day)
    assert rows(merged) == rows(query(spark, chosen))


def test_quarantine_keeps_other_dates_and_takes_clean_or_bad_input(spark, tmp_root):
    def receipt(ident, day):
        return (ident, *["1"] * (len(RECEIPT_COLUMNS) - 1), day)

    schema = text_schema(RECEIPT_COLUMNS).add("ins_dt", "date")
    for n, (idents, bad) in enumerate([(["1", "2"], 0), (["x"], 1)]):
        data = f"{tmp_root}/{n}"
        spark.createDataFrame([receipt(i, D1) for i in idents], schema).write.parquet(f"{data}/{RECEIPTS}.parquet")
        got = receipts.receipt_quarantine(spark, data, f"{data}/out")
        assert got.where("size(reasons) > 0").count() == bad and got.count() == len(idents)
    again = spark.createDataFrame([receipt("y", D2)], schema)
    receipts.run_receipt_quarantine(again, f"{tmp_root}/1/out/staging", f"{tmp_root}/1/out/quarantine")
    assert spark.read.parquet(f"{tmp_root}/1/out/quarantine").count() == 2


def test_sample_does_not_depend_on_file_splits(spark, medium_dir):
    first = rows(transactions.stratified_txn_sample(spark, medium_dir))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        assert rows(transactions.stratified_txn_sample(spark, medium_dir)) == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
