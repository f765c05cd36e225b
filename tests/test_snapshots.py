"""Tables keep their content when a publication stops, and a merge writes only what it changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.plans import transactions
from martlet.sources import snapshots
from martlet.sources.writers import WHOLE, WarehouseTable, publish_table

SCHEMA = "app_transaction_id LONG, internal_member_id STRING, transaction_point_value INT, transaction_retail_value DOUBLE, transaction_external_reference STRING, activity_timestamp TIMESTAMP_NTZ, ins_dt DATE"


def extract(spark, data_dir, ids_by_day):
    rows = [(i, "M1", day, 1.0, "PURCHASE", dt.datetime(2024, 1, 1), dt.date(2024, 1, day)) for day, ids in ids_by_day.items() for i in ids]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/txn_sync.parquet")


def stop(*_):
    raise RuntimeError("stopped")


@pytest.mark.parametrize("where", ["write", "switch"])
def test_a_stopped_publication_leaves_the_table(spark, tmp_root, monkeypatch, where):
    table = WarehouseTable("t", path=f"{tmp_root}/t")
    publish_table(spark.range(5), table)
    rows = spark.range(100, numPartitions=4)
    if where == "switch":
        monkeypatch.setattr(snapshots.Snapshots, "switch", stop)
    else:
        rows = rows.select(F.when(F.col("id") > 80, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_table(rows, table)
    assert table.read(spark).count() == 5 and table.exists(spark)


def test_a_merge_after_a_stopped_one_keeps_the_history(spark, tmp_root, monkeypatch):
    extract(spark, tmp_root, {1: range(50), 2: range(40, 70), 3: range(60, 90)})
    table = WarehouseTable("t", path=f"{tmp_root}/t")
    for day in ("2024-01-01", "2024-01-02"):
        transactions.txn_current(spark, tmp_root, table, day)
    with monkeypatch.context() as m:
        m.setattr(snapshots.Snapshots, "switch", stop)
        with pytest.raises(RuntimeError):
            transactions.txn_current(spark, tmp_root, table, "2024-01-03")
    assert table.read(spark).count() == 70
    merged = transactions.txn_current(spark, tmp_root, table, "2024-01-03")
    assert sorted(merged.collect()) == sorted(transactions.txn_current(spark, tmp_root).collect())


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, tmp_root):
    size = transactions.IDS_PER_BUCKET
    extract(spark, tmp_root, {1: [1, size + 1, 5 * size], 2: [size + 1, 7 * size]})
    table = WarehouseTable("t", path=f"{tmp_root}/t")
    transactions.txn_current(spark, tmp_root, table, "2024-01-01")
    before = table.snapshots.folders(spark)
    merged = transactions.txn_current(spark, tmp_root, table, "2024-01-02")
    after = table.snapshots.folders(spark)
    assert {b for b in after if after[b] != before.get(b)} == {"1", "7"} and set(after) == {"0", "1", "5", "7"}
    assert sorted((r[0], r[2]) for r in merged.collect()) == [(1, 1), (size + 1, 2), (5 * size, 1), (7 * size, 2)]


def test_plain_folders_empty_merges_and_unused_folders(spark, tmp_root):
    extract(spark, tmp_root, {1: [1, 2]})
    spark.read.parquet(f"{tmp_root}/txn_sync.parquet").write.parquet(f"{tmp_root}/plain")
    plain = WarehouseTable("t", path=f"{tmp_root}/plain")
    assert plain.exists(spark) and plain.read(spark).count() == 2
    assert transactions.txn_current(spark, tmp_root, plain, "2024-01-09").count() == 2
    fresh = WarehouseTable("t", path=f"{tmp_root}/fresh")
    assert transactions.txn_current(spark, tmp_root, fresh, "2024-01-09").count() == 0
    assert set(fresh.snapshots.folders(spark)) == {WHOLE}
    for _ in range(2):
        assert transactions.txn_current(spark, tmp_root, fresh, "2024-01-01").count() == 2
    assert len(fresh.snapshots.unused(spark)) == 1
