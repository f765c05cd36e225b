"""Lasting consumer keys and best records; small rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from martlet.plans import consumers
from martlet.plans.tables import PROFILES, read_table
from martlet.sources.writers import WarehouseTable
from oracle import assert_same_rows

PROFILE = "regis_cnsm_id STRING, regis_lty_id STRING, regis_cty_code STRING, regis_date STRING, regis_channel STRING, regis_gender STRING, regis_city STRING, ins_dt DATE"
ADDRESS = "consumer_id STRING, state STRING, city STRING, street STRING, mobile_no STRING"


@pytest.mark.parametrize(
    "query,sql", [(consumers.consumer_keys, consumers.CONSUMER_KEYS_SQL), (consumers.consumer_master, consumers.CONSUMER_MASTER_SQL)]
)
def test_equals_its_sql(spark, small_dir, odd_dir, query, sql):
    for data_dir in (small_dir, odd_dir):
        assert assert_same_rows(query(spark, data_dir), data_dir, sql) > 0


def test_keys_given_night_by_night_stay(spark, odd_dir, tmp_root):
    table = WarehouseTable("consumer_keys", path=f"{tmp_root}/keys")
    days = sorted(str(r[0]) for r in read_table(spark, odd_dir, PROFILES).select("ins_dt").distinct().collect())
    for day in days[:6]:
        before = table.read(spark).collect() if table.exists(spark) else []
        after = consumers.consumer_keys(spark, odd_dir, table, day).collect()
        assert set(before) <= set(after)
    assert set(consumers.consumer_keys(spark, odd_dir, table, days[2]).collect()) == set(after)
    assert assert_same_rows(consumers.consumer_keys(spark, odd_dir, table), odd_dir, consumers.CONSUMER_KEYS_SQL) >= len(after)


def test_a_stopped_night_gives_no_key_and_can_be_repeated(spark, tmp_root, monkeypatch):
    table = WarehouseTable("consumer_keys", path=f"{tmp_root}/keys")
    night = lambda k, *ids: spark.createDataFrame([(i, dt.date(2024, 1, k)) for i in ids], "regis_cnsm_id STRING, ins_dt DATE")
    assert consumers.add_consumer_keys(night(1, "b", "a", "a"), table) == 2
    with monkeypatch.context() as stopped:
        stopped.setattr(type(table.snapshots), "switch", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            consumers.add_consumer_keys(night(2, "0", "b"), table)
    assert consumers.add_consumer_keys(night(3, "c"), table) == 1
    assert consumers.add_consumer_keys(night(2, "0", "b"), table) == 1
    assert consumers.add_consumer_keys(night(2), table) == 0
    assert {(r.cnsm_id, r.consumer_key) for r in table.read(spark).collect()} == {("a", 1), ("b", 2), ("c", 3), ("0", 4)}
    with pytest.raises(FileExistsError):  # made from a snapshot that is no longer the newest
        table.snapshots.switch(spark, {}, after=1)


def test_each_field_comes_from_the_latest_extract_that_tells_it(spark):
    day = lambda k: dt.date(2024, 1, k)
    profiles = [
        ("c1", "L1", "7", "2024-01-05", "web", "f", " ayr ", day(1)),
        ("c1", "L3", "x", "31/12/2023", " ", None, "Bath", day(2)),
        ("c1", "L2", "", "soon", "App", None, "Ayr", day(2)),
    ]
    addresses = [("c1", None, "Ayr", "A St", "12"), ("c1", "KA", "Ayr", None, "+44 (0)1234 567890"), ("c1", "KA", None, None, "-"), ("c2", None, None, None, None)]
    got = consumers.best_records(spark.createDataFrame(profiles, PROFILE), spark.createDataFrame(addresses, ADDRESS))
    assert {tuple(r) for r in got.collect()} == {
        ("c1", "L2", 7, dt.date(2023, 12, 31), "APP", "F", "AYR", "KA", "Ayr", None, "12"),
        ("c2",) + (None,) * 10,
    }
