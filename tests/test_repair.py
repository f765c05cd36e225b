"""Consumers found in other days' extracts; small rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.plans import repair
from martlet.plans.mart import MartInputs
from martlet.plans.tables import PROFILES, read_table
from martlet.sources.writers import WarehouseTable
from oracle import assert_same_rows


def test_equals_its_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert assert_same_rows(repair.fact_consumer_repair(spark, data_dir), data_dir, repair.FACT_CONSUMER_REPAIR_SQL, ("rtl_txn_key",)) > 0


def test_the_nearest_extract_tells_the_holders(spark):
    day = lambda k: dt.date(2024, 1, k)
    held = [("A", "c1", 2), ("A", "c2", 4), ("A", "c3", 4), ("A", "c3", 4), ("A", "c4", 9), ("B", "c5", 8), ("B", "c6", 9), (None, "c7", 1)]
    profiles = spark.createDataFrame([(card, who, day(k)) for card, who, k in held], "regis_lty_id STRING, regis_cnsm_id STRING, ins_dt DATE")
    asked = spark.createDataFrame([("A", day(1)), ("A", day(3)), ("A", day(5)), ("A", day(5)), ("B", day(1)), ("X", day(1))], "loyalty_id STRING, ins_ts DATE")
    got = sorted((r.loyalty_id, r.ins_ts.day, r.cnsm_id) for r in repair.nearest_holders(asked, profiles).collect())
    assert got == [("A", 1, "c1"), ("A", 3, "c1"), ("A", 5, "c2"), ("A", 5, "c3"), ("B", 1, "c5")]


def test_repairs_touch_little_and_last(spark, small_dir, tmp_root, monkeypatch):
    table, profiles = WarehouseTable("fact", path=f"{tmp_root}/fact"), read_table(spark, small_dir, PROFILES)
    repair.write_fact_in_parts(MartInputs.from_tables(spark, small_dir), table)
    rows = lambda: {r.rtl_txn_key: r for r in table.read(spark).collect()}
    built, parts = rows(), table.snapshots.folders(spark)
    with monkeypatch.context() as stopped:
        stopped.setattr(type(table.snapshots), "switch", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            repair.repair_consumers(profiles, table)
    assert rows() == built
    early = profiles.where(F.col("ins_dt") <= F.lit("2024-01-20").cast("date"))
    changed = repair.repair_consumers(early, table)
    first, first_parts = rows(), table.snapshots.folders(spark)
    assert changed and {p for p in parts if parts[p] != first_parts[p]} == {f"{d}{repair.WITHOUT_CONSUMER}" for d in changed}
    assert all(first[key] == built[key] for key in first.keys() & built.keys())
    assert repair.repair_consumers(early, table) == [] and table.snapshots.folders(spark) == first_parts
    assert repair.repair_consumers(profiles, table)
    last = rows()
    assert all(last.get(key) == row for key, row in first.items() if row.cnsm_id is not None)
    assert {(r.txn_id, r.ins_ts) for r in last.values()} == {(r.txn_id, r.ins_ts) for r in built.values()}
