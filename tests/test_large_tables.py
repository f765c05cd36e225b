"""Steps whose plan decides whether they still fit when tables are large."""

import datetime as dt
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from martlet.plans import audit, erasure, mart, receipts, repair, transactions
from martlet.session import rows_stay_grouped
from martlet.sources.readers import RECEIPT_COLUMNS, text_schema
from martlet.sources.writers import WarehouseTable, replace_partitions

D1, D2, D3 = (dt.date(2024, 3, day) for day in (1, 2, 3))


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_repeated_transactions_are_counted(spark, tmp_root):
    rows = [(1, D1, 5), (1, D1, 5), (2, D1, 5), (2, D3, None), (2, D2, 7), (3, D1, None), (3, D2, None)]
    spark.createDataFrame(rows, "app_transaction_id LONG, ins_dt DATE, transaction_point_value INT").write.parquet(f"{tmp_root}/txn_sync.parquet")
    found = transactions.transaction_redeliveries(spark, tmp_root)
    assert sorted(map(tuple, found.collect())) == [(2, D1, D3, 3, 2), (3, D1, D2, 2, 0)]
    plan = optimized(found)  # parents come first
    assert plan.index("Expand") < plan.index("first_ins_dt#", plan.index("Filter")) < plan.index("Window")


def test_pairs_of_a_long_list_are_made_one_by_one(spark, tmp_root):
    lists = [",".join(f"P{n:03}" for n in range(300)), "P001, P000,P001", "P000", None]
    slips = [{"products": text, "ins_dt": D1} for text in lists]
    spark.createDataFrame(slips, text_schema(RECEIPT_COLUMNS).add("ins_dt", "date")).write.parquet(f"{tmp_root}/receipts.parquet")
    pairs = receipts.product_pairs(spark, tmp_root, min_support=1)
    assert pairs.count() == 300 * 299 // 2
    assert [tuple(r) for r in pairs.where("receipts > 1").collect()] == [("P000", "P001", 2)]
    assert "flatten(" not in optimized(pairs)


@contextmanager
def plain_plans(spark):
    """Plans as they are when no table is small enough to be broadcast."""
    names = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name, value in zip(names, ("false", "-1")):
            spark.conf.set(name, value)
        with rows_stay_grouped(spark):
            yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def times_moved(df, column) -> int:
    """How many shuffles of the plan carry ``column``."""

    def walk(node) -> int:
        below = node.children()
        here = node.nodeName().startswith("Exchange") and f"{column}#" in node.output().toString()
        return here + sum(walk(below.apply(k)) for k in range(below.size()))

    return walk(df._jdf.queryExecution().executedPlan())


def test_transactions_and_receipts_move_once_into_the_fact(spark, small_dir):
    with plain_plans(spark):
        fact = mart.fact_rows_of_dates(mart.MartInputs.from_tables(spark, small_dir), [D1, D2], grouped=True)
        assert times_moved(fact, "products") == times_moved(fact, "transaction_point_value") == 1
        assert fact.count() > 0


def test_a_sound_fact_is_not_compared_row_by_row(spark, small_dir, tmp_root, monkeypatch):
    inputs, path = mart.MartInputs.from_tables(spark, small_dir), f"{tmp_root}/fact"
    mart.backfill_fact(spark, inputs, path)
    compared, asked = audit._compared, []
    monkeypatch.setattr(audit, "_compared", lambda table, fresh: asked.append(fresh) or compared(table, fresh))
    sound = audit.fact_partition_audit(spark, inputs, path).collect()
    assert sound and all(r.ok for r in sound) and not asked
    day = next(r.ins_ts for r in sound if r.table_rows > 1)
    rows = spark.read.parquet(path).where(F.col("ins_ts") == F.lit(day)).collect()
    changed = [rows[0].asDict() | {"rtl_txn_ext_char_1": None, "rtl_txn_ext_char_2": rows[0].rtl_txn_ext_char_1 or "x"}, *(r.asDict() for r in rows[1:])]
    replace_partitions(spark.createDataFrame(changed, spark.read.parquet(path).schema), path, "ins_ts", [day])
    found = {r.ins_ts: r for r in audit.fact_partition_audit(spark, inputs, path).collect()}
    assert len(asked) == 1 and [d for d, r in found.items() if not r.ok] == [day]
    assert (found[day].missing_rows, found[day].extra_rows, found[day].table_keys) == (1, 1, len(rows))


def test_repaired_and_left_rows_move_once(spark, small_dir, tmp_root, monkeypatch):
    seen = {}
    look = lambda name, column, write: lambda rows, *a, **k: seen.setdefault(name, []).append(times_moved(rows, column)) or write(rows, *a, **k)
    inputs, table = mart.MartInputs.from_tables(spark, small_dir), WarehouseTable("fact", path=f"{tmp_root}/fact")
    monkeypatch.setattr(repair, "replace_parts", look("fact", "rtl_txn_ext_char_3", repair.replace_parts))
    monkeypatch.setattr(erasure, "write_grouped", look("feeds", "products", erasure.write_grouped))
    with plain_plans(spark):
        repair.write_fact_in_parts(inputs, table)
        assert repair.repair_consumers(inputs.profiles, table)
        for feed, rows in (("transactions", inputs.transactions), ("receipts", inputs.receipts), ("profiles", inputs.profiles), ("addresses", inputs.addresses.withColumn("ins_dt", F.lit(None).cast("date")))):
            rows.write.partitionBy("ins_dt").parquet(f"{tmp_root}/staged/{feed}")
        gone = inputs.profiles.select(F.col("regis_cnsm_id").alias("consumer_id")).where("consumer_id LIKE '%7'")
        assert erasure.erase_consumers(spark, gone, f"{tmp_root}/staged").where("feed = 'receipts' AND erased > 0").count()
    assert seen["fact"][-1] == 1 and seen["feeds"][0] == 1
