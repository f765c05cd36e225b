"""The nightly fact and the erasure of consumers, on the odd tables and on small made-up feeds."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from martlet.plans import erasure, mart
from martlet.plans.tables import read_table


def rows(df, drop=()):
    return sorted(map(tuple, df.drop(*drop).collect()), key=repr)


@pytest.fixture(scope="module")
def few_days(spark, odd_dir, tmp_path_factory):
    """The odd tables of a few neighbouring load dates."""
    path = str(tmp_path_factory.mktemp("days"))
    for name in ("txn_sync", "receipts", "profiles"):
        read_table(spark, odd_dir, name).where("ins_dt BETWEEN '2024-02-27' AND '2024-03-04'").write.parquet(f"{path}/{name}.parquet")
    return path


def made_up_feeds(spark):
    """Three transactions, one of them extracted twice, whose receipts come on time, late, and too early."""
    d = [dt.date(2024, 1, k) for k in range(1, 5)]
    txns = [(1, d[0]), (2, d[0]), (2, d[0]), (3, d[1]), (2, d[1])]
    slips = [("1", d[0]), (" 2.0", d[2]), ("3", d[0]), ("x", d[3])]
    t = spark.createDataFrame(txns, "app_transaction_id LONG, ins_dt DATE").selectExpr(
        "app_transaction_id", "'M1' AS internal_member_id", "1 AS transaction_point_value", "1D AS transaction_retail_value",
        "'PURCHASE' AS transaction_external_reference", "CAST(ins_dt AS TIMESTAMP_NTZ) AS activity_timestamp", "ins_dt")
    r = spark.createDataFrame(slips, "sblp_transaction_id STRING, ins_dt DATE")
    r = r.select("sblp_transaction_id", *[F.lit(None).cast("string").alias(c) for c in mart.RECEIPT_VALUE_COLUMNS], "ins_dt")
    return d, mart.MartInputs(t, r, spark.createDataFrame([], "regis_cnsm_id STRING, regis_cty_code STRING, regis_id STRING, regis_lty_id STRING, "
                                                          "regis_date STRING, regis_channel STRING, regis_gender STRING, regis_city STRING, ins_dt DATE"))


def staged(spark, root):
    """Consumers C1 and C2 with a row in each feed; C1 also lent its card to a transaction of C2."""
    a, b = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    tables = {
        "profiles": ([("c1 ", a), ("C2", a), ("C2", b)], "regis_cnsm_id STRING, ins_dt DATE"),
        "addresses": ([("C1", None), ("C2", None)], "consumer_id STRING, ins_dt DATE"),
        "transactions": ([(1, "m1", a), (2, "M2", a), (3, None, b)], "app_transaction_id LONG, internal_member_id STRING, ins_dt DATE"),
        "receipts": ([("01", "L2", a), ("2", " l1", b), ("2", None, b), ("n/a", "L2", b)], "sblp_transaction_id STRING, loyalty_id STRING, ins_dt DATE"),
    }
    for feed, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.partitionBy("ins_dt").parquet(f"{root}/{feed}")
    return spark.createDataFrame([("C1",), ("C9",), (None,)], "consumer_id STRING"), a, b


def test_erasure_goes_on_after_a_stop_and_then_finds_nothing(spark, tmp_root, monkeypatch):
    root = f"{tmp_root}/staging"
    gone, a, b = staged(spark, root)
    real, calls = erasure.replace_partitions, []

    def once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        real(*args)

    monkeypatch.setattr(erasure, "replace_partitions", once)
    with pytest.raises(RuntimeError):
        erasure.erase_consumers(spark, gone, root, "r1")
    got = rows(erasure.erase_consumers(spark, gone, root, "r1"))
    expected = [("addresses", None, 2, 1), ("profiles", a, 2, 1), ("profiles", b, 1, 0), ("receipts", a, 1, 1), ("receipts", b, 3, 1),
                ("transactions", a, 2, 1), ("transactions", b, 1, 0)]
    assert got == sorted(expected, key=repr)
    again = erasure.erase_consumers(spark, gone, root)
    assert again.agg(F.sum("erased"), F.sum("rows")).first()[:] == (0, 7)
    assert rows(spark.read.parquet(f"{root}/profiles")) == [("C2", a), ("C2", b)]


def test_a_feed_may_lose_all_its_rows(spark, tmp_root):
    gone, a, b = staged(spark, f"{tmp_root}/staging")
    both = gone.union(spark.createDataFrame([("c2",)], "consumer_id STRING"))
    report = erasure.erase_consumers(spark, both, f"{tmp_root}/staging")
    assert rows(report.where("feed = 'profiles'")) == [("profiles", a, 2, 2), ("profiles", b, 1, 1)]
    assert spark.read.parquet(f"{tmp_root}/staging/profiles").count() == 0
