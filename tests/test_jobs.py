"""Drop-file parsing, approximate queries, sampling, publication and staging reruns."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math

import pytest
from pyspark.sql import functions as F

from martlet.plans import mart, transactions
from martlet.plans.tables import Warehouse
from martlet.sources.readers import EmptyInputError, id_range_predicates
from martlet.sources.writers import WarehouseTable, publish_table
from oracle import duck_connection


def _python_split(text: str) -> list[str]:
    return next(csv.reader(io.StringIO(text), delimiter="|", quotechar='"', doublequote=True))


def test_approx_daily_members_within_five_percent(spark, medium_dir):
    got = {r.ins_dt: r.members_est for r in transactions.approx_daily_members(spark, medium_dir).collect()}
    con = duck_connection(medium_dir)
    exact = dict(con.execute("SELECT ins_dt, count(DISTINCT internal_member_id) FROM txn_sync GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


def test_approx_value_quantiles_within_rank_error(spark, medium_dir):
    got = {r.ins_dt: r for r in transactions.approx_value_quantiles(spark, medium_dir).collect()}
    con = duck_connection(medium_dir)
    for d, values in con.execute(
        "SELECT ins_dt, list(transaction_retail_value ORDER BY transaction_retail_value) FROM txn_sync "
        "WHERE transaction_retail_value IS NOT NULL GROUP BY 1"
    ).fetchall():
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[d], name)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions), (d, name)


def test_stratified_sample_is_seeded_and_proportional(spark, medium_dir):
    a = transactions.stratified_txn_sample(spark, medium_dir, seed=9)
    b = transactions.stratified_txn_sample(spark, medium_dir, seed=9)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    kept = dict((r.ins_dt, r["count"]) for r in a.groupBy("ins_dt").count().collect())
    sizes = dict((r.ins_dt, r["count"]) for r in spark.read.parquet(f"{medium_dir}/txn_sync.parquet").groupBy("ins_dt").count().collect())
    p = 0.01
    for d, n in sizes.items():
        assert abs(kept.get(d, 0) - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_publish_refuses_an_empty_result_and_keeps_the_table(spark, tmp_root):
    table = WarehouseTable("t", path=f"{tmp_root}/t")
    publish_table(spark.createDataFrame([(1,)], "x INT"), table)
    with pytest.raises(EmptyInputError):
        publish_table(spark.createDataFrame([], "x INT"), table)
    assert table.read(spark).count() == 1
    assert publish_table(spark.createDataFrame([], "x INT"), table, allow_empty=True) == 0


def test_mart_keys_are_fixed_once_published(spark, small_dir, tmp_root):
    wh = Warehouse(f"{tmp_root}/wh")
    counts = {r.target: r.rows for r in mart.mart_load(spark, small_dir, warehouse=wh).collect()}
    first = {r.regis_key for r in wh.table("regis_dim").read(spark).collect()}
    assert first == {r.regis_key for r in wh.table("regis_dim").read(spark).collect()}
    again = {r.target: r.rows for r in mart.mart_load(spark, small_dir, warehouse=wh).collect()}
    assert counts == again
    fact = wh.table("rtl_txn_fct").read(spark)
    assert fact.select("rtl_txn_key").distinct().count() == fact.count()


def test_fact_matching_edge_cases(spark):
    t = spark.createDataFrame(
        [(1, "2024-02-01"), (2, "2024-02-01"), (3, "2024-02-01"), (4, "2024-02-01"), (5, "2024-02-01"), (6, "2024-01-31")],
        "app_transaction_id BIGINT, d STRING",
    ).select(
        "app_transaction_id",
        F.lit("M1").alias("internal_member_id"),
        F.lit(1).alias("transaction_point_value"),
        F.lit(1.0).alias("transaction_retail_value"),
        F.lit("PURCHASE").alias("transaction_external_reference"),
        F.lit(dt.datetime(2024, 2, 1, 10, 0, 7)).cast("timestamp_ntz").alias("activity_timestamp"),
        F.col("d").cast("date").alias("ins_dt"),
    )
    cols = "sblp_transaction_id STRING, loyalty_id STRING, products STRING, base_point_value STRING, mobile_uid STRING, mobile_os STRING, receipt_status STRING, msg_code STRING, d STRING"
    r = spark.createDataFrame(
        [
            ("2", "L2", "a,,b,", "1", "u", "ios", "OK", "7", "2024-02-01"),
            ("03", "L2", None, "1", "u", "ios", "OK", "ERR", "2024-02-01"),
            ("3.0", None, "P1", "1", "u", "ios", "OK", "7", "2024-02-01"),
            (" 4 ", "LX", "P1", "1", "u", "ios", "OK", "7", "2024-01-31"),
            ("5", "L5", "P1", "1", "u", "ios", "OK", "7", "2024-01-31"),
            ("5", "L5", "P1", "1", "u", "ios", "OK", "7", "2024-02-01"),
        ],
        cols,
    ).withColumn("ins_dt", F.col("d").cast("date")).drop("d")
    dim = spark.createDataFrame(
        [("L2", "C2a", "2024-02-01"), ("L2", "C2b", "2024-02-01"), ("L5", "C5", "2024-02-01")], "lty_id STRING, cnsm_id STRING, d STRING"
    ).withColumn("ins_dt", F.col("d").cast("date"))
    fact = mart.fact_rows(t, r, dim, "2024-02-01").collect()
    per = {}
    for row in fact:
        per.setdefault(row.txn_id, []).append(row)
    assert sorted(per) == ["1", "2", "3", "5"]  # 4 only has an older receipt; 6 is another day
    assert [x.txn_item_qty for x in per["1"]] == [-1] and per["1"][0].cnsm_id is None
    assert sorted(x.cnsm_id for x in per["2"]) == ["C2a", "C2b"]
    assert len(per["3"]) == 3 and {x.rtl_txn_ext_char_5 for x in per["3"]} == {7, None}
    assert [x.cnsm_id for x in per["5"]] == ["C5"]
    assert per["2"][0].txn_tm_second == 7 and per["2"][0].ins_ts == dt.date(2024, 2, 1)


def test_id_ranges_cover_every_id_once(spark):
    ids = [None, -5, 0, 1, 2, 50, 99, 100, 101, 1000]
    df = spark.createDataFrame([(i,) for i in ids], "id BIGINT")
    preds = id_range_predicates("id", 1, 100, 4)
    seen = []
    for p in preds:
        seen += [r.id for r in df.where(p).collect()]
    assert sorted(seen, key=lambda v: (v is None, v or 0)) == sorted(ids, key=lambda v: (v is None, v or 0))


def test_no_python_udf_in_the_fact_plan(spark, small_dir):
    fact = mart.all_dates_fact_rows(spark, small_dir, with_key=True)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_load_date_filter_prunes_staged_partitions(spark, tmp_root):
    root = f"{tmp_root}/staging"
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "id BIGINT, ins_dt DATE")
    df.write.partitionBy("ins_dt").parquet(f"{root}/t")
    from martlet.sources.readers import read_staged

    plan = read_staged(spark, root, "t", "2024-01-02")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ins_dt" in plan and "2024-01-02" in plan


def test_sql_transform_over_named_inputs(spark, small_dir):
    inputs = mart.MartInputs.from_tables(spark, small_dir)
    sql = (
        "SELECT DISTINCT regis_cnsm_id, regis_cty_code, child_id, child_nb, child_gender, ins_dt "
        "FROM {cp} WHERE ins_dt = CAST(:load_date AS DATE)"
    )
    got = mart.run_sql_transform(spark, {"cp": inputs.profiles}, sql, {"load_date": "2024-03-01"})
    expect = mart.child_dim_rows(inputs.profiles, "2024-03-01").drop("child_key")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)
