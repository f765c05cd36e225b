"""Configured targets, releases, drop files and id ranges; small rows and lines are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlet.plans import audit, mart, profiles, receipts, releases, transactions
from martlet.plans.sql_snippets import lenient_date_sql
from martlet.plans.tables import Warehouse, read_table
from martlet.session import path_exists
from martlet.sources.readers import balanced_cuts, range_predicates, read_parquet_ranges
from martlet.sources.snapshots import Snapshots
from oracle import assert_same_rows


def rows(df, drop=()):
    return sorted(map(tuple, df.drop(*drop).collect()), key=repr)


def test_configured_target_equals_its_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert assert_same_rows(releases.sql_target_load(spark, data_dir), data_dir, releases.COUNTRY_ACTIVITY_SQL) > 0


def test_configured_target_reads_the_address_feed_and_the_warehouse(spark, small_dir, tmp_root):
    wh = Warehouse(tmp_root)
    mart.regis_dim(spark, small_dir, warehouse=wh)
    target = mart.SqlTarget("SELECT count(*) AS n FROM {addresses} a JOIN {known} k ON k.id = a.consumer_id", ("addresses",), {"known": "SELECT DISTINCT cnsm_id AS id FROM {regis_dim}"})
    inputs = mart.MartInputs.from_tables(spark, small_dir)
    mart.build_target(spark, "matches", inputs, wh, "2024-03-01", sql={"matches": target})
    people = {r[0] for r in wh.table("regis_dim").read(spark).select("cnsm_id").collect()}
    assert wh.query(spark, "SELECT n FROM {matches}").first()[0] == sum(r[0] in people for r in inputs.addresses.select("consumer_id").collect())


def test_a_stopped_release_stays_unseen(spark, small_dir, tmp_root, monkeypatch):
    inputs = mart.MartInputs.from_tables(spark, small_dir)
    number = releases.publish_release(spark, inputs, tmp_root, "2024-02-01")
    before = Snapshots(tmp_root).folders(spark)
    with monkeypatch.context() as m:
        m.setattr(mart, "fact_rows", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            releases.publish_release(spark, inputs, tmp_root, "2024-03-01")
    assert Snapshots(tmp_root).folders(spark) == before
    releases.publish_release(spark, inputs, tmp_root, "2024-03-01")
    assert not releases.released_table(spark, tmp_root, mart.RTL_TXN_FCT).where("ins_ts = '2024-03-01'").isEmpty()
    releases.return_to_release(spark, tmp_root, number)
    assert Snapshots(tmp_root).folders(spark) == before


def test_top_products_are_those_with_enough_items(spark, medium_dir):
    texts = [r[0] for r in read_table(spark, medium_dir, "receipts").select("products").collect() if r[0]]
    counts = Counter(item.strip(" ") for text in texts for item in text.split(",") if item.strip(" "))
    total = sum(counts.values())
    got = dict(map(tuple, receipts.approx_top_products(spark, medium_dir).collect()))
    assert got and got == {p: n for p, n in counts.items() if n >= 0.0005 * total}


def drop_lines(spark, lines, name="receipts_delta_x_20240301.psv"):
    return spark.createDataFrame([(name, k + 1, line) for k, line in enumerate(lines)], "file_name STRING, line_no BIGINT, line STRING")


def test_uneven_ids_give_even_ranges(spark, tmp_root):
    ids = [*range(1000), *[10**9 + k for k in range(1000)], *[10**12] * 3]
    spark.createDataFrame([(i,) for i in ids], "id LONG").write.parquet(f"{tmp_root}/t")
    df = spark.read.parquet(f"{tmp_root}/t")
    sizes = [df.where(p).count() for p in range_predicates("id", balanced_cuts(df, "id", 4))]
    assert sum(sizes) == len(ids) and max(sizes) < 700
    assert sorted(r[0] for r in read_parquet_ranges(spark, f"{tmp_root}/t", "id", 4).collect()) == ids
    assert read_parquet_ranges(spark, f"{tmp_root}/t", "id", 1).count() == len(ids)
    assert balanced_cuts(df.limit(0), "id", 4) == []


def test_the_audit_finds_a_date_written_twice_and_a_lost_one(spark, small_dir, tmp_root):
    inputs = mart.MartInputs.from_tables(spark, small_dir)
    days = [dt.date(2024, 3, k) for k in (1, 2, 3)]
    mart.backfill_fact(spark, inputs, f"{tmp_root}/f", days)
    spark.read.parquet(f"{tmp_root}/f").where(F.col("ins_ts") != F.lit(days[1])).write.partitionBy("ins_ts").parquet(f"{tmp_root}/g")
    again = spark.read.parquet(f"{tmp_root}/f").where(F.col("ins_ts") == F.lit(days[0]))
    again.write.mode("append").partitionBy("ins_ts").parquet(f"{tmp_root}/g")
    chosen = mart.MartInputs(inputs.transactions.where(F.col("ins_dt").isin(days)), inputs.receipts, inputs.profiles)
    found = {r["ins_ts"]: r for r in audit.fact_partition_audit(spark, chosen, f"{tmp_root}/g").collect()}
    assert [found[d]["ok"] for d in days] == [False, False, True]
    assert found[days[0]]["extra_rows"] == found[days[0]]["fresh_rows"] > 0 == found[days[0]]["missing_rows"]
    assert found[days[1]]["missing_rows"] == found[days[1]]["fresh_rows"] > 0 == found[days[1]]["table_rows"]


def test_no_load_dates_build_nothing(spark, small_dir, tmp_root):
    mart.backfill_fact(spark, mart.MartInputs.from_tables(spark, small_dir), f"{tmp_root}/f", [])
    assert not path_exists(spark, f"{tmp_root}/f")


def test_consumer_summaries_agree_with_the_fact(spark, small_dir):
    fact = mart.fact_backfill(spark, small_dir).where("cnsm_id IS NOT NULL").cache()
    ids = {r[0]: r[1] for r in fact.groupBy("cnsm_id").agg(F.countDistinct("txn_id")).collect()}
    summary = profiles.consumer_profile_summary(spark, small_dir).collect()
    people = read_table(spark, small_dir, "profiles").select("regis_cnsm_id").distinct().count()
    assert len(summary) == people and {r["regis_cnsm_id"]: r["fact_txns"] for r in summary if r["fact_txns"]} == ids


def test_previews_show_rows_of_the_feed(spark, small_dir):
    feed = set(map(tuple, read_table(spark, small_dir, "txn_sync").collect()))
    shown = list(map(tuple, transactions.feed_preview(spark, small_dir, 7).collect()))
    assert len(shown) == 7 and set(shown) <= feed


CONSUMER_SPEND_SQL = f"""
WITH f AS (SELECT DISTINCT cnsm_id, txn_id, ins_ts, txn_dt_key, txn_gross_mny_lcl_ccy AS v FROM ({mart.FACT_BACKFILL_SQL})
           WHERE cnsm_id IS NOT NULL AND txn_dt_key IS NOT NULL),
n AS (SELECT * FROM f QUALIFY ins_ts = max(ins_ts) OVER (PARTITION BY cnsm_id, txn_id))
SELECT cnsm_id, CAST(date_trunc('month', txn_dt_key) AS DATE) AS month, count(DISTINCT txn_id) AS txns, sum(v) AS retail_value FROM n GROUP BY 1, 2
"""
_MONTH = f"CAST(date_trunc('month', {lenient_date_sql('regis_date')}) AS DATE)"
COHORT_SQL = f"""
WITH c AS (SELECT regis_cnsm_id AS cnsm_id, min({_MONTH}) AS cohort FROM profiles GROUP BY 1)
SELECT cohort, CAST(date_trunc('month', txn_dt_key) AS DATE) AS activity_month, count(DISTINCT cnsm_id) AS active_consumers
FROM ({mart.FACT_BACKFILL_SQL}) JOIN c USING (cnsm_id) WHERE cohort IS NOT NULL AND txn_dt_key IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("query,sql", [(profiles.consumer_spend, CONSUMER_SPEND_SQL), (profiles.registration_cohort_activity, COHORT_SQL)])
def test_consumer_activity_equals_its_sql(spark, small_dir, odd_dir, query, sql):
    for data_dir in (small_dir, odd_dir):
        assert assert_same_rows(query(spark, data_dir), data_dir, sql) > 0
