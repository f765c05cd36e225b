"""Audits of the landed feeds and of the daily fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import lenient_bigint
from martlet.plans.mart import FACT_BACKFILL_SQL, FACT_COLUMNS, MartInputs, all_dates_fact_rows, fact_rows_of_dates
from martlet.plans.sql_snippets import lenient_int_sql
from martlet.plans.tables import PROFILES, RECEIPTS, TRANSACTIONS, read_table
from martlet.session import ensure_checkpoint_dir

AUDITED_FEEDS = (TRANSACTIONS, RECEIPTS, PROFILES)


def feed_counts(df: DataFrame, feed: str) -> DataFrame:
    """Rows and distinct rows per load date of one feed, in one aggregation pass."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("ins_dt").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(feed).alias("feed"), "ins_dt", "rows", "distinct_rows"
    )


def feed_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows per feed and load date."""
    parts = [feed_counts(read_table(spark, data_dir, name), name) for name in AUDITED_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _compared(table: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per load date the rows and keys of ``table``, and the rows that it lacks or has too many, found row by row."""
    content = FACT_COLUMNS[1:]
    sides = table.select(*content, F.lit(1).alias("_n"), F.lit(0).alias("_f")).unionByName(
        fresh.select(*content, F.lit(0).alias("_n"), F.lit(1).alias("_f"))
    )
    rows = sides.groupBy(*content).agg(F.sum("_n").alias("_n"), F.sum("_f").alias("_f"))
    zero = F.lit(0)
    compared = rows.groupBy("ins_ts").agg(
        F.sum("_n").alias("table_rows"),
        F.sum("_f").alias("fresh_rows"),
        F.sum(F.greatest(F.col("_f") - F.col("_n"), zero)).alias("missing_rows"),
        F.sum(F.greatest(F.col("_n") - F.col("_f"), zero)).alias("extra_rows"),
    )
    return compared.join(table.groupBy("ins_ts").agg(F.countDistinct("rtl_txn_key").alias("table_keys")), "ins_ts", "left")


def _sums(rows: DataFrame) -> DataFrame:
    """Per load date the number of fact rows and the sums of two hashes of each: equal for equal rows in any order."""
    content = [F.array(*[F.isnull(c) for c in FACT_COLUMNS[1:]]), *FACT_COLUMNS[1:]]  # hashes pass over nulls
    hashes = rows.select("ins_ts", *[F.xxhash64(F.lit(k), *content).alias(f"h{k}") for k in (1, 2)])
    halves = [half for k in (1, 2) for half in (F.shiftright(f"h{k}", 32), F.col(f"h{k}").bitwiseAND(F.lit(0xFFFFFFFF)))]
    return hashes.groupBy("ins_ts").agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.sum(half) for half in halves]).alias("sums"))


def fact_partition_audit(spark: SparkSession, inputs: MartInputs, path: str) -> DataFrame:
    """Per load date: rows that a written fact table lacks or has too many, against a fresh build.

    Rows are compared without their random keys and with their number of
    copies. A date is ``ok`` when nothing is missing or extra and keys are distinct.

    Both sides are first summed up by load date where they lie. Only dates whose sums
    differ, or that may hold a key twice, are then compared row by row.
    """
    ensure_checkpoint_dir(spark)
    table = spark.read.parquet(path).select(*FACT_COLUMNS)
    days = inputs.transactions.select(F.col("ins_dt").alias("ins_ts")).distinct()
    loaded = [r[0] for r in days.collect()]
    fresh = _sums(fact_rows_of_dates(inputs, loaded)).toDF("ins_ts", "fresh_rows", "fresh_sums")
    keys = table.select("ins_ts", F.xxhash64("rtl_txn_key").alias("key"), F.col("rtl_txn_key").isNotNull().alias("has_key")).where("has_key")
    keys = keys.groupBy("ins_ts", "key").agg(F.count(F.lit(1)).alias("n")).groupBy("ins_ts").agg(F.count(F.lit(1)).alias("table_keys"), F.max("n").alias("most"))
    summed = _sums(table).join(fresh, "ins_ts", "full").join(keys, "ins_ts", "left").checkpoint()
    same = F.coalesce((F.col("sums") == F.col("fresh_sums")) & (F.col("rows") == F.col("fresh_rows")) & (F.coalesce("most", F.lit(1)) == 1), F.lit(False))
    none = F.lit(0).alias
    found = summed.where(same).select("ins_ts", F.col("rows").alias("table_rows"), "fresh_rows", none("missing_rows"), none("extra_rows"), "table_keys")
    unlike = [r[0] for r in summed.where(~same & F.col("ins_ts").isNotNull()).select("ins_ts").collect()]
    if unlike:
        again = fact_rows_of_dates(inputs, [day for day in loaded if day in set(unlike)])
        found = found.unionByName(_compared(table.where(F.col("ins_ts").isin(unlike)), again))
    out = days.unionByName(table.select("ins_ts")).distinct().join(found, "ins_ts", "left")
    counts = ("table_rows", "fresh_rows", "table_keys", "missing_rows", "extra_rows")
    out = out.select("ins_ts", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.withColumn("ok", F.expr("missing_rows = 0 AND extra_rows = 0 AND table_keys = table_rows"))


def fact_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date: transactions, fact rows and the rows the matching rules leave unmatched or drop."""
    txns = read_table(spark, data_dir, TRANSACTIONS)
    fact = all_dates_fact_rows(spark, data_dir)
    fact_stats = fact.groupBy(F.col("ins_ts").alias("ins_dt")).agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.countDistinct("txn_id").alias("distinct_txn_ids"),
        F.count_if(~F.col("has_receipt")).alias("no_receipt_rows"),
        F.count_if(F.col("txn_item_qty") == -1).alias("qty_minus_one_rows"),
        F.count_if(F.col("cnsm_id").isNull()).alias("null_cnsm_rows"),
    )
    txn_stats = txns.groupBy("ins_dt").agg(F.count(F.lit(1)).alias("transactions"))
    rec = read_table(spark, data_dir, RECEIPTS).select(
        lenient_bigint("sblp_transaction_id").alias("_k"), F.col("ins_dt").alias("_r_dt")
    ).where(F.col("_k").isNotNull())
    matched = txns.join(rec.select("_k").distinct(), txns.app_transaction_id == F.col("_k"), "left_semi")
    same_day = rec.distinct()
    dropped = matched.join(
        same_day, (matched.app_transaction_id == same_day._k) & (matched.ins_dt == same_day._r_dt), "left_anti"
    )
    drop_stats = dropped.groupBy("ins_dt").agg(F.count(F.lit(1)).alias("dropped_txns"))
    out = txn_stats.join(fact_stats, "ins_dt", "left").join(drop_stats, "ins_dt", "left")
    counts = ["fact_rows", "distinct_txn_ids", "no_receipt_rows", "qty_minus_one_rows", "null_cnsm_rows", "dropped_txns"]
    return out.select(
        "ins_dt", "transactions", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def fact_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with more than one fact row on a date, and how many consumers they came from."""
    fact = all_dates_fact_rows(spark, data_dir)
    per = fact.groupBy("ins_ts", "txn_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.countDistinct("cnsm_id").alias("consumers")
    )
    return per.where(F.col("fact_rows") > 1)


# ------------------------------------------------------------ reference SQL

FEED_DAILY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS feed, ins_dt, count(*) AS rows, count(DISTINCT {t}) AS distinct_rows FROM {t} GROUP BY 2"
    for t in AUDITED_FEEDS
)

_RK = lenient_int_sql("sblp_transaction_id", "BIGINT")

FACT_LOAD_AUDIT_SQL = f"""
WITH f AS ({FACT_BACKFILL_SQL}),
rk AS (SELECT DISTINCT {_RK} AS k, ins_dt FROM receipts WHERE {_RK} IS NOT NULL),
t AS (SELECT ins_dt, count(*) AS transactions FROM txn_sync GROUP BY 1),
fs AS (SELECT ins_ts AS ins_dt, count(*) AS fact_rows, count(DISTINCT txn_id) AS distinct_txn_ids,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM rk WHERE rk.k = CAST(f.txn_id AS BIGINT))) AS no_receipt_rows,
              count(*) FILTER (WHERE txn_item_qty = -1) AS qty_minus_one_rows,
              count(*) FILTER (WHERE cnsm_id IS NULL) AS null_cnsm_rows FROM f GROUP BY 1),
d AS (SELECT ins_dt, count(*) AS dropped_txns FROM txn_sync x
      WHERE EXISTS (SELECT 1 FROM rk WHERE rk.k = x.app_transaction_id)
        AND NOT EXISTS (SELECT 1 FROM rk WHERE rk.k = x.app_transaction_id AND rk.ins_dt = x.ins_dt) GROUP BY 1)
SELECT t.ins_dt, t.transactions, coalesce(fact_rows, 0) AS fact_rows, coalesce(distinct_txn_ids, 0) AS distinct_txn_ids,
       coalesce(no_receipt_rows, 0) AS no_receipt_rows, coalesce(qty_minus_one_rows, 0) AS qty_minus_one_rows,
       coalesce(null_cnsm_rows, 0) AS null_cnsm_rows, coalesce(dropped_txns, 0) AS dropped_txns
FROM t LEFT JOIN fs USING (ins_dt) LEFT JOIN d USING (ins_dt)
"""

FACT_FANOUT_SQL = f"""
SELECT ins_ts, txn_id, count(*) AS fact_rows, count(DISTINCT cnsm_id) AS consumers
FROM ({FACT_BACKFILL_SQL}) GROUP BY 1, 2 HAVING count(*) > 1
"""
