"""Queries over the transaction extract.

Most of them read the *current* transactions: one row per transaction id, the
copy from its latest load date, since a later extract replaces an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions import upper_code
from martlet.operators.latest import latest_per_key
from martlet.plans.sql_snippets import txn_current_sql
from martlet.plans.tables import TRANSACTIONS, read_table
from martlet.sources.writers import Merge, WarehouseTable, merge_feed

TXN_COLUMNS = (
    "app_transaction_id",
    "internal_member_id",
    "transaction_point_value",
    "transaction_retail_value",
    "transaction_external_reference",
    "activity_timestamp",
    "ins_dt",
)
IDS_PER_BUCKET = 10_000_000
HOUSE_MEMBER = "M0000000007"


def current_transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction id: its row with the greatest load date."""
    return latest_per_key(txns, ["app_transaction_id"], "ins_dt")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_transactions(read_table(spark, data_dir, TRANSACTIONS))


def merge_transactions(current: DataFrame, extract: DataFrame) -> DataFrame:
    """Upsert one or more days' extracts by id; the order of merges and repeated merges do not matter."""
    return current_transactions(current.unionByName(extract))


def _id_range():
    return F.floor(F.col("app_transaction_id") / IDS_PER_BUCKET)


MERGE = Merge(current_transactions, merge_transactions, _id_range, _id_range)


def txn_current(
    spark: SparkSession, data_dir: str, table: WarehouseTable | None = None, load_date: str | None = None
) -> DataFrame:
    """Current transactions table: extracts merged by id, later load dates winning.

    With a ``table``, the extract of ``load_date`` (of every date when None) is merged
    into what the table holds. Ids grow with time, so the table is split by ranges of
    ids and a day's extract changes the newest ranges and those of its corrections.
    Without a table, the result is that of merging every extract.
    """
    return merge_feed(read_table(spark, data_dir, TRANSACTIONS), table, load_date, MERGE)


def daily_points_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, distinct members, points and money per activity date."""
    cur = _current(spark, data_dir)
    return cur.groupBy(F.to_date("activity_timestamp").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("internal_member_id").alias("members"),
        F.sum("transaction_point_value").cast("bigint").alias("points"),
        F.sum("transaction_retail_value").alias("retail_value"),
    )


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and points per activity date and hour of day."""
    cur = _current(spark, data_dir).where(F.col("activity_timestamp").isNotNull())
    return cur.groupBy(
        F.to_date("activity_timestamp").alias("activity_date"), F.hour("activity_timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("transactions"), F.sum("transaction_point_value").cast("bigint").alias("points"))


def member_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member and day: transactions, points, money and the running points balance.

    The day totals are aggregated first (map-side combined), so the balance
    window only sees one row per member and day, however active the member.
    """
    cur = _current(spark, data_dir).where(
        F.col("internal_member_id").isNotNull() & F.col("activity_timestamp").isNotNull()
    )
    days = cur.groupBy("internal_member_id", F.to_date("activity_timestamp").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.coalesce(F.col("transaction_point_value"), F.lit(0))).cast("bigint").alias("points"),
        F.sum(F.coalesce(F.col("transaction_retail_value"), F.lit(0.0))).alias("retail_value"),
    )
    upto = Window.partitionBy("internal_member_id").orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("balance", F.sum("points").over(upto).cast("bigint"))


def top_members_by_points(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` members with the most points (ties by member id), ranked from 1."""
    cur = _current(spark, data_dir).where(F.col("internal_member_id").isNotNull())
    totals = cur.groupBy("internal_member_id").agg(
        F.sum(F.coalesce(F.col("transaction_point_value"), F.lit(0))).cast("bigint").alias("total_points"),
        F.count(F.lit(1)).alias("transactions"),
    )
    order = [F.col("total_points").desc(), F.col("internal_member_id").asc()]
    top = totals.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "internal_member_id", "total_points", "transactions")


def txn_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and points per load date and normalised transaction type."""
    distinct = read_table(spark, data_dir, TRANSACTIONS).distinct()
    return distinct.groupBy("ins_dt", upper_code("transaction_external_reference").alias("type")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("transaction_point_value").cast("bigint").alias("points")
    )


def approx_daily_members(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active members per load date (HyperLogLog++, ~1% error)."""
    txns = read_table(spark, data_dir, TRANSACTIONS)
    return txns.groupBy("ins_dt").agg(F.approx_count_distinct("internal_member_id", rsd).cast("double").alias("members_est"))


def approx_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of money value per load date."""
    txns = read_table(spark, data_dir, TRANSACTIONS).where(F.col("transaction_retail_value").isNotNull())
    q = txns.groupBy("ins_dt").agg(
        F.percentile_approx("transaction_retail_value", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select("ins_dt", *[F.col("q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def stratified_txn_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each transaction row independently with probability ``fraction`` (seeded).

    The same fraction applies to every load date, so every date is sampled in
    proportion to its size. A row is drawn by a hash of the seed and its place in
    the table's files, so the sample does not depend on how Spark splits them.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"), "ins_dt")
    chosen = F.pmod(place, F.lit(1 << 53)) < F.lit(int(fraction * (1 << 53)))
    return read_table(spark, data_dir, TRANSACTIONS).where(chosen)


def points_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of points on money value per normalised transaction type."""
    cur = _current(spark, data_dir).where(
        F.col("transaction_point_value").isNotNull() & F.col("transaction_retail_value").isNotNull()
    )
    x = F.col("transaction_retail_value")
    y = F.col("transaction_point_value").cast("double")
    stats = cur.groupBy(upper_code("transaction_external_reference").alias("type")).agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        (F.min(x) < F.max(x)).alias("varies"),
    )
    slope = F.when(F.col("varies"), F.col("cxy") / F.col("vx"))
    return stats.select(
        "type", "n", slope.alias("slope"), F.when(F.col("varies"), F.col("my") - slope * F.col("mx")).alias("intercept")
    )


def transaction_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions extracted on several load dates, and how many point values they carried.

    Most ids have one load date. They are left out before anything is counted, so no
    task holds counts for all ids of its part of the table.
    """
    txns, same_id = read_table(spark, data_dir, TRANSACTIONS), Window.partitionBy("app_transaction_id")
    dated = txns.select(
        "app_transaction_id",
        F.min("ins_dt").over(same_id).alias("first_ins_dt"),
        F.max("ins_dt").over(same_id).alias("last_ins_dt"),
        "ins_dt",
        "transaction_point_value",
    )
    again = dated.where(F.col("first_ins_dt") < F.col("last_ins_dt"))
    return again.groupBy("app_transaction_id", "first_ins_dt", "last_ins_dt").agg(
        F.countDistinct("ins_dt").alias("load_dates"), F.countDistinct("transaction_point_value").alias("point_values")
    )


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose activity date is more than a day before, or after, their load date."""
    txns = read_table(spark, data_dir, TRANSACTIONS).where(F.col("activity_timestamp").isNotNull())
    rows = txns.select("app_transaction_id", "ins_dt", "activity_timestamp").distinct()
    lagged = rows.withColumn("lag_days", F.datediff("ins_dt", F.to_date("activity_timestamp")).cast("int"))
    return lagged.where((F.col("lag_days") > 1) | (F.col("lag_days") < 0))


def member_transactions(spark: SparkSession, data_dir: str, member_id: str = HOUSE_MEMBER) -> DataFrame:
    """Every row of one member, all dates; the equality filter is pushed into the scan."""
    txns = read_table(spark, data_dir, TRANSACTIONS)
    return txns.where(F.col("internal_member_id") == F.lit(member_id))


def feed_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A handful of transaction rows (any ``n``), read without changing the table."""
    return read_table(spark, data_dir, TRANSACTIONS).limit(n)


# ------------------------------------------------------------ reference SQL

_CUR = txn_current_sql()

TXN_CURRENT_SQL = f"SELECT * FROM {_CUR}"

DAILY_POINTS_SUMMARY_SQL = f"""
SELECT CAST(activity_timestamp AS DATE) AS activity_date, count(*) AS transactions,
       count(DISTINCT internal_member_id) AS members, CAST(sum(transaction_point_value) AS BIGINT) AS points,
       sum(transaction_retail_value) AS retail_value
FROM {_CUR} GROUP BY 1
"""

HOURLY_ACTIVITY_SQL = f"""
SELECT CAST(activity_timestamp AS DATE) AS activity_date, CAST(hour(activity_timestamp) AS INTEGER) AS hour,
       count(*) AS transactions, CAST(sum(transaction_point_value) AS BIGINT) AS points
FROM {_CUR} WHERE activity_timestamp IS NOT NULL GROUP BY 1, 2
"""

MEMBER_DAILY_TOTALS_SQL = f"""
SELECT *, CAST(sum(points) OVER (PARTITION BY internal_member_id ORDER BY activity_date) AS BIGINT) AS balance
FROM (SELECT internal_member_id, CAST(activity_timestamp AS DATE) AS activity_date, count(*) AS transactions,
             CAST(sum(coalesce(transaction_point_value, 0)) AS BIGINT) AS points,
             sum(coalesce(transaction_retail_value, 0)) AS retail_value
      FROM {_CUR} WHERE internal_member_id IS NOT NULL AND activity_timestamp IS NOT NULL GROUP BY 1, 2)
"""

TOP_MEMBERS_BY_POINTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_points DESC, internal_member_id) AS INTEGER) AS rank, *
FROM (SELECT internal_member_id, CAST(sum(coalesce(transaction_point_value, 0)) AS BIGINT) AS total_points,
             count(*) AS transactions
      FROM {_CUR} WHERE internal_member_id IS NOT NULL GROUP BY 1)
ORDER BY total_points DESC, internal_member_id LIMIT 100
"""

TXN_TYPE_MIX_SQL = """
SELECT ins_dt, upper(trim(transaction_external_reference)) AS type, count(*) AS transactions,
       CAST(sum(transaction_point_value) AS BIGINT) AS points
FROM (SELECT DISTINCT * FROM txn_sync) GROUP BY 1, 2
"""

POINTS_RATE_FIT_SQL = f"""
SELECT upper(trim(transaction_external_reference)) AS type, count(*) AS n,
       CASE WHEN min(transaction_retail_value) < max(transaction_retail_value)
            THEN regr_slope(transaction_point_value, transaction_retail_value) END AS slope,
       CASE WHEN min(transaction_retail_value) < max(transaction_retail_value)
            THEN regr_intercept(transaction_point_value, transaction_retail_value) END AS intercept
FROM {_CUR} WHERE transaction_point_value IS NOT NULL AND transaction_retail_value IS NOT NULL GROUP BY 1
"""

TRANSACTION_REDELIVERIES_SQL = """
SELECT app_transaction_id, min(ins_dt) AS first_ins_dt, max(ins_dt) AS last_ins_dt,
       count(DISTINCT ins_dt) AS load_dates, count(DISTINCT transaction_point_value) AS point_values
FROM txn_sync GROUP BY 1 HAVING count(DISTINCT ins_dt) >= 2
"""

LATE_TRANSACTIONS_SQL = """
SELECT * FROM (
  SELECT DISTINCT app_transaction_id, ins_dt, activity_timestamp,
         CAST(date_diff('day', CAST(activity_timestamp AS DATE), ins_dt) AS INTEGER) AS lag_days
  FROM txn_sync WHERE activity_timestamp IS NOT NULL)
WHERE lag_days > 1 OR lag_days < 0
"""

MEMBER_TRANSACTIONS_SQL = f"SELECT * FROM txn_sync WHERE internal_member_id = '{HOUSE_MEMBER}'"
