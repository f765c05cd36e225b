"""What members are owed, where they spend, and how active they will be."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions import upper_code
from martlet.plans.sql_snippets import txn_current_sql
from martlet.plans.tables import PROFILES, TRANSACTIONS, read_table
from martlet.plans.transactions import current_transactions


def month_of(column: str | Column) -> Column:
    return F.trunc(column, "month")


def open_points(transactions: DataFrame) -> DataFrame:
    """Points earned, used up and still open per month of earning, from current transactions.

    All of a member's negative points use up what the member earned, oldest month
    first. Points are summed per member and month before they are put in order, so
    even a very active member has one row a month there.
    """
    points, when = F.col("transaction_point_value").cast("long"), F.coalesce(F.to_date("activity_timestamp"), "ins_dt")
    rows = transactions.where("internal_member_id IS NOT NULL AND transaction_point_value IS NOT NULL")
    months = rows.groupBy("internal_member_id", month_of(when).alias("month")).agg(
        F.sum(F.greatest(points, F.lit(0))).alias("earned"), F.sum(F.greatest(-points, F.lit(0))).alias("spent")
    )
    member = Window.partitionBy("internal_member_id")
    upto = member.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    left_to_use = F.sum("spent").over(member) - (F.sum("earned").over(upto) - F.col("earned"))
    used = months.withColumn("used", F.greatest(F.least("earned", left_to_use), F.lit(0))).where("earned > 0")
    return used.groupBy("month").agg(
        F.sum("earned").alias("earned_points"), F.sum("used").alias("used_points"), F.sum(F.col("earned") - F.col("used")).alias("open_points"),
        F.count_if(F.col("earned") > F.col("used")).alias("members"),
    )


def points_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outstanding loyalty points by the month in which they were earned."""
    return open_points(current_transactions(read_table(spark, data_dir, TRANSACTIONS)))


def city_periods(profiles: DataFrame) -> DataFrame:
    """From which load date until before which other a consumer was registered in a city (NULL when not told)."""
    city = F.nullif(upper_code("regis_city"), F.lit(""))
    days = profiles.groupBy("regis_cnsm_id", "ins_dt").agg(F.min(city).alias("city"))
    after = F.lead("ins_dt").over(Window.partitionBy("regis_cnsm_id").orderBy("ins_dt"))
    return days.select("regis_cnsm_id", "city", F.col("ins_dt").alias("valid_from"), after.alias("valid_to"))


def spend_by_city(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Monthly spend by the city that a member's latest extract told when the transaction was loaded.

    Transactions are summed per member, load date and month first; each such sum then
    falls into at most one period of the member's consumer.
    """
    rows = transactions.where("internal_member_id IS NOT NULL AND activity_timestamp IS NOT NULL")
    sums = rows.groupBy("internal_member_id", "ins_dt", month_of("activity_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("txns"), F.sum("transaction_retail_value").alias("value")
    )
    ident = F.col("internal_member_id")
    keyed = sums.withColumn("consumer", F.concat(F.when(ident.startswith("M"), F.lit("C")), F.substring(ident, 2, 1 << 20)))
    periods, day = city_periods(profiles), F.col("ins_dt")
    during = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    placed = keyed.join(periods, (F.col("consumer") == F.col("regis_cnsm_id")) & during, "left")
    by_member = placed.groupBy("month", "city", "internal_member_id").agg(F.sum("txns").alias("txns"), F.sum("value").alias("value"))
    return by_member.groupBy("month", "city").agg(
        F.sum("txns").alias("txns"), F.count(F.lit(1)).alias("members"), F.round(F.sum("value"), 2).alias("retail_value")
    )


def spend_by_registered_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend by the city in which each member was registered when the transaction was loaded."""
    return spend_by_city(current_transactions(read_table(spark, data_dir, TRANSACTIONS)), read_table(spark, data_dir, PROFILES))


FEWEST_MEMBERS = 20  # that a level of activity needs for its own forecast
EXACT_LEVELS = 20


def forecast_activity(transactions: DataFrame, month: dt.date) -> DataFrame:
    """Expected transactions of each member in ``month``, beside those of the month before and the actual ones.

    What members of each level of activity did a month later is learned from the two
    months before ``month``: the median of their next month in proportion to their last.
    Levels are single counts up to 20 and then grow by about a fifth. A level with few
    members expects the last month again.
    """

    def back(n: int) -> Column:
        return F.add_months(F.lit(month), -n)

    rows = transactions.where("internal_member_id IS NOT NULL AND activity_timestamp IS NOT NULL")
    months = rows.groupBy("internal_member_id", month_of("activity_timestamp").alias("month")).agg(F.count(F.lit(1)).alias("n"))

    def in_month(when: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("month") == when, F.col("n"))), F.lit(0))

    members = months.groupBy("internal_member_id").agg(
        in_month(back(2)).alias("before"), in_month(back(1)).alias("last_month"), in_month(F.lit(month)).alias("actual"), F.min("month").alias("first")
    ).where(F.col("first") < F.lit(month))

    def level(count: str) -> Column:
        n = F.col(count)
        return F.when(n < EXACT_LEVELS, n).otherwise(EXACT_LEVELS + F.floor(4 * F.log2(n / EXACT_LEVELS)))

    known = members.where(F.col("first") <= back(2))
    learned = known.groupBy(level("before").alias("level")).agg(
        F.percentile(F.col("last_month") / F.greatest("before", F.lit(1)), F.lit(0.5)).alias("growth"), F.count(F.lit(1)).alias("seen")
    ).where(F.col("seen") >= FEWEST_MEMBERS)
    out = members.join(F.broadcast(learned), level("last_month") == F.col("level"), "left")  # a few hundred levels at most
    expected = F.coalesce(F.col("growth") * F.greatest("last_month", F.lit(1)), F.col("last_month").cast("double"))
    return out.select("internal_member_id", "last_month", "actual", expected.alias("expected"))


def member_activity_forecast(spark: SparkSession, data_dir: str, month: str = "2024-03-01") -> DataFrame:
    """Forecast how many transactions each member will make in the month that starts on ``month``."""
    return forecast_activity(current_transactions(read_table(spark, data_dir, TRANSACTIONS)), dt.date.fromisoformat(month))


# ------------------------------------------------------------ reference SQL

POINTS_LIABILITY_SQL = f"""
WITH p AS (SELECT internal_member_id AS m, CAST(date_trunc('month', coalesce(activity_timestamp, ins_dt)) AS DATE) AS month,
                  CAST(transaction_point_value AS BIGINT) AS v
           FROM ({txn_current_sql()}) WHERE internal_member_id IS NOT NULL AND transaction_point_value IS NOT NULL),
e AS (SELECT m, month, sum(v) AS earned FROM p WHERE v > 0 GROUP BY 1, 2),
u AS (SELECT m, -sum(v) AS spent FROM p WHERE v < 0 GROUP BY 1),
o AS (SELECT e.*, coalesce(spent, 0) - (SELECT coalesce(sum(earned), 0) FROM e b WHERE b.m = e.m AND b.month < e.month) AS rest
      FROM e LEFT JOIN u USING (m)),
x AS (SELECT *, CASE WHEN rest <= 0 THEN 0 WHEN rest >= earned THEN earned ELSE rest END AS used FROM o)
SELECT month, CAST(sum(earned) AS BIGINT) AS earned_points, CAST(sum(used) AS BIGINT) AS used_points,
       CAST(sum(earned - used) AS BIGINT) AS open_points, count(*) FILTER (earned > used) AS members
FROM x GROUP BY 1
"""

SPEND_BY_REGISTERED_CITY_SQL = f"""
WITH t AS (SELECT *, CASE WHEN internal_member_id LIKE 'M%' THEN 'C' || substr(internal_member_id, 2) END AS c
           FROM ({txn_current_sql()}) WHERE internal_member_id IS NOT NULL AND activity_timestamp IS NOT NULL),
p AS (SELECT regis_cnsm_id AS c, ins_dt, min(nullif(upper(trim(regis_city)), '')) AS city FROM profiles GROUP BY 1, 2)
SELECT CAST(date_trunc('month', activity_timestamp) AS DATE) AS month, p.city, count(*) AS txns, count(DISTINCT internal_member_id) AS members,
       round(sum(transaction_retail_value), 2) AS retail_value
FROM t ASOF LEFT JOIN p ON t.c = p.c AND t.ins_dt >= p.ins_dt GROUP BY 1, 2
"""
