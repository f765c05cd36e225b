"""The data mart: registration dimension, child dimension and retail transaction fact.

All three are built for one load date ``D`` from the staged feeds and replace
their warehouse tables wholly. The fact reads the registration dimension back
from the warehouse, so it joins exactly the keys that were published.

Transaction-to-receipt matching keeps the mart's established rule: a
transaction of day ``D`` pairs with each of its receipts loaded on ``D``; one
with no receipt on any date keeps a single row with empty receipt values; one
whose receipts were all loaded on other dates produces no row. The rule is
expressed as one join with that day's receipts, plus a marker for each
transaction whose receipts are all of other dates. Markers are found from keys
alone, so of older receipts only the key is read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import item_count, lenient_bigint, lenient_int, lenient_smallint, surrogate_key
from martlet.plans.sql_snippets import item_count_sql, lenient_int_sql
from martlet.plans.tables import (
    ADDRESS_DOCS,
    DEFAULT_LOAD_DATE,
    PROFILES,
    RECEIPTS,
    TRANSACTIONS,
    Warehouse,
    read_table,
)
from martlet.session import path_exists, scratch_path
from martlet.sources.writers import WarehouseTable, in_slices, publish_table, replace_partitions

REGIS_DIM = "regis_dim"
CHILD_DIM = "child_dim"
RTL_TXN_FCT = "rtl_txn_fct"
TARGETS = (REGIS_DIM, CHILD_DIM, RTL_TXN_FCT)

REGIS_DIM_COLUMNS = (
    "regis_key",
    "cnsm_id",
    "cty_code",
    "regis_id",
    "regis_date",
    "lty_id",
    "regis_channel",
    "regis_gender",
    "regis_city",
    "ins_dt",
)
CHILD_DIM_COLUMNS = ("child_key", "regis_cnsm_id", "regis_cty_code", "child_id", "child_nb", "child_gender", "ins_dt")
FACT_COLUMNS = (
    "rtl_txn_key",
    "txn_id",
    "txn_item_qty",
    "txn_loy_val_std_ccy",
    "txn_gross_mny_std_ccy",
    "txn_gross_mny_lcl_ccy",
    "mny_lcl_ccy_type_key",
    "rtl_txn_type_key",
    "txn_ts",
    "txn_dt_key",
    "txn_tm_hour",
    "txn_tm_minute",
    "txn_tm_second",
    "chnl_key",
    "cnsm_id",
    "rtl_txn_ext_dec_1",
    "rtl_txn_ext_dec_2",
    "rtl_txn_ext_dec_3",
    "rtl_txn_ext_char_1",
    "rtl_txn_ext_char_2",
    "rtl_txn_ext_char_3",
    "rtl_txn_ext_char_4",
    "rtl_txn_ext_char_5",
    "ins_ts",
)
RECEIPT_VALUE_COLUMNS = ("loyalty_id", "products", "base_point_value", "mobile_uid", "mobile_os", "receipt_status", "msg_code")

# Fixed values the fact carries for measures the feeds do not supply: the
# standard-currency gross money, the local currency type key, the channel key,
# and two unused decimal extension columns (a literal text marker).
GROSS_MONEY_STD_CCY = 0
MONEY_LCL_CCY_TYPE_KEY = -1
CHANNEL_KEY = "-1"
EXT_DEC_PLACEHOLDER = "@NULL@"


def _day(df: DataFrame, load_date: str | None, column: str = "ins_dt") -> DataFrame:
    if load_date is None:
        return df
    return df.where(F.col(column) == F.lit(load_date).cast("date"))


# ------------------------------------------------------------ dimensions


def typed_registrations(profiles: DataFrame) -> DataFrame:
    """Distinct registration tuples, with country code and registration id read leniently.

    Conversion happens before de-duplication, so '12' and ' 012' merge.
    """
    return profiles.select(
        F.col("regis_cnsm_id").alias("cnsm_id"),
        lenient_smallint("regis_cty_code").alias("cty_code"),
        lenient_int("regis_id").alias("regis_id"),
        "regis_date",
        F.col("regis_lty_id").alias("lty_id"),
        "regis_channel",
        "regis_gender",
        "regis_city",
        "ins_dt",
    ).distinct()


def regis_dim_rows(profiles: DataFrame, load_date: str | None) -> DataFrame:
    """Registration dimension rows for a load date (all dates when ``None``), keyed after de-duplication."""
    return typed_registrations(_day(profiles, load_date)).select(
        surrogate_key().alias("regis_key"), *REGIS_DIM_COLUMNS[1:]
    )


def child_dim_rows(profiles: DataFrame, load_date: str | None) -> DataFrame:
    """Distinct consumer-child rows of a load date with a generated key; text is left as given."""
    distinct = (
        _day(profiles, load_date)
        .select("regis_cnsm_id", "regis_cty_code", "child_id", "child_nb", "child_gender", "ins_dt")
        .distinct()
    )
    return distinct.select(surrogate_key().alias("child_key"), *CHILD_DIM_COLUMNS[1:])


# ------------------------------------------------------------ fact


def receipt_keys(receipts: DataFrame) -> DataFrame:
    """The readable transaction ids receipts refer to (one column; repeats kept)."""
    return receipts.select(lenient_bigint("sblp_transaction_id").alias("r_txn_id")).where(F.col("r_txn_id").isNotNull())


def matched_transactions(transactions: DataFrame, receipts_same_day: DataFrame, all_receipts: DataFrame, days: int | None = None) -> DataFrame:
    """Transactions paired with their same-day receipts, or alone when no receipt exists.

    Output: the transaction columns, the receipt value columns (NULL for a lone
    transaction) and ``has_receipt``. With the number of load dates in ``days`` the
    rows lie together by load date (see ``in_slices``).

    Whole rows move once. Which transactions have receipts on other dates only is found
    from the keys alone; such a transaction meets a row that is no receipt, and goes.
    """
    keys = all_receipts.select(lenient_bigint("sblp_transaction_id").alias("r_txn_id"), F.col("ins_dt").alias("r_ins_dt"))
    keys = keys.where(F.col("r_txn_id").isNotNull())
    own, apart = F.col("app_transaction_id") == F.col("r_txn_id"), F.datediff("r_ins_dt", "ins_dt")
    elsewhere = transactions.select("app_transaction_id", "ins_dt").join(keys, own & (apart != 0), "left_semi").join(keys, own & (apart == 0), "left_anti")
    met = (
        receipts_same_day.select(lenient_bigint("sblp_transaction_id").alias("app_transaction_id"), "ins_dt", *RECEIPT_VALUE_COLUMNS, F.lit(True).alias("has_receipt"))
        .where(F.col("app_transaction_id").isNotNull())
        .unionByName(elsewhere.distinct().withColumn("has_receipt", F.lit(False)), allowMissingColumns=True)
    )
    on = ["app_transaction_id", "ins_dt"]
    if days is not None:
        transactions, met = (in_slices(rows, "ins_dt", "app_transaction_id", days) for rows in (transactions, met))
        on = ["ins_dt", "_slice", "app_transaction_id"]
    return (
        transactions.join(met, on, "left").where(F.col("has_receipt").isNull() | F.col("has_receipt"))
        .select(*transactions.columns, *RECEIPT_VALUE_COLUMNS, F.col("has_receipt").isNotNull().alias("has_receipt"))
    )


def known_cards(receipts: DataFrame, regis_dim: DataFrame) -> DataFrame:
    """The cards of each transaction's receipts that are in the dimension on the receipt's own load date.

    One row per ``app_transaction_id`` and ``ins_dt``; ``cards`` maps a card to its dimension rows.
    """
    held = regis_dim.select(F.col("lty_id").alias("loyalty_id"), "ins_dt", F.struct("cnsm_id").alias("holder"))
    held = held.where(F.col("loyalty_id").isNotNull()).groupBy("loyalty_id", "ins_dt").agg(F.collect_list("holder").alias("holders"))
    shown = receipts.select(lenient_bigint("sblp_transaction_id").alias("app_transaction_id"), "ins_dt", "loyalty_id")
    known = shown.where(F.col("app_transaction_id").isNotNull()).join(held, ["loyalty_id", "ins_dt"])
    once = known.groupBy("app_transaction_id", "ins_dt", "loyalty_id").agg(F.first("holders").alias("holders"))
    cards = F.map_from_entries(F.collect_list(F.struct("loyalty_id", "holders")))
    return once.groupBy("app_transaction_id", "ins_dt").agg(cards.alias("cards"))


def attach_consumers(pairs: DataFrame, regis_dim: DataFrame, receipts: DataFrame | None = None, days: int | None = None) -> DataFrame:
    """Join each pair to every dimension row with the same loyalty id.

    With ``receipts``, those that the pairs were made of, the dimension row must also
    be of the pair's load date (used when many dates are built at once); otherwise the
    dimension is taken as published. Few cards are known on their own date, so they are
    first looked up for the receipts' keys alone and then joined by transaction and
    date, by which the pairs already lie together (or by load date, with ``days``):
    whole rows do not move again.
    """
    if receipts is not None:
        known, on = known_cards(receipts, regis_dim), ["app_transaction_id", "ins_dt"]
        if days is not None:
            known, on = in_slices(known, "ins_dt", "app_transaction_id", days), ["ins_dt", "_slice", "app_transaction_id"]
        return pairs.join(known, on, "left").select(*pairs.columns, F.inline_outer(F.try_element_at("cards", "loyalty_id")))
    keyed = pairs.where(F.col("loyalty_id").isNotNull())  # rows without a loyalty id cannot match and skip the join
    dim = regis_dim.select(F.col("lty_id").alias("d_lty_id"), "cnsm_id")
    joined = keyed.join(dim, keyed.loyalty_id == dim.d_lty_id, "left").drop("d_lty_id")
    keyless = pairs.where(F.col("loyalty_id").isNull()).withColumn("cnsm_id", F.lit(None).cast("string"))
    return joined.unionByName(keyless)


def fact_columns(enriched: DataFrame, with_key: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """The fact's columns, and those of ``extra`` unchanged."""
    ts = F.col("activity_timestamp")
    cols = [
        F.col("app_transaction_id").cast("string").alias("txn_id"),
        item_count("products").alias("txn_item_qty"),
        F.col("transaction_point_value").alias("txn_loy_val_std_ccy"),
        F.lit(GROSS_MONEY_STD_CCY).cast("int").alias("txn_gross_mny_std_ccy"),
        F.col("transaction_retail_value").alias("txn_gross_mny_lcl_ccy"),
        F.lit(MONEY_LCL_CCY_TYPE_KEY).cast("int").alias("mny_lcl_ccy_type_key"),
        F.col("transaction_external_reference").alias("rtl_txn_type_key"),
        ts.alias("txn_ts"),
        ts.try_cast("date").alias("txn_dt_key"),
        F.hour(ts).alias("txn_tm_hour"),
        F.minute(ts).alias("txn_tm_minute"),
        F.second(ts).alias("txn_tm_second"),
        F.lit(CHANNEL_KEY).alias("chnl_key"),
        F.col("cnsm_id"),
        F.lit(EXT_DEC_PLACEHOLDER).alias("rtl_txn_ext_dec_1"),
        F.lit(EXT_DEC_PLACEHOLDER).alias("rtl_txn_ext_dec_2"),
        F.col("base_point_value").alias("rtl_txn_ext_dec_3"),
        F.col("mobile_uid").alias("rtl_txn_ext_char_1"),
        F.col("mobile_os").alias("rtl_txn_ext_char_2"),
        F.col("products").alias("rtl_txn_ext_char_3"),
        F.col("receipt_status").alias("rtl_txn_ext_char_4"),
        lenient_bigint("msg_code").alias("rtl_txn_ext_char_5"),
        F.col("ins_dt").alias("ins_ts"),
        *extra,
    ]
    if with_key:
        return enriched.select(surrogate_key().alias("rtl_txn_key"), *cols)
    return enriched.select(*cols, "has_receipt")


def fact_rows(
    transactions: DataFrame,
    receipts: DataFrame,
    regis_dim: DataFrame,
    load_date: str | None,
    with_key: bool = True,
) -> DataFrame:
    """Fact rows for one load date, or for every load date when ``load_date`` is None.

    For one date ``regis_dim`` is joined as published; for every date it must
    hold the rows of each date, and its ``ins_dt`` is matched to the
    transaction's.
    """
    t = _day(transactions, load_date)
    pairs = matched_transactions(t, _day(receipts, load_date), receipts)
    enriched = attach_consumers(pairs, regis_dim, receipts if load_date is None else None)
    return fact_columns(enriched, with_key=with_key)


# ------------------------------------------------------------ jobs


def run_sql_transform(spark: SparkSession, inputs: Mapping[str, DataFrame], sql: str, args: dict | None = None) -> DataFrame:
    """Run a configured SQL text over named inputs, which it names in braces: ``SELECT * FROM {profiles}``.

    ``args`` become named parameters (``:load_date``), so a date is never pasted
    into the text. The session's own views are neither used nor changed.
    """
    return spark.sql(sql, args=args or {}, **inputs)


@dataclass(frozen=True)
class MartInputs:
    """The staged feeds the mart is built from."""

    transactions: DataFrame
    receipts: DataFrame
    profiles: DataFrame
    addresses: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> MartInputs:
        return cls(
            read_table(spark, data_dir, TRANSACTIONS),
            read_table(spark, data_dir, RECEIPTS),
            read_table(spark, data_dir, PROFILES),
            read_table(spark, data_dir, ADDRESS_DOCS) if path_exists(spark, f"{data_dir.rstrip('/')}/{ADDRESS_DOCS}.parquet") else None,
        )


@dataclass(frozen=True)
class SqlTarget:
    """A warehouse target that exists only in configuration.

    ``sql`` names its inputs in braces: the staged ``feeds``, and the results of
    ``queries``, each a query over warehouse tables. ``:load_date`` is the load date.
    """

    sql: str
    feeds: Sequence[str] = ("transactions", "receipts", "profiles")
    queries: Mapping[str, str] = field(default_factory=dict)

    def rows(self, spark: SparkSession, inputs: MartInputs, warehouse: Warehouse, load_date: str) -> DataFrame:
        named = {feed: getattr(inputs, feed) for feed in self.feeds}
        named |= {name: warehouse.query(spark, query) for name, query in self.queries.items()}
        return run_sql_transform(spark, named, self.sql, {"load_date": load_date})


def holds_load_date(spark: SparkSession, table: WarehouseTable, load_date: str, column: str = "ins_dt") -> bool:
    """Whether a mart table exists and all its rows are of ``load_date``."""
    if not table.exists(spark):
        return False
    other = ~F.col(column).eqNullSafe(F.lit(load_date).cast("date"))
    return table.read(spark).where(other).isEmpty()


def build_target(
    spark: SparkSession,
    target: str,
    inputs: MartInputs,
    warehouse: Warehouse,
    load_date: str,
    allow_empty: bool = False,
    sql: Mapping[str, str | SqlTarget] | None = None,
) -> int:
    """Build one target for a load date, replace its warehouse table, return its row count.

    ``sql`` defines further targets, or other rules for the known ones: an ``SqlTarget``,
    or just its text over ``{transactions}``, ``{receipts}`` and ``{profiles}``.
    """
    if sql and target in sql:
        configured = SqlTarget(sql[target]) if isinstance(sql[target], str) else sql[target]
        rows = configured.rows(spark, inputs, warehouse, load_date)
    elif target == REGIS_DIM:
        rows = regis_dim_rows(inputs.profiles, load_date)
    elif target == CHILD_DIM:
        rows = child_dim_rows(inputs.profiles, load_date)
    elif target == RTL_TXN_FCT:
        if not holds_load_date(spark, warehouse.table(REGIS_DIM), load_date):
            raise ValueError(f"{REGIS_DIM} is not that of {load_date}; build it before {RTL_TXN_FCT}")
        dim = warehouse.table(REGIS_DIM).read(spark)
        rows = fact_rows(inputs.transactions, inputs.receipts, dim, load_date)
    else:
        raise ValueError(f"unknown mart target {target!r}")
    return publish_table(rows, warehouse.table(target), allow_empty=allow_empty)


def run_mart_load(
    spark: SparkSession,
    inputs: MartInputs,
    warehouse: Warehouse,
    load_date: str,
    targets: Sequence[str] = TARGETS,
    allow_empty: bool = False,
    sql: Mapping[str, str | SqlTarget] | None = None,
) -> DataFrame:
    """Build the targets in list order; report each warehouse table's row count afterwards."""
    for target in targets:
        build_target(spark, target, inputs, warehouse, load_date, allow_empty, sql)
    counts = [(t, warehouse.table(t).read(spark).count()) for t in targets]
    return spark.createDataFrame(counts, "target STRING, rows BIGINT")


def regis_dim(spark: SparkSession, data_dir: str, load_date: str = DEFAULT_LOAD_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """Registration dimension for a load date, published and read back from the warehouse."""
    wh = warehouse or Warehouse.scratch(spark)
    build_target(spark, REGIS_DIM, MartInputs.from_tables(spark, data_dir), wh, load_date)
    return wh.table(REGIS_DIM).read(spark)


def child_dim(spark: SparkSession, data_dir: str, load_date: str = DEFAULT_LOAD_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """Child dimension for a load date, published and read back from the warehouse."""
    wh = warehouse or Warehouse.scratch(spark)
    build_target(spark, CHILD_DIM, MartInputs.from_tables(spark, data_dir), wh, load_date)
    return wh.table(CHILD_DIM).read(spark)


def retail_txn_fact(spark: SparkSession, data_dir: str, load_date: str = DEFAULT_LOAD_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """The fact for a load date; a warehouse without that day's registration dimension first receives it."""
    wh = warehouse or Warehouse.scratch(spark)
    inputs = MartInputs.from_tables(spark, data_dir)
    if not holds_load_date(spark, wh.table(REGIS_DIM), load_date):
        build_target(spark, REGIS_DIM, inputs, wh, load_date)
    build_target(spark, RTL_TXN_FCT, inputs, wh, load_date)
    return wh.table(RTL_TXN_FCT).read(spark)


def mart_load(spark: SparkSession, data_dir: str, load_date: str = DEFAULT_LOAD_DATE, warehouse: Warehouse | None = None) -> DataFrame:
    """Mart entry point: both dimensions then the fact, in order, with warehouse row counts."""
    wh = warehouse or Warehouse.scratch(spark)
    return run_mart_load(spark, MartInputs.from_tables(spark, data_dir), wh, load_date)


def all_dates_fact_rows(spark: SparkSession, data_dir: str, with_key: bool = False) -> DataFrame:
    """Fact rows of every load date, each with the registration dimension of its own date."""
    inputs = MartInputs.from_tables(spark, data_dir)
    dim = typed_registrations(inputs.profiles).select("lty_id", "ins_dt", "cnsm_id")
    return fact_rows(inputs.transactions, inputs.receipts, dim, None, with_key=with_key)


def fact_rows_of_dates(inputs: MartInputs, dates: Sequence[dt.date], with_key: bool = True, grouped: bool = False) -> DataFrame:
    """Fact rows of the given load dates; of other dates only the receipts' key column is read.

    With ``grouped`` the rows lie together by load date, for a write by date: transactions
    and receipts are brought together in this way, and their rows stay where they meet.
    """
    chosen = F.col("ins_dt").isin(list(dates))
    dim = typed_registrations(inputs.profiles.where(chosen)).select("lty_id", "ins_dt", "cnsm_id")
    receipts, days = inputs.receipts.where(chosen), len(dates) if grouped else None
    pairs = matched_transactions(inputs.transactions.where(chosen), receipts, inputs.receipts, days)
    return fact_columns(attach_consumers(pairs, dim, receipts, days), with_key=with_key)


def backfill_fact(
    spark: SparkSession,
    inputs: MartInputs,
    path: str,
    load_dates: Sequence[dt.date] | None = None,
    run: str | None = None,
    dates_per_step: int = 92,
) -> None:
    """Build the fact of many load dates into a table partitioned by ``ins_ts``.

    Each step replaces the partitions of its dates and no others; a date that no
    longer has rows ends up empty. With a ``run`` name, finished dates are noted
    beside the table, and a run of the same name that was stopped goes on with
    the dates that are left. ``load_dates`` defaults to all dates of the transactions.
    """
    days = load_dates if load_dates is not None else [r[0] for r in inputs.transactions.select("ins_dt").distinct().collect()]
    log = f"{path.rstrip('/')}_finished"
    if run and path_exists(spark, log):
        done = spark.read.parquet(log).where(F.col("run") == run)
        days = set(days) - {r[0] for r in done.select("ins_ts").distinct().collect()}
    days = sorted(days)
    for start in range(0, len(days), dates_per_step):
        step = days[start : start + dates_per_step]
        replace_partitions(fact_rows_of_dates(inputs, step, grouped=True), path, "ins_ts", step, grouped=True)
        if run:
            noted = spark.createDataFrame([(run, day) for day in step], "run STRING, ins_ts DATE")
            noted.coalesce(1).write.mode("append").parquet(log)


def fact_backfill(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    load_dates: Sequence[dt.date] | None = None,
    run: str | None = None,
) -> DataFrame:
    """The fact of every load date, or of those given, as one table partitioned by load date, read back."""
    target = path or scratch_path(spark, "fact_backfill")
    backfill_fact(spark, MartInputs.from_tables(spark, data_dir), target, load_dates, run)
    return spark.read.parquet(target).select(*FACT_COLUMNS)


# ------------------------------------------------------------ reference SQL

_CTY = lenient_int_sql("regis_cty_code", "SMALLINT")
_RID = lenient_int_sql("regis_id", "INTEGER")

REGIS_DIM_SQL = f"""
SELECT CAST(uuid() AS VARCHAR) AS regis_key, cnsm_id, cty_code, regis_id, regis_date, lty_id,
       regis_channel, regis_gender, regis_city, ins_dt
FROM (SELECT DISTINCT regis_cnsm_id AS cnsm_id, {_CTY} AS cty_code, {_RID} AS regis_id, regis_date,
             regis_lty_id AS lty_id, regis_channel, regis_gender, regis_city, ins_dt
      FROM profiles WHERE ins_dt = DATE '{DEFAULT_LOAD_DATE}')
"""

CHILD_DIM_SQL = f"""
SELECT CAST(uuid() AS VARCHAR) AS child_key, *
FROM (SELECT DISTINCT regis_cnsm_id, regis_cty_code, child_id, child_nb, child_gender, ins_dt
      FROM profiles WHERE ins_dt = DATE '{DEFAULT_LOAD_DATE}')
"""


REGISTRATIONS_SQL = f"""
SELECT DISTINCT regis_cnsm_id AS cnsm_id, {_CTY} AS cty_code, {_RID} AS regis_id, regis_date,
       regis_lty_id AS lty_id, regis_channel, regis_gender, regis_city, ins_dt FROM profiles
"""


def fact_sql(date_filter: str, dim_date_join: str, receipt_join: str = "TRUE", dim: str = REGISTRATIONS_SQL) -> str:
    return f"""
WITH rec AS (SELECT *, {lenient_int_sql('sblp_transaction_id', 'BIGINT')} AS rk FROM receipts),
dim AS ({dim}),
pairs AS (
  SELECT t.*, r.loyalty_id, r.products, r.base_point_value, r.mobile_uid, r.mobile_os, r.receipt_status,
         r.msg_code
  FROM txn_sync t LEFT JOIN rec r ON r.rk = t.app_transaction_id AND {receipt_join}
  WHERE {date_filter} AND (r.ins_dt = t.ins_dt OR r.ins_dt IS NULL))
SELECT CAST(uuid() AS VARCHAR) AS rtl_txn_key, CAST(p.app_transaction_id AS VARCHAR) AS txn_id,
       {item_count_sql('p.products')} AS txn_item_qty, p.transaction_point_value AS txn_loy_val_std_ccy,
       0 AS txn_gross_mny_std_ccy, p.transaction_retail_value AS txn_gross_mny_lcl_ccy, -1 AS mny_lcl_ccy_type_key,
       p.transaction_external_reference AS rtl_txn_type_key, p.activity_timestamp AS txn_ts,
       CAST(p.activity_timestamp AS DATE) AS txn_dt_key, CAST(hour(p.activity_timestamp) AS INTEGER) AS txn_tm_hour,
       CAST(minute(p.activity_timestamp) AS INTEGER) AS txn_tm_minute,
       CAST(second(p.activity_timestamp) AS INTEGER) AS txn_tm_second, '-1' AS chnl_key, d.cnsm_id,
       '@NULL@' AS rtl_txn_ext_dec_1, '@NULL@' AS rtl_txn_ext_dec_2, p.base_point_value AS rtl_txn_ext_dec_3,
       p.mobile_uid AS rtl_txn_ext_char_1, p.mobile_os AS rtl_txn_ext_char_2, p.products AS rtl_txn_ext_char_3,
       p.receipt_status AS rtl_txn_ext_char_4, {lenient_int_sql('p.msg_code', 'BIGINT')} AS rtl_txn_ext_char_5,
       p.ins_dt AS ins_ts
FROM pairs p LEFT JOIN dim d ON d.lty_id = p.loyalty_id AND {dim_date_join}
"""


RETAIL_TXN_FACT_SQL = fact_sql(f"t.ins_dt = DATE '{DEFAULT_LOAD_DATE}'", f"d.ins_dt = DATE '{DEFAULT_LOAD_DATE}'")
FACT_BACKFILL_SQL = fact_sql("TRUE", "d.ins_dt = p.ins_dt")
FACT_AS_FIRST_BUILT_SQL = fact_sql("TRUE", "d.ins_dt = p.ins_dt", "r.ins_dt <= t.ins_dt")

MART_LOAD_SQL = f"""
SELECT 'regis_dim' AS target, (SELECT count(*) FROM ({REGIS_DIM_SQL})) AS rows
UNION ALL SELECT 'child_dim', (SELECT count(*) FROM ({CHILD_DIM_SQL}))
UNION ALL SELECT 'rtl_txn_fct', (SELECT count(*) FROM ({RETAIL_TXN_FACT_SQL}))
"""
