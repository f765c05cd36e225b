"""Queries over the receipt drop: mixes, baskets, products and receipt quality.

Product lists are first grouped by their exact text, so a list delivered many
times is split and counted once with its number of copies as a weight; copies
of one hot list then cost no more than a single list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from martlet.functions import clean_items, item_count, lenient_bigint, lower_code, split_items, upper_code
from martlet.plans.sql_snippets import item_count_sql, lenient_int_sql
from martlet.plans.tables import RECEIPTS, TRANSACTIONS, read_table
from martlet.session import ensure_checkpoint_dir, scratch_path
from martlet.sources.readers import RECEIPT_COLUMNS, text_schema
from martlet.sources.writers import replace_partitions

RECEIPT_ALL_COLUMNS = (*RECEIPT_COLUMNS, "ins_dt")


def _receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RECEIPTS)


def receipt_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts per load date and normalised status."""
    return (
        _receipts(spark, data_dir)
        .groupBy("ins_dt", upper_code("receipt_status").alias("status"))
        .agg(F.count(F.lit(1)).alias("receipts"))
    )


def mobile_os_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts and distinct devices per normalised mobile operating system."""
    return (
        _receipts(spark, data_dir)
        .groupBy(lower_code("mobile_os").alias("os"))
        .agg(F.count(F.lit(1)).alias("receipts"), F.countDistinct("mobile_uid").alias("devices"))
    )


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many receipts list each number of items, counted as the fact counts them."""
    return (
        _receipts(spark, data_dir)
        .groupBy(item_count("products").alias("items"))
        .agg(F.count(F.lit(1)).alias("receipts"))
    )


def product_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed item of every receipt, with its 1-based position; text unchanged."""
    rec = _receipts(spark, data_dir).where(F.col("products").isNotNull())
    exploded = rec.select("sblp_transaction_id", "ins_dt", F.posexplode(split_items("products")).alias("pos", "item"))
    return exploded.select("sblp_transaction_id", "ins_dt", (F.col("pos") + 1).cast("int").alias("position"), "item")


def weighted_lists(receipts: DataFrame) -> DataFrame:
    """Distinct product list texts with their number of receipts (``w``)."""
    return (
        receipts.where(F.col("products").isNotNull())
        .groupBy("products")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def product_counts(receipts: DataFrame) -> DataFrame:
    """Per product: occurrences over all receipts, and receipts holding it."""
    lists = weighted_lists(receipts).select("w", F.array_sort(clean_items("products")).alias("items"))
    repeats = F.transform("items", lambda item, i: F.struct(item.alias("product"), (item == F.get("items", i - 1)).alias("again")))
    items = lists.select("w", F.inline(repeats))
    return items.groupBy("product").agg(
        F.sum("w").alias("occurrences"), F.sum(F.when(F.col("again"), 0).otherwise(F.col("w"))).alias("receipts")
    )


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each product appears on receipts, and on how many receipts."""
    return product_counts(_receipts(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str, min_support: int = 2) -> DataFrame:
    """Receipts holding each unordered pair of different products, for pairs with enough support.

    Every pair of a list is generated once per distinct list text (weighted by
    its copies), item by item, so no list's pairs are held at once; long lists count in full.
    """
    lists = weighted_lists(_receipts(spark, data_dir)).select(
        "w", F.array_sort(F.array_distinct(clean_items("products"))).alias("s")
    )
    firsts = lists.where(F.size("s") >= 2).select("w", "s", F.posexplode("s").alias("i", "product_a"))
    later = F.slice("s", F.col("i") + 2, F.size("s"))
    pairs = firsts.select("w", "product_a", F.explode(later).alias("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.sum("w").alias("receipts"))
    return counted.where(F.col("receipts") >= min_support)


def approx_top_products(spark: SparkSession, data_dir: str, min_share: float = 0.0005) -> DataFrame:
    """Products with at least ``min_share`` of all listed items, with their counts.

    Counts are exact (a partially aggregated group-by), which is within any
    approximation allowance; the share threshold needs one total.
    """
    counts = product_counts(_receipts(spark, data_dir)).select("product", "occurrences")
    total = counts.agg(F.sum("occurrences")).first()[0] or 0
    return counts.where(F.col("occurrences") >= F.lit(min_share * total)).select(
        "product", F.col("occurrences").alias("est_occurrences")
    )


def receipt_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt rows delivered more than once, with their number of copies."""
    counted = _receipts(spark, data_dir).groupBy(*RECEIPT_ALL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def shared_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices seen with two or more loyalty cards."""
    rec = _receipts(spark, data_dir).where(
        F.col("mobile_uid").isNotNull() & F.col("loyalty_id").isNotNull() & (F.col("loyalty_id") != "")
    )
    per = rec.groupBy("mobile_uid").agg(
        F.countDistinct("loyalty_id").alias("loyalty_ids"), F.count(F.lit(1)).alias("receipts")
    )
    return per.where(F.col("loyalty_ids") >= 2)


def transaction_ids(txns: DataFrame) -> DataFrame:
    return txns.select("app_transaction_id").distinct()


def orphan_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts whose transaction id is unreadable or names no known transaction."""
    rec = _receipts(spark, data_dir).withColumn("_k", lenient_bigint("sblp_transaction_id"))
    ids = transaction_ids(read_table(spark, data_dir, TRANSACTIONS))
    unparseable = rec.where(F.col("_k").isNull()).withColumn("reason", F.lit("unparseable"))
    keyed = rec.where(F.col("_k").isNotNull())
    unknown = keyed.join(ids, keyed._k == ids.app_transaction_id, "left_anti").withColumn(
        "reason", F.lit("unknown_transaction")
    )
    both = unparseable.unionByName(unknown)
    return both.groupBy("sblp_transaction_id", "ins_dt", "reason").agg(F.count(F.lit(1)).alias("rows"))


def transactions_without_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded transactions that no receipt on any date refers to."""
    txns = read_table(spark, data_dir, TRANSACTIONS).select("app_transaction_id", "ins_dt").distinct()
    keys = _receipts(spark, data_dir).select(lenient_bigint("sblp_transaction_id").alias("_k")).where(F.col("_k").isNotNull())
    return txns.join(keys, txns.app_transaction_id == keys._k, "left_anti")


def _receipt_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (transaction id, receipt load date) with the number of receipt rows."""
    rec = _receipts(spark, data_dir).select(lenient_bigint("sblp_transaction_id").alias("_k"), F.col("ins_dt").alias("r_dt"))
    return rec.where(F.col("_k").isNotNull()).groupBy("_k", "r_dt").agg(F.count(F.lit(1)).alias("_n"))


def stale_receipt_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions the daily fact drops: they have receipts, none loaded on their own date."""
    txns = read_table(spark, data_dir, TRANSACTIONS).select("app_transaction_id", "ins_dt").distinct()
    dates = _receipt_dates(spark, data_dir)
    joined = txns.join(dates, txns.app_transaction_id == dates._k)
    per = joined.groupBy("ins_dt", "app_transaction_id").agg(
        F.max((F.col("r_dt") == F.col("ins_dt")).cast("int")).alias("_same"),
        F.countDistinct("r_dt").alias("receipt_dates"),
        F.min("r_dt").alias("earliest_receipt_dt"),
        F.max("r_dt").alias("latest_receipt_dt"),
    )
    return per.where(F.col("_same") == 0).drop("_same")


def receipt_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts by days between their load date and their transaction's first load date."""
    first = read_table(spark, data_dir, TRANSACTIONS).groupBy("app_transaction_id").agg(F.min("ins_dt").alias("t_dt"))
    dates = _receipt_dates(spark, data_dir)
    joined = dates.join(first, dates._k == first.app_transaction_id)
    return joined.groupBy(F.datediff("r_dt", "t_dt").cast("int").alias("lag_days")).agg(F.sum("_n").alias("receipts"))


def receipt_reasons(receipts: DataFrame) -> DataFrame:
    """Every receipt row with the list of reasons it cannot be staged (empty when valid)."""
    bad_id = lenient_bigint("sblp_transaction_id").isNull()
    bad_msg = F.col("msg_code").isNotNull() & lenient_bigint("msg_code").isNull()
    reasons = F.array_compact(
        F.array(F.when(bad_id, F.lit("bad_transaction_id")), F.when(bad_msg, F.lit("bad_msg_code")))
    )
    return receipts.select(*RECEIPT_ALL_COLUMNS, reasons.alias("reasons"))


def run_receipt_quarantine(receipts: DataFrame, staging_root: str, quarantine_path: str) -> dict[str, int]:
    """Stage valid receipts, write rejected ones with reasons to quarantine, report both counts.

    The reasons are computed once and checkpointed, so both writes and the
    report read the same rows. Both folders are partitioned by load date, and a
    run replaces only the dates that it is given.
    """
    ensure_checkpoint_dir(receipts.sparkSession)
    checked = receipt_reasons(receipts).checkpoint()
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    rejected = checked.where(F.size("reasons") > 0)
    dates = [r[0] for r in checked.select("ins_dt").distinct().collect()]
    replace_partitions(valid, f"{staging_root}/receipts", "ins_dt", dates)
    replace_partitions(rejected, quarantine_path, "ins_dt", dates)
    counts = checked.groupBy((F.size("reasons") == 0).alias("ok")).count().collect()
    by = {bool(r["ok"]): int(r["count"]) for r in counts}
    return {"valid": by.get(True, 0), "quarantined": by.get(False, 0)}


def receipt_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Validate receipts; return staged valid rows and quarantined rows, each with its reasons."""
    base = root or scratch_path(spark, "receipt_quarantine")
    run_receipt_quarantine(_receipts(spark, data_dir), f"{base}/staging", f"{base}/quarantine")
    schema = text_schema(RECEIPT_COLUMNS).add("ins_dt", "date")
    staged = spark.read.schema(schema).parquet(f"{base}/staging/receipts").withColumn("reasons", F.array().cast("array<string>"))
    rejected = spark.read.schema(schema.add("reasons", ArrayType(StringType()))).parquet(f"{base}/quarantine")
    return staged.select(*RECEIPT_ALL_COLUMNS, "reasons").unionByName(rejected.select(*RECEIPT_ALL_COLUMNS, "reasons"))


# ------------------------------------------------------------ reference SQL

_RK = lenient_int_sql("sblp_transaction_id", "BIGINT")
_ITEMS = "list_filter(list_transform(string_split(products, ','), lambda x: trim(x)), lambda x: x <> '')"

RECEIPT_STATUS_MIX_SQL = """
SELECT ins_dt, upper(trim(receipt_status)) AS status, count(*) AS receipts FROM receipts GROUP BY 1, 2
"""

MOBILE_OS_SHARE_SQL = """
SELECT lower(trim(mobile_os)) AS os, count(*) AS receipts, count(DISTINCT mobile_uid) AS devices FROM receipts GROUP BY 1
"""

BASKET_SIZE_HISTOGRAM_SQL = f"SELECT {item_count_sql('products')} AS items, count(*) AS receipts FROM receipts GROUP BY 1"

PRODUCT_ITEM_LINES_SQL = """
SELECT sblp_transaction_id, ins_dt, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position, unnest(parts) AS item
FROM (SELECT sblp_transaction_id, ins_dt, string_split(products, ',') AS parts FROM receipts WHERE products IS NOT NULL)
"""

PRODUCT_POPULARITY_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, {_ITEMS} AS items FROM receipts WHERE products IS NOT NULL),
e AS (SELECT rid, unnest(items) AS product FROM r)
SELECT product, count(*) AS occurrences, count(DISTINCT rid) AS receipts FROM e GROUP BY 1
"""

PRODUCT_PAIRS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, list_distinct({_ITEMS}) AS items FROM receipts WHERE products IS NOT NULL),
e AS (SELECT DISTINCT rid, unnest(items) AS product FROM r)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS receipts
FROM e a JOIN e b ON a.rid = b.rid AND a.product < b.product
GROUP BY 1, 2 HAVING count(*) >= 2
"""

APPROX_TOP_PRODUCTS_SQL = f"""
WITH e AS (SELECT unnest({_ITEMS}) AS product FROM receipts WHERE products IS NOT NULL),
c AS (SELECT product, count(*) AS est_occurrences FROM e GROUP BY 1)
SELECT * FROM c WHERE est_occurrences >= 0.0005 * (SELECT sum(est_occurrences) FROM c)
"""

RECEIPT_DUPLICATES_SQL = """
SELECT sblp_transaction_id, loyalty_id, products, base_point_value, mobile_uid, mobile_os, receipt_status, msg_code,
       ins_dt, count(*) AS copies
FROM receipts GROUP BY ALL HAVING count(*) > 1
"""

SHARED_DEVICES_SQL = """
SELECT mobile_uid, count(DISTINCT loyalty_id) AS loyalty_ids, count(*) AS receipts FROM receipts
WHERE mobile_uid IS NOT NULL AND loyalty_id IS NOT NULL AND loyalty_id <> ''
GROUP BY 1 HAVING count(DISTINCT loyalty_id) >= 2
"""

ORPHAN_RECEIPTS_SQL = f"""
SELECT sblp_transaction_id, ins_dt, reason, count(*) AS rows FROM (
  SELECT sblp_transaction_id, ins_dt,
         CASE WHEN {_RK} IS NULL THEN 'unparseable'
              WHEN {_RK} NOT IN (SELECT app_transaction_id FROM txn_sync) THEN 'unknown_transaction' END AS reason
  FROM receipts) WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""

TRANSACTIONS_WITHOUT_RECEIPT_SQL = f"""
SELECT DISTINCT app_transaction_id, ins_dt FROM txn_sync
WHERE app_transaction_id NOT IN (SELECT {_RK} FROM receipts WHERE {_RK} IS NOT NULL)
"""

STALE_RECEIPT_DROPS_SQL = f"""
WITH r AS (SELECT DISTINCT {_RK} AS k, ins_dt AS r_dt FROM receipts),
t AS (SELECT DISTINCT app_transaction_id, ins_dt FROM txn_sync)
SELECT t.ins_dt, t.app_transaction_id, count(DISTINCT r.r_dt) AS receipt_dates, min(r.r_dt) AS earliest_receipt_dt,
       max(r.r_dt) AS latest_receipt_dt
FROM t JOIN r ON r.k = t.app_transaction_id GROUP BY 1, 2 HAVING sum(CASE WHEN r.r_dt = t.ins_dt THEN 1 ELSE 0 END) = 0
"""

RECEIPT_ARRIVAL_LAG_SQL = f"""
WITH f AS (SELECT app_transaction_id, min(ins_dt) AS t_dt FROM txn_sync GROUP BY 1)
SELECT CAST(date_diff('day', f.t_dt, r.ins_dt) AS INTEGER) AS lag_days, count(*) AS receipts
FROM receipts r JOIN f ON f.app_transaction_id = {_RK.replace('sblp_transaction_id', 'r.sblp_transaction_id')} GROUP BY 1
"""

RECEIPT_QUARANTINE_SQL = f"""
SELECT *, list_filter([CASE WHEN {_RK} IS NULL THEN 'bad_transaction_id' END,
                       CASE WHEN msg_code IS NOT NULL AND {lenient_int_sql('msg_code', 'BIGINT')} IS NULL
                            THEN 'bad_msg_code' END], lambda x: x IS NOT NULL) AS reasons
FROM receipts
"""
