"""Erase consumers from all staged feeds.

A consumer's rows are their profiles and address documents, the transactions of their
member number, and the receipts of their loyalty card or of those transactions. Only
load dates that hold such rows are rewritten.

Receipts go first and transactions last, since transactions tell which receipts belong
to a consumer. For each feed the counts and the rows that stay are written down before
the feed changes, so a run that was stopped goes on under the same name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import lenient_bigint
from martlet.session import add_text_file, path_exists
from martlet.sources.writers import in_slices, replace_partitions, write_grouped

FEEDS = ("receipts", "profiles", "addresses", "transactions")
REPORT = "feed STRING, ins_dt DATE, rows BIGINT, erased BIGINT"


def plain_id(column: str) -> Column:
    """An id without regard to case and outer spaces."""
    return F.upper(F.trim(column))


def consumer_of(column: str, letter: str) -> Column:
    """The consumer that a member number (``M``) or loyalty card (``L``) belongs to."""
    ident = plain_id(column)
    return F.when(ident.startswith(letter), F.concat(F.lit("C"), F.substring(ident, 2, 1 << 20)))


def _marked(rows: DataFrame, key: Column, gone: DataFrame, mark: str) -> DataFrame:
    """Add whether ``key`` is one of the distinct values in the only column of ``gone``."""
    found = gone.toDF("_gone")
    return rows.join(found, key == F.col("_gone"), "left").withColumn(mark, F.col("_gone").isNotNull()).drop("_gone")


def marked_rows(spark: SparkSession, staging_root: str, feed: str, consumers: DataFrame) -> DataFrame:
    """The rows of a staged feed with ``_erased``, whether they belong to one of ``consumers`` (``consumer_id``)."""
    gone = consumers.select(plain_id("consumer_id").alias("id")).where("id IS NOT NULL").distinct()
    rows = spark.read.parquet(f"{staging_root}/{feed}").withColumn("ins_dt", F.col("ins_dt").cast("date"))
    if feed == "profiles":
        return _marked(rows, plain_id("regis_cnsm_id"), gone, "_erased")
    if feed == "addresses":
        return _marked(rows, plain_id("consumer_id"), gone, "_erased")
    if feed == "transactions":
        return _marked(rows, consumer_of("internal_member_id", "M"), gone, "_erased")
    sold = marked_rows(spark, staging_root, "transactions", consumers).where("_erased").select("app_transaction_id").distinct()
    by_card = _marked(rows, consumer_of("loyalty_id", "L"), gone, "_card")
    both = _marked(by_card, lenient_bigint("sblp_transaction_id"), sold, "_sold")
    return both.withColumn("_erased", F.col("_card") | F.col("_sold")).drop("_card", "_sold")


# What tells whether a row is erased; rows of a load date that agree in it stay or go together.
KEYS = {
    "receipts": lambda: (consumer_of("loyalty_id", "L"), lenient_bigint("sblp_transaction_id").cast("string")),
    "profiles": lambda: (plain_id("regis_cnsm_id"),),
    "addresses": lambda: (plain_id("consumer_id"),),
    "transactions": lambda: (consumer_of("internal_member_id", "M"),),
}


def _key(feed: str) -> Column:
    return F.to_json(F.array(*KEYS[feed]()))


def _day() -> Column:
    """The load date as a number that is never null."""
    return F.coalesce(F.unix_date("ins_dt"), F.lit(-1 << 31))


def erase_consumers(spark: SparkSession, consumers: DataFrame, staging_root: str, run: str | None = None) -> DataFrame:
    """Erase ``consumers`` (``consumer_id``) from the staged feeds; rows before and rows erased per feed and load date.

    A stopped run is taken up again by giving its name, and the same consumers.
    Which keys to erase is found without the rest of the rows; whole rows then move once.
    """
    root = staging_root.rstrip("/")
    job, report = f"{root}_erasure/{run or uuid.uuid4().hex}", spark.createDataFrame([], REPORT)
    for feed in FEEDS:
        gone, counts, kept, done = (f"{job}/{feed}/{name}" for name in ("gone", "counts", "kept", "done"))
        if not path_exists(spark, f"{counts}/_SUCCESS"):
            marked = marked_rows(spark, root, feed, consumers).where("_erased").select(_day().alias("_day"), _key(feed).alias("_key"))
            marked.groupBy("_day", "_key").agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(gone)
            erased = spark.read.parquet(gone).groupBy("_day").agg(F.sum("rows").alias("erased"))
            present = spark.read.parquet(f"{root}/{feed}").select(F.col("ins_dt").cast("date")).groupBy("ins_dt").agg(F.count(F.lit(1)).alias("rows"))
            by_day = present.withColumn("_day", _day()).join(erased, "_day", "left")
            by_day.select("ins_dt", "rows", F.coalesce("erased", F.lit(0)).cast("bigint").alias("erased")).write.mode("overwrite").parquet(counts)
        counted = spark.read.parquet(counts)
        report = report.unionByName(counted.select(F.lit(feed).alias("feed"), "*"))
        days = [] if path_exists(spark, done) else [r[0] for r in counted.where("erased > 0").select("ins_dt").collect()]
        if days:
            rows = spark.read.parquet(f"{root}/{feed}").withColumn("ins_dt", F.col("ins_dt").cast("date"))
            if not path_exists(spark, f"{kept}/_SUCCESS"):
                chosen = F.col("ins_dt").isin([d for d in days if d]) | (F.lit(None in days) & F.col("ins_dt").isNull())
                staged = in_slices(rows.where(chosen).withColumn("_day", _day()), "_day", _key(feed), len(days)).withColumn("_key", _key(feed))
                erased = in_slices(spark.read.parquet(gone).select("_day", "_key"), "_day", "_key", len(days))
                write_grouped(staged.join(erased, ["_day", "_slice", "_key"], "left_anti").select(*rows.columns), kept, "ins_dt", whole=True)
            replace_partitions(spark.read.schema(rows.schema).parquet(kept), f"{root}/{feed}", "ins_dt", days, True)  # grouped
        if not path_exists(spark, done):
            add_text_file(spark, done, "")
    return report
