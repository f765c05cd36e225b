"""Find the missing consumers of the fact in extracts of other days.

A daily extract holds few consumers, so most fact rows lack one although some other
day's extract knows the loyalty card. The fact is kept in parts: per load date, the rows
whose card found no consumer lie apart from all others. A repair reads only those, and
writes anew only the ones of load dates for which it finds something.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions import surrogate_key
from martlet.plans.mart import (
    FACT_COLUMNS,
    REGISTRATIONS_SQL,
    MartInputs,
    attach_consumers,
    fact_columns,
    fact_sql,
    matched_transactions,
    typed_registrations,
)
from martlet.plans.tables import Warehouse
from martlet.session import ensure_checkpoint_dir
from martlet.sources.writers import WarehouseTable, in_slices, replace_parts

WITHOUT_CONSUMER = "-without-consumer"  # ends the name of parts whose cards were unknown on their own date


def write_fact_in_parts(inputs: MartInputs, table: WarehouseTable) -> None:
    """Build the fact of all load dates, each row with its card, in the parts that repairs need."""
    dim = typed_registrations(inputs.profiles).select("lty_id", "ins_dt", "cnsm_id")
    days = inputs.transactions.select("ins_dt").distinct().count()
    pairs = matched_transactions(inputs.transactions, inputs.receipts, inputs.receipts, days)
    rows = attach_consumers(pairs, dim, inputs.receipts, days)
    unknown = F.col("loyalty_id").isNotNull() & F.col("cnsm_id").isNull()
    part = F.concat(F.col("ins_dt").cast("string"), F.when(unknown, F.lit(WITHOUT_CONSUMER)).otherwise(F.lit("")))
    replace_parts(fact_columns(rows.withColumn("part", part), extra=("loyalty_id", "part")), "part", table, {}, grouped=True)


def nearest_holders(cards: DataFrame, profiles: DataFrame) -> DataFrame:
    """Consumers of each ``loyalty_id`` in the extract nearest to ``ins_ts``: the latest one until then, else the first after.

    Cards that no extract knows have no row. The extracts' dates of a card are put in order
    together with the dates asked for, so a card costs as many rows as it has dates.
    """
    held = profiles.where(F.col("regis_lty_id").isNotNull()).select(
        F.col("regis_lty_id").alias("loyalty_id"), F.col("ins_dt").alias("extract"), F.col("regis_cnsm_id").alias("cnsm_id")
    ).distinct()
    known = held.select("loyalty_id", F.col("extract").alias("day"), "extract").distinct()
    asked = cards.select("loyalty_id", F.col("ins_ts").alias("day"), F.lit(None).cast("date").alias("extract")).distinct()
    card, is_asked = Window.partitionBy("loyalty_id"), F.col("extract").isNull()
    until = F.last("extract", ignorenulls=True).over(card.orderBy("day", is_asked))
    after = F.last("extract", ignorenulls=True).over(card.orderBy(F.desc("day"), F.desc(is_asked)))
    nearest = known.union(asked).select("loyalty_id", "day", is_asked.alias("asked"), F.coalesce(until, after).alias("extract"))
    return nearest.where("asked AND extract IS NOT NULL").join(held, ["loyalty_id", "extract"]).select("loyalty_id", F.col("day").alias("ins_ts"), "cnsm_id")


def repair_consumers(profiles: DataFrame, table: WarehouseTable) -> list[str]:
    """Fill in consumers that the extracts know by now; the load dates that changed.

    A row whose card has several holders that day becomes one row for each. Changed rows
    get new keys and all others keep theirs. A consumer once found stays, whatever extract
    comes later. The table changes in one step at the end, so a stopped run changes nothing.
    """
    spark = profiles.sparkSession
    parts = table.snapshots.folders(spark)
    waiting = {part: folder for part, folder in parts.items() if part.endswith(WITHOUT_CONSUMER)}
    if not waiting:
        return []
    ensure_checkpoint_dir(spark)
    missing = F.col("cnsm_id").isNull()
    found = nearest_holders(spark.read.parquet(*waiting.values()).where(missing), profiles).checkpoint()
    dates = sorted(str(r[0]) for r in found.select("ins_ts").distinct().collect())
    if not dates:
        return []
    touched = {f"{day}{WITHOUT_CONSUMER}" for day in dates}
    old = spark.read.parquet(*[folder for part, folder in waiting.items() if part in touched])
    asking, known = (in_slices(rows, "ins_ts", "loyalty_id", len(dates)) for rows in (old.where(missing).drop("cnsm_id"), found))
    tried = asking.join(known, ["ins_ts", "_slice", "loyalty_id"], "left").drop("_slice")
    tried = tried.withColumn("rtl_txn_key", F.when(missing, F.col("rtl_txn_key")).otherwise(surrogate_key()))
    rows = old.where(~missing).unionByName(tried)
    part = F.concat(F.col("ins_ts").cast("string"), F.lit(WITHOUT_CONSUMER))
    replace_parts(rows.withColumn("part", part), "part", table, {p: f for p, f in parts.items() if p not in touched}, grouped=True)
    return dates


def fact_consumer_repair(spark: SparkSession, data_dir: str, table: WarehouseTable | None = None) -> DataFrame:
    """The fact of all load dates with the consumers that any extract knows; a missing table is first built."""
    fact, inputs = table or Warehouse.scratch(spark).table("repaired_fact"), MartInputs.from_tables(spark, data_dir)
    if not fact.exists(spark):
        write_fact_in_parts(inputs, fact)
    repair_consumers(inputs.profiles, fact)
    return fact.read(spark).select(*FACT_COLUMNS)


# ------------------------------------------------------------ reference SQL

FACT_CONSUMER_REPAIR_SQL = fact_sql(
    "TRUE",
    "d.ins_dt = p.ins_dt",
    dim=f"""
SELECT lty_id, ins_dt, cnsm_id FROM ({REGISTRATIONS_SQL})
UNION ALL
SELECT near.card, near.day, held.regis_cnsm_id
FROM (SELECT card, day, coalesce(max(e.ins_dt) FILTER (e.ins_dt < day), min(e.ins_dt)) AS extract
      FROM (SELECT DISTINCT loyalty_id AS card, ins_dt AS day FROM receipts) JOIN profiles e ON e.regis_lty_id = card
      GROUP BY card, day HAVING NOT bool_or(e.ins_dt = day)) near
JOIN (SELECT DISTINCT regis_lty_id, regis_cnsm_id, ins_dt FROM profiles) held ON held.regis_lty_id = near.card AND held.ins_dt = near.extract
""",
)
