"""One key and one best record per consumer.

Consumers turn up in daily profile extracts and in address documents, in parts and
with differences. ``consumer_keys`` gives each of them a lasting number for the
warehouse, and ``consumer_master`` puts together what all sources know.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import lenient_date, lenient_smallint, phone_key, upper_code
from martlet.operators.ranking import count_strictly_below
from martlet.plans.profiles import flat_addresses
from martlet.plans.sql_snippets import lenient_date_sql, lenient_int_sql
from martlet.plans.tables import ADDRESS_DOCS, PROFILES, Warehouse, read_table
from martlet.sources.writers import WarehouseTable, publish_table

CONSUMER_KEYS = "consumer_keys"
CONSUMER_MASTER = "consumer_master"


# ------------------------------------------------------------ lasting keys


def add_consumer_keys(profiles: DataFrame, table: WarehouseTable) -> int:
    """Give a key to every consumer of the extracts that has none yet; how many there were.

    Keys count on from the highest one, by first load date and then by consumer id. Each
    run adds one folder with the new consumers to the table and leaves all others as they
    are, so a key never changes. A run that stops adds nothing and can be started again;
    of two runs at the same time one fails, and so no key is given twice.
    """
    spark, snapshots = profiles.sparkSession, table.snapshots
    number = (snapshots.numbers(spark) or [0])[-1]
    parts = snapshots.folders(spark, number) if number else {}
    seen = profiles.groupBy(F.col("regis_cnsm_id").alias("cnsm_id")).agg(F.min("ins_dt").alias("first_ins_dt"))
    highest = 0
    if parts:
        keys = spark.read.parquet(*parts.values())
        highest = keys.agg(F.max("consumer_key")).first()[0] or 0
        seen = seen.join(keys.select("cnsm_id"), "cnsm_id", "left_anti")
    ranked = count_strictly_below(seen.withColumn("place", F.struct("first_ins_dt", "cnsm_id")), "place", "before")
    added = ranked.select("cnsm_id", (F.col("before") + highest + 1).alias("consumer_key"), "first_ins_dt")
    folder = snapshots.new_folder()
    added.write.parquet(folder)
    count = spark.read.parquet(folder).count()
    if count or not parts:
        snapshots.switch(spark, parts | {f"from-{highest + 1}": folder}, after=number)
    return count


def consumer_keys(spark: SparkSession, data_dir: str, table: WarehouseTable | None = None, load_date: str | None = None) -> DataFrame:
    """The lasting warehouse key of every consumer.

    Only consumers of ``load_date`` are added to the ``table``, or those of all load dates
    when None. Adding the dates one by one in order gives the same keys as all at once.
    """
    kept, rows = table or Warehouse.scratch(spark).table(CONSUMER_KEYS), read_table(spark, data_dir, PROFILES)
    add_consumer_keys(rows if load_date is None else rows.where(F.col("ins_dt") == F.lit(load_date).cast("date")), kept)
    return kept.read(spark)


# ------------------------------------------------------------ best record


def newest_value(value: Column) -> Column:
    """Aggregate: the value of the latest load date that has one (neither null nor empty), the smallest of several."""
    age = -F.unix_date("ins_dt")
    return F.min(F.when(value.cast("string") != F.lit(""), F.struct(age.alias("age"), value.alias("value"))))["value"]


def fullest_address() -> Column:
    """Aggregate: the address with the most fields, then the smallest one, missing fields last."""
    fields = ("state", "city", "street")
    known = sum(F.col(c).isNotNull().cast("int") for c in fields)
    order = [part for c in fields for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return F.min(F.struct((-known).alias("missing"), *order))


def best_records(profiles: DataFrame, addresses: DataFrame) -> DataFrame:
    """One record per consumer of the profile extracts or the flat address documents.

    Each profile field comes by itself from the latest extract that tells it, because
    extracts are often incomplete. State, city and street come from one document, so that
    they belong together. What no source knows is null.
    """
    told = profiles.groupBy(F.col("regis_cnsm_id").alias("cnsm_id")).agg(
        newest_value(F.col("regis_lty_id")).alias("lty_id"),
        newest_value(lenient_smallint("regis_cty_code")).alias("cty_code"),
        newest_value(lenient_date("regis_date")).alias("regis_date"),
        newest_value(upper_code("regis_channel")).alias("channel"),
        newest_value(upper_code("regis_gender")).alias("gender"),
        newest_value(upper_code("regis_city")).alias("regis_city"),
    )
    phone = phone_key("mobile_no")
    lives = addresses.groupBy(F.col("consumer_id").alias("cnsm_id")).agg(
        fullest_address().alias("best"), F.min(F.when(phone != F.lit(""), phone)).alias("phone")
    )
    return told.join(lives, "cnsm_id", "full").select(*told.columns, "best.state", "best.city", "best.street", "phone")


def consumer_master(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The best record of every consumer, published to the warehouse and read back."""
    table = (warehouse or Warehouse.scratch(spark)).table(CONSUMER_MASTER)
    addresses = flat_addresses(read_table(spark, data_dir, ADDRESS_DOCS))
    publish_table(best_records(read_table(spark, data_dir, PROFILES), addresses), table)
    return table.read(spark)


# ------------------------------------------------------------ reference SQL

CONSUMER_KEYS_SQL = """
SELECT cnsm_id, row_number() OVER (ORDER BY first_ins_dt, cnsm_id) AS consumer_key, first_ins_dt
FROM (SELECT regis_cnsm_id AS cnsm_id, min(ins_dt) AS first_ins_dt FROM profiles GROUP BY 1)
"""


def _newest_sql(value: str, name: str) -> str:
    return f"""{name} AS (
  SELECT regis_cnsm_id AS id, {value} AS {name},
         row_number() OVER (PARTITION BY regis_cnsm_id ORDER BY ins_dt DESC, {value}) AS place
  FROM profiles WHERE CAST({value} AS VARCHAR) <> '')"""


_TOLD = {
    "lty_id": "regis_lty_id",
    "cty_code": lenient_int_sql("regis_cty_code", "SMALLINT"),
    "regis_date": lenient_date_sql("regis_date"),
    "channel": "upper(trim(regis_channel))",
    "gender": "upper(trim(regis_gender))",
    "regis_city": "upper(trim(regis_city))",
}

CONSUMER_MASTER_SQL = f"""
WITH {", ".join(_newest_sql(value, name) for name, value in _TOLD.items())},
docs AS (SELECT consumer_id AS id, address.state AS state, address.city AS city, address.street AS street,
                regexp_replace(mobile_no, '[^0-9]', '', 'g') AS digits FROM address_docs),
lives AS (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY (state IS NULL)::INT + (city IS NULL)::INT + (street IS NULL)::INT,
                             state NULLS LAST, city NULLS LAST, street NULLS LAST) AS place
  FROM docs),
phones AS (SELECT id, min(right(digits, 10)) AS phone FROM docs WHERE digits <> '' GROUP BY 1),
ids AS (SELECT regis_cnsm_id AS id FROM profiles UNION SELECT consumer_id FROM address_docs)
SELECT ids.id AS cnsm_id, {", ".join(_TOLD)}, state, city, street, phone
FROM ids {" ".join(f"LEFT JOIN {name} ON {name}.id = ids.id AND {name}.place = 1" for name in _TOLD)}
LEFT JOIN lives ON lives.id = ids.id AND lives.place = 1 LEFT JOIN phones ON phones.id = ids.id
"""
