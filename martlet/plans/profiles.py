"""Queries over consumer profiles and address documents.

Includes registration reporting, code checks, change detection between
extracts, the registration history (validity-dated versions), the current
child table, consumer contact and summary rows, and households.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlet.functions import lenient_date, lenient_int, lenient_smallint, month_start, upper_code
from martlet.operators.latest import latest_per_key
from martlet.plans.mart import all_dates_fact_rows, typed_registrations
from martlet.plans.sql_snippets import lenient_date_sql, lenient_int_sql
from martlet.plans.tables import ADDRESS_DOCS, DEFAULT_LOAD_DATE, PROFILES, read_table
from martlet.sources.readers import PROFILE_COLUMNS
from martlet.sources.writers import Merge, WarehouseTable, merge_feed

ATTRIBUTE_COLUMNS = PROFILE_COLUMNS[1:]


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROFILES)


def flat_addresses(docs: DataFrame) -> DataFrame:
    """Lift the nested address fields to the top level; one flat document per input document."""
    return docs.select(
        "consumer_id",
        F.col("address.state").alias("state"),
        F.col("address.city").alias("city"),
        F.col("address.street").alias("street"),
        "mobile_no",
    )


def latest_extract_rows(profiles: DataFrame) -> DataFrame:
    """Each consumer's rows from its greatest load date."""
    last = profiles.groupBy("regis_cnsm_id").agg(F.max("ins_dt").alias("_last"))
    return profiles.join(
        last, (profiles.regis_cnsm_id == last.regis_cnsm_id) & (profiles.ins_dt == last._last), "left_semi"
    )


def registrations_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers per normalised channel and country code, from each consumer's latest extract."""
    rows = latest_extract_rows(_profiles(spark, data_dir))
    return rows.groupBy(
        upper_code("regis_channel").alias("channel"), lenient_smallint("regis_cty_code").alias("cty_code")
    ).agg(F.countDistinct("regis_cnsm_id").alias("consumers"))


def registrations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers per month of registration, the date text read leniently."""
    return (
        _profiles(spark, data_dir)
        .groupBy(month_start(lenient_date("regis_date")).alias("reg_month"))
        .agg(F.countDistinct("regis_cnsm_id").alias("consumers"))
    )


def shared_loyalty_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyalty ids held by several consumers in one day's extract, with those consumers."""
    rows = _profiles(spark, data_dir).where(F.col("regis_lty_id").isNotNull())
    holders = rows.select("ins_dt", "regis_lty_id", "regis_cnsm_id").distinct()
    per = holders.groupBy("ins_dt", "regis_lty_id").agg(
        F.count(F.lit(1)).alias("consumers"), F.array_sort(F.collect_list("regis_cnsm_id")).alias("consumer_ids")
    )
    return per.where(F.col("consumers") > 1)


def profile_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows whose country code or registration number cannot be read as a number."""
    rows = _profiles(spark, data_dir)
    checks = [("regis_cty_code", lenient_smallint("regis_cty_code")), ("regis_id", lenient_int("regis_id"))]
    failing = None
    for name, value in checks:
        part = rows.where(F.col(name).isNotNull() & value.isNull()).select(
            "regis_cnsm_id", "ins_dt", F.lit(name).alias("field"), F.col(name).alias("raw_value")
        )
        failing = part if failing is None else failing.unionByName(part)
    return failing.groupBy("regis_cnsm_id", "ins_dt", "field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))


def _value_sets(profiles: DataFrame, columns) -> DataFrame:
    """Per consumer and load date, the sorted set of distinct raw values of each column (NULL included)."""
    aggs = [F.array_sort(F.collect_set(F.struct(F.col(c).alias("v")))).alias(c) for c in columns]
    return profiles.groupBy("regis_cnsm_id", "ins_dt").agg(*aggs)


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which profile columns changed between a consumer's consecutive extracts."""
    sets = _value_sets(_profiles(spark, data_dir), ATTRIBUTE_COLUMNS)
    w = Window.partitionBy("regis_cnsm_id").orderBy("ins_dt")
    prev = sets.select(
        "regis_cnsm_id",
        "ins_dt",
        F.lag("ins_dt").over(w).alias("prev_ins_dt"),
        *[F.col(c).alias(f"_cur_{c}") for c in ATTRIBUTE_COLUMNS],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in ATTRIBUTE_COLUMNS],
    ).where(F.col("prev_ins_dt").isNotNull())
    names = F.array(
        *[F.when(F.col(f"_cur_{c}") != F.col(f"_prev_{c}"), F.lit(c)) for c in sorted(ATTRIBUTE_COLUMNS)]
    )
    changed = prev.select("regis_cnsm_id", "prev_ins_dt", "ins_dt", F.array_compact(names).alias("changed"))
    return changed.where(F.size("changed") > 0)


CONSUMER_BUCKETS = 64  # of tables kept by consumer; a day's merge rewrites those with arrivals
HISTORY_TUPLE = ("cty_code", "regis_id", "lty_id", "regis_date", "regis_channel", "regis_gender", "regis_city")


def registration_history(profiles: DataFrame) -> DataFrame:
    """Validity-dated versions of each consumer's registration attributes.

    A version starts on the consumer's first load date and whenever the set of
    distinct attribute tuples differs from the one of its previous load date.
    """
    return versions_of(typed_registrations(profiles))


def versions_of(typed: DataFrame) -> DataFrame:
    """The versions told by registration tuples with their load dates."""
    sets = typed.groupBy("cnsm_id", "ins_dt").agg(
        F.array_sort(F.collect_set(F.struct(*HISTORY_TUPLE))).alias("s")
    )
    w = Window.partitionBy("cnsm_id").orderBy("ins_dt")
    starts = sets.withColumn("_prev", F.lag("s").over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("s"))
    )
    versions = starts.select(
        "cnsm_id", "s", F.col("ins_dt").alias("valid_from"), F.lead("ins_dt").over(w).alias("valid_to")
    )
    exploded = versions.select("cnsm_id", "valid_from", "valid_to", F.explode("s").alias("t"))
    return exploded.select(
        "cnsm_id",
        *[F.col(f"t.{c}").alias(c) for c in HISTORY_TUPLE],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def merge_registrations(history: DataFrame, extracts: DataFrame) -> DataFrame:
    """Merge newly arrived extracts into the registration history.

    Dates are merged in order; merging a date again changes nothing. A consumer's
    newest version is compared with what arrives: extracts older than that version
    are already in the history, and equal ones start no new version.
    """
    current = history.where("is_current").withColumnRenamed("valid_from", "ins_dt").drop("valid_to", "is_current")
    started = current.groupBy(F.col("cnsm_id").alias("_cnsm")).agg(F.max("ins_dt").alias("_start"))
    typed = typed_registrations(extracts)
    same = F.col("cnsm_id").eqNullSafe(F.col("_cnsm"))
    later = typed.join(started, same, "left").where(F.col("_start").isNull() | (F.col("ins_dt") > F.col("_start")))
    newest = versions_of(current.unionByName(later.select(current.columns)))
    return history.where("NOT is_current").unionByName(newest.select(history.columns))


def _consumer_bucket(column: str):
    return lambda: F.pmod(F.xxhash64(column), F.lit(CONSUMER_BUCKETS))


HISTORY_MERGE = Merge(registration_history, merge_registrations, _consumer_bucket("regis_cnsm_id"), _consumer_bucket("cnsm_id"))


def regis_dim_history(
    spark: SparkSession, data_dir: str, table: WarehouseTable | None = None, load_date: str | None = None
) -> DataFrame:
    """Registration history with validity dates.

    With a ``table``, the extract of ``load_date`` (of every date when None) is merged
    into the history it holds. Without one, the history is built from every extract.
    """
    return merge_feed(_profiles(spark, data_dir), table, load_date, HISTORY_MERGE)


def current_children(profiles: DataFrame) -> DataFrame:
    """One row per (consumer, child id): values of its latest load date.

    Several different rows of that date are resolved by the greatest
    (child number, child gender, country code), NULL lowest, so the result
    does not depend on the order dates were merged in.
    """
    rows = profiles.where(F.col("child_id").isNotNull())
    best = rows.groupBy("regis_cnsm_id", "child_id").agg(
        F.max(F.struct("ins_dt", "child_nb", "child_gender", "regis_cty_code")).alias("b")
    )
    return best.select(
        "regis_cnsm_id",
        "child_id",
        F.col("b.regis_cty_code").alias("regis_cty_code"),
        F.col("b.child_nb").alias("child_nb"),
        F.col("b.child_gender").alias("child_gender"),
        F.col("b.ins_dt").alias("last_ins_dt"),
    )


def merge_children(current: DataFrame, day_rows: DataFrame) -> DataFrame:
    """Upsert one day's consumer-child rows into the current child table."""
    incoming = current_children(day_rows)
    both = current.unionByName(incoming)
    best = both.groupBy("regis_cnsm_id", "child_id").agg(
        F.max(F.struct("last_ins_dt", "child_nb", "child_gender", "regis_cty_code")).alias("b")
    )
    return best.select(
        "regis_cnsm_id",
        "child_id",
        F.col("b.regis_cty_code").alias("regis_cty_code"),
        F.col("b.child_nb").alias("child_nb"),
        F.col("b.child_gender").alias("child_gender"),
        F.col("b.last_ins_dt").alias("last_ins_dt"),
    )


CHILDREN_MERGE = Merge(current_children, merge_children, _consumer_bucket("regis_cnsm_id"), _consumer_bucket("regis_cnsm_id"))


def child_dim_upsert(
    spark: SparkSession, data_dir: str, table: WarehouseTable | None = None, load_date: str | None = None
) -> DataFrame:
    """The current child table.

    With a ``table``, the extract of ``load_date`` (of every date when None) is merged
    into what the table holds. Without one, the result is that of merging every extract.
    """
    return merge_feed(_profiles(spark, data_dir), table, load_date, CHILDREN_MERGE)


def consumer_contact(spark: SparkSession, data_dir: str, load_date: str = DEFAULT_LOAD_DATE) -> DataFrame:
    """The day's registered consumers with their address documents (NULL when none)."""
    profiles = _profiles(spark, data_dir).where(F.col("ins_dt") == F.lit(load_date).cast("date"))
    dim = typed_registrations(profiles).select("cnsm_id", "lty_id", "regis_city")
    docs = flat_addresses(read_table(spark, data_dir, ADDRESS_DOCS))
    joined = dim.join(docs, dim.cnsm_id == docs.consumer_id, "left").drop("consumer_id")
    return joined.select("cnsm_id", "lty_id", "regis_city", "state", "city", "street", "mobile_no").distinct()


def address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumers with two or more different address documents."""
    docs = flat_addresses(read_table(spark, data_dir, ADDRESS_DOCS))
    per = docs.groupBy("consumer_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.countDistinct(F.struct("state", "city", "street", "mobile_no")).alias("versions"),
    )
    return per.where(F.col("versions") >= 2)


def consumer_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per consumer: latest extract's children and cards, addresses and fact activity."""
    latest = latest_extract_rows(_profiles(spark, data_dir))
    base = latest.groupBy("regis_cnsm_id").agg(
        F.max("ins_dt").alias("last_ins_dt"),
        F.countDistinct("child_id").alias("children"),
        F.countDistinct("regis_lty_id").alias("loyalty_ids"),
    )
    docs = flat_addresses(read_table(spark, data_dir, ADDRESS_DOCS)).distinct()
    addresses = docs.groupBy(F.col("consumer_id").alias("regis_cnsm_id")).agg(F.count(F.lit(1)).alias("addresses"))
    fact = all_dates_fact_rows(spark, data_dir).where(F.col("cnsm_id").isNotNull())
    pairs = fact.select("cnsm_id", "txn_id", "ins_ts", "txn_gross_mny_lcl_ccy").distinct()
    activity = pairs.groupBy(F.col("cnsm_id").alias("regis_cnsm_id")).agg(
        F.countDistinct("txn_id").alias("fact_txns"), F.sum("txn_gross_mny_lcl_ccy").alias("fact_value")
    )
    out = base.join(addresses, "regis_cnsm_id", "left").join(activity, "regis_cnsm_id", "left")
    return out.select(
        "regis_cnsm_id",
        "last_ins_dt",
        "children",
        "loyalty_ids",
        F.coalesce("addresses", F.lit(0)).alias("addresses"),
        F.coalesce("fact_txns", F.lit(0)).alias("fact_txns"),
        F.coalesce("fact_value", F.lit(0.0)).alias("fact_value"),
    )


def registration_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active consumers per registration-month cohort and activity month."""
    cohorts = (
        _profiles(spark, data_dir)
        .select("regis_cnsm_id", month_start(lenient_date("regis_date")).alias("m"))
        .where(F.col("m").isNotNull())
        .groupBy(F.col("regis_cnsm_id").alias("cnsm_id"))
        .agg(F.min("m").alias("cohort"))
    )
    fact = all_dates_fact_rows(spark, data_dir).where(F.col("cnsm_id").isNotNull() & F.col("txn_dt_key").isNotNull())
    active = fact.select("cnsm_id", month_start("txn_dt_key").alias("activity_month")).distinct()
    return (
        active.join(cohorts, "cnsm_id")
        .groupBy("cohort", "activity_month")
        .agg(F.countDistinct("cnsm_id").alias("active_consumers"))
    )


def consumer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly distinct transactions and money per registered consumer, from the fact of every date."""
    fact = all_dates_fact_rows(spark, data_dir).where(F.col("cnsm_id").isNotNull() & F.col("txn_dt_key").isNotNull())
    latest = latest_per_key(
        fact.select("cnsm_id", "txn_id", "ins_ts", "txn_dt_key", "txn_gross_mny_lcl_ccy"), ["cnsm_id", "txn_id"], "ins_ts"
    )
    return latest.groupBy("cnsm_id", month_start("txn_dt_key").alias("month")).agg(
        F.countDistinct("txn_id").alias("txns"), F.sum("txn_gross_mny_lcl_ccy").alias("retail_value")
    )


# ------------------------------------------------------------ reference SQL

_CTY = lenient_int_sql("regis_cty_code", "SMALLINT")
_RID = lenient_int_sql("regis_id", "INTEGER")
_MONTH = f"date_trunc('month', {lenient_date_sql('regis_date')})"
_LATEST = (
    "(SELECT p.* FROM profiles p JOIN (SELECT regis_cnsm_id, max(ins_dt) AS m FROM profiles GROUP BY 1) l "
    "ON p.regis_cnsm_id = l.regis_cnsm_id AND p.ins_dt = l.m)"
)

REGISTRATIONS_BY_CHANNEL_SQL = f"""
SELECT upper(trim(regis_channel)) AS channel, {_CTY} AS cty_code, count(DISTINCT regis_cnsm_id) AS consumers
FROM {_LATEST} GROUP BY 1, 2
"""

REGISTRATIONS_BY_MONTH_SQL = f"""
SELECT CAST({_MONTH} AS DATE) AS reg_month, count(DISTINCT regis_cnsm_id) AS consumers FROM profiles GROUP BY 1
"""

SHARED_LOYALTY_IDS_SQL = """
SELECT ins_dt, regis_lty_id, count(DISTINCT regis_cnsm_id) AS consumers,
       list_sort(list(DISTINCT regis_cnsm_id)) AS consumer_ids
FROM profiles WHERE regis_lty_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT regis_cnsm_id) > 1
"""

PROFILE_CODE_CHECK_SQL = f"""
SELECT regis_cnsm_id, ins_dt, field, raw_value, count(*) AS rows FROM (
  SELECT regis_cnsm_id, ins_dt, 'regis_cty_code' AS field, regis_cty_code AS raw_value FROM profiles
  WHERE regis_cty_code IS NOT NULL AND {_CTY} IS NULL
  UNION ALL
  SELECT regis_cnsm_id, ins_dt, 'regis_id', regis_id FROM profiles WHERE regis_id IS NOT NULL AND {_RID} IS NULL)
GROUP BY 1, 2, 3, 4
"""

CHILD_DIM_UPSERT_SQL = """
SELECT regis_cnsm_id, child_id, regis_cty_code, child_nb, child_gender, ins_dt AS last_ins_dt
FROM (SELECT *, row_number() OVER (PARTITION BY regis_cnsm_id, child_id
                                   ORDER BY ins_dt DESC, child_nb DESC NULLS LAST, child_gender DESC NULLS LAST,
                                            regis_cty_code DESC NULLS LAST) AS rn
      FROM profiles WHERE child_id IS NOT NULL)
WHERE rn = 1
"""

CONSUMER_CONTACT_SQL = f"""
SELECT DISTINCT d.cnsm_id, d.lty_id, d.regis_city, a.address.state AS state, a.address.city AS city,
       a.address.street AS street, a.mobile_no
FROM (SELECT DISTINCT regis_cnsm_id AS cnsm_id, regis_lty_id AS lty_id, regis_city FROM profiles
      WHERE ins_dt = DATE '{DEFAULT_LOAD_DATE}') d
LEFT JOIN address_docs a ON a.consumer_id = d.cnsm_id
"""

ADDRESS_CONFLICTS_SQL = """
SELECT consumer_id, count(*) AS documents,
       count(DISTINCT (address.state, address.city, address.street, mobile_no)) AS versions
FROM address_docs GROUP BY 1 HAVING count(DISTINCT (address.state, address.city, address.street, mobile_no)) >= 2
"""
