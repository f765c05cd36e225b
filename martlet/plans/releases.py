"""Targets told by configuration, and releases of the whole mart.

A release holds the mart's tables of one load date. They are built beside the ones that
readers see and are published together, by one snapshot that names all of them. So
readers never find tables of different releases, a stopped release stays unseen, and
the release before can be brought back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martlet.plans.mart import (
    REGIS_DIM,
    REGIS_DIM_SQL,
    RETAIL_TXN_FACT_SQL,
    RTL_TXN_FCT,
    TARGETS,
    MartInputs,
    SqlTarget,
    build_target,
    holds_load_date,
    run_mart_load,
)
from martlet.plans.tables import DEFAULT_LOAD_DATE, Warehouse
from martlet.sources.snapshots import Snapshots

COUNTRY_ACTIVITY = SqlTarget(
    feeds=("profiles",),
    queries={
        "registered": f"SELECT DISTINCT cty_code, cnsm_id FROM {{{REGIS_DIM}}}",
        "bought": f"SELECT DISTINCT cnsm_id, txn_id FROM {{{RTL_TXN_FCT}}} WHERE cnsm_id IS NOT NULL",
    },
    sql="""
        WITH children AS (
          SELECT r.cty_code, count(DISTINCT p.child_id) AS n
          FROM {registered} r JOIN {profiles} p ON p.regis_cnsm_id = r.cnsm_id
          WHERE p.ins_dt = DATE(:load_date) GROUP BY r.cty_code),
        txns AS (
          SELECT r.cty_code, count(DISTINCT b.txn_id) AS n
          FROM {registered} r JOIN {bought} b ON b.cnsm_id = r.cnsm_id GROUP BY r.cty_code),
        consumers AS (SELECT cty_code, count(DISTINCT cnsm_id) AS n FROM {registered} GROUP BY cty_code)
        SELECT c.cty_code, c.n AS consumers, coalesce(k.n, 0L) AS children, coalesce(t.n, 0L) AS txns
        FROM consumers c LEFT JOIN children k ON k.cty_code <=> c.cty_code LEFT JOIN txns t ON t.cty_code <=> c.cty_code
    """,
)
SQL_TARGETS = {"country_activity": COUNTRY_ACTIVITY}


def sql_target_load(
    spark: SparkSession,
    data_dir: str,
    load_date: str = DEFAULT_LOAD_DATE,
    warehouse: Warehouse | None = None,
    target: str = "country_activity",
) -> DataFrame:
    """Load a configured target and read it back; a warehouse without that day's mart first receives it."""
    wh, inputs = warehouse or Warehouse.scratch(spark), MartInputs.from_tables(spark, data_dir)
    if not (holds_load_date(spark, wh.table(REGIS_DIM), load_date) and holds_load_date(spark, wh.table(RTL_TXN_FCT), load_date, "ins_ts")):
        run_mart_load(spark, inputs, wh, load_date)
    build_target(spark, target, inputs, wh, load_date, sql=SQL_TARGETS)
    return wh.table(target).read(spark)


def build_release(
    spark: SparkSession, inputs: MartInputs, root: str, load_date: str, targets: Sequence[str] = TARGETS, allow_empty: bool = False
) -> dict[str, str]:
    """Build the mart's tables of a load date where no reader looks; the folder of each."""
    warehouse = Warehouse(Snapshots(root).new_folder())
    for target in targets:
        build_target(spark, target, inputs, warehouse, load_date, allow_empty)
    return {target: folder for target in targets for folder in warehouse.table(target).snapshots.folders(spark).values()}


def publish_release(spark: SparkSession, inputs: MartInputs, root: str, load_date: str, allow_empty: bool = False) -> int:
    """Build all tables of a load date and publish them together; the release's number."""
    return Snapshots(root).switch(spark, build_release(spark, inputs, root, load_date, allow_empty=allow_empty))


def return_to_release(spark: SparkSession, root: str, number: int) -> None:
    """Let readers find the tables of an earlier release again."""
    Snapshots(root).switch(spark, Snapshots(root).folders(spark, number))


def released_table(spark: SparkSession, root: str, target: str) -> DataFrame:
    return spark.read.parquet(Snapshots(root).folders(spark)[target])


# ------------------------------------------------------------ reference SQL

_OF_CODE = "(SELECT cnsm_id FROM d WHERE d.cty_code IS NOT DISTINCT FROM k.cty_code)"

COUNTRY_ACTIVITY_SQL = f"""
WITH d AS ({REGIS_DIM_SQL}), f AS ({RETAIL_TXN_FACT_SQL}), k AS (SELECT DISTINCT cty_code FROM d)
SELECT k.cty_code, (SELECT count(DISTINCT cnsm_id) FROM {_OF_CODE}) AS consumers,
       (SELECT count(DISTINCT child_id) FROM profiles WHERE ins_dt = DATE '{DEFAULT_LOAD_DATE}' AND regis_cnsm_id IN {_OF_CODE}) AS children,
       (SELECT count(DISTINCT txn_id) FROM f WHERE cnsm_id IN {_OF_CODE}) AS txns
FROM k
"""
