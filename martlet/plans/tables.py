"""Access to the landed feed tables and to the warehouse.

A data folder holds one Parquet table per feed, each carrying its load date in
``ins_dt``: ``txn_sync`` (transactions), ``receipts``, ``profiles`` and
``address_docs``, plus ``drop_lines`` with the raw lines of drop files.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martlet.session import scratch_path
from martlet.sources.readers import read_jdbc_query
from martlet.sources.writers import WarehouseTable

TRANSACTIONS = "txn_sync"
RECEIPTS = "receipts"
PROFILES = "profiles"
ADDRESS_DOCS = "address_docs"
DROP_LINES = "drop_lines"

# Load date used when a job is given none: the day the mart was last built.
DEFAULT_LOAD_DATE = "2024-03-01"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Warehouse:
    """The warehouse's tables: Parquet folders under ``root``, except those given in ``tables``.

    ``tables`` maps a target's name to its own ``WarehouseTable``, for example one in a database.
    """

    root: str
    tables: Mapping[str, WarehouseTable] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        return cls(scratch_path(spark, "warehouse"))

    def table(self, name: str) -> WarehouseTable:
        return self.tables.get(name) or WarehouseTable(name=name, path=f"{self.root.rstrip('/')}/{name}")

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """The result of ``sql``, which names warehouse tables in braces: ``SELECT * FROM {regis_dim}``.

        If all of them lie in one database, it runs the query itself.
        """
        named = {name: self.table(name) for name in re.findall(r"\{(\w+)\}", sql)}
        urls = {table.url for table in named.values()}
        if len(urls) == 1 and None not in urls:
            first = next(iter(named.values()))
            return read_jdbc_query(spark, first.url, sql.format(**{name: table.name for name, table in named.items()}), first.options)
        return spark.sql(sql, **{name: table.read(spark) for name, table in named.items()})
