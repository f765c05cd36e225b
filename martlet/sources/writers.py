"""Sinks: the date-partitioned staging area and the warehouse tables.

Staging writes replace only the partitions present in the written rows
(dynamic partition overwrite), so a rerun for one load date is repeatable and
keeps every other date. A warehouse table is replaced in two steps: the result is
written beside the old table, its row count is checked there, and only then does the
table switch to it. Random keys are therefore generated exactly once, and a refused
empty result or a run that stops leaves the table untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.session import list_dir_names, path_exists, remove_own_path, rows_stay_grouped, scratch_path
from martlet.sources.readers import EmptyInputError, read_jdbc_query
from martlet.sources.snapshots import Snapshots


def write_staged(df: DataFrame, staging_root: str, feed: str, partition_column: str = "ins_dt") -> None:
    """Write a feed as Parquet partitioned by load date, replacing only its dates."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(f"{staging_root.rstrip('/')}/{feed}")
    )


COMPRESSION = "zstd"  # tables are written once and kept; random keys take half the room of Spark's default
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # the folder name of rows without a partition value


def in_slices(rows: DataFrame, day: str, ident: str | Column, days: int) -> DataFrame:
    """Bring rows together by load date, in slices by ``ident`` (``_slice``), so that joins on both need not move them again.

    ``days`` is the number of load dates; the fewer there are, the more slices each gets.
    """
    slices = max(1, 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // max(1, days))
    return rows.withColumn("_slice", F.pmod(F.hash(ident), F.lit(slices))).repartition(day, "_slice")


def write_grouped(rows: DataFrame, path: str, columns: str | Sequence[str], whole: bool = False) -> None:
    """Write rows that lie together by partition (see ``in_slices``).

    Partitions without rows stay as they are, unless the ``whole`` table is replaced, which then ends with ``_SUCCESS``.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static" if whole else "dynamic").option("compression", COMPRESSION)
    with rows_stay_grouped(rows.sparkSession):
        writer.partitionBy(*([columns] if isinstance(columns, str) else columns)).parquet(path)


def replace_partitions(df: DataFrame, path: str, columns: str | Sequence[str], values: Sequence, grouped: bool = False) -> None:
    """Make the partitions ``values`` of a Parquet table hold exactly the rows of ``df``.

    All other partitions stay. A value that has no rows in ``df`` loses the rows
    it had before. ``values`` is a short list, such as the load dates of a run; with
    several ``columns`` it holds tuples. Rows are grouped by partition before the write,
    so that a date gets a few large files, and a large date is still written by several tasks;
    ``grouped`` tells that they already are.
    """
    spark, columns = df.sparkSession, [columns] if isinstance(columns, str) else list(columns)
    named = [value if isinstance(value, tuple) else (value,) for value in values]
    folders = [f"{path}/" + "/".join(f"{c}={NO_VALUE if v is None else v}" for c, v in zip(columns, value)) for value in named]
    before = {folder: files for folder in folders if (files := list_dir_names(spark, folder))}
    rows = df if grouped else df.hint("rebalance", *columns)
    write_grouped(rows, path, columns)
    others = StructType([f for f in df.schema if f.name not in columns])
    for folder, files in before.items():
        if list_dir_names(spark, folder) == files:  # a replaced partition has new file names
            spark.createDataFrame([], others).write.mode("overwrite").parquet(folder)


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse target: a JDBC table, or a Parquet table folder.

    With ``url`` set the table is written and read through JDBC (any database
    whose driver is on the classpath). Otherwise ``path`` names a folder with the
    table's snapshots, which is how the mart runs on a lake without a database; a
    folder of plain Parquet files can be read too, until the table is next written.
    """

    name: str
    path: str | None = None
    url: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def snapshots(self) -> Snapshots:
        if self.path is None:
            raise ValueError(f"warehouse table {self.name} has neither a url nor a path")
        return Snapshots(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.url:
            return spark.read.format("jdbc").option("url", self.url).options(**dict(self.options)).option("dbtable", self.name).load()
        return spark.read.parquet(*(self.snapshots.folders(spark).values() or [self.path]))

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """The result of ``sql``, which names the table as ``{table}``; a database runs it itself."""
        if self.url:
            return read_jdbc_query(spark, self.url, sql.replace("{table}", self.name), self.options)
        return spark.sql(sql, table=self.read(spark))

    def exists(self, spark: SparkSession) -> bool:
        """Whether the table was ever fully written."""
        if self.url:
            schema, _, name = self.name.lower().rpartition(".")
            where = f"lower(table_name) = '{name}'" + (f" AND lower(table_schema) = '{schema}'" if schema else "")
            found = f"SELECT count(*) AS n FROM information_schema.tables WHERE {where}"
            return read_jdbc_query(spark, self.url, found, self.options).first()[0] > 0
        return bool(self.snapshots.numbers(spark)) or path_exists(spark, f"{self.path}/_SUCCESS")


def publish_table(df: DataFrame, table: WarehouseTable, allow_empty: bool = False) -> int:
    """Replace a warehouse table with ``df`` and return its row count.

    The rows are written once before anything is published, so keys drawn at random
    while computing them are fixed. An empty result is refused unless ``allow_empty``;
    the table is then left as it was.
    """
    spark = df.sparkSession
    incoming = scratch_path(spark, f"incoming-{table.name.replace('.', '_')}") if table.url else table.snapshots.new_folder()
    published = False
    try:
        df.write.parquet(incoming)
        rows = spark.read.parquet(incoming).count()
        if rows == 0 and not allow_empty:
            raise EmptyInputError(f"refusing to replace {table.name} with an empty result")
        if table.url:
            staged = spark.read.parquet(incoming).write.format("jdbc").option("url", table.url)
            staged.options(**dict(table.options)).option("dbtable", table.name).mode("overwrite").save()
        else:
            table.snapshots.switch(spark, {WHOLE: incoming})
            published = True
        return rows
    finally:
        if not published:
            remove_own_path(spark, incoming)


def replace_parts(rows: DataFrame, column: str, table: WarehouseTable, kept: Mapping[str, str], grouped: bool = False) -> None:
    """Let a table consist of ``rows``, one part for each value of ``column``, and of its earlier parts in ``kept``.

    Rows are first grouped by part, unless they are ``grouped`` already.
    """
    spark, target = rows.sparkSession, table.snapshots.new_folder()
    write_grouped(rows if grouped else rows.hint("rebalance", column), target, column, whole=True)
    written = {name.partition("=")[2]: f"{target}/{name}" for name in list_dir_names(spark, target) if name.startswith(f"{column}=")}
    folders = dict(kept) | written
    if not folders:  # a table without rows still has columns
        rows.drop(column).limit(0).write.parquet(f"{target}/none")
        folders = {WHOLE: f"{target}/none"}
    table.snapshots.switch(spark, folders)


WHOLE = "whole"  # the part of a table that was not written in buckets


@dataclass(frozen=True)
class Merge:
    """How a feed is merged into a kept table.

    ``build`` makes the table from feed rows alone, ``merge`` adds feed rows to table
    rows. Both work within buckets of the key, which ``feed_bucket`` and
    ``table_bucket`` tell for a row of the feed and of the table.
    """

    build: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    feed_bucket: Callable[[], Column]
    table_bucket: Callable[[], Column]


def merge_feed(feed: DataFrame, table: WarehouseTable | None, load_date: str | None, how: Merge) -> DataFrame:
    """Merge a feed's rows of one load date (all when None) into a kept table and return the table.

    Only buckets that have rows in the feed are read and written; the others stay as
    they are. Without a table nothing is kept. A database table is replaced wholly.
    """
    rows = feed if load_date is None else feed.where(F.col("ins_dt") == F.lit(load_date).cast("date"))
    if table is None:
        return how.build(rows)
    spark = feed.sparkSession
    if table.url:
        publish_table(how.merge(table.read(spark), rows) if table.exists(spark) else how.build(rows), table, allow_empty=True)
        return table.read(spark)
    present = table.snapshots.folders(spark) or ({WHOLE: table.path} if table.exists(spark) else {})
    touched = {str(r[0]) for r in rows.select(how.feed_bucket()).distinct().collect()} | {WHOLE}
    old = [folder for bucket, folder in present.items() if bucket in touched]
    merged = how.merge(spark.read.parquet(*old), rows) if old else how.build(rows)
    kept = {b: f for b, f in present.items() if b not in touched}
    replace_parts(merged.withColumn("bucket", how.table_bucket()), "bucket", table, kept)
    return table.read(spark)
