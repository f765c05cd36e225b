"""Readers for every feed kind the mart consumes.

Each reader returns a lazy DataFrame; nothing is collected to the driver except
the two bounds of a JDBC split column, which are a single row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Columns of the receipt drop and the consumer profile extract, as named in
# their file headers (lower case; headers are matched case-insensitively).
RECEIPT_COLUMNS = (
    "sblp_transaction_id",
    "loyalty_id",
    "products",
    "base_point_value",
    "mobile_uid",
    "mobile_os",
    "receipt_status",
    "msg_code",
)
PROFILE_COLUMNS = (
    "regis_cnsm_id",
    "regis_cty_code",
    "regis_id",
    "regis_lty_id",
    "regis_date",
    "regis_channel",
    "regis_gender",
    "regis_city",
    "child_id",
    "child_nb",
    "child_gender",
)

ADDRESS_DOCUMENT_SCHEMA = StructType(
    [
        StructField("consumer_id", StringType()),
        StructField(
            "address",
            StructType(
                [
                    StructField("state", StringType()),
                    StructField("city", StringType()),
                    StructField("street", StringType()),
                ]
            ),
        ),
        StructField("mobile_no", StringType()),
    ]
)


FLAT_ADDRESS_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("consumer_id", "state", "city", "street", "mobile_no")]
)


class EmptyInputError(ValueError):
    """A feed produced no rows where the job requires some."""


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


# ---------------------------------------------------------------- databases


def id_range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses that split a table into ``partitions`` ranges of ``column``.

    The first range also takes NULL keys and everything below ``lower``, the
    last everything from its start upward, so together the ranges hold every
    row exactly once whatever the real bounds are.
    """
    partitions = max(1, min(partitions, max(1, upper - lower + 1)))
    stride = (upper - lower + 1) / partitions
    return range_predicates(column, [lower + int(round(stride * i)) for i in range(1, partitions)])


def balanced_cuts(ids: DataFrame, column: str, partitions: int) -> list[int]:
    """Where to cut the ids so that each range holds about as many rows, however uneven the ids are."""
    shares = [i / partitions for i in range(1, partitions)]
    return sorted({int(cut) for cut in ids.approxQuantile(column, shares, 0.1 / partitions)}) if shares else []


def range_predicates(column: str, cuts: Sequence[int]) -> list[str]:
    """WHERE clauses of the ranges between ascending ``cuts``; together they hold every row exactly once."""
    if not cuts:
        return ["1 = 1"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    partitions: int = 8,
    lower: int | None = None,
    upper: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole database table, in parallel ranges of ``split_column``.

    When no bounds are given, a thousandth of the ids tells where to cut, so that
    uneven ids give even ranges; a table too small for that is cut evenly between its
    least and greatest id. Credentials and TLS settings travel in ``options`` and are
    never logged.
    """
    opts = dict(options or {})
    reader = spark.read.format("jdbc").option("url", url).options(**opts)
    if split_column is None:
        return reader.option("dbtable", table).load()
    if lower is None or upper is None:
        bounds = (
            spark.read.format("jdbc")
            .option("url", url)
            .options(**opts)
            .option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}")
            .load()
            .first()
        )
        if bounds is None or bounds["lo"] is None:
            return reader.option("dbtable", table).load()
        lower, upper = int(bounds["lo"]), int(bounds["hi"])
        some = read_jdbc_query(spark, url, f"SELECT {split_column} AS id FROM {table} WHERE MOD({split_column}, 1000) = 0", opts)
        cuts = balanced_cuts(some.select(F.col("id").cast("long")), "id", partitions)
        if len(cuts) == partitions - 1:
            return spark.read.jdbc(url, table, predicates=range_predicates(split_column, cuts), properties=opts)
    predicates = id_range_predicates(split_column, lower, upper, partitions)
    return spark.read.jdbc(url, table, predicates=predicates, properties=opts)


def read_jdbc_query(spark: SparkSession, url: str, query: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Read the result of a query run by the database, e.g. one member's rows."""
    return spark.read.format("jdbc").option("url", url).options(**dict(options or {})).option("query", query).load()


# ---------------------------------------------------------------- files


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str] | None,
    delimiter: str = "|",
) -> DataFrame:
    """Read delimited text with a header; every column is text, matched by name.

    Without ``columns`` all columns of the header are read, named in lower case.
    Header names are compared case-insensitively and surrounding spaces are
    ignored. A field wrapped in double quotes keeps any delimiter inside it,
    and ``""`` inside such a field stands for one quote. Missing columns or an
    empty delimiter are errors.
    """
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    raw = (
        spark.read.option("header", "true")
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    names = [c.strip().lower() for c in raw.columns]
    columns = names if columns is None else columns
    missing = [c for c in columns if c not in names]
    if missing:
        raise EmptyInputError(f"delimited input lacks columns {missing} (header {raw.columns})")
    renamed = raw.toDF(*names)
    return renamed.select(*[F.col(c).cast("string").alias(c) for c in columns])


def read_parquet_ranges(spark: SparkSession, path: str, split_column: str, partitions: int) -> DataFrame:
    """Read a Parquet table in ranges of ``split_column`` with about equally many rows."""
    rows = spark.read.parquet(path)
    ranges = [rows.where(p) for p in range_predicates(split_column, balanced_cuts(rows, split_column, partitions))]
    return reduce(DataFrame.unionAll, ranges)


def read_json_documents(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Read JSON Lines; a given schema skips the inference pass over the text."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


@dataclass(frozen=True)
class DocumentCollection:
    """A document collection: a connector format, or JSON Lines under ``root``.

    With ``fmt`` set (a document-store connector on the classpath) the
    collection is addressed by database and collection name. Without it the
    collection is the folder ``root/database/collection`` of JSON Lines files.
    """

    database: str
    collection: str
    fmt: str | None = None
    root: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def path(self) -> str:
        if self.root is None:
            raise ValueError("a file-backed collection needs a root folder")
        return f"{self.root.rstrip('/')}/{self.database}/{self.collection}"

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        if self.fmt:
            reader = spark.read.format(self.fmt).options(**dict(self.options))
            if schema is not None:
                reader = reader.schema(schema)
            return reader.option("database", self.database).option("collection", self.collection).load()
        return read_json_documents(spark, self.path, schema)

    def append(self, df: DataFrame) -> None:
        """Append documents without a key: running twice stores them twice."""
        if self.fmt:
            (
                df.write.format(self.fmt)
                .options(**dict(self.options))
                .mode("append")
                .option("database", self.database)
                .option("collection", self.collection)
                .save()
            )
        else:
            df.write.mode("append").json(self.path)


def read_staged(spark: SparkSession, staging_root: str, feed: str, load_date: str | None = None) -> DataFrame:
    """Read a staged feed; ``ins_dt`` comes back from the folder names as a DATE.

    A load date becomes a partition filter, so only that day's folder is read.
    """
    df = spark.read.parquet(f"{staging_root.rstrip('/')}/{feed}")
    if load_date is not None:
        df = df.where(F.col("ins_dt") == F.lit(load_date).cast("date"))
    return df
