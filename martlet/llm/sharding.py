"""A reproducible shuffle of rows into shards, computed from each row's global number.

Rows are numbered 0..n-1 in the order of their keys. A keyed Feistel network
permutes the numbers; a result outside 0..n-1 is encrypted again until it falls
inside (cycle walking), which keeps the map one-to-one. The permuted number
``p`` gives shard ``p mod shards`` and slot ``p div shards``: shard sizes differ
by at most one row, slots have no gaps, and anyone who knows the key, the seed
and the row's number can compute where the row went.

The order does not depend on how files are split or how many partitions run.
Rows that are equal in every ordering column are interchangeable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.hashing import mix
from martlet.plans.tables import read_table
from martlet.session import ensure_checkpoint_dir

ROUNDS = 6


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Permute numbers of 0..n-1 among themselves.

    The two halves of the network are residues modulo ``side``, the smallest
    number whose square is at least ``n``, so hardly any number has to walk.
    """
    side = max(1, int(np.ceil(np.sqrt(n))))
    while side * side < n:
        side += 1
    keys = [int(k) for k in np.random.default_rng(seed).integers(1, 2**63, ROUNDS)]
    out = np.array(numbers, dtype=np.int64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = np.divmod(out[walking], side)
        for key in keys:
            left, right = right, (left + (mix(right.astype(np.uint64) + np.uint64(key)) % np.uint64(side)).astype(np.int64)) % side
        out[walking] = left * side + right
        walking = walking[out[walking] >= n]
    return out


def number_rows(df: DataFrame, keys: list[str], out: str) -> tuple[DataFrame, int]:
    """Number all rows 0..n-1 in the order of ``keys`` (nulls first); return them and n.

    The sorted rows are written to the checkpoint folder once, so that the
    numbers stay the same if a later task is run again. Only one count per
    partition reaches the driver.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # the last key spreads long runs of equal rows over several ranges
    spread = df.withColumn("_tie", F.monotonically_increasing_id())
    order = [*keys, "_tie"]
    placed = (
        spread.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("_tie")
        .withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    )
    part = F.shiftright("_at", 33)
    sizes = sorted((r[0], r[1]) for r in placed.groupBy(part).count().collect())
    starts, total = {}, 0
    for p, size in sizes:
        starts[p] = total
        total += size
    if not starts:
        return placed.withColumn(out, F.lit(0).cast("long")).drop("_at"), 0
    # an Arrow table goes to Spark as it is; a list would start Python workers on the executors
    offsets = df.sparkSession.createDataFrame(pa.table({"_part": list(starts), "_start": list(starts.values())}))
    numbered = placed.withColumn("_part", part.cast("long")).join(F.broadcast(offsets), "_part")
    within = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(out, F.col("_start") + within).drop("_at", "_part", "_start"), total


def assign_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; every input row comes back once.

    ``keys`` should identify a row. Null keys sort first. An empty table gives
    an empty result. Columns of the input named ``shard`` or ``slot`` are replaced.
    """
    numbered, n = number_rows(df.drop("shard", "slot"), keys, "_number")

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in batches:
            yield pd.Series(permute(numbers.to_numpy(), n, seed))

    placed = numbered.withColumn("_place", place("_number"))
    return placed.withColumns(
        {"shard": (F.col("_place") % shards).cast("int"), "slot": F.floor(F.col("_place") / shards).cast("long")}
    ).drop("_number", "_place")


def write_shards(df: DataFrame, keys: list[str], shards: int, path: str, seed: int = 0) -> None:
    """Write the shuffled rows as one folder of Parquet files per shard, in slot order."""
    placed = assign_shards(df, keys, shards, seed)
    parts = max(shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    placed.repartitionByRange(parts, "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document into one of 16 shards, with the size and checksum of its text.

    ``size`` is the text's UTF-8 length plus 1; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = assign_shards(docs, ["doc_id", "size", "text_crc32"], shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
