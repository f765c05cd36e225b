"""Latest version per key: the row with the greatest ordering value.

Implemented as one aggregation: the maximum of a struct whose first field is
the ordering value. Partial aggregation collapses repeated copies of a key on
the map side, so a key delivered many times does not overload one task, and
no window has to hold a key's rows together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order``, columns in input order.

    When several different rows share the greatest ``order`` the greatest of
    them by column order wins, so the result is deterministic.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    best = df.groupBy(*keys).agg(F.max(F.struct(order, *others)).alias("_latest"))
    return best.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order, *others]]).select(*df.columns)
