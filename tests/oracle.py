"""Compare a Spark result with the same query stated in DuckDB SQL.

Rows are compared as multisets. Floating-point values are compared after
rounding, and columns holding random keys are left out of the comparison and
checked separately for distinctness.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(records, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def duck_records(data_dir: str, sql: str) -> tuple[list[str], list[dict]]:
    con = duck_connection(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, row)) for row in cur.fetchall()]


def assert_same_rows(spark_df, data_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> int:
    """Assert that ``spark_df`` and the DuckDB ``sql`` return the same rows; return the count."""
    names, duck = duck_records(data_dir, sql)
    spark_cols = spark_df.columns
    assert [c.lower() for c in names] == [c.lower() for c in spark_cols], (names, spark_cols)
    rows = [r.asDict(recursive=True) for r in spark_df.collect()]
    for col in ignore:
        keys = [r[col] for r in rows]
        assert len(set(keys)) == len(keys), f"{col} is not distinct"
        assert all(k is not None for k in keys)
    cols = [c for c in spark_cols if c not in ignore]
    duck_cols = [n for n in names if n not in ignore]
    left = _rows(rows, cols)
    right = Counter(tuple(_norm(r[c]) for c in duck_cols) for r in duck)
    if left != right:
        only_spark = list((left - right).items())[:5]
        only_duck = list((right - left).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(left.values())} duck {sum(right.values())}\n"
            f"only in spark: {only_spark}\nonly in duck: {only_duck}"
        )
    return sum(left.values())
