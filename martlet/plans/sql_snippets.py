"""Small DuckDB SQL building blocks used by the reference SQL of the queries.

The reference SQL restates what a query returns in plain SQL, so tests can
compare the Spark job with an independent engine over the same tables.
"""

from __future__ import annotations


def lenient_int_sql(expr: str, type_name: str = "INTEGER") -> str:
    """The lenient integer reading rule in DuckDB SQL (truncating, never rounding)."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]*)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS {type_name}) "
        f"WHEN regexp_full_match({t}, '[+-]?[.][0-9]*') THEN CAST(0 AS {type_name}) END)"
    )


def item_count_sql(expr: str) -> str:
    return f"CAST(coalesce(len(string_split({expr}, ',')), -1) AS INTEGER)"


def txn_current_sql() -> str:
    """One txn_sync row per transaction id: the copy with the greatest load date."""
    return (
        "(SELECT DISTINCT t.* FROM txn_sync t JOIN "
        "(SELECT app_transaction_id, max(ins_dt) AS ins_dt FROM txn_sync GROUP BY 1) m "
        "USING (app_transaction_id, ins_dt))"
    )


def lenient_date_sql(expr: str) -> str:
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN TRY_CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END)"
    )
