"""Column expressions shared by the mart jobs."""

from martlet.functions.scalars import (
    clean_items,
    date_from_file_name,
    item_count,
    lenient_bigint,
    lenient_date,
    lenient_int,
    lenient_smallint,
    lower_code,
    month_start,
    phone_key,
    split_items,
    surrogate_key,
    upper_code,
)

__all__ = [
    "clean_items",
    "date_from_file_name",
    "item_count",
    "lenient_bigint",
    "lenient_date",
    "lenient_int",
    "lenient_smallint",
    "lower_code",
    "month_start",
    "phone_key",
    "split_items",
    "surrogate_key",
    "upper_code",
]
