"""Column expressions used across the mart.

Every function here returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; none of them needs a Python UDF. Results do not
depend on the session's ANSI setting: conversions use ``try_cast`` and
``try_to_date`` after an explicit shape check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text shapes accepted by the lenient integer reader, after trimming spaces.
WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?\z"
FRACTION_ONLY_TEXT = r"^[+-]?\.[0-9]*\z"
LEADING_WHOLE_PART = r"^([+-]?[0-9]+)"

# Registration date layouts read by ``lenient_date``: ISO and day/month/year.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY_DATE_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"

# The yyyymmdd stamp at the end of a drop file name, before its extension.
FILE_DATE_STAMP = r"([0-9]{8})(\.[A-Za-z0-9]+)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: ColumnOrName, type_name: str = "int") -> Column:
    """Read text as an integer the way a non-ANSI cast does.

    After trimming spaces, ``[+-]digits`` optionally followed by ``.`` and
    digits gives its whole part (fractions truncate toward zero), and
    ``[+-].digits`` or ``.`` gives 0. Anything else, empty text, NULL, or a
    value out of range for ``type_name`` gives NULL.
    """
    text = F.trim(_col(c).cast("string"))
    whole = (
        F.when(text.rlike(WHOLE_NUMBER_TEXT), F.regexp_extract(text, LEADING_WHOLE_PART, 1))
        .when(text.rlike(FRACTION_ONLY_TEXT), F.lit("0"))
    )
    return whole.try_cast(type_name)


def lenient_smallint(c: ColumnOrName) -> Column:
    return lenient_int(c, "smallint")


def lenient_bigint(c: ColumnOrName) -> Column:
    return lenient_int(c, "bigint")


def item_count(c: ColumnOrName) -> Column:
    """Number of ``,``-separated parts of a list, empty parts counted; NULL gives -1."""
    return F.coalesce(F.size(F.split(_col(c), ",", -1)), F.lit(-1)).cast("int")


def split_items(c: ColumnOrName) -> Column:
    """The ``,``-separated parts of a list, empty and trailing parts kept."""
    return F.split(_col(c), ",", -1)


def clean_items(c: ColumnOrName) -> Column:
    """Parts of a product list trimmed of spaces, with empty parts dropped."""
    return F.filter(F.transform(split_items(c), lambda x: F.trim(x)), lambda x: x != F.lit(""))


def upper_code(c: ColumnOrName) -> Column:
    """A code trimmed of leading and trailing spaces and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def lower_code(c: ColumnOrName) -> Column:
    """A code trimmed of leading and trailing spaces and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def phone_key(c: ColumnOrName) -> Column:
    """Digits of a phone number, the last ten when there are at least ten."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10)).otherwise(digits)


def lenient_date(c: ColumnOrName) -> Column:
    """Read ``YYYY-MM-DD`` or ``DD/MM/YYYY`` text, after trimming, as a calendar date.

    Text of any other shape, or naming no real day, gives NULL.
    """
    text = F.trim(_col(c))
    return (
        F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(DMY_DATE_TEXT), F.try_to_date(text, "dd/MM/yyyy"))
    )


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def date_from_file_name(c: ColumnOrName) -> Column:
    """The load date stamped as yyyymmdd at the end of a file name."""
    stamp = F.regexp_extract(_col(c), FILE_DATE_STAMP, 1)
    return F.when(stamp != F.lit(""), F.try_to_date(stamp, "yyyyMMdd"))


def surrogate_key() -> Column:
    """A random UUID string, evaluated per row on the JVM."""
    return F.expr("uuid()")
