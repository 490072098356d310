"""Parsers for the text values delivered by the sources.

Every parser is total: malformed input gives null rather than an error,
so ANSI mode can stay on while dirty rows are flagged and kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuellake.functions.text import col_of

DECIMAL_TYPE = "decimal(20,3)"

# Brazilian number forms: dot-grouped thousands with a decimal comma
# (1.234,5) or a bare decimal comma (5,49).
_COMMA_DECIMAL = r"^[+-]?([0-9]{1,3}(\.[0-9]{3})+|[0-9]+),[0-9]+$"
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_decimal(c: str | Column) -> Column:
    """Decimal(20,3) from text, rounded half up; blank or unreadable is null.

    ``1.234,56`` and ``5,49`` read the comma as the decimal point; any
    other text must be a plain decimal such as ``5.49`` or ``-120``.
    """
    t = F.trim(col_of(c))
    brazilian = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return (
        F.when(t == "", F.lit(None).cast(DECIMAL_TYPE))
        .when(t.rlike(_COMMA_DECIMAL), brazilian.try_cast(DECIMAL_TYPE))
        .when(t.rlike(_PLAIN_DECIMAL), t.try_cast(DECIMAL_TYPE))
    )


def parse_date(c: str | Column) -> Column:
    """Date from exactly ``dd/MM/yyyy`` or ``yyyy-MM-dd``; impossible days are null."""
    x = col_of(c)
    return (
        F.when(x.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(x, "dd/MM/yyyy"))
        .when(x.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(x, "yyyy-MM-dd"))
        .otherwise(F.lit(None).cast("date"))
    )


def parse_month(c: str | Column) -> Column:
    """First day of the month for exactly ``yyyy/MM`` with month 01-12, else null."""
    x = col_of(c)
    return F.when(
        x.rlike(r"^[0-9]{4}/(0[1-9]|1[0-2])$"),
        F.try_to_date(F.concat(x, F.lit("/01")), "yyyy/MM/dd"),
    ).otherwise(F.lit(None).cast("date"))


def parse_year(c: str | Column) -> Column:
    """Trimmed text as an integer year, else null."""
    return F.trim(col_of(c)).try_cast("int")


def parse_flag(c: str | Column) -> Column:
    """True for ``true``, ``1``, ``sim`` or ``s`` (trimmed, any case); null stays null."""
    x = col_of(c)
    return F.when(x.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.lower(F.trim(x)).isin("true", "1", "sim", "s")
    )


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))
