"""Date and time expressions. All of them assume a UTC session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Raw origination dates come as ISO (yyyy-M-d) or US style (M/d/yyyy).
ORIGINATION_DATE_FORMATS = ("yyyy-M-d", "M/d/yyyy")

_ISO_LIKE = r"^\d{4}-\d{1,2}-\d{1,2}$"
_US_LIKE = r"^\d{1,2}/\d{1,2}/\d{4}$"


def epoch_to_timestamp(col: Column) -> Column:
    """Unix seconds to a timestamp."""
    return F.timestamp_seconds(col)


def exchange_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(ts)


def parse_origination_date(col: Column, formats: tuple[str, ...] = ORIGINATION_DATE_FORMATS,
                           fallback: Column | None = None) -> Column:
    """Parse text dates in any of ``formats``; impossible dates give null (or ``fallback``).

    The shape is checked with a pattern first so that the lenient parser never
    accepts stray text around a date.
    """
    text = F.trim(col)
    attempts = []
    for fmt in formats:
        shape = _US_LIKE if "/" in fmt else _ISO_LIKE
        attempts.append(F.when(text.rlike(shape), F.try_to_date(text, fmt)))
    if fallback is not None:
        attempts.append(fallback)
    return F.coalesce(*attempts) if len(attempts) > 1 else attempts[0]


def parse_gateway_timestamp(col: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ssZ' as a UTC instant; null if not a real one.

    The length picks the form and the strict fixed-width parser checks the rest,
    which is much cheaper per row than matching a pattern first.
    """
    text = F.trim(col)
    n = F.length(text)
    return (
        F.when(n == 19, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(n == 20, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
    )


def year_month(d: Column) -> Column:
    """The yyyy-MM month of a date."""
    return F.date_format(d, "yyyy-MM")


def date_key(d: Column) -> Column:
    """yyyymmdd as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def file_name_date(name: Column) -> Column:
    """The first yyyy-MM-dd found in a file name (drop and extract names carry their creation date)."""
    return F.try_to_date(F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
