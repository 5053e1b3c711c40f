"""Date and time expressions: lenient timestamp parsing and calendar parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Sale times accepted by staging: yyyy-MM-dd, optionally followed by a space
# or "T" and HH:mm:ss with an optional fraction, optionally followed by a zone
# offset that is ignored (the store's wall clock is kept).  Group 1 is the
# date and group 2 the time of day.
SALE_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)
# The part of such a text that is kept: date and time to the microsecond.
WALL_CLOCK_PATTERN = r"^[\d-]{10}(?:[ T][\d:]{8}(?:\.\d{1,6})?)?"


def parse_timestamp(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """Lenient parse of sale-time text into a wall-clock ``timestamp_ntz``.

    Text in the ISO layout above becomes that wall-clock time (a zone offset
    is dropped); a date alone is midnight.  Impossible dates and every other
    layout give NULL, unless one of the extra ``formats`` (Spark datetime
    patterns) reads it.  A pattern match guards a native cast of the part that
    is kept.
    """
    c = _col(c)
    parsed = F.when(c.rlike(SALE_TIME_PATTERN), F.regexp_extract(c, WALL_CLOCK_PATTERN, 0).try_cast("timestamp_ntz"))
    for fmt in formats:
        parsed = F.coalesce(parsed, F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz"))
    return parsed


def date_key(d: Column | str) -> Column:
    """Numeric day key such as 20260105; NULL for a NULL date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month_key(d: Column | str) -> Column:
    """Numeric month key such as 202601."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday: Monday is 1 and Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def is_weekend(d: Column | str) -> Column:
    return F.coalesce(iso_weekday(d).isin(6, 7), F.lit(False))


def quarter_name(d: Column | str) -> Column:
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def month_name(d: Column | str) -> Column:
    """Full English month name such as January."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: Column | str) -> Column:
    """Three-letter English weekday name such as Mon."""
    return F.date_format(_col(d), "EEE")


def year_month(d: Column | str) -> Column:
    """Month label such as 2026-01."""
    return F.date_format(_col(d), "yyyy-MM")


def date_parts(d: Column | str) -> dict[str, Column]:
    """Calendar parts of a date, keyed by output column name."""
    d = _col(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "quarter": F.quarter(d),
    }


def current_period_flags(d: Column | str, as_of: str | None = None) -> dict[str, Column]:
    """is_today and is_current_year relative to ``as_of`` (default today)."""
    d = _col(d)
    ref = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return {
        "is_today": F.coalesce(d == ref, F.lit(False)),
        "is_current_year": F.coalesce(F.year(d) == F.year(ref), F.lit(False)),
    }


def as_of_date(as_of: str | None) -> Column:
    """The as-of date as a column: a literal, or today when not given."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")
