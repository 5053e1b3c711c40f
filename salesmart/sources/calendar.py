"""The calendar: a generated, gap-free run of days.

A calendar is fully described by its first day and its length, so its size
is known on the driver before anything runs.  That bound is what makes it
safe to broadcast, and it lets a join on the calendar be replaced by a range
filter where only the date itself is needed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import dates as D

DEFAULT_START = "2020-01-01"
DEFAULT_DAYS = 4018

# Calendars up to this many days are broadcast to every task (4018 days take
# well under a megabyte); longer ones are left to the planner.
BROADCAST_MAX_DAYS = 200_000

DIM_DATE_COLUMNS = [
    "date_key",
    "date",
    "year",
    "month",
    "day",
    "quarter",
    "month_name",
    "day_name",
    "day_of_week",
    "is_weekend",
    "quarter_name",
    "year_month",
    "year_month_key",
    "month_number",
    "weekday_number",
    "is_today",
    "is_current_year",
]


@dataclass(frozen=True)
class Calendar:
    """Days ``start`` .. ``start + days - 1``; ``as_of`` defaults to today."""

    start: str = DEFAULT_START
    days: int = DEFAULT_DAYS
    as_of: str | None = None

    @property
    def first_day(self) -> dt.date:
        return dt.date.fromisoformat(self.start)

    @property
    def last_day(self) -> dt.date:
        return self.first_day + dt.timedelta(days=self.days - 1)

    def contains(self, d: Column | str) -> Column:
        """True when date ``d`` has a calendar row (false for NULL)."""
        d = F.col(d) if isinstance(d, str) else d
        if self.days <= 0:
            return F.lit(False)
        return F.coalesce(
            d.between(F.lit(self.first_day.isoformat()).cast("date"), F.lit(self.last_day.isoformat()).cast("date")),
            F.lit(False),
        )

    def key_range(self, key: Column | str) -> Column:
        """True when a date key lies in the calendar (false for NULL)."""
        key = F.col(key) if isinstance(key, str) else key
        if self.days <= 0:
            return F.lit(False)
        lo = int(self.first_day.strftime("%Y%m%d"))
        hi = int(self.last_day.strftime("%Y%m%d"))
        # date keys are only produced from real dates, so a key in [lo, hi]
        # is exactly a day of the calendar
        return F.coalesce(key.between(lo, hi), F.lit(False))

    def frame(self, spark: SparkSession) -> DataFrame:
        """The calendar dimension: one row per day with 17 attributes."""
        return dim_date(spark, self.start, self.days, self.as_of)

    def broadcastable(self) -> bool:
        return self.days <= BROADCAST_MAX_DAYS


def date_spine(spark: SparkSession, start_date: str, num_days: int) -> DataFrame:
    """Consecutive days from ``start_date`` (included), one row each (date_day)."""
    return spark.range(max(int(num_days), 0)).select(
        F.date_add(F.lit(start_date).cast("date"), F.col("id").cast("int")).alias("date_day")
    )


def calendar_attribute_map(d: Column, as_of: str | None = None) -> dict[str, Column]:
    """The calendar columns of a date, keyed by name in dimension order."""
    parts = D.date_parts(d)
    flags = D.current_period_flags(d, as_of)
    return {
        "date_key": D.date_key(d),
        "date": d,
        "year": parts["year"],
        "month": parts["month"],
        "day": parts["day"],
        "quarter": parts["quarter"],
        "month_name": D.month_name(d),
        "day_name": D.day_name(d),
        "day_of_week": D.iso_weekday(d),
        "is_weekend": D.is_weekend(d),
        "quarter_name": D.quarter_name(d),
        "year_month": D.year_month(d),
        "year_month_key": D.year_month_key(d),
        "month_number": parts["month"],
        "weekday_number": D.iso_weekday(d),
        "is_today": flags["is_today"],
        "is_current_year": flags["is_current_year"],
    }


def calendar_attributes(d: Column, as_of: str | None = None) -> list[Column]:
    """The calendar columns of a date, aliased, in dimension order."""
    return [c.alias(name) for name, c in calendar_attribute_map(d, as_of).items()]


def dim_date(
    spark: SparkSession,
    start: str = DEFAULT_START,
    days: int = DEFAULT_DAYS,
    as_of: str | None = None,
) -> DataFrame:
    """Calendar dimension; the default range ends on 2030-12-31."""
    spine = date_spine(spark, start, days)
    return spine.select(*calendar_attributes(F.col("date_day"), as_of))
