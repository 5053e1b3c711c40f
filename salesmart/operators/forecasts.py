"""Forecasts of daily sales and days that were far from usual."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import MONEY_DECIMAL
from salesmart.operators.star import STAR_CTES, in_calendar_sql
from salesmart.sources.calendar import Calendar

#: Half-lives in days after which a past day counts half for the level of sales.
HALF_LIVES = (91, 182, 364)
#: Past forecasts that the half-lives are judged by, and the gain in squared error
#: that one must bring over plain means.
TRIALS, GAIN = 6, 0.03


def _weekday_means(sales: np.ndarray, horizon: int, half_life: int | None) -> np.ndarray:
    """Forecast of the ``horizon`` days after ``sales``: means by weekday, raised or
    lowered by how the recent level of sales differs from that of all days."""
    days = np.arange(len(sales) + horizon) % 7
    means = np.bincount(days[: len(sales)], sales, 7) / np.maximum(np.bincount(days[: len(sales)], minlength=7), 1)
    level = 1.0
    if half_life and sales.mean() > 0:
        level = np.average(sales, weights=0.5 ** (np.arange(len(sales))[::-1] / half_life)) / sales.mean()
    return means[days[len(sales) :]] * level


def forecast_days(sales: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast the ``horizon`` days that follow a store's daily ``sales``.

    Recent days weigh more only if that would have made past forecasts better.
    """
    ends = [len(sales) - horizon * k for k in range(1, TRIALS + 1) if len(sales) - horizon * k >= 2 * max(horizon, 7)]

    def error(half_life: int | None) -> float:
        return sum(((_weekday_means(sales[:e], horizon, half_life) - sales[e : e + horizon]) ** 2).sum() for e in ends)

    best = min(HALF_LIVES, key=error)
    return _weekday_means(sales, horizon, best if ends and error(best) < (1 - GAIN) * error(None) else None)


def store_sales_forecast(store_daily: DataFrame, cutoff: str = "2025-12-03", horizon: int = 28) -> DataFrame:
    """Forecast the daily sales of every store for the ``horizon`` days after ``cutoff``,
    beside what was sold.

    ``store_daily`` has ``date``, ``store_id`` and ``sales``; days without a row count as 0.
    Each store has a model of its own, which sees only days up to the cutoff and
    is fitted to one number a day.  ``actual_sales`` is NULL after the last day of the table.
    """
    daily = store_daily.where("store_id is not null").select("store_id", "date", F.coalesce("sales", F.lit(0.0)).alias("sales"))
    until = F.lit(cutoff).cast("date")
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    end = dt.date.fromisoformat(cutoff)

    def fit(store: pd.DataFrame) -> pd.DataFrame:
        sales = np.zeros((end - first).days + 1)
        np.add.at(sales, [(d - first).days for d in store["date"]], store["sales"])
        days = [end + dt.timedelta(days=i + 1) for i in range(horizon)]
        return pd.DataFrame({"store_id": store["store_id"].iloc[0], "date": days, "forecast_sales": forecast_days(sales, horizon)})

    made = daily.where(F.col("date") <= until).groupBy("store_id").applyInPandas(fit, "store_id string, date date, forecast_sales double")
    sold = daily.where(F.col("date") > until).withColumnRenamed("sales", "_sold")
    actual = F.when(F.col("date") <= F.lit(last).cast("date"), F.coalesce("_sold", F.lit(0.0)))
    return made.join(sold, ["store_id", "date"], "left").select("store_id", "date", "forecast_sales", actual.alias("actual_sales"))


def unusual_store_days(fact_with_calendar: DataFrame, limit: float = 5) -> DataFrame:
    """Days on which a store's sales were far from usual for that weekday.

    Usual is the median of the store's days of that weekday, and the spread is the
    median of how far these days are from it, so that a few odd days hide
    neither themselves nor others.  Days further off than ``limit`` spreads are
    returned with ``sales``, ``usual_sales`` and ``spread``.
    """
    store = F.upper(F.trim("store_id"))
    lines = fact_with_calendar.where(F.col("total_amount").isNotNull() & (store != "")).withColumn("store_id", store)
    # In hundredths, medians and their differences are exact in double precision.
    hundredths = (F.round(F.sum(F.col("total_amount").cast(MONEY_DECIMAL)), 2) * 100).cast("double")
    days = lines.groupBy("store_id", "date").agg(hundredths.alias("sales"))
    alike = Window.partitionBy("store_id", F.weekday("date"))  # at most one row a week
    days = days.withColumn("usual_sales", F.median("sales").over(alike))
    days = days.withColumn("_off", F.abs(F.col("sales") - F.col("usual_sales"))).withColumn("spread", F.median("_off").over(alike))
    unusual = days.where((F.col("spread") > 0) & (F.col("_off") > F.col("spread") * limit))
    return unusual.select("store_id", "date", *[(F.col(c) / 100).alias(c) for c in ("sales", "usual_sales", "spread")])


# Reference SQL (DuckDB), with the default calendar and limit, over a view named store_files_raw.
UNUSUAL_STORE_DAYS_SQL = f"""WITH {STAR_CTES},
days AS (SELECT upper(trim(store_id, ' ')) AS store_id, transaction_date AS date,
    CAST(round(sum(CAST(total_amount AS DECIMAL(28,6))), 2) * 100 AS DOUBLE) AS s
  FROM fct WHERE {in_calendar_sql(Calendar())} AND total_amount IS NOT NULL AND trim(store_id, ' ') <> '' GROUP BY 1, 2),
u AS (SELECT *, median(s) OVER (PARTITION BY store_id, isodow(date)) AS m FROM days),
d AS (SELECT *, median(abs(s - m)) OVER (PARTITION BY store_id, isodow(date)) AS r FROM u)
SELECT store_id, date, s / 100 AS sales, m / 100 AS usual_sales, r / 100 AS spread FROM d WHERE r > 0 AND abs(s - m) > 5 * r"""
