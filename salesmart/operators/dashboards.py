"""Datasets a dashboard reads: executive, store, product and customer views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import MONEY_DECIMAL, avg_order_value
from salesmart.operators import reports
from salesmart.operators.star import STAR_CTES
from salesmart.sources.calendar import Calendar, calendar_attribute_map


def executive_summary(summary: DataFrame, calendar: Calendar) -> DataFrame:
    """Daily sales, transactions, customers and average order value with
    calendar labels.  Every summary date is a calendar day, so the labels
    are computed from the date itself rather than joined.  Daily distinct
    counts must not be summed across days."""
    cal = calendar_attribute_map(F.col("date"), calendar.as_of)
    return summary.where(calendar.contains("date")).select(
        "date",
        *[cal[c].alias(c) for c in ["year", "month", "quarter", "month_name", "day_name", "is_weekend"]],
        "total_sales",
        "total_transactions",
        "unique_customers",
        avg_order_value("total_sales", "total_transactions").alias("avg_order_value"),
    )


def store_performance(monthly: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly sales of each known store, with average order value.

    A semi join keeps the report's grain (one row per store and month) and
    drops the NULL store group, which equals no dimension row.
    """
    return monthly.join(stores.where(F.col("store_id").isNotNull()), "store_id", "left_semi").select(
        "year",
        "month",
        "store_id",
        "monthly_sales",
        "items_sold",
        "transactions",
        avg_order_value("monthly_sales", "transactions").alias("avg_order_value"),
    )


def product_rankings(performance: DataFrame, top_n: int | None = None) -> DataFrame:
    """Each product's units and revenue, its category's monthly revenue, and
    its revenue rank within category and month (ties share a rank; NULL
    revenue ranks last).  A window partition holds one category-month, so
    its size is bounded by the product catalogue, not by sales."""
    part = Window.partitionBy("year", "month", "category")
    ranked = performance.select(
        "year",
        "month",
        "category",
        "product_name",
        "units_sold",
        "revenue",
        F.sum(F.col("revenue").cast(MONEY_DECIMAL)).over(part).cast("double").alias("category_revenue"),
        F.rank().over(part.orderBy(F.col("revenue").desc_nulls_last())).cast("int").alias("revenue_rank"),
    )
    if top_n is not None:
        ranked = ranked.where(F.col("revenue_rank") <= int(top_n))
    return ranked


def customer_insights(customer_sales: DataFrame) -> DataFrame:
    """Lifetime value, purchase frequency, mean per line and true mean per
    transaction."""
    return customer_sales.select(
        "customer_id",
        "lifetime_value",
        "transaction_count",
        F.col("avg_transaction_value").alias("avg_line_value"),
        avg_order_value("lifetime_value", "transaction_count").alias("avg_order_value"),
    )


def executive_summary_sql(calendar: Calendar = Calendar()) -> str:
    """Reference SQL (DuckDB) for the executive dataset."""
    return f"""WITH s AS ({reports.sales_summary_sql(calendar)})
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  CAST(quarter(date) AS INTEGER) AS quarter, strftime(date, '%B') AS month_name, strftime(date, '%a') AS day_name,
  isodow(date) IN (6, 7) AS is_weekend, total_sales, total_transactions, unique_customers,
  CASE WHEN total_transactions <> 0 THEN total_sales / total_transactions END AS avg_order_value
FROM s"""


def store_performance_sql(calendar: Calendar = Calendar()) -> str:
    """Reference SQL (DuckDB) for the store dataset."""
    return f"""WITH m AS ({reports.monthly_store_sales_sql(calendar)}),
d AS (WITH {STAR_CTES} SELECT * FROM dim_stores)
SELECT m.year, m.month, m.store_id, m.monthly_sales, m.items_sold, m.transactions,
  CASE WHEN m.transactions <> 0 THEN m.monthly_sales / m.transactions END AS avg_order_value
FROM m WHERE m.store_id IN (SELECT store_id FROM d WHERE store_id IS NOT NULL)"""


def product_rankings_sql(calendar: Calendar = Calendar()) -> str:
    """Reference SQL (DuckDB) for the product dataset."""
    return f"""WITH p AS ({reports.product_performance_sql(calendar)})
SELECT year, month, category, product_name, units_sold, revenue,
  CAST(sum(CAST(revenue AS DECIMAL(28,6))) OVER (PARTITION BY year, month, category) AS DOUBLE) AS category_revenue,
  CAST(rank() OVER (PARTITION BY year, month, category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM p"""


CUSTOMER_INSIGHTS_SQL = f"""WITH c AS ({reports.CUSTOMER_SALES_SQL})
SELECT customer_id, lifetime_value, transaction_count, avg_transaction_value AS avg_line_value,
  CASE WHEN transaction_count <> 0 THEN lifetime_value / transaction_count END AS avg_order_value
FROM c"""
