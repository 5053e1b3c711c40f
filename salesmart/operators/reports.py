"""Reports over the sales fact: daily, monthly per store, monthly per
product name, and per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.measures import MONEY_DECIMAL, money_mean, money_sum
from salesmart.operators.star import STAR_CTES, calendar_days, in_calendar_sql
from salesmart.sources.calendar import Calendar


def _dec_sum(c: str):
    """Decimal partial sum, kept exact for a second aggregation level."""
    return F.sum(F.col(c).cast(MONEY_DECIMAL))


def sales_summary(fct: DataFrame, calendar: Calendar) -> DataFrame:
    """Per calendar day with sales: amount, units, distinct transactions and
    distinct non-NULL customers.  Undated and out-of-calendar lines are left
    out; days without sales are absent."""
    return (
        calendar_days(fct, calendar)
        .groupBy(F.col("transaction_date").alias("date"))
        .agg(
            money_sum("total_amount").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            F.countDistinct("transaction_id").alias("total_transactions"),
            F.countDistinct("customer_id").alias("unique_customers"),
        )
        .select("date", "total_sales", "total_quantity", "total_transactions", "unique_customers")
    )


def monthly_store_sales(fct: DataFrame, calendar: Calendar) -> DataFrame:
    """Per calendar month and store (NULL store its own group): amount,
    items sold and distinct transactions."""
    return (
        calendar_days(fct, calendar)
        .groupBy(
            F.year("transaction_date").alias("year"),
            F.month("transaction_date").alias("month"),
            F.col("store_id"),
        )
        .agg(
            money_sum("total_amount").alias("monthly_sales"),
            F.sum("quantity").alias("items_sold"),
            F.countDistinct("transaction_id").alias("transactions"),
        )
        .select("year", "month", "store_id", "monthly_sales", "items_sold", "transactions")
    )


def product_performance(fct: DataFrame, products: DataFrame, calendar: Calendar) -> DataFrame:
    """Per month, category and product name: units sold and revenue.

    Every fact line counts once under each variant row of its product, and
    different product ids with the same name and category merge.  Sums are
    distributive, so lines are first summed per (month, product_id) -- a
    map-side combine that shrinks the fact to one row per product and month
    before it meets the product dimension -- and the join then multiplies
    only those partial sums.  A product holding a large share of the lines
    therefore never concentrates raw rows in one join task.
    """
    per_product = (
        calendar_days(fct, calendar)
        .where(F.col("product_id").isNotNull())
        .groupBy(
            F.year("transaction_date").alias("year"),
            F.month("transaction_date").alias("month"),
            "product_id",
        )
        .agg(F.sum("quantity").alias("q"), _dec_sum("total_amount").alias("a"))
    )
    return (
        per_product.join(products, "product_id", "inner")
        .groupBy("year", "month", "category", "product_name")
        .agg(F.sum("q").alias("units_sold"), F.sum("a").cast("double").alias("revenue"))
        .select("year", "month", "category", "product_name", "units_sold", "revenue")
    )


def customer_sales(fct: DataFrame) -> DataFrame:
    """Per customer (NULL one group), over all fact lines, dated or not:
    distinct transactions, lifetime amount and mean amount per line."""
    return (
        fct.groupBy("customer_id")
        .agg(
            F.countDistinct("transaction_id").alias("transaction_count"),
            money_sum("total_amount").alias("lifetime_value"),
            money_mean("total_amount").alias("avg_transaction_value"),
        )
        .select("customer_id", "transaction_count", "lifetime_value", "avg_transaction_value")
    )


def _money(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(28,6))) AS DOUBLE)"


def sales_summary_sql(calendar: Calendar = Calendar()) -> str:
    """Reference SQL (DuckDB) for the daily summary."""
    return f"""WITH {STAR_CTES}
SELECT transaction_date AS date, {_money("total_amount")} AS total_sales,
  CAST(sum(quantity) AS BIGINT) AS total_quantity,
  count(DISTINCT transaction_id) AS total_transactions,
  count(DISTINCT customer_id) AS unique_customers
FROM fct WHERE {in_calendar_sql(calendar)}
GROUP BY 1"""


def monthly_store_sales_sql(calendar: Calendar = Calendar()) -> str:
    """Reference SQL (DuckDB) for monthly store sales."""
    return f"""WITH {STAR_CTES}
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
  store_id, {_money("total_amount")} AS monthly_sales, CAST(sum(quantity) AS BIGINT) AS items_sold,
  count(DISTINCT transaction_id) AS transactions
FROM fct WHERE {in_calendar_sql(calendar)}
GROUP BY 1, 2, 3"""


def product_performance_sql(calendar: Calendar = Calendar()) -> str:
    """Reference SQL (DuckDB) for product performance: join, then group."""
    return f"""WITH {STAR_CTES}
SELECT CAST(year(f.transaction_date) AS INTEGER) AS year, CAST(month(f.transaction_date) AS INTEGER) AS month,
  p.category, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
  {_money("f.total_amount")} AS revenue
FROM fct f JOIN dim_products p ON f.product_id = p.product_id
WHERE {in_calendar_sql(calendar, "f.transaction_date")}
GROUP BY 1, 2, 3, 4"""


CUSTOMER_SALES_SQL = f"""WITH {STAR_CTES}
SELECT customer_id, count(DISTINCT transaction_id) AS transaction_count,
  {_money("total_amount")} AS lifetime_value,
  {_money("total_amount")} / CAST(count(total_amount) AS DOUBLE) AS avg_transaction_value
FROM fct GROUP BY 1"""
