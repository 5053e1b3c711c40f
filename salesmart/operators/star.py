"""Star schema: the sales fact, the store, customer and product dimensions,
and the fact joined to the calendar and to product variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key
from salesmart.operators.staging import STAGING_CTES
from salesmart.schemas import FACT_COLUMNS
from salesmart.sources.calendar import Calendar, calendar_attribute_map


def fact_sales(enriched: DataFrame) -> DataFrame:
    """One row per current sale line with its measures and numeric date key."""
    return enriched.select(*[c for c in FACT_COLUMNS if c != "date_key"], date_key("transaction_date").alias("date_key"))


def dim_stores(enriched: DataFrame) -> DataFrame:
    """Distinct store ids, compared exactly; NULL is one row."""
    return enriched.select("store_id").distinct()


def dim_customers(enriched: DataFrame) -> DataFrame:
    """Distinct customer ids, compared exactly; NULL is one row."""
    return enriched.select("customer_id").distinct()


def dim_products(enriched: DataFrame) -> DataFrame:
    """Distinct (product_id, product_name, category): one row per variant."""
    return enriched.select("product_id", "product_name", "category").distinct()


def calendar_days(fct: DataFrame, calendar: Calendar) -> DataFrame:
    """Fact rows whose date key is a calendar day (the inner calendar join).

    A calendar is a gap-free run of days and the date key is derived from the
    sale date, so joining on the calendar's unique date key is the same as a
    range test on the sale date; no join or broadcast is needed when only the
    date and its parts are used afterwards.
    """
    return fct.where(calendar.contains("transaction_date"))


FACT_WITH_CALENDAR_COLUMNS = [
    "transaction_id",
    "product_id",
    "store_id",
    "customer_id",
    "quantity",
    "total_amount",
    "date_key",
    "date",
    "year",
    "month",
    "quarter",
    "day_of_week",
    "is_weekend",
    "year_month",
]


def fact_with_calendar(fct: DataFrame, calendar: Calendar) -> DataFrame:
    """Fact lines with their calendar day's attributes; undated and
    out-of-calendar lines are dropped.  The calendar attributes are computed
    from the matched date, which equals the calendar row's own values."""
    cal_cols = calendar_attribute_map(F.col("transaction_date"), calendar.as_of)
    joined = calendar_days(fct, calendar)
    return joined.select(
        "transaction_id",
        "product_id",
        "store_id",
        "customer_id",
        "quantity",
        "total_amount",
        "date_key",
        *[cal_cols[c].alias(c) for c in ["date", "year", "month", "quarter", "day_of_week", "is_weekend", "year_month"]],
    )


def fact_with_products(fct: DataFrame, products: DataFrame, calendar: Calendar) -> DataFrame:
    """Each dated fact line paired with every variant row of its product.

    ``products`` (the product dimension) grows with the catalogue, not with
    sales, but its size is not bounded up front, so no broadcast is forced:
    AQE turns the join into a broadcast at run time when the built
    dimension is small, and keeps a shuffle join otherwise.
    """
    dated = calendar_days(fct, calendar).where(F.col("product_id").isNotNull())
    return dated.join(products, "product_id", "inner").select(
        "transaction_id",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "total_amount",
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
    )


# Reference SQL (DuckDB): the staging expressions plus the fact (fct) and the
# three data-derived dimensions.
STAR_CTES = f"""{STAGING_CTES},
fct AS (
SELECT transaction_id, store_id, customer_id, product_id, transaction_timestamp, transaction_date,
  quantity, unit_price, total_amount,
  CAST(year(transaction_date) * 10000 + month(transaction_date) * 100 + day(transaction_date) AS INTEGER) AS date_key
FROM enriched),
dim_stores AS (SELECT DISTINCT store_id FROM enriched),
dim_customers AS (SELECT DISTINCT customer_id FROM enriched),
dim_products AS (SELECT DISTINCT product_id, product_name, category FROM enriched)
"""

FACT_SALES_SQL = f"WITH {STAR_CTES} SELECT * FROM fct"
DIM_STORES_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_stores"
DIM_CUSTOMERS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_products"


def in_calendar_sql(calendar: Calendar, col: str = "transaction_date") -> str:
    """SQL predicate: the date has a row in the calendar."""
    return f"{col} BETWEEN DATE '{calendar.first_day}' AND DATE '{calendar.last_day}'"


def fact_with_calendar_sql(calendar: Calendar = Calendar()) -> str:
    """Reference SQL (DuckDB) for fact lines with calendar attributes."""
    return f"""WITH {STAR_CTES}
SELECT transaction_id, product_id, store_id, customer_id, quantity, total_amount, date_key,
  transaction_date AS date, CAST(year(transaction_date) AS INTEGER) AS year,
  CAST(month(transaction_date) AS INTEGER) AS month, CAST(quarter(transaction_date) AS INTEGER) AS quarter,
  CAST(isodow(transaction_date) AS INTEGER) AS day_of_week, isodow(transaction_date) IN (6, 7) AS is_weekend,
  strftime(transaction_date, '%Y-%m') AS year_month
FROM fct WHERE {in_calendar_sql(calendar)}"""


def fact_with_products_sql(calendar: Calendar = Calendar()) -> str:
    """Reference SQL (DuckDB) for fact lines paired with product variants."""
    return f"""WITH {STAR_CTES}
SELECT f.transaction_id, f.product_id, p.product_name, p.category, f.quantity, f.total_amount,
  CAST(year(f.transaction_date) AS INTEGER) AS year, CAST(month(f.transaction_date) AS INTEGER) AS month
FROM fct f JOIN dim_products p ON f.product_id = p.product_id
WHERE {in_calendar_sql(calendar, "f.transaction_date")}"""
