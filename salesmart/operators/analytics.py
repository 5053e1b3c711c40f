"""Sales analyses built on the fact and the reports: per store and day,
trends over time, customer behaviour, baskets, refunds and payment mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import iso_weekday
from salesmart.functions.measures import MONEY_DECIMAL, money_sum, safe_divide
from salesmart.functions.text import PAYMENT_METHOD_SPELLINGS, standardize_payment_method
from salesmart.operators import reports
from salesmart.operators.star import STAR_CTES, calendar_days
from salesmart.sources.calendar import Calendar


def _dec(c: str):
    return F.col(c).cast(MONEY_DECIMAL)


def _month_index(year: str = "year", month: str = "month"):
    """Months since year 0, so that consecutive months differ by one."""
    return F.col(year) * 12 + F.col(month) - 1


def store_daily_sales(fact_with_calendar: DataFrame) -> DataFrame:
    """Per sales day and store (NULL store its own group): sales, units,
    distinct transactions and distinct customers."""
    return (
        fact_with_calendar.groupBy("date", "store_id")
        .agg(
            money_sum("total_amount").alias("sales"),
            F.sum("quantity").alias("quantity"),
            F.countDistinct("transaction_id").alias("transactions"),
            F.countDistinct("customer_id").alias("customers"),
        )
        .select("date", "store_id", "sales", "quantity", "transactions", "customers")
    )


def weekday_sales_profile(daily_store: DataFrame, calendar: Calendar) -> DataFrame:
    """Average daily sales per store and ISO weekday, over days with sales.
    Every input date is a calendar day, so its weekday is computed directly."""
    return (
        daily_store.where(calendar.contains("date"))
        .groupBy("store_id", iso_weekday("date").alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("days_with_sales"), money_sum("sales").alias("total_sales"))
        .select(
            "store_id",
            "day_of_week",
            "days_with_sales",
            "total_sales",
            safe_divide("total_sales", "days_with_sales").alias("avg_daily_sales"),
        )
    )


def category_monthly_share(performance: DataFrame) -> DataFrame:
    """Each category's revenue and its share of the month's category revenue.
    The window holds one month's categories, a handful of rows."""
    per_cat = performance.groupBy("year", "month", "category").agg(F.sum(_dec("revenue")).alias("rev"))
    month = Window.partitionBy("year", "month")
    return per_cat.select(
        "year",
        "month",
        "category",
        F.col("rev").cast("double").alias("revenue"),
        safe_divide(F.col("rev").cast("double"), F.sum("rev").over(month).cast("double")).alias("share"),
    )


def store_month_over_month(monthly: DataFrame) -> DataFrame:
    """Each store's monthly sales beside the previous calendar month's.

    The window runs over one store's months (NULL store included), so it
    holds a few dozen rows whatever the data volume.
    """
    w = Window.partitionBy("store_id").orderBy("_m")
    with_idx = monthly.withColumn("_m", _month_index())
    prev_idx = F.lag("_m").over(w)
    prev = F.when(prev_idx == F.col("_m") - 1, F.lag("monthly_sales").over(w))
    return with_idx.select(
        "year",
        "month",
        "store_id",
        "monthly_sales",
        prev.alias("prev_month_sales"),
    ).select(
        "year",
        "month",
        "store_id",
        "monthly_sales",
        "prev_month_sales",
        safe_divide(F.col("monthly_sales") - F.col("prev_month_sales"), "prev_month_sales").alias("change_ratio"),
    )


def rolling_7day_store_sales(daily_store: DataFrame) -> DataFrame:
    """Per store and sales day, the sales of that day and the six before it."""
    w = Window.partitionBy("store_id").orderBy("_d").rangeBetween(-6, 0)
    return (
        daily_store.withColumn("_d", F.unix_date("date"))
        .select("date", "store_id", "sales", F.sum(_dec("sales")).over(w).cast("double").alias("sales_7d"))
    )


def top_customers(customer_sales: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest lifetime value (ties by id).

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by one
    small merge, so only ``k`` rows per partition ever move; the rank is
    then numbered over those ``k`` rows.
    """
    top = (
        customer_sales.where(F.col("customer_id").isNotNull() & F.col("lifetime_value").isNotNull())
        .orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
        .limit(int(k))
    )
    order = Window.orderBy(F.col("lifetime_value").desc(), F.col("customer_id").asc())
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "customer_id",
        "lifetime_value",
        "transaction_count",
    )


def customer_activity_span(fct: DataFrame) -> DataFrame:
    """Per customer: first and last purchase date, active days, transactions."""
    return (
        fct.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            F.countDistinct("transaction_date").alias("active_days"),
            F.countDistinct("transaction_id").alias("transactions"),
        )
    )


def new_vs_returning_customers(fct: DataFrame) -> DataFrame:
    """Per month: customers, first-time customers and returning customers.

    Lines are first reduced to distinct (customer, month) pairs; a window
    over one customer's months then finds the first month, so a customer
    with many lines still contributes only one row per month.
    """
    pairs = (
        fct.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("customer_id", F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"))
        .distinct()
        .withColumn("_m", _month_index())
    )
    first = F.min("_m").over(Window.partitionBy("customer_id"))
    return (
        pairs.withColumn("_new", F.col("_m") == first)
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("_new").alias("new_customers"))
        .select(
            "year",
            "month",
            "customers",
            "new_customers",
            (F.col("customers") - F.col("new_customers")).alias("returning_customers"),
        )
    )


def basket_size_distribution(fct: DataFrame) -> DataFrame:
    """Number of transactions having each number of fact lines."""
    return (
        fct.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("lines_per_transaction"))
        .groupBy("lines_per_transaction")
        .agg(F.count(F.lit(1)).alias("transactions"))
    )


def refunds_by_store_month(fact_with_calendar: DataFrame) -> DataFrame:
    """Per month and store: returned lines and the refunded (negative) amount."""
    negative = F.when(F.col("total_amount") < 0, F.col("total_amount"))
    return (
        fact_with_calendar.where((F.col("quantity") < 0) | (F.col("total_amount") < 0))
        .groupBy("year", "month", "store_id")
        .agg(
            F.count(F.lit(1)).alias("refund_lines"),
            F.coalesce(money_sum(negative), F.lit(0.0)).alias("refund_amount"),
        )
    )


def month_to_date_sales(summary: DataFrame) -> DataFrame:
    """Daily sales with the running total since the first of the month."""
    w = (
        Window.partitionBy(F.year("date"), F.month("date"))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return summary.select("date", "total_sales", F.sum(_dec("total_sales")).over(w).cast("double").alias("mtd_sales"))


def year_over_year_monthly_sales(summary: DataFrame) -> DataFrame:
    """Monthly chain sales beside the same month one year earlier."""
    monthly = summary.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum(_dec("total_sales")).cast("double").alias("sales")
    )
    w = Window.partitionBy("month").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("sales").over(w))
    return monthly.select("year", "month", "sales", prior.alias("prior_year_sales")).select(
        "year",
        "month",
        "sales",
        "prior_year_sales",
        safe_divide(F.col("sales") - F.col("prior_year_sales"), "prior_year_sales").alias("yoy_ratio"),
    )


def payment_method_standardized(stg: DataFrame) -> DataFrame:
    """Each staged line's payment method mapped onto card, cash, transfer or other."""
    return stg.select(
        "transaction_id",
        "product_id",
        "payment_method",
        standardize_payment_method("payment_method").alias("payment_method_std"),
    )


def payment_mix_monthly(enriched: DataFrame) -> DataFrame:
    """Per month (undated lines one group) and standard payment method:
    lines, distinct transactions and sales."""
    return (
        enriched.groupBy("year", "month", standardize_payment_method("payment_method").alias("payment_method_std"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("transaction_id").alias("transactions"),
            money_sum("total_amount").alias("total_sales"),
        )
    )


def products_with_variants(products: DataFrame) -> DataFrame:
    """Products sold under more than one name or category.  A product has
    only a few variants, so collecting them per product stays small."""
    return (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.array_sort(F.collect_set("product_name")).alias("names"),
            F.array_sort(F.collect_set("category")).alias("categories"),
        )
        .where(F.col("variants") > 1)
    )


def report_reconciliation(
    fct: DataFrame,
    products: DataFrame,
    calendar: Calendar,
    sales_summary: DataFrame,
    monthly_store_sales: DataFrame,
    customer_sales: DataFrame,
    product_performance: DataFrame,
) -> DataFrame:
    """Each report's amount total beside the fact total it summarises.

    All amounts are stacked as (report, report amount, expected amount) rows
    and summed in one aggregation, so no join between totals is needed.
    """
    dated = calendar_days(fct, calendar)
    # product revenue counts a line once per variant row of its product
    variants = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("_k"))
    per_product = (
        dated.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(_dec("total_amount")).alias("_a"))
        .join(variants, "product_id")
    )
    none = F.lit(None).cast("decimal(38,6)")

    def reported(name: str, report: DataFrame, col: str) -> DataFrame:
        return report.select(F.lit(name).alias("report"), _dec(col).cast("decimal(38,6)").alias("r"), none.alias("e"))

    stacked = [
        reported("rpt_sales_summary", sales_summary, "total_sales"),
        reported("rpt_monthly_store_sales", monthly_store_sales, "monthly_sales"),
        reported("rpt_customer_sales", customer_sales, "lifetime_value"),
        reported("rpt_product_performance", product_performance, "revenue"),
        dated.select(
            F.explode(F.array(F.lit("rpt_sales_summary"), F.lit("rpt_monthly_store_sales"))).alias("report"),
            none.alias("r"),
            _dec("total_amount").cast("decimal(38,6)").alias("e"),
        ),
        fct.select(F.lit("rpt_customer_sales").alias("report"), none.alias("r"), _dec("total_amount").cast("decimal(38,6)").alias("e")),
        per_product.select(
            F.lit("rpt_product_performance").alias("report"), none.alias("r"), (F.col("_a") * F.col("_k")).cast("decimal(38,6)").alias("e")
        ),
    ]
    out = stacked[0]
    for part in stacked[1:]:
        out = out.unionByName(part)
    totals = out.groupBy("report").agg(
        F.sum("r").cast("double").alias("report_total"), F.sum("e").cast("double").alias("expected_total")
    )
    diff = F.abs(F.coalesce(F.col("report_total"), F.lit(0.0)) - F.coalesce(F.col("expected_total"), F.lit(0.0)))
    tol = F.lit(1e-6) * F.greatest(F.lit(1.0), F.abs(F.coalesce(F.col("expected_total"), F.lit(0.0))))
    return totals.select("report", "report_total", "expected_total", (diff <= tol).alias("matches"))


def _money_sql(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(28,6))) AS DOUBLE)"


_DATED = f"transaction_date BETWEEN DATE '{Calendar().first_day}' AND DATE '{Calendar().last_day}'"

# Reference SQL (DuckDB) for the analyses, with the default calendar, over a
# view named store_files_raw.
_STORE_DAILY = f"""SELECT transaction_date AS date, store_id, {_money_sql("total_amount")} AS sales,
  CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT transaction_id) AS transactions,
  count(DISTINCT customer_id) AS customers
FROM fct WHERE {_DATED} GROUP BY 1, 2"""

_PAYMENT_CASES = " ".join(
    f"WHEN lower(trim(payment_method)) IN ({', '.join(map(repr, spellings))}) THEN '{method}'"
    for method, spellings in PAYMENT_METHOD_SPELLINGS.items()
)
_PAYMENT_STD = f"CASE {_PAYMENT_CASES} ELSE 'other' END"

STORE_DAILY_SALES_SQL = f"WITH {STAR_CTES} {_STORE_DAILY}"

WEEKDAY_SALES_PROFILE_SQL = f"""WITH {STAR_CTES}, d AS ({_STORE_DAILY})
SELECT store_id, CAST(isodow(date) AS INTEGER) AS day_of_week, count(*) AS days_with_sales,
  {_money_sql("sales")} AS total_sales, {_money_sql("sales")} / count(*) AS avg_daily_sales
FROM d GROUP BY 1, 2"""

_PRODUCT_PERF = f"""SELECT CAST(year(f.transaction_date) AS INTEGER) AS year, CAST(month(f.transaction_date) AS INTEGER) AS month,
  p.category, p.product_name, CAST(sum(f.quantity) AS BIGINT) AS units_sold, {_money_sql("f.total_amount")} AS revenue
FROM fct f JOIN dim_products p ON f.product_id = p.product_id
WHERE f.{_DATED} GROUP BY 1, 2, 3, 4"""

CATEGORY_MONTHLY_SHARE_SQL = f"""WITH {STAR_CTES}, pp AS ({_PRODUCT_PERF}),
c AS (SELECT year, month, category, sum(CAST(revenue AS DECIMAL(28,6))) AS rev FROM pp GROUP BY 1, 2, 3)
SELECT year, month, category, CAST(rev AS DOUBLE) AS revenue,
  CASE WHEN sum(rev) OVER (PARTITION BY year, month) <> 0
       THEN CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY year, month) AS DOUBLE) END AS share
FROM c"""

_MONTHLY = f"""SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
  store_id, {_money_sql("total_amount")} AS monthly_sales
FROM fct WHERE {_DATED} GROUP BY 1, 2, 3"""

STORE_MONTH_OVER_MONTH_SQL = f"""WITH {STAR_CTES}, m AS ({_MONTHLY})
SELECT m.year, m.month, m.store_id, m.monthly_sales, p.monthly_sales AS prev_month_sales,
  CASE WHEN p.monthly_sales <> 0 THEN (m.monthly_sales - p.monthly_sales) / p.monthly_sales END AS change_ratio
FROM m LEFT JOIN m p ON p.store_id IS NOT DISTINCT FROM m.store_id
  AND p.year * 12 + p.month = m.year * 12 + m.month - 1"""

ROLLING_7DAY_STORE_SALES_SQL = f"""WITH {STAR_CTES}, d AS ({_STORE_DAILY})
SELECT a.date, a.store_id, a.sales, CAST(sum(CAST(b.sales AS DECIMAL(28,6))) AS DOUBLE) AS sales_7d
FROM d a JOIN d b ON b.store_id IS NOT DISTINCT FROM a.store_id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.date, a.store_id, a.sales"""

_CUSTOMER = f"""SELECT customer_id, count(DISTINCT transaction_id) AS transaction_count,
  {_money_sql("total_amount")} AS lifetime_value FROM fct GROUP BY 1"""

TOP_CUSTOMERS_SQL = f"""WITH {STAR_CTES}, c AS ({_CUSTOMER})
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS rank,
  customer_id, lifetime_value, transaction_count
FROM c WHERE customer_id IS NOT NULL AND lifetime_value IS NOT NULL
ORDER BY lifetime_value DESC, customer_id LIMIT 100"""

CUSTOMER_ACTIVITY_SPAN_SQL = f"""WITH {STAR_CTES}
SELECT customer_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
  count(DISTINCT transaction_date) AS active_days, count(DISTINCT transaction_id) AS transactions
FROM fct WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1"""

NEW_VS_RETURNING_CUSTOMERS_SQL = f"""WITH {STAR_CTES},
x AS (SELECT customer_id, transaction_date FROM fct WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
f AS (SELECT customer_id, min(transaction_date) AS first_date FROM x GROUP BY 1),
cm AS (SELECT DISTINCT customer_id, CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(month(transaction_date) AS INTEGER) AS month FROM x)
SELECT cm.year, cm.month, count(*) AS customers,
  count(*) FILTER (WHERE year(f.first_date) = cm.year AND month(f.first_date) = cm.month) AS new_customers,
  count(*) - count(*) FILTER (WHERE year(f.first_date) = cm.year AND month(f.first_date) = cm.month) AS returning_customers
FROM cm JOIN f USING (customer_id) GROUP BY 1, 2"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {STAR_CTES},
b AS (SELECT transaction_id, count(*) AS n FROM fct WHERE transaction_id IS NOT NULL GROUP BY 1)
SELECT n AS lines_per_transaction, count(*) AS transactions FROM b GROUP BY 1"""

REFUNDS_BY_STORE_MONTH_SQL = f"""WITH {STAR_CTES}
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month, store_id,
  count(*) AS refund_lines,
  coalesce(CAST(sum(CAST(total_amount AS DECIMAL(28,6))) FILTER (WHERE total_amount < 0) AS DOUBLE), 0.0) AS refund_amount
FROM fct WHERE {_DATED} AND (quantity < 0 OR total_amount < 0) GROUP BY 1, 2, 3"""

_SUMMARY = f"""SELECT transaction_date AS date, {_money_sql("total_amount")} AS total_sales
FROM fct WHERE {_DATED} GROUP BY 1"""

MONTH_TO_DATE_SALES_SQL = f"""WITH {STAR_CTES}, s AS ({_SUMMARY})
SELECT date, total_sales, CAST(sum(CAST(total_sales AS DECIMAL(28,6))) OVER (
  PARTITION BY year(date), month(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS mtd_sales
FROM s"""

YEAR_OVER_YEAR_MONTHLY_SALES_SQL = f"""WITH {STAR_CTES}, s AS ({_SUMMARY}),
m AS (SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
      CAST(sum(CAST(total_sales AS DECIMAL(28,6))) AS DOUBLE) AS sales FROM s GROUP BY 1, 2)
SELECT m.year, m.month, m.sales, p.sales AS prior_year_sales,
  CASE WHEN p.sales <> 0 THEN (m.sales - p.sales) / p.sales END AS yoy_ratio
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month"""

BLANK_TO_NULL_FIELDS_SQL = f"""WITH {STAR_CTES}
SELECT transaction_id, product_id, nullif(trim(store_id), '') AS store_id, nullif(trim(customer_id), '') AS customer_id,
  nullif(trim(product_name), '') AS product_name, nullif(trim(category), '') AS category,
  nullif(trim(payment_method), '') AS payment_method
FROM stg"""

PAYMENT_METHOD_STANDARDIZED_SQL = f"""WITH {STAR_CTES}
SELECT transaction_id, product_id, payment_method, {_PAYMENT_STD} AS payment_method_std FROM stg"""

PAYMENT_MIX_MONTHLY_SQL = f"""WITH {STAR_CTES}
SELECT year, month, {_PAYMENT_STD} AS payment_method_std, count(*) AS lines,
  count(DISTINCT transaction_id) AS transactions, {_money_sql("total_amount")} AS total_sales
FROM enriched GROUP BY 1, 2, 3"""

LINE_SURROGATE_KEYS_SQL = f"""WITH {STAR_CTES}
SELECT transaction_id, product_id, md5(coalesce(transaction_id, '') || '|' || coalesce(product_id, '')) AS line_key
FROM fct"""

PRODUCTS_WITH_VARIANTS_SQL = f"""WITH {STAR_CTES}
SELECT product_id, count(*) AS variants,
  coalesce(list_sort(list_distinct(list(product_name) FILTER (WHERE product_name IS NOT NULL))), []) AS names,
  coalesce(list_sort(list_distinct(list(category) FILTER (WHERE category IS NOT NULL))), []) AS categories
FROM dim_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


# --- approximate aggregates ---------------------------------------------------

# Relative standard deviation asked of HyperLogLog++; estimates then stay
# well inside 5% of the exact distinct count.
APPROX_RSD = 0.01



def approx_distinct(c: str, rsd: float = APPROX_RSD):
    """Estimated distinct non-NULL values of ``c`` from two HyperLogLog++
    sketches of independently hashed values, taking the larger estimate.

    For small counts the sketch counts occupied registers, and two values
    landing in one register make it one short; such a collision in both
    sketches at once is very unlikely, so small groups stay exact while the
    aggregate remains a fixed-size, mergeable sketch.
    """
    v = F.col(c).cast("string")
    return F.greatest(
        F.approx_count_distinct(v, rsd),
        F.approx_count_distinct(F.concat(v, F.lit("\u0001salt")), rsd),
    )


# Accuracy of the quantile sketch: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_daily_unique_customers(fct: DataFrame, calendar: Calendar) -> DataFrame:
    """Estimated distinct customers per sales day, from a mergeable sketch
    instead of an exact distinct shuffle."""
    return (
        calendar_days(fct, calendar)
        .groupBy(F.col("transaction_date").alias("date"))
        .agg(approx_distinct("customer_id").alias("approx_customers"))
    )


def approx_store_basket_quantiles(fct: DataFrame) -> DataFrame:
    """Per store: basket count, and approximate median and 90th percentile of
    basket amounts (a basket is a store's transaction with an amount)."""
    baskets = (
        fct.where(F.col("transaction_id").isNotNull())
        .groupBy("store_id", "transaction_id")
        .agg(money_sum("total_amount").alias("amount"))
        .where(F.col("amount").isNotNull())
    )
    q = F.percentile_approx("amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        baskets.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("baskets"), q.alias("_q"))
        .select("store_id", "baskets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_products_store_month(fact_with_calendar: DataFrame) -> DataFrame:
    """Estimated distinct products per month and store."""
    return fact_with_calendar.groupBy("year", "month", "store_id").agg(
        approx_distinct("product_id").alias("approx_products")
    )


def hourly_sales_profile(fct: DataFrame, calendar: Calendar) -> DataFrame:
    """Per store (NULL its own group) and hour of the sale's wall-clock time:
    lines, distinct transactions and sales, for staffing by hour."""
    return (
        calendar_days(fct, calendar)
        .groupBy("store_id", F.hour("transaction_timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("transaction_id").alias("transactions"),
            money_sum("total_amount").alias("sales"),
        )
    )


def store_category_mix(performance_lines: DataFrame) -> DataFrame:
    """Per store and product category (NULL its own group): revenue, and its
    share of the store's revenue.  The window holds one store's categories."""
    per = performance_lines.groupBy("store_id", "category").agg(F.sum(_dec("total_amount")).alias("rev"))
    store = Window.partitionBy("store_id")
    return per.select(
        "store_id",
        "category",
        F.col("rev").cast("double").alias("revenue"),
        safe_divide(F.col("rev").cast("double"), F.sum("rev").over(store).cast("double")).alias("share"),
    )


HOURLY_SALES_PROFILE_SQL = f"""WITH {STAR_CTES}
SELECT store_id, CAST(hour(transaction_timestamp) AS INTEGER) AS hour, count(*) AS lines,
  count(DISTINCT transaction_id) AS transactions, {_money_sql("total_amount")} AS sales
FROM fct WHERE {_DATED} GROUP BY 1, 2"""

STORE_CATEGORY_MIX_SQL = f"""WITH {STAR_CTES},
c AS (SELECT e.store_id, e.category, sum(CAST(e.total_amount AS DECIMAL(28,6))) AS rev
      FROM enriched e WHERE e.{_DATED} GROUP BY 1, 2)
SELECT store_id, category, CAST(rev AS DOUBLE) AS revenue,
  CASE WHEN sum(rev) OVER (PARTITION BY store_id) <> 0
       THEN CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY store_id) AS DOUBLE) END AS share
FROM c"""


def _dec_total(sql: str, col: str) -> str:
    return f"(SELECT sum(CAST({col} AS DECIMAL(28,6))) FROM ({sql}) q)"


def _report_reconciliation_sql() -> str:
    dated = f"(SELECT sum(CAST(total_amount AS DECIMAL(28,6))) FROM fct WHERE {_DATED})"
    everything = "(SELECT sum(CAST(total_amount AS DECIMAL(28,6))) FROM fct)"
    paired = f"""(SELECT sum(CAST(f.total_amount AS DECIMAL(28,6))) FROM fct f
      JOIN dim_products p ON f.product_id = p.product_id WHERE f.{_DATED})"""
    rows = [
        ("rpt_sales_summary", _dec_total(reports.sales_summary_sql(), "total_sales"), dated),
        ("rpt_monthly_store_sales", _dec_total(reports.monthly_store_sales_sql(), "monthly_sales"), dated),
        ("rpt_customer_sales", _dec_total(reports.CUSTOMER_SALES_SQL, "lifetime_value"), everything),
        ("rpt_product_performance", _dec_total(reports.product_performance_sql(), "revenue"), paired),
    ]
    body = "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, CAST({got} AS DOUBLE) AS report_total, CAST({want} AS DOUBLE) AS expected_total"
        for name, got, want in rows
    )
    return f"""WITH {STAR_CTES}, t AS ({body})
SELECT report, report_total, expected_total,
  abs(coalesce(report_total, 0) - coalesce(expected_total, 0)) <= 1e-6 * greatest(1, abs(coalesce(expected_total, 0))) AS matches
FROM t"""


# Reference SQL (DuckDB) for the reconciliation of the four reports.
REPORT_RECONCILIATION_SQL = _report_reconciliation_sql()


def store_return_rate(fact_with_calendar: DataFrame) -> DataFrame:
    """Per month and store (NULL its own group): lines, returned lines
    (negative quantity or amount) and the share of lines returned."""
    returned = (F.col("quantity") < 0) | (F.col("total_amount") < 0)
    return (
        fact_with_calendar.groupBy("year", "month", "store_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(returned).alias("returned_lines"))
        .withColumn("return_rate", safe_divide("returned_lines", "lines"))
    )


STORE_RETURN_RATE_SQL = f"""WITH {STAR_CTES}
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month, store_id,
  count(*) AS lines, count(*) FILTER (WHERE quantity < 0 OR total_amount < 0) AS returned_lines,
  CAST(count(*) FILTER (WHERE quantity < 0 OR total_amount < 0) AS DOUBLE) / count(*) AS return_rate
FROM fct WHERE {_DATED} GROUP BY 1, 2, 3"""
