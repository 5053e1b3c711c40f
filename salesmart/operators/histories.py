"""What changed over time: versions of sale lines, prices of products, days on
which a store delivered nothing, and reported days whose figures changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import SALE_TIME_PATTERN
from salesmart.functions.measures import MONEY_DECIMAL, NUMBER_PATTERN, readable_measures
from salesmart.operators.dedupe import TIE_BREAK_COLUMNS, latest_per_key
from salesmart.operators.staging import stage_rows
from salesmart.operators.star import STAR_CTES, calendar_days, in_calendar_sql
from salesmart.schemas import CSV_COLUMNS, LINE_KEY
from salesmart.sources.calendar import Calendar
from salesmart.storage import Workspace

_VALUES = [c for c in CSV_COLUMNS if c not in LINE_KEY]


def sale_line_history(raw: DataFrame) -> DataFrame:
    """Every version of every sale line with the time span in which it was
    current, so that reports can be restated for any past time.

    Resent lines without a change extend the version before them.
    """
    by_time = Window.partitionBy(*LINE_KEY).orderBy(F.col("_extracted_at").asc_nulls_last())
    values = F.struct(*_VALUES)
    versions = latest_per_key(raw, keys=[*LINE_KEY, "_extracted_at"]).withColumn("_before", F.lag(values).over(by_time))
    changed = versions.where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(values))
    return changed.select(
        *LINE_KEY,
        F.row_number().over(by_time).alias("version"),
        *_VALUES,
        F.col("_extracted_at").alias("valid_from"),
        F.lead("_extracted_at").over(by_time).alias("valid_to"),
        F.lead(F.lit(True)).over(by_time).isNull().alias("is_current"),
    )


def missing_store_days(fact_with_calendar: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a store has no sale line, from its first
    sale up to the latest sale of any store, to chase missing files.

    Store ids are compared without outer spaces and in upper case.  A store has
    at most one row per calendar day when its days are put in order.
    """
    days = fact_with_calendar.select(F.upper(F.trim("store_id")).alias("store_id"), "date").where("store_id <> ''").distinct()
    latest = days.select(F.max("date")).scalar()
    following = F.lead("date").over(Window.partitionBy("store_id").orderBy("date"))
    gaps = days.withColumn("_next", F.coalesce(following, F.date_add(latest, 1)))
    return gaps.where(F.date_diff("_next", "date") > 1).select(
        "store_id",
        F.date_add("date", 1).alias("first_missing_day"),
        F.date_sub("_next", 1).alias("last_missing_day"),
        (F.date_diff("_next", "date") - 1).alias("days"),
    )


def product_price_history(fct: DataFrame, calendar: Calendar) -> DataFrame:
    """Unbroken periods in which a product sold at one unit price: first and last
    sale date and the number of lines.  A price that returns begins a new
    period.  Lines are summed per day and price before they are put in order."""
    daily = (
        calendar_days(fct, calendar)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", "transaction_date", "unit_price")
        .agg(F.min("transaction_timestamp").alias("_since"), F.count(F.lit(1)).alias("_n"))
    )
    order = Window.partitionBy("product_id").orderBy("transaction_date", "_since", F.col("unit_price").asc_nulls_first())
    first = (F.row_number().over(order) == 1) | ~F.lag("unit_price").over(order).eqNullSafe(F.col("unit_price"))
    periods = daily.withColumn("_first", first.cast("int")).withColumn("_period", F.sum("_first").over(order))
    return (
        periods.groupBy("product_id", "_period", "unit_price")
        .agg(F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"), F.sum("_n").alias("lines"))
        .drop("_period")
    )


#: Figures of the daily summary and their short names in a list of restatements.
_FIGURES = {
    "total_sales": "sales",
    "total_quantity": "quantity",
    "total_transactions": "transactions",
    "unique_customers": "customers",
}
#: Sales that differ by no more than this are the same.
SALES_TOLERANCE = 0.005


def report_restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Days of the daily summary ``old`` whose figures differ in ``new``, with both.
    A day that ``new`` no longer has is listed with NULL figures."""
    before = old.select("date", *[F.col(c).alias(f"old_{n}") for c, n in _FIGURES.items()])
    after = new.select("date", *[F.col(c).alias(f"new_{n}") for c, n in _FIGURES.items()])
    sales = F.coalesce(F.abs(F.col("new_sales") - F.col("old_sales")) > SALES_TOLERANCE, F.col("new_sales").isNull() != F.col("old_sales").isNull())
    others = [~F.col(f"old_{n}").eqNullSafe(F.col(f"new_{n}")) for n in list(_FIGURES.values())[1:]]
    figures = [f"{when}_{n}" for n in _FIGURES.values() for when in ("old", "new")]
    return before.join(after, "date", "left").where(sales | others[0] | others[1] | others[2]).select("date", *figures)


def utc_date(stamp: str) -> Column:
    """The UTC calendar day of a point in time, whatever the session's time zone."""
    return F.expr(f"date_from_unix_date(cast(floor(unix_micros({stamp}) / 86400000000) as int))")


def summary_at_many_times(raw: DataFrame, calendar: Calendar) -> DataFrame:
    """The daily summary as it stood at the end of every month (``as_of``), to see how
    late and corrected lines changed it.

    A line counts from the month of a version's sync until the month that brings the
    next one.  Each version therefore adds its figures in one month and takes them back in
    another, and the figures of a day at any time are the sum of all that came
    before.  Transactions and customers count while any of their lines does.  The
    log is read once, not once for every month.  A number that cannot be read is
    NULL while its version is current.
    """
    work = Workspace(raw.sparkSession, "summary-at-many-times")
    month = F.trunc(utc_date("_extracted_at"), "month")
    newest = latest_per_key(raw.withColumn("_month", month), keys=[*LINE_KEY, "_month"])
    upcoming = F.lead("_month").over(Window.partitionBy(*LINE_KEY).orderBy("_month"))
    lines = stage_rows(readable_measures(newest.withColumn("_until", upcoming)), keep=["_month", "_until"])
    lines = lines.withColumn("date", F.to_date("transaction_timestamp")).where(calendar.contains("date"))

    changes = F.array(*[F.struct(F.col(m).alias("month"), F.lit(sign).alias("sign")) for m, sign in (("_month", 1), ("_until", -1))])
    events = lines.select("date", "transaction_id", "customer_id", "quantity", "total_amount", F.explode(changes).alias("_e"))
    signed = F.col("_e.sign")
    events = events.where("_e.month is not null").groupBy("date", "transaction_id", "customer_id", F.col("_e.month").alias("month")).agg(
        F.sum(signed).alias("lines"),
        F.coalesce(F.sum(F.col("total_amount").cast(MONEY_DECIMAL) * signed), F.lit(0)).cast(MONEY_DECIMAL).alias("sales"),
        F.coalesce(F.sum(F.when(F.col("total_amount").isNotNull(), signed)), F.lit(0)).alias("priced"),
        F.coalesce(F.sum(F.col("quantity") * signed), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(F.col("quantity").isNotNull(), signed)), F.lit(0)).alias("counted"),
    )
    events = work.store(events, "events")
    figures = ["lines", "sales", "priced", "units", "counted", "transactions", "customers"]

    def come_and_gone(key: str, figure: str) -> DataFrame:
        """+1 in the month in which a day's first line of ``key`` appears, -1 when its last one goes."""
        own = events.where(F.col(key).isNotNull()).groupBy("date", key, "month").agg(F.sum("lines").alias("_n"))
        now = F.sum("_n").over(Window.partitionBy("date", key).orderBy("month"))
        change = (now > 0).cast("int") - (now - F.col("_n") > 0).cast("int")
        return own.select("date", "month", change.cast("long").alias(figure))

    parts = [events, come_and_gone("transaction_id", "transactions"), come_and_gone("customer_id", "customers")]
    changed = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    changed = changed.groupBy("date", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures])

    by_month = Window.partitionBy("date").orderBy("month")  # at most one row for each month of syncs
    standing = changed.select("date", "month", F.lead("month").over(by_month).alias("_next"), *[F.sum(c).over(by_month).alias(c) for c in figures])
    last = F.lit(raw.agg(F.max(month)).first()[0]).cast("date")
    until = F.coalesce(F.add_months("_next", -1), last)
    standing = standing.where("lines > 0").withColumn("_m", F.explode(F.sequence("month", until, F.expr("interval 1 month"))))
    return standing.select(
        F.last_day("_m").alias("as_of"),
        "date",
        F.when(F.col("priced") > 0, F.round("sales", 2).cast("double")).alias("total_sales"),
        F.when(F.col("counted") > 0, F.col("units")).alias("total_quantity"),
        F.col("transactions").alias("total_transactions"),
        F.col("customers").alias("unique_customers"),
    )


_STAMP_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in TIE_BREAK_COLUMNS)

# Reference SQL (DuckDB), with the default calendar, over a view named store_files_raw.
SALE_LINE_HISTORY_SQL = f"""WITH v AS (
  SELECT * FROM store_files_raw
  QUALIFY row_number() OVER (PARTITION BY transaction_id, product_id, _extracted_at ORDER BY {_STAMP_ORDER}) = 1),
c AS (
  SELECT * FROM v
  WINDOW w AS (PARTITION BY transaction_id, product_id ORDER BY _extracted_at NULLS LAST)
  QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _VALUES)})
SELECT transaction_id, product_id, CAST(row_number() OVER w AS INTEGER) AS version, {", ".join(_VALUES)},
  _extracted_at AS valid_from, lead(_extracted_at) OVER w AS valid_to, lead(true) OVER w IS NULL AS is_current
FROM c WINDOW w AS (PARTITION BY transaction_id, product_id ORDER BY _extracted_at NULLS LAST)"""

MISSING_STORE_DAYS_SQL = f"""WITH {STAR_CTES},
sold AS (SELECT DISTINCT upper(trim(store_id, ' ')) AS store_id, transaction_date AS d FROM fct
  WHERE {in_calendar_sql(Calendar())} AND trim(store_id, ' ') <> ''),
due AS (SELECT store_id, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM sold), INTERVAL 1 DAY)) AS DATE) AS d
  FROM sold GROUP BY store_id),
missing AS (SELECT store_id, d, d - CAST(row_number() OVER (PARTITION BY store_id ORDER BY d) AS INTEGER) AS run
  FROM due ANTI JOIN sold USING (store_id, d))
SELECT store_id, min(d) AS first_missing_day, max(d) AS last_missing_day, CAST(count(*) AS INTEGER) AS days
FROM missing GROUP BY store_id, run"""

_NUMBER = NUMBER_PATTERN.replace("\\d", "[0-9]")
_SALE_TIME = f"""TRY_CAST(regexp_extract(transaction_timestamp, '{SALE_TIME_PATTERN}', 1) AS DATE)"""
SUMMARY_AT_MANY_TIMES_SQL = f"""WITH ends AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(_extracted_at)), max(_extracted_at), INTERVAL 1 MONTH)) AS DATE)) AS as_of
  FROM store_files_raw),
v AS (SELECT as_of, transaction_id, customer_id, {_SALE_TIME} AS date,
    CASE WHEN regexp_matches(trim(quantity), '{_NUMBER}') THEN CAST(CAST(trim(quantity) AS DECIMAL(38,0)) AS BIGINT) END AS q,
    CASE WHEN regexp_matches(trim(total_amount), '{_NUMBER}') THEN CAST(CAST(trim(total_amount) AS DOUBLE) AS DECIMAL(28,6)) END AS a
  FROM store_files_raw JOIN ends ON CAST(_extracted_at AS TIMESTAMP) < as_of + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY as_of, transaction_id, product_id ORDER BY _extracted_at DESC, {_STAMP_ORDER}) = 1)
SELECT as_of, date, CAST(round(sum(a), 2) AS DOUBLE) AS total_sales, CAST(sum(q) AS BIGINT) AS total_quantity,
  count(DISTINCT transaction_id) AS total_transactions, count(DISTINCT customer_id) AS unique_customers
FROM v WHERE {in_calendar_sql(Calendar(), "date")} GROUP BY 1, 2"""

PRODUCT_PRICE_HISTORY_SQL = f"""WITH {STAR_CTES},
daily AS (SELECT product_id, transaction_date AS d, unit_price, min(transaction_timestamp) AS since, count(*) AS n
  FROM fct WHERE product_id IS NOT NULL AND {in_calendar_sql(Calendar())} GROUP BY 1, 2, 3),
numbered AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY d, since, unit_price NULLS FIRST) AS i FROM daily),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY i) AS run FROM numbered)
SELECT product_id, unit_price, min(d) AS first_date, max(d) AS last_date, CAST(sum(n) AS BIGINT) AS lines
FROM runs GROUP BY product_id, unit_price, run"""


def report_restatements_sql(old_summary: str, new_summary: str) -> str:
    """Reference SQL (DuckDB) for the restated days between two daily summaries."""
    figures = ", ".join(f"o.{c} AS old_{n}, n.{c} AS new_{n}" for c, n in _FIGURES.items())
    return f"""SELECT o.date, {figures}
FROM ({old_summary}) o LEFT JOIN ({new_summary}) n ON o.date = n.date
WHERE coalesce(abs(o.total_sales - n.total_sales) > {SALES_TOLERANCE}, (o.total_sales IS NULL) <> (n.total_sales IS NULL))
  OR o.total_quantity IS DISTINCT FROM n.total_quantity OR o.total_transactions IS DISTINCT FROM n.total_transactions
  OR o.unique_customers IS DISTINCT FROM n.unique_customers"""
