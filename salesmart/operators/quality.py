"""Data-quality checks.  Each check returns its violations as a DataFrame;
an empty result is a pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import as_of_date
from salesmart.functions.measures import line_amount
from salesmart.operators.star import STAR_CTES
from salesmart.schemas import FACT_COLUMNS
from salesmart.sources.calendar import Calendar

NOT_NULL_CHECKS = [
    ("not_null_stg_transaction_id", "stg", "transaction_id"),
    ("not_null_stg_store_id", "stg", "store_id"),
    ("not_null_stg_product_id", "stg", "product_id"),
    ("not_null_fct_transaction_id", "fct", "transaction_id"),
    ("not_null_fct_store_id", "fct", "store_id"),
    ("not_null_fct_product_id", "fct", "product_id"),
]


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (empty text is not NULL)."""
    return df.where(F.col(col).isNull())


def not_null_report(stg: DataFrame) -> DataFrame:
    """The six not-null checks on staging and fact, one row per violation.

    The fact has one row for every staged line, with the same ids, so one pass
    over staging answers the checks on both.
    """
    failed = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(name)) for name, _, c in NOT_NULL_CHECKS]))
    return stg.select(F.explode(failed).alias("check_name"), "transaction_id", "product_id", "store_id")


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` found on more than one row, with the count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where("n_records > 1")
    )


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key tuples (NULL equal to NULL) found on more than one row."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records")).where("n_records > 1")


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` equals no parent ``field``.

    The child's distinct values are found first (combined map side, so a
    value held by a large share of the rows is one row per task), only those
    are checked against the parent, and the child rows are then matched to
    the few orphan values, a join AQE turns into a broadcast when the orphans
    are few.
    """
    values = child.where(F.col(col).isNotNull()).select(F.col(col).alias("_v")).distinct()
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    orphans = values.join(keys, F.col("_v") == F.col("_parent_key"), "left_anti")
    return child.join(orphans, F.col(col) == F.col("_v"), "left_semi")


def relationships_report(fct: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose store or product has no dimension row."""
    a = check_relationships(fct, "store_id", stores, "store_id").select(
        F.lit("relationships_fct_store").alias("check_name"),
        "transaction_id",
        "product_id",
        F.col("store_id").alias("value"),
    )
    b = check_relationships(fct, "product_id", products, "product_id").select(
        F.lit("relationships_fct_product").alias("check_name"),
        "transaction_id",
        "product_id",
        F.col("product_id").alias("value"),
    )
    return a.unionByName(b)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with row counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*list(values)))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_duplicate_transactions(fct: DataFrame) -> DataFrame:
    """Transaction ids, NULL included, on more than one fact row."""
    return fct.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("cnt")).where("cnt > 1")


def check_negative_sales(fct: DataFrame) -> DataFrame:
    """Fact rows with a negative amount; zero and NULL pass."""
    return fct.where(F.col("total_amount") < 0).select(*FACT_COLUMNS)


def check_invalid_quantity(fct: DataFrame) -> DataFrame:
    """Fact rows with a quantity of zero or less; NULL passes."""
    return fct.where(F.col("quantity") <= 0).select(*FACT_COLUMNS)


def check_missing_category(products: DataFrame) -> DataFrame:
    """Product variants without a category; an empty category passes."""
    return products.where(F.col("category").isNull()).select("product_id", "product_name", "category")


def check_future_transactions(fct: DataFrame, calendar: Calendar) -> DataFrame:
    """Fact rows dated after ``as_of`` that still fall inside the calendar;
    undated rows and rows beyond the calendar's last day are not reported."""
    return fct.where(
        calendar.key_range("date_key") & (F.col("transaction_date") > as_of_date(calendar.as_of))
    ).select(*FACT_COLUMNS)


def orphan_facts(fct: DataFrame, calendar: Calendar) -> DataFrame:
    """One row: the number of fact rows with no calendar day, undated included."""
    return fct.agg(F.count_if(~calendar.key_range("date_key")).alias("n"))


def date_range(dim_date: DataFrame) -> DataFrame:
    """One row: the first and last day the calendar covers."""
    return dim_date.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def total_amount_mismatches(stg: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Staged lines whose total differs from quantity x unit price.

    With tolerance 0 the comparison is exact double equality, so 3 x 0.10
    against 0.30 is reported; with a positive tolerance only differences
    larger than it are.
    """
    expected = line_amount("quantity", "unit_price")
    complete = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("total_amount").isNotNull()
    if tolerance and tolerance > 0:
        bad = F.abs(F.col("expected_amount") - F.col("total_amount")) > F.lit(float(tolerance))
    else:
        bad = F.col("expected_amount") != F.col("total_amount")
    return (
        stg.where(complete)
        .select("transaction_id", "product_id", "quantity", "unit_price", "total_amount", expected.alias("expected_amount"))
        .where(bad)
    )


def _sql_in_calendar(calendar: Calendar) -> str:
    return f"transaction_date BETWEEN DATE '{calendar.first_day}' AND DATE '{calendar.last_day}'"


# Reference SQL (DuckDB) for the checks, over a view named store_files_raw
# (and check_catalog for accepted values).
CHECK_NOT_NULL_SQL = f"WITH {STAR_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS check_name, transaction_id, product_id, store_id FROM {model} WHERE {col} IS NULL"
    for name, model, col in NOT_NULL_CHECKS
)

CHECK_UNIQUE_TRANSACTION_ID_SQL = f"""WITH {STAR_CTES}
SELECT transaction_id, count(*) AS n_records FROM stg WHERE transaction_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

CHECK_UNIQUE_LINE_KEY_SQL = f"""WITH {STAR_CTES}
SELECT transaction_id, product_id, count(*) AS n_records FROM fct GROUP BY 1, 2 HAVING count(*) > 1"""

CHECK_RELATIONSHIPS_SQL = f"""WITH {STAR_CTES}
SELECT 'relationships_fct_store' AS check_name, transaction_id, product_id, store_id AS value FROM fct f
WHERE store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_stores d WHERE d.store_id = f.store_id)
UNION ALL
SELECT 'relationships_fct_product', transaction_id, product_id, product_id FROM fct f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id)"""

CHECK_ACCEPTED_VALUES_SQL = f"""WITH {STAR_CTES},
av AS (SELECT check_name, model, column_names[1] AS col, accepted_values FROM check_catalog
       WHERE check_type = 'accepted_values'),
vals AS (SELECT 'stg_store_files' AS model, 'payment_method' AS col, payment_method AS value FROM stg
         UNION ALL SELECT 'stg_store_files', 'category', category FROM stg
         UNION ALL SELECT 'dim_products', 'category', category FROM dim_products)
SELECT av.check_name, v.value, count(*) AS n_records
FROM av JOIN vals v ON v.model = av.model AND v.col = av.col
WHERE v.value IS NOT NULL AND NOT list_contains(av.accepted_values, v.value)
GROUP BY 1, 2"""

CHECK_DUPLICATE_TRANSACTIONS_SQL = f"""WITH {STAR_CTES}
SELECT transaction_id, count(*) AS cnt FROM fct GROUP BY 1 HAVING count(*) > 1"""

CHECK_NEGATIVE_SALES_SQL = f"WITH {STAR_CTES} SELECT * FROM fct WHERE total_amount < 0"

CHECK_INVALID_QUANTITY_SQL = f"WITH {STAR_CTES} SELECT * FROM fct WHERE quantity <= 0"

CHECK_MISSING_CATEGORY_SQL = f"WITH {STAR_CTES} SELECT * FROM dim_products WHERE category IS NULL"

CHECK_FUTURE_TRANSACTIONS_SQL = f"""WITH {STAR_CTES}
SELECT * FROM fct WHERE {_sql_in_calendar(Calendar())} AND transaction_date > current_date"""

ORPHAN_FACTS_SQL = f"""WITH {STAR_CTES}
SELECT count(*) FILTER (WHERE NOT coalesce({_sql_in_calendar(Calendar())}, false)) AS n FROM fct"""

TOTAL_AMOUNT_MISMATCHES_SQL = f"""WITH {STAR_CTES}
SELECT transaction_id, product_id, quantity, unit_price, total_amount,
  CAST(quantity AS DOUBLE) * unit_price AS expected_amount
FROM stg WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
  AND CAST(quantity AS DOUBLE) * unit_price <> total_amount"""
