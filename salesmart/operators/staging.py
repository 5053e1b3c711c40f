"""Staging and intermediate models, and the high-water-mark filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import SALE_TIME_PATTERN, parse_timestamp
from salesmart.functions.measures import cast_measures, line_amount
from salesmart.functions.text import clean_text
from salesmart.operators.dedupe import LATEST_PER_KEY_SQL, latest_per_key
from salesmart.schemas import ENRICHED_COLUMNS, STAGED_COLUMNS


def stage_rows(current: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Type and clean already-deduplicated raw rows (no row is dropped); columns
    named in ``keep`` are passed on as they are.

    Sale time is parsed leniently (bad text becomes NULL), names and
    categories lose outer spaces, quantity and amounts are cast strictly and
    payment method is lower-cased.  IDs and payment method are not trimmed.
    """
    cleaned = clean_text(cast_measures(current), trim_cols=["product_name", "category"], lower_cols=["payment_method"])
    return cleaned.select(
        "transaction_id",
        "store_id",
        "product_id",
        "customer_id",
        parse_timestamp("transaction_timestamp").alias("transaction_timestamp"),
        "product_name",
        "category",
        "quantity",
        "unit_price",
        "total_amount",
        "payment_method",
        "_extracted_at",
        *keep,
    )


def stage_sales(raw: DataFrame) -> DataFrame:
    """Staging model: the current version of each line, typed and cleaned.

    Casting happens after the dedupe, so a superseded version holding text
    that is not a number can never fail the run.
    """
    return stage_rows(latest_per_key(raw)).select(*STAGED_COLUMNS)


def enrich_sales(stg: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Intermediate model: adds calculated_amount, transaction_date, year and month;
    columns named in ``keep`` are passed on as they are."""
    d = F.to_date(F.col("transaction_timestamp"))
    return stg.select(
        *STAGED_COLUMNS,
        line_amount("quantity", "unit_price").alias("calculated_amount"),
        d.alias("transaction_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        *keep,
    ).select(*ENRICHED_COLUMNS, *keep)


def incremental_filter(source: DataFrame, target: DataFrame | None, ts_col: str = "_extracted_at") -> DataFrame:
    """Rows of ``source`` extracted strictly after the target's latest stamp.

    With no target, or a target holding no non-NULL stamp, every row passes
    (a first load).  Otherwise rows with a NULL stamp are left out.

    The target's maximum is one scalar, computed once (a Parquet target
    answers it from row-group statistics) and applied as a literal, so the
    filter is pushed into the source scan and skips old row groups.
    """
    high_water = high_water_mark(target, ts_col)
    if high_water is None:
        return source
    return source.where(F.col(ts_col) > F.timestamp_micros(F.lit(high_water)))


def high_water_mark(target: DataFrame | None, ts_col: str = "_extracted_at") -> int | None:
    """Latest non-NULL stamp in ``target`` in microseconds since 1970 (UTC), or
    None when there is none.  A number is exact where a local time may be
    ambiguous."""
    if target is None:
        return None
    return target.agg(F.unix_micros(F.max(ts_col)).alias("hw")).first()["hw"]


_TS = "transaction_timestamp"
_P = SALE_TIME_PATTERN

# Reference SQL (DuckDB): common table expressions for the current lines
# (latest), the staging model (stg) and the intermediate model (enriched),
# over a view named store_files_raw.
STAGING_CTES = f"""
latest AS ({LATEST_PER_KEY_SQL}),
stg AS (
SELECT transaction_id, store_id, product_id, customer_id,
  CASE WHEN regexp_matches({_TS}, '{_P}') THEN TRY_CAST(
    regexp_extract({_TS}, '{_P}', 1) || ' ' ||
    coalesce(nullif(regexp_extract({_TS}, '{_P}', 2), ''), '00:00:00') AS TIMESTAMP) END AS {_TS},
  trim(product_name) AS product_name,
  trim(category) AS category,
  CAST(CAST(trim(quantity) AS DECIMAL(38,0)) AS BIGINT) AS quantity,
  CAST(trim(unit_price) AS DOUBLE) AS unit_price,
  CAST(trim(total_amount) AS DOUBLE) AS total_amount,
  lower(payment_method) AS payment_method,
  _extracted_at
FROM latest),
enriched AS (
SELECT *, CAST(quantity AS DOUBLE) * unit_price AS calculated_amount,
  CAST({_TS} AS DATE) AS transaction_date,
  CAST(year({_TS}) AS INTEGER) AS year,
  CAST(month({_TS}) AS INTEGER) AS month
FROM stg)
"""

STAGE_SALES_SQL = f"WITH {STAGING_CTES} SELECT * FROM stg"
ENRICH_SALES_SQL = f"WITH {STAGING_CTES} SELECT * FROM enriched"
