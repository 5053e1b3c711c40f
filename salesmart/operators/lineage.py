"""Monitoring the raw log: sync batches, resent line versions, late arrival
and lines that cannot be staged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import SALE_TIME_PATTERN, parse_timestamp
from salesmart.functions.measures import NUMBER_PATTERN, is_unreadable
from salesmart.schemas import BASKET, CSV_COLUMNS, LINE_KEY, RAW_COLUMNS

# Validation rules in reporting order: (reason, column).
QUARANTINE_RULES = [
    ("missing_transaction_id", "transaction_id"),
    ("missing_product_id", "product_id"),
    ("bad_timestamp", "transaction_timestamp"),
    ("bad_quantity", "quantity"),
    ("bad_unit_price", "unit_price"),
    ("bad_total_amount", "total_amount"),
]


def _utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def _rule_fails(reason: str, col: str) -> Column:
    c = F.col(col)
    if reason.startswith("missing_"):
        return c.isNull()
    if reason == "bad_timestamp":
        return c.isNotNull() & parse_timestamp(c).isNull()
    return is_unreadable(c)


def failed_rules() -> Column:
    """The rules that a raw row fails, in rule order."""
    return F.filter(
        F.array(*[F.when(_rule_fails(r, c), F.lit(r)) for r, c in QUARANTINE_RULES]),
        lambda x: x.isNotNull(),
    )


def quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Every raw row with ``reasons``: the rules it fails, in rule order."""
    return raw.withColumn("reasons", failed_rules())


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean raw rows, quarantined rows with their reasons)."""
    tagged = quarantine_reasons(raw)
    clean = tagged.where(F.size("reasons") == 0).select(*raw.columns)
    bad = tagged.where(F.size("reasons") > 0).select(
        "transaction_id", "product_id", "_extracted_at", "_source_file", "reasons"
    )
    return clean, bad


def quarantine_bad_lines(raw: DataFrame) -> DataFrame:
    """One row per raw row (repeats included) failing at least one rule."""
    return split_quarantine(raw)[1]


def quarantine(raw: DataFrame, quarantine_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the failing rows to the quarantine table at ``quarantine_dir``
    (replacing an earlier run) and return (rows passed on, stored quarantine)."""
    clean, bad = split_quarantine(raw)
    bad.write.mode("overwrite").parquet(quarantine_dir)
    return clean, raw.sparkSession.read.parquet(quarantine_dir)


def sync_batch_summary(raw: DataFrame) -> DataFrame:
    """Per extraction stamp: rows, line keys, first-seen keys, resent keys
    and exact repeat rows.

    Rows are dealt by basket (one shuffle of the log) and then grouped whole, which counts
    the exact repeats; the key's first stamp comes from a window over one key's
    stamps, a handful of rows.  All of it happens in shuffle partitions of
    bounded size.
    """
    whole = raw.repartition(*BASKET).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_stamp_rows = whole.groupBy(F.col("_extracted_at").alias("extracted_at")).agg(
        F.sum("_n").alias("rows"), (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows")
    )
    key_stamps = whole.select("_extracted_at", *LINE_KEY).distinct()
    first = F.min("_extracted_at").over(Window.partitionBy(*[F.col(k) for k in LINE_KEY]))
    per_stamp_keys = (
        key_stamps.withColumn("_first", first)
        .groupBy(F.col("_extracted_at").alias("extracted_at"))
        .agg(
            F.count(F.lit(1)).alias("line_keys"),
            F.count_if(F.col("_extracted_at") == F.col("_first")).alias("new_keys"),
        )
        .withColumn("resent_keys", F.col("line_keys") - F.col("new_keys"))
    )
    return per_stamp_rows.join(per_stamp_keys, "extracted_at").select(
        "extracted_at", "rows", "line_keys", "new_keys", "resent_keys", "repeated_rows"
    )


VERSIONED_COLUMNS = [c for c in CSV_COLUMNS if c not in LINE_KEY]


def line_version_history(raw: DataFrame) -> DataFrame:
    """Line keys resent with different values: how many distinct versions,
    when first and last extracted, and which fields changed.

    A field changed when it takes more than one distinct value, NULL counting
    as a value: its least and greatest non-NULL values differ, or it is NULL
    on some versions and not on others.  The log is dealt by basket first: almost every
    line has one version, so there is little to combine before a shuffle, and all
    aggregates then need only this one.
    """
    version = F.struct(*[F.col(c) for c in VERSIONED_COLUMNS + ["_extracted_at"]])
    aggs = [
        F.count_distinct(version).alias("versions"),
        F.min("_extracted_at").alias("first_extracted_at"),
        F.max("_extracted_at").alias("last_extracted_at"),
        F.count(F.lit(1)).alias("_rows"),
    ]
    for i, c in enumerate(VERSIONED_COLUMNS):
        aggs += [F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"), F.count(c).alias(f"_nn{i}")]
    grouped = raw.repartition(*BASKET).groupBy(*LINE_KEY).agg(*aggs).where("versions >= 2")
    changed = F.filter(
        F.array(
            *[
                F.when(
                    (F.col(f"_lo{i}") != F.col(f"_hi{i}"))
                    | ((F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("_rows"))),
                    F.lit(c),
                )
                for i, c in enumerate(VERSIONED_COLUMNS)
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return grouped.select(
        *LINE_KEY, "versions", "first_extracted_at", "last_extracted_at", changed.alias("changed_columns")
    )


def arrival_lag(raw: DataFrame) -> DataFrame:
    """Lines per (sync date, days between sale date and sync date)."""
    sync_date = _utc_date(F.col("_extracted_at"))
    sale_date = F.to_date(parse_timestamp("transaction_timestamp"))
    return raw.groupBy(
        sync_date.alias("sync_date"), F.datediff(sync_date, sale_date).cast("int").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("lines"))


# Reference SQL (DuckDB) over a view named store_files_raw.
_ALL = ", ".join(RAW_COLUMNS)

SYNC_BATCH_SUMMARY_SQL = f"""
WITH w AS (SELECT {_ALL}, count(*) AS n FROM store_files_raw GROUP BY ALL),
r AS (SELECT _extracted_at AS extracted_at, sum(n) AS rows, sum(n) - count(*) AS repeated_rows FROM w GROUP BY 1),
ks AS (SELECT DISTINCT _extracted_at, transaction_id, product_id FROM store_files_raw),
kf AS (SELECT *, min(_extracted_at) OVER (PARTITION BY transaction_id, product_id) AS first_at FROM ks),
k AS (SELECT _extracted_at AS extracted_at, count(*) AS line_keys,
      count(*) FILTER (WHERE _extracted_at = first_at) AS new_keys FROM kf GROUP BY 1)
SELECT r.extracted_at, CAST(r.rows AS BIGINT) AS rows, k.line_keys, k.new_keys,
  k.line_keys - k.new_keys AS resent_keys, CAST(r.repeated_rows AS BIGINT) AS repeated_rows
FROM r JOIN k USING (extracted_at)"""

_VERSIONED = [c for c in CSV_COLUMNS if c not in LINE_KEY]

LINE_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT transaction_id, product_id, {", ".join(_VERSIONED)}, _extracted_at FROM store_files_raw),
g AS (SELECT transaction_id, product_id, count(*) AS versions, min(_extracted_at) AS first_extracted_at,
      max(_extracted_at) AS last_extracted_at,
      {", ".join(f"count(DISTINCT coalesce({c}, chr(0) || 'null')) > 1 AS ch_{i}" for i, c in enumerate(_VERSIONED))}
      FROM v GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT transaction_id, product_id, versions, first_extracted_at, last_extracted_at,
  list_filter([{", ".join(f"CASE WHEN ch_{i} THEN '{c}' END" for i, c in enumerate(_VERSIONED))}], lambda x: x IS NOT NULL)
    AS changed_columns
FROM g"""

ARRIVAL_LAG_SQL = f"""
WITH x AS (
  SELECT CAST(timezone('UTC', _extracted_at) AS DATE) AS sync_date,
    CASE WHEN regexp_matches(transaction_timestamp, '{SALE_TIME_PATTERN}')
      THEN CAST(TRY_CAST(regexp_extract(transaction_timestamp, '{SALE_TIME_PATTERN}', 1) AS DATE) AS DATE) END AS d0,
    CASE WHEN regexp_matches(transaction_timestamp, '{SALE_TIME_PATTERN}') THEN TRY_CAST(
      regexp_extract(transaction_timestamp, '{SALE_TIME_PATTERN}', 1) || ' ' ||
      coalesce(nullif(regexp_extract(transaction_timestamp, '{SALE_TIME_PATTERN}', 2), ''), '00:00:00') AS TIMESTAMP) END AS ts
  FROM store_files_raw)
SELECT sync_date, CAST(sync_date - CAST(ts AS DATE) AS INTEGER) AS lag_days, count(*) AS lines
FROM x GROUP BY 1, 2"""

_TS_OK = f"""CASE WHEN regexp_matches(transaction_timestamp, '{SALE_TIME_PATTERN}') THEN TRY_CAST(
      regexp_extract(transaction_timestamp, '{SALE_TIME_PATTERN}', 1) || ' ' ||
      coalesce(nullif(regexp_extract(transaction_timestamp, '{SALE_TIME_PATTERN}', 2), ''), '00:00:00') AS TIMESTAMP) END"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH x AS (
  SELECT transaction_id, product_id, _extracted_at, _source_file, list_filter([
    CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id' END,
    CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
    CASE WHEN transaction_timestamp IS NOT NULL AND ({_TS_OK}) IS NULL THEN 'bad_timestamp' END,
    CASE WHEN quantity IS NOT NULL AND NOT regexp_matches(trim(quantity), '{NUMBER_PATTERN}') THEN 'bad_quantity' END,
    CASE WHEN unit_price IS NOT NULL AND NOT regexp_matches(trim(unit_price), '{NUMBER_PATTERN}') THEN 'bad_unit_price' END,
    CASE WHEN total_amount IS NOT NULL AND NOT regexp_matches(trim(total_amount), '{NUMBER_PATTERN}') THEN 'bad_total_amount' END
  ], lambda r: r IS NOT NULL) AS reasons
  FROM store_files_raw)
SELECT * FROM x WHERE len(reasons) > 0"""
