"""Ready-to-run jobs: each takes a Spark session and the folder holding the
source tables (``store_files_raw.parquet``, ``store_csv_lines.parquet``,
``check_catalog.parquet``) and returns the job's result as a DataFrame.

Jobs that publish tables write them under a stable work folder derived from
the session (see :mod:`salesmart.session`) unless a target is given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import audit_columns, null_if_blank, surrogate_key
from salesmart.functions.measures import readable_measures
from salesmart.operators import analytics, baskets, customers, dashboards, dedupe, forecasts, histories, lineage, product_names, quality, reports, star
from salesmart.operators.staging import enrich_sales, stage_rows, stage_sales
from salesmart.plans import checks, incremental
from salesmart.plans import warehouse as wh
from salesmart.schemas import STAGED_COLUMNS
from salesmart.session import work_dir
from salesmart.sources.calendar import DEFAULT_DAYS, DEFAULT_START, Calendar
from salesmart.sources import landed
from salesmart.sources.tables import read_check_catalog, read_csv_lines, read_raw
from salesmart.storage import Workspace
from salesmart.streaming.alerts import DeliveryWatch
from salesmart.streaming.current_lines import raw_table_stream


def _calendar(start: str = DEFAULT_START, days: int = DEFAULT_DAYS, as_of: str | None = None) -> Calendar:
    return Calendar(start, days, as_of)


def _enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return enrich_sales(stage_sales(read_raw(spark, source_dir)))


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.fact_sales(_enriched(spark, source_dir))


# --- models -----------------------------------------------------------------


def latest_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedupe.latest_per_key(read_raw(spark, source_dir))


def staged_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_sales(read_raw(spark, source_dir))


def enriched_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _enriched(spark, source_dir)


def sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact(spark, source_dir)


def store_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_stores(_enriched(spark, source_dir))


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_customers(_enriched(spark, source_dir))


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.dim_products(_enriched(spark, source_dir))


def daily_sales_summary(spark: SparkSession, source_dir: str, start: str = DEFAULT_START, days: int = DEFAULT_DAYS) -> DataFrame:
    return reports.sales_summary(_fact(spark, source_dir), _calendar(start, days))


def store_monthly_sales(spark: SparkSession, source_dir: str, start: str = DEFAULT_START, days: int = DEFAULT_DAYS) -> DataFrame:
    return reports.monthly_store_sales(_fact(spark, source_dir), _calendar(start, days))


def product_monthly_performance(
    spark: SparkSession, source_dir: str, start: str = DEFAULT_START, days: int = DEFAULT_DAYS
) -> DataFrame:
    enriched = _enriched(spark, source_dir)
    return reports.product_performance(star.fact_sales(enriched), star.dim_products(enriched), _calendar(start, days))


def customer_lifetime_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_sales(_fact(spark, source_dir))


def fact_lines_with_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.fact_with_calendar(_fact(spark, source_dir), _calendar())


def fact_lines_with_products(spark: SparkSession, source_dir: str) -> DataFrame:
    enriched = _enriched(spark, source_dir)
    return star.fact_with_products(star.fact_sales(enriched), star.dim_products(enriched), _calendar())


# --- warehouse --------------------------------------------------------------


def publish_warehouse(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: str = DEFAULT_START,
    days: int = DEFAULT_DAYS,
    as_of: str | None = None,
) -> DataFrame:
    """Build and publish all eleven tables; returns (layer, table_name, row_count)."""
    target_dir = target_dir or work_dir(spark, "warehouse", source_dir, start, str(days), str(as_of))
    built = wh.build_warehouse(read_raw(spark, source_dir), target_dir, _calendar(start, days, as_of))
    return built.row_counts()


def published_row_counts(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    target_dir = target_dir or work_dir(spark, "warehouse-counts", source_dir)
    built = wh.build_warehouse(read_raw(spark, source_dir), target_dir, _calendar())
    return wh.table_row_counts(built)


# --- dashboards -------------------------------------------------------------


def executive_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    cal = _calendar()
    return dashboards.executive_summary(reports.sales_summary(_fact(spark, source_dir), cal), cal)


def store_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    enriched = _enriched(spark, source_dir)
    monthly = reports.monthly_store_sales(star.fact_sales(enriched), _calendar())
    return dashboards.store_performance(monthly, star.dim_stores(enriched))


def product_dashboard(spark: SparkSession, source_dir: str, top_n: int | None = None) -> DataFrame:
    return dashboards.product_rankings(product_monthly_performance(spark, source_dir), top_n)


def customer_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboards.customer_insights(reports.customer_sales(_fact(spark, source_dir)))


# --- checks -----------------------------------------------------------------


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.not_null_report(staged_sales(spark, source_dir))


def duplicate_staged_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(staged_sales(spark, source_dir), "transaction_id")


def duplicate_fact_line_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique_combination(_fact(spark, source_dir), ["transaction_id", "product_id"])


def orphan_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    enriched = _enriched(spark, source_dir)
    return quality.relationships_report(star.fact_sales(enriched), star.dim_stores(enriched), star.dim_products(enriched))


def unaccepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted-value checks of the catalogue (enabled or not)."""
    enriched = _enriched(spark, source_dir)
    models = {"stg_store_files": enriched.select(*STAGED_COLUMNS), "dim_products": star.dim_products(enriched)}
    specs = [s for s in checks.load_catalog(read_check_catalog(spark, source_dir)) if s.check_type == "accepted_values"]
    parts = [
        quality.check_accepted_values(models[s.model], s.column_names[0], s.accepted_values or ()).select(
            F.lit(s.check_name).alias("check_name"), "value", "n_records"
        )
        for s in specs
    ]
    none = spark.createDataFrame([], "check_name string, value string, n_records bigint")
    return reduce(DataFrame.unionByName, parts, none)


def duplicate_fact_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_duplicate_transactions(_fact(spark, source_dir))


def negative_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_negative_sales(_fact(spark, source_dir))


def invalid_quantity_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_invalid_quantity(_fact(spark, source_dir))


def products_missing_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_missing_category(product_dimension(spark, source_dir))


def future_dated_lines(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    return quality.check_future_transactions(_fact(spark, source_dir), _calendar(as_of=as_of))


def undated_fact_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_facts(_fact(spark, source_dir), _calendar())


def amount_mismatches(spark: SparkSession, source_dir: str, tolerance: float = 0.0) -> DataFrame:
    return quality.total_amount_mismatches(staged_sales(spark, source_dir), tolerance)


def catalogued_quality_report(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    names: list[str] | None = None,
    models: list[str] | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Build the warehouse, then evaluate the selected catalogue checks."""
    target_dir = target_dir or work_dir(spark, "quality", source_dir, str(as_of))
    built = wh.build_warehouse(read_raw(spark, source_dir), target_dir, _calendar(as_of=as_of))
    specs = checks.select_checks(checks.load_catalog(read_check_catalog(spark, source_dir)), names, models)
    return checks.quality_report(specs, built)


def stored_check_failures(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    names: list[str] | None = None,
    models: list[str] | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Build the warehouse, then store each selected check's violating rows."""
    target_dir = target_dir or work_dir(spark, "failures", source_dir, str(as_of))
    built = wh.build_warehouse(read_raw(spark, source_dir), target_dir, _calendar(as_of=as_of))
    specs = checks.select_checks(checks.load_catalog(read_check_catalog(spark, source_dir)), names, models)
    return checks.store_failures(specs, built, target_dir)


# --- cleaning helpers -------------------------------------------------------


def blank_fields_as_null(spark: SparkSession, source_dir: str) -> DataFrame:
    stg = staged_sales(spark, source_dir)
    return stg.select(
        "transaction_id",
        "product_id",
        *[null_if_blank(c).alias(c) for c in ["store_id", "customer_id", "product_name", "category", "payment_method"]],
    )


def standard_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_method_standardized(staged_sales(spark, source_dir))


def monthly_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.payment_mix_monthly(_enriched(spark, source_dir))


def fact_line_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return _fact(spark, source_dir).select(
        "transaction_id", "product_id", surrogate_key("transaction_id", "product_id").alias("line_key")
    )


def fact_with_audit_stamps(spark: SparkSession, source_dir: str, at: str | None = None) -> DataFrame:
    fct = _fact(spark, source_dir).select("transaction_id", "product_id", "date_key", "total_amount")
    return audit_columns(fct, at)


def reconcile_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount totals of the reports beside those of the fact; the sale lines are stored
    once, as everything is summed from them."""
    cal = _calendar()
    enriched = Workspace(spark, "reconciliation").store(_enriched(spark, source_dir), "lines")
    fct = star.fact_sales(enriched)
    products = star.dim_products(enriched)
    return analytics.report_reconciliation(
        fct,
        products,
        cal,
        reports.sales_summary(fct, cal),
        reports.monthly_store_sales(fct, cal),
        reports.customer_sales(fct),
        reports.product_performance(fct, products, cal),
    )


# --- raw log monitoring -----------------------------------------------------


def sync_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.sync_batch_summary(read_raw(spark, source_dir))


def resent_line_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.line_version_history(read_raw(spark, source_dir))


def arrival_lag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.arrival_lag(read_raw(spark, source_dir))


def quarantined_lines(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the raw rows that cannot be staged cleanly to a quarantine table
    and return it."""
    target_dir = target_dir or work_dir(spark, "quarantine", source_dir)
    return lineage.quarantine(read_raw(spark, source_dir), f"{target_dir}/quarantine")[1]


def lines_as_of(spark: SparkSession, source_dir: str, cutoff: str) -> DataFrame:
    return dedupe.raw_as_of(read_raw(spark, source_dir), cutoff)


# --- analyses ---------------------------------------------------------------


def _store_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.store_daily_sales(star.fact_with_calendar(_fact(spark, source_dir), _calendar()))


def store_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store_daily(spark, source_dir)


def weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.weekday_sales_profile(_store_daily(spark, source_dir), _calendar())


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_monthly_share(product_monthly_performance(spark, source_dir))


def store_monthly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.store_month_over_month(store_monthly_sales(spark, source_dir))


def store_rolling_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rolling_7day_store_sales(_store_daily(spark, source_dir))


def best_customers(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    return analytics.top_customers(customer_lifetime_sales(spark, source_dir), k)


def customer_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_activity_span(_fact(spark, source_dir))


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.new_vs_returning_customers(_fact(spark, source_dir))


def basket_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.basket_size_distribution(_fact(spark, source_dir))


def store_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.refunds_by_store_month(star.fact_with_calendar(_fact(spark, source_dir), _calendar()))


def running_month_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.month_to_date_sales(daily_sales_summary(spark, source_dir))


def yearly_monthly_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.year_over_year_monthly_sales(daily_sales_summary(spark, source_dir))


def product_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.products_with_variants(product_dimension(spark, source_dir))


# --- landed files -----------------------------------------------------------


def ingest_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Raw rows of every accepted landed CSV file below ``landing_dir``."""
    return landed.csv_ingest(spark, landing_dir).rows


def landed_file_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header and line checks of every file recorded in the line table."""
    return landed.validate_files(read_csv_lines(spark, source_dir))


# --- approximate ------------------------------------------------------------


def approx_daily_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_daily_unique_customers(_fact(spark, source_dir), _calendar())


def approx_basket_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_store_basket_quantiles(_fact(spark, source_dir))


def approx_store_month_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_products_store_month(star.fact_with_calendar(_fact(spark, source_dir), _calendar()))


# --- incremental and partitioned fact ---------------------------------------


def partitioned_fact(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish the fact partitioned by date_key and read it back."""
    target_dir = target_dir or work_dir(spark, "partitioned-fact", source_dir)
    return incremental.publish_fact_partitioned(_fact(spark, source_dir), f"{target_dir}/fct_store_sales")


def store_hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.hourly_sales_profile(_fact(spark, source_dir), _calendar())


def store_category_revenue_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category mix per store over dated current lines (categories as staged)."""
    cal = _calendar()
    return analytics.store_category_mix(_enriched(spark, source_dir).where(cal.contains("transaction_date")))


def store_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.store_return_rate(star.fact_with_calendar(_fact(spark, source_dir), _calendar()))


def product_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return histories.product_price_history(_fact(spark, source_dir), _calendar())


def sale_line_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return histories.sale_line_history(read_raw(spark, source_dir))


def store_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return histories.missing_store_days(star.fact_with_calendar(_fact(spark, source_dir), _calendar()))


# --- customers, baskets, forecasts ------------------------------------------


def _readable_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines with NULL for numbers that cannot be read."""
    return enrich_sales(stage_rows(readable_measures(dedupe.latest_per_key(read_raw(spark, source_dir)))))


def _readable_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.fact_sales(_readable_lines(spark, source_dir))


def basket_rules(spark: SparkSession, source_dir: str, min_support: float = 0.001) -> DataFrame:
    return baskets.market_basket_rules(_fact(spark, source_dir), min_support)


def baskets_posted_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.reposted_baskets(_readable_fact(spark, source_dir))


def customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_segments(star.fact_with_calendar(_fact(spark, source_dir), _calendar()))


def store_customers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a summary per store and month, then answer every period from these."""
    sketches = customers.monthly_customer_sketches(star.fact_with_calendar(_readable_fact(spark, source_dir), _calendar()))
    return customers.customers_any_period(Workspace(spark, "customer-sketches").store(sketches, "monthly"))


def store_forecast(spark: SparkSession, source_dir: str, cutoff: str = "2025-12-03", horizon: int = 28) -> DataFrame:
    daily = Workspace(spark, "forecast").store(store_daily(spark, source_dir).select("date", "store_id", "sales"), "daily")
    return forecasts.store_sales_forecast(daily, cutoff, horizon)


def unusual_days(spark: SparkSession, source_dir: str, limit: float = 5) -> DataFrame:
    return forecasts.unusual_store_days(star.fact_with_calendar(_readable_fact(spark, source_dir), _calendar()), limit)


def products_with_same_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_names.same_product_names(star.dim_products(_readable_lines(spark, source_dir)))


def month_end_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return histories.summary_at_many_times(read_raw(spark, source_dir), _calendar())


def silent_store_alerts(spark: SparkSession, source_dir: str, silent_days: int = 3) -> DataFrame:
    """Watch the whole raw log from its start, with a new alert table."""
    work = Workspace(spark, "store-alerts")
    watch = DeliveryWatch(f"{work.path}/alerts", f"{work.path}/checkpoint", silent_days)
    watch.run(raw_table_stream(spark, source_dir))
    return watch.alerts(spark)
