"""Physical plans keep to the native engine: no Python evaluation, no
cartesian products, the dedupe sorts after its shuffle only, and scans read
only the columns they need."""

import re

import pytest

from salesmart import jobs
from salesmart.operators import reports
from salesmart.sources.calendar import Calendar

PLANNED = [
    jobs.daily_sales_summary,
    jobs.store_monthly_sales,
    jobs.product_monthly_performance,
    jobs.customer_lifetime_sales,
    jobs.executive_dashboard,
    jobs.store_dashboard,
    jobs.product_dashboard,
    jobs.orphan_dimension_keys,
    jobs.sync_batches,
    jobs.resent_line_history,
    jobs.store_rolling_week,
    jobs.best_customers,
    jobs.customer_cohorts,
    jobs.landed_file_validation,
    jobs.approx_basket_quantiles,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", PLANNED, ids=lambda f: f.__name__)
def test_native_plan(spark, sf_small, fn):
    text = plan_text(fn(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_dedupe_limits_before_shuffle(spark, sf_small):
    df = jobs.staged_sales(spark, sf_small)
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_sync_batches_group_nothing_where_files_are_read(spark, sf_small):
    readers = [part.rsplit("Exchange ", 1)[1] for part in plan_text(jobs.sync_batches(spark, sf_small)).split("FileScan")[:-1]]
    assert readers and not any("Aggregate" in r for r in readers)


def test_versions_are_counted_in_one_shuffle(spark, sf_small):
    assert plan_text(jobs.resent_line_history(spark, sf_small)).count("Exchange ") == 1


def test_dedupe_sorts_once_and_not_where_files_are_read(spark, sf_small):
    text = plan_text(jobs.latest_sale_lines(spark, sf_small))
    assert text.count("Sort [") == text.count("Exchange ") == 1
    assert text.index("Sort [") < text.index("Exchange ")  # plans are printed from the result down


def test_dedupe_compares_a_hash_before_the_ids(spark, sf_small):
    assert "Sort [_key_hash" in plan_text(jobs.latest_sale_lines(spark, sf_small))


CURRENT_LINES = [
    jobs.fact_with_audit_stamps,
    jobs.blank_fields_as_null,
    jobs.future_dated_lines,
    jobs.invalid_quantity_lines,
    jobs.negative_sales_lines,
    jobs.not_null_violations,
    jobs.enriched_sales,
    jobs.sales_fact,
    jobs.fact_lines_with_calendar,
    jobs.latest_sale_lines,
    jobs.fact_line_keys,
]


@pytest.mark.parametrize("fn", CURRENT_LINES, ids=lambda f: f.__name__)
def test_current_lines_are_not_sorted_where_files_are_read(spark, sf_small, fn):
    readers = [part.rsplit("Exchange ", 1)[-1] for part in plan_text(fn(spark, sf_small)).split("FileScan")[:-1]]
    assert readers and not any("Sort [" in r for r in readers)


def test_reports_read_only_the_columns_they_need(spark, sf_small, scratch):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    jobs.partitioned_fact(spark, sf_small, scratch)
    fct = spark.read.parquet(f"{scratch}/fct_store_sales")
    scan = re.search(r"ReadSchema: struct<([^>]*)>", plan_text(reports.monthly_store_sales(fct, Calendar())))
    columns = {c.split(":")[0] for c in scan[1].split(",")}
    assert columns == {"store_id", "transaction_id", "transaction_date", "quantity", "total_amount"}


def test_calendar_join_is_a_range_filter(spark, sf_small):
    text = plan_text(jobs.daily_sales_summary(spark, sf_small))
    assert "Join" not in text.replace("WindowGroupLimit", "")


def test_product_lines_are_summed_before_the_product_join(spark, sf_small):
    df = jobs.product_monthly_performance(spark, sf_small)
    tree = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(tree) if "Join Inner" in line)
    below = [line for line in tree[join + 1 :] if "Aggregate" in line]
    # One side sums quantities and amounts per product, the other lists the variants.
    assert sum("sum(" in line for line in below) == 1 and len(below) == 2


def test_reconciliation_on_sample_tables(spark, sf_small):
    assert all(r["matches"] for r in jobs.reconcile_reports(spark, sf_small).collect())
