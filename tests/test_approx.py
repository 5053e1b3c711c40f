"""Approximate aggregates against their exact (brute-force) counterparts."""

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import star
from salesmart.sources.calendar import Calendar


def test_daily_unique_customers(spark, sf_small):
    approx = {r["date"]: r["approx_customers"] for r in jobs.approx_daily_customers(spark, sf_small).collect()}
    exact = {r["date"]: r["unique_customers"] for r in jobs.daily_sales_summary(spark, sf_small).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_products_store_month(spark, sf_small):
    fwc = star.fact_with_calendar(jobs.sales_fact(spark, sf_small), Calendar())
    exact = {
        (r["year"], r["month"], r["store_id"]): r["n"]
        for r in fwc.groupBy("year", "month", "store_id").agg(F.countDistinct("product_id").alias("n")).collect()
    }
    approx = {(r["year"], r["month"], r["store_id"]): r["approx_products"] for r in jobs.approx_store_month_products(spark, sf_small).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_basket_quantiles(spark, sf_small):
    fct = jobs.sales_fact(spark, sf_small)
    baskets = (
        fct.where("transaction_id IS NOT NULL")
        .groupBy("store_id", "transaction_id")
        .agg(F.sum(F.col("total_amount").cast("decimal(28,6)")).cast("double").alias("a"))
        .where("a IS NOT NULL")
        .toPandas()
    )
    got = {r["store_id"]: r for r in jobs.approx_basket_quantiles(spark, sf_small).collect()}
    for store, grp in baskets.groupby(baskets["store_id"].fillna("<null>")):
        key = None if store == "<null>" else store
        r = got[key]
        values = sorted(grp["a"])
        n = len(values)
        assert r["baskets"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = sum(1 for v in values if v < r[col])
            hi = sum(1 for v in values if v <= r[col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
