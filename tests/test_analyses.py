"""Baskets, customers, forecasts, product names and past summaries against small
made-up tables whose results are known."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from salesmart import jobs
from salesmart.operators import baskets, customers, forecasts, histories, product_names

LINES = "transaction_id string, product_id string, store_id string, transaction_date date, quantity long, total_amount double"
DAY = dt.date(2025, 3, 3)


def lines(spark, rows):
    return spark.createDataFrame([(t, p, s, DAY, q, a) for t, p, s, q, a in rows], LINES).repartition(3)


@pytest.mark.parametrize("name", ["segments", "unusual", "month_ends"])
def test_matches_reference_sql(spark, sf_small, name):
    job, sql = {
        "segments": (jobs.customer_scores, customers.CUSTOMER_SEGMENTS_SQL),
        "unusual": (jobs.unusual_days, forecasts.UNUSUAL_STORE_DAYS_SQL),
        "month_ends": (jobs.month_end_summaries, histories.SUMMARY_AT_MANY_TIMES_SQL),
    }[name]
    assert_same(job(spark, sf_small), sql, duck(sf_small))


@pytest.mark.parametrize("support", [0.05, 0.1, 1.0])
def test_basket_rules_match_counts_of_all_sets(spark, support):
    rng = random.Random(4)
    held = {f"T{i}": {f"P{rng.choice((1, 1, 2, 2, 3, 4, 5, 6))}" for _ in range(4)} for i in range(60)}
    rows = [(t, p, "S", 1, 1.0) for t, ps in held.items() for p in ps]
    rows += rows[:5] + [("T0", "P9", "S", -1, 1.0), (None, "P1", "S", 1, 1.0), ("T1", None, "S", 1, 1.0), ("T99", "P1", "S", None, 1.0)]
    counts = Counter(s for ps in held.values() for k in range(1, 6) for s in combinations(sorted(ps), k))
    frequent = {s: n for s, n in counts.items() if n >= support * len(held)}
    expected = {}
    for s, n in frequent.items():
        for c in s if len(s) > 1 else ():
            confidence = n / frequent[tuple(x for x in s if x != c)]
            expected[tuple(x for x in s if x != c), c] = (n, n / 60, confidence, confidence / (frequent[(c,)] / 60))
    found = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in baskets.market_basket_rules(lines(spark, rows), support).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


def test_no_baskets_give_no_rules(spark):
    assert baskets.market_basket_rules(lines(spark, [])).count() == 0


def test_reposted_baskets(spark):
    rows = [("A", "P1", "S1", 1, 2.0), ("A", "P2", " s1", None, 0.5), ("B", "P2", "S1", None, 0.5), ("B", "P1", "S1", 1, 2.0)]
    rows += [("C", "P1", "S1", 1, 2.0), ("C", "P2", "S1", 0, 0.5)]  # a zero is not a missing quantity
    rows += [("D", "P1", "S2", 1, 2.0), ("D", "P2", "S2", None, 0.5)]  # another store
    rows += [("E", "P1", " ", 1, 2.0), ("F", "P1", None, 1, 2.0), (None, "P1", "S1", 1, 2.0)]
    found = baskets.reposted_baskets(lines(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("S1", DAY, ["A", "B"], 2, 2.5)]


def test_equal_customers_get_equal_scores(spark):
    rows = [(f"C{i}", DAY, f"T{i}", 1.0) for i in range(8)] + [("C8", DAY, "T8", None), ("C9", DAY - dt.timedelta(9), "T9", 7.0), ("C9", DAY - dt.timedelta(9), "T10", 0.0)]
    table = spark.createDataFrame(rows + [(None, DAY, "T11", 5.0)], "customer_id string, date date, transaction_id string, total_amount double")
    found = {r.customer_id: (r.recency_days, r.recency_score, r.frequency_score, r.value_score) for r in customers.customer_segments(table).collect()}
    assert found == {f"C{i}": (0, 1, 1, 1) for i in range(8)} | {"C8": (0, 1, 1, 1), "C9": (9, 1, 5, 5)}
    assert customers.customer_segments(table.limit(0)).count() == 0


def test_customers_of_any_period(spark):
    """20,000 customers, half of whom come back in the next month; a month without sales."""
    rows = spark.range(30_000).select(
        F.concat(F.lit(" s1"), F.lit("")).alias("store_id"),
        F.when(F.col("id") < 20_000, "2025-01").otherwise("2025-03").alias("year_month"),
        F.concat(F.lit("C"), F.col("id") % 20_000).alias("customer_id"),
    )
    rows = rows.unionByName(spark.createDataFrame([("S2", "2025-02", "C1"), ("", "2025-02", "C2")], rows.schema))
    found = customers.customers_any_period(customers.monthly_customer_sketches(rows)).collect()
    counts = {(r.store_id, r.first_month[-1] + r.last_month[-1]): r.approx_customers for r in found}
    exact = {"11": 20_000, "12": 20_000, "13": 20_000, "23": 10_000, "33": 10_000}
    assert counts == {("S1", k): pytest.approx(n, rel=0.05) for k, n in exact.items()} | {("S2", k): 1 for k in ("12", "13", "22", "23")}


def daily_sales(spark, sales):
    days = [(dt.date(2025, 1, 6) + dt.timedelta(days=i), "S1", float(s)) for i, s in enumerate(sales)]
    return spark.createDataFrame([*days, (DAY, None, 9.0)], "date date, store_id string, sales double")


def test_forecast_sees_nothing_after_the_cutoff(spark):
    week = [10, 20, 30, 40, 50, 60, 0]
    before = forecasts.store_sales_forecast(daily_sales(spark, week * 20), "2025-05-04", 28).orderBy("date").collect()
    changed = forecasts.store_sales_forecast(daily_sales(spark, week * 17 + [999] * 5), "2025-05-04", 28).orderBy("date").collect()
    assert [r.forecast_sales for r in before] == [r.forecast_sales for r in changed] == pytest.approx(week * 4)
    assert [r.actual_sales for r in before] == [*week * 3, *[None] * 7]


def test_forecast_follows_a_lasting_change():
    rising = forecasts.np.repeat([100.0, 200.0], [300, 400])
    assert forecasts.forecast_days(rising, 28).mean() > 170


def test_forecast_error_on_sample_sales(spark, sf_small):
    found = jobs.store_forecast(spark, sf_small).toPandas().dropna()
    daily = jobs.store_daily(spark, sf_small).toPandas().dropna(subset=["store_id"])
    until = dt.date(2025, 12, 3)
    days = [daily["date"].min() + dt.timedelta(days=i) for i in range((until - daily["date"].min()).days + 1)]
    weekdays = Counter(d.weekday() for d in days)
    past = daily[daily["date"] <= until].assign(w=lambda d: [x.weekday() for x in d["date"]]).groupby(["store_id", "w"])["sales"].sum()
    plain = [past.get((s, d.weekday()), 0.0) / weekdays[d.weekday()] for s, d in zip(found["store_id"], found["date"], strict=True)]

    def error(forecast):
        return float(((forecast - found["actual_sales"]) ** 2).mean() ** 0.5)

    assert error(found["forecast_sales"]) <= 1.05 * error(plain)


def test_same_product_names(spark):
    named = {
        "P1": ["Winter Tyre 205/55"],
        "P2": ["winter  tyer 205/55 "],  # neighbours swapped
        "P3": ["Winter Tyre 205/65"],  # another size
        "P4": ["wintr tyre 205/55", "Snow chain"],  # a letter missing; and a second name
        "P5": ["Snow chains"],
        "P6": ["Öl", "  ", None],
        "P7": ["Ol"],
        "P8": ["Battery"],
        "P9": ["Bettary"],  # two letters differ
    }
    table = spark.createDataFrame([(p, n) for p, ns in named.items() for n in ns] + [(None, "Battery")], "product_id string, product_name string")
    found = {r.product_id: (r.group_id, r.names) for r in product_names.same_product_names(table).collect()}
    assert {p: g for p, (g, _) in found.items()} == dict.fromkeys(("P1", "P2", "P4", "P5"), "P1") | dict.fromkeys(("P6", "P7"), "P6")
    assert found["P4"][1] == ["snow chain", "wintr tyre 205/55"]


def test_month_end_summary_equals_the_summary_of_that_time(spark, sf_small):
    found = jobs.month_end_summaries(spark, sf_small).where("as_of = '2024-05-31'").drop("as_of")
    raw = jobs.read_raw(spark, sf_small).where("_extracted_at < timestamp_ntz'2024-06-01'")
    lines = jobs.enrich_sales(jobs.stage_rows(jobs.readable_measures(jobs.dedupe.latest_per_key(raw))))
    expected = jobs.reports.sales_summary(jobs.star.fact_sales(lines), jobs._calendar()).withColumn("total_sales", F.round("total_sales", 2))
    assert found.count() > 0 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
