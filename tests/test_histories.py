"""Histories, with rows made up for the tests and results written out by hand."""

import datetime as dt

import pytest
from salesmart.functions.measures import readable_measures
from salesmart.operators import histories
from salesmart.operators.star import fact_with_calendar
from salesmart.plans.warehouse import build_warehouse
from salesmart.schemas import FACT_COLUMNS, RAW_SCHEMA
FACT_TYPES = "string, string, string, string, timestamp, date, bigint, double, double, int".split(", ")


def fact(spark, lines):
    """Fact rows from (store, product, day of January 2026, hour, price)."""
    rows = [
        (f"T{i}", store, "C", product, dt.datetime(2026, 1, day, hour), dt.date(2026, 1, day), 1, price, price, 20260100 + day)
        for i, (store, product, day, hour, price) in enumerate(lines)
    ]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(FACT_COLUMNS, FACT_TYPES, strict=True)))


def test_sale_line_history_merges_unchanged_versions(spark):
    def version(day, price):
        return ("T", None, "S", None, None, None, "1", price, None, None, None, dt.datetime(2026, 1, day), "f")

    raw = spark.createDataFrame([version(d, p) for d, p in [(1, "5"), (2, "5"), (3, None), (3, "6"), (4, "5")]], RAW_SCHEMA)
    got = histories.sale_line_history(raw).orderBy("version").collect()
    assert [(r.version, r.unit_price, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in got] == [
        (1, "5", 1, 3, False),
        (2, "6", 3, 4, False),
        (3, "5", 4, None, True),
    ]


def test_restatements_list_changed_and_vanished_days_only(spark):
    schema = "date date, total_sales double, total_quantity long, total_transactions long, unique_customers long"
    day = [dt.date(2026, 1, d) for d in range(1, 7)]
    old = [(day[0], 1.0, 1, 1, 1), (day[1], 1.0, 1, 1, 1), (day[2], None, 1, 1, 1), (day[3], 1.0, 1, 1, 1), (day[4], None, None, 1, 1)]
    new = [(day[0], 1.004, 1, 1, 1), (day[1], 1.0, 1, 1, 2), (day[2], 0.0, 1, 1, 1), (day[4], None, None, 1, 1), (day[5], 1.0, 1, 1, 1)]
    got = histories.report_restatements(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)).orderBy("date")
    assert [(r.date.day, r.new_sales, r.new_customers) for r in got.collect()] == [(2, 1.0, 2), (3, 0.0, 1), (4, None, None)]


def multiset(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)
