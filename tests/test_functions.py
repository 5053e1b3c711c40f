"""Scalar functions on edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import functions as S
from salesmart.sources.calendar import calendar_attribute_map


def one_col(spark, values, dtype=T.StringType()):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype, True)]))


def values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_null_if_blank(spark):
    df = one_col(spark, [" a ", "  ", "", None])
    assert values(df, S.null_if_blank("v")) == ["a", None, None, None]


def test_standardize_payment_method(spark):
    df = one_col(spark, [" Credit Card ", "CASH", "Bank Transfer", "debit card", None, "card", "transfer"])
    assert values(df, S.standardize_payment_method("v")) == ["card", "cash", "transfer", "other", "other", "card", "transfer"]


def test_surrogate_key(spark):
    df = spark.createDataFrame([(None, "x"), ("", "x"), ("a", "b")], "a string, b string")
    keys = values(df, S.surrogate_key("a", "b"))
    assert keys[:2] == ["a072b4e3a1bb604bf6480276b047204d"] * 2
    assert keys[2] == values(df.limit(1), F.md5(F.lit("a|b")))[0]
    three = spark.createDataFrame([("a", "b", "c")], "a string, b string, c string")
    assert values(three, S.surrogate_key("a", "b", "c")) == ["2e077b3ec5932ac3cf914ebdf242b4ee"]


def test_parse_timestamp(spark):
    df = one_col(
        spark,
        [
            "2026-01-05T09:00:00+02:00",
            "2026-02-30",
            "junk",
            "2026-01-05",
            "2026-01-05 09:00:00.123",
            "",
            "05/26/2026 10:00",
            " 2026-01-05 09:00:00",
            None,
        ],
    )
    assert values(df, S.parse_timestamp("v")) == [
        dt.datetime(2026, 1, 5, 9, 0),
        None,
        None,
        dt.datetime(2026, 1, 5, 0, 0),
        dt.datetime(2026, 1, 5, 9, 0, 0, 123000),
        None,
        None,
        None,
        None,
    ]
    assert values(df.limit(7), S.parse_timestamp("v", ["MM/dd/yyyy HH:mm"]))[-1] == dt.datetime(2026, 5, 26, 10, 0)


def test_cast_quantity(spark):
    df = one_col(spark, ["2.5", "-2.5", " 3.0 ", "12.", None])
    assert values(df, S.cast_quantity("v")) == [3, -3, 3, 12, None]
    with pytest.raises(Exception):
        one_col(spark, ["abc"]).select(S.cast_quantity("v")).collect()
    assert values(one_col(spark, ["abc", "1,5"]), S.try_cast_quantity("v")) == [None, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2026, 2, 1),)], "d date")
    attrs = calendar_attribute_map(F.col("d"), "2026-06-01")
    r = df.select(*[c.alias(n) for n, c in attrs.items()]).first()
    assert (r["date_key"], r["year_month_key"], r["month_name"], r["day_name"]) == (20260201, 202602, "February", "Sun")
    assert (r["quarter_name"], r["year_month"], r["day_of_week"], r["is_weekend"]) == ("Q1", "2026-02", 7, True)
    assert (r["is_today"], r["is_current_year"]) == (False, True)


def test_safe_divide_and_aov(spark):
    df = spark.createDataFrame([(7, 2), (1, 0), (1, None)], "n int, d int")
    assert values(df, S.safe_divide("n", "d")) == [3.5, None, None]
    assert values(df, S.avg_order_value("n", "d")) == [3.5, None, None]


def test_validate_total_amount(spark):
    df = spark.createDataFrame([(2, 50.0, 100.0), (3, 0.1, 0.3), (None, 1.0, 1.0)], "q long, p double, t double")
    assert values(df, S.validate_total_amount("q", "p", "t")) == [True, False, None]
    assert values(df, S.validate_total_amount("q", "p", "t", 0.005)) == [True, True, None]


def test_audit_columns(spark):
    df = S.audit_columns(spark.range(2), "2026-01-01 00:00:00")
    r = df.collect()
    assert all(x["created_at"] == x["updated_at"] == dt.datetime(2026, 1, 1) for x in r)


def test_money_sum_is_order_independent(spark):
    vals = [0.1, 0.2, 0.3, 1e6 + 0.01, -0.07] * 50
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    a = df.agg(S.money_sum("v")).first()[0]
    b = df.orderBy(F.rand(3)).repartition(7).agg(S.money_sum("v")).first()[0]
    assert a == b


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("text", ["NaN", "Infinity", "12.5d", "0x1p3", "abc", "1,5", "5\n"])
def test_text_that_is_not_a_number_fails_staging(spark, ansi, text):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        for cast in (S.cast_quantity, S.cast_amount):
            with pytest.raises(Exception, match="not a number"):
                values(one_col(spark, [text]), cast("v"))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_sale_time_edges(spark):
    texts = ["2024-01-02 03:04:05+1900", "2024-01-02 03:04:05.1234567890123Z", "2024-01-02\n"]
    found = values(one_col(spark, texts), S.parse_timestamp("v").cast("string"))
    assert found == ["2024-01-02 03:04:05", "2024-01-02 03:04:05.123456", None]
