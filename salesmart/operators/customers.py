"""Customers: loyalty scores, and numbers of different customers in any period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.measures import MONEY_DECIMAL
from salesmart.operators.star import STAR_CTES, in_calendar_sql
from salesmart.sources.calendar import Calendar
from salesmart.storage import Workspace

#: Scores run from 1 to this.
SCORES = 5
#: Ranges that the values of a measure are dealt into while they are counted.
RANGES = 200
#: Size of the customer sketches (log2 of their registers): a standard error of 0.8%.
SKETCH_SIZE = 14


def score_starts(values: DataFrame, measures: list[str]) -> dict[str, list[tuple[int, float]]]:
    """For each measure its scores, each with the smallest value that gets it.

    A value's score is 1 plus the whole part of SCORES times the share of rows
    with a strictly smaller value.  Equal values are first counted together.  The
    counts are dealt into ranges of about equal size, summed up per range, and
    only put in order within their range, so no task holds all rows.
    """
    cuts = values.agg(*[F.percentile_approx(m, [i / RANGES for i in range(1, RANGES)]).alias(m) for m in measures]).first()
    total = values.count()
    if not total:
        return {m: [] for m in measures}

    def value(m: str) -> Column:
        bounds = F.array(*[F.lit(c) for c in sorted(set(cuts[m]))])
        place = F.size(F.filter(bounds, lambda b: b < F.col(m)))
        return F.struct(F.lit(m).alias("measure"), place.alias("place"), F.col(m).alias("value"))

    counts = values.select(F.explode(F.array(*map(value, measures))).alias("v")).groupBy("v.measure", "v.place", "v.value").count()
    places = counts.groupBy("measure", "place").agg(F.sum("count").alias("n"))  # at most RANGES rows a measure
    before = F.sum("n").over(Window.partitionBy("measure").orderBy("place")) - F.col("n")
    smaller = F.sum("count").over(Window.partitionBy("measure", "place").orderBy("value")) - F.col("count")
    ranked = counts.withColumn("smaller", smaller).join(F.broadcast(places.select("measure", "place", before.alias("before"))), ["measure", "place"])
    score = F.expr(f"cast(1 + ({SCORES} * (before + smaller)) div {total} as int)")
    starts = ranked.groupBy("measure", score.alias("score")).agg(F.min("value").alias("start")).collect()
    return {m: sorted((r.score, r.start) for r in starts if r.measure == m) for m in measures}


def customer_segments(fact_with_calendar: DataFrame) -> DataFrame:
    """Score every customer by recency, frequency and value of purchases, from 1
    (worst) to 5 (best).

    Customers with equal values get equal scores.  Sales are NULL, and count as
    the lowest, if no line has an amount.
    """
    known = fact_with_calendar.where("customer_id is not null")
    customers = known.groupBy("customer_id").agg(
        F.max("date").alias("last_purchase"),
        F.countDistinct("transaction_id").alias("transactions"),
        F.round(F.sum(F.col("total_amount").cast(MONEY_DECIMAL)), 2).cast("double").alias("sales"),
    )
    customers = Workspace(known.sparkSession, "customer-segments").store(customers, "customers")
    latest = customers.agg(F.max("last_purchase")).first()[0]
    customers = customers.withColumn("recency_days", F.date_diff(F.lit(latest).cast("date"), "last_purchase"))
    measures = {
        "recency_score": -F.col("recency_days").cast("double"),
        "frequency_score": F.col("transactions").cast("double"),
        "value_score": F.coalesce("sales", F.lit(float("-inf"))),
    }
    scored = customers.withColumns(measures)
    for name, starts in score_starts(scored.select(*measures), list(measures)).items():
        found = reduce(lambda c, s: F.when(F.col(name) >= s[1], s[0]).otherwise(c), starts, F.lit(None).cast("int"))
        scored = scored.withColumn(name, found)
    return scored.select("customer_id", "last_purchase", "recency_days", "transactions", "sales", *measures)


def monthly_customer_sketches(fact_with_calendar: DataFrame) -> DataFrame:
    """A small summary of the different customers of every store and month, which
    can be merged later: ``store_id``, ``month`` (like 2025-03) and ``sketch``."""
    store = F.upper(F.trim("store_id"))
    known = fact_with_calendar.where(F.col("customer_id").isNotNull() & (store != ""))
    return known.groupBy(store.alias("store_id"), F.col("year_month").alias("month")).agg(
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("sketch")
    )


def customers_any_period(sketches: DataFrame) -> DataFrame:
    """Estimated number of different customers of each store in every run of months,
    from :func:`monthly_customer_sketches` alone.

    Each run is one summary longer than the run before it, so a summary is
    merged once for every first month and not once for every run.
    """
    known = sketches.withColumn("_month", F.to_date(F.concat("month", F.lit("-01")))).drop("month")
    first, last = (F.lit(m).cast("date") for m in known.agg(F.min("_month"), F.max("_month")).first())

    def months(start: Column, end: Column) -> Column:
        return F.explode(F.sequence(start, end, F.expr("interval 1 month")))

    grid = known.select("store_id").distinct().select("store_id", months(first, last).alias("_month"))
    runs = grid.join(known, ["store_id", "_month"], "left").select("*", months(first, F.col("_month")).alias("_first"))
    runs = runs.select("store_id", "sketch", F.date_format("_first", "yyyy-MM").alias("first_month"), F.date_format("_month", "yyyy-MM").alias("month"))
    until = Window.partitionBy("store_id", "first_month").orderBy("month")
    runs = runs.withColumn("_known", F.count("sketch").over(until)).withColumn("_merged", F.hll_union_agg("sketch").over(until))
    return runs.where("_known > 0").select(
        "store_id", "first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate("_merged").alias("approx_customers")
    )


# Reference SQL (DuckDB), with the default calendar, over a view named store_files_raw.
CUSTOMER_SEGMENTS_SQL = f"""WITH {STAR_CTES},
sold AS (SELECT * FROM fct WHERE {in_calendar_sql(Calendar())} AND customer_id IS NOT NULL),
c AS (SELECT customer_id, max(transaction_date) AS last_purchase, count(DISTINCT transaction_id) AS transactions,
    CAST(round(sum(CAST(total_amount AS DECIMAL(28,6))), 2) AS DOUBLE) AS sales
  FROM sold GROUP BY 1)
SELECT customer_id, last_purchase, CAST((SELECT max(transaction_date) FROM sold) - last_purchase AS INTEGER) AS recency_days,
  transactions, sales,
  CAST(1 + {SCORES} * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + {SCORES} * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + {SCORES} * (rank() OVER (ORDER BY sales NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS value_score
FROM c"""
