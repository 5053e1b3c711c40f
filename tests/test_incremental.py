"""High-water-mark filter, fact merge, partitioned fact and warehouse reruns."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from salesmart.operators.dedupe import versions_of, without_versions_of
from salesmart.operators.staging import enrich_sales, incremental_filter, stage_sales
from salesmart.operators.star import fact_sales
from salesmart.plans import incremental
from salesmart.plans.warehouse import build_warehouse, table_row_counts
from salesmart.schemas import RAW_SCHEMA
from salesmart.sources.calendar import Calendar


def stamps(spark, values):
    rows = [("T", None, None, "P", None, None, None, None, None, None, None, v, "f") for v in values]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_incremental_filter_cases(spark):
    t1, t2, t3 = (dt.datetime(2026, 1, d) for d in (1, 2, 3))
    src = stamps(spark, [t1, t2, t3, None])
    assert incremental_filter(src, None).count() == 4
    got = incremental_filter(src, stamps(spark, [t1, t2])).collect()
    assert [r["_extracted_at"] for r in got] == [t3]
    assert incremental_filter(src, stamps(spark, [])).count() == 4
    assert incremental_filter(src, stamps(spark, [None])).count() == 4


def test_incremental_filter_is_pushed_to_the_scan(spark, scratch):
    src = stamps(spark, [dt.datetime(2026, 1, d) for d in range(1, 5)])
    src.write.parquet(f"{scratch}/src")
    plan = incremental_filter(spark.read.parquet(f"{scratch}/src"), stamps(spark, [dt.datetime(2026, 1, 2)]))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThan(_extracted_at" in text


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def sale_lines(spark, stamp, lines):
    """Raw rows made up for the test, of (transaction, sale time, quantity)."""
    rows = [(t, at, "S1", "P", "pen", "office", q, "2", "4", "cash", "C", dt.datetime(2026, 2, stamp), "f") for t, at, q in lines]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_old_versions_are_found_without_shuffling_the_log(spark, scratch):
    keys = [(t, p) for t in (None, "a", "b ", "") for p in (None, "a", "é")] + [(f"t{i}", "p") for i in range(500)]
    table = spark.createDataFrame([(t, p, i) for i, (t, p) in enumerate(keys * 2)], "transaction_id string, product_id string, n int")
    table.write.parquet(f"{scratch}/table")
    spark.createDataFrame(keys[::3] + keys[:1], "transaction_id string, product_id string").write.parquet(f"{scratch}/lines")
    table, lines = spark.read.parquet(f"{scratch}/table"), spark.read.parquet(f"{scratch}/lines")
    old, others = versions_of(table, lines), without_versions_of(table, lines)
    touched = {i for i in range(2 * len(keys)) if keys[i % len(keys)] in keys[::3]}
    assert sorted(r["n"] for r in old.collect()) == sorted(touched)
    assert sorted(r["n"] for r in others.collect()) == sorted(set(range(2 * len(keys))) - touched)
    merged = incremental.merged_versions(stamps(spark, [None]), stamps(spark, [None]))
    assert "bitmap_construct_agg" in merged._jdf.queryExecution().optimizedPlan().toString()


def test_merge_writes_touched_days_only(spark, scratch):
    old = sale_lines(spark, 1, [("a", "2026-01-01 10:00:00", "1"), ("b", "2026-01-02 10:00:00", "1"), ("c", None, "1"), ("d", "2026-01-04 10:00:00", "1")])
    # b moves to another day and leaves its own empty, c gets a date, d cannot be read.
    new = sale_lines(spark, 2, [("b", "2026-01-03 10:00:00", "5"), ("c", "2026-01-03 11:00:00", "1"), ("d", "2026-01-04 10:00:00", "many")])
    fact = incremental.StoredFact(f"{scratch}/fact")
    fact.write(fact_sales(enrich_sales(stage_sales(old))))
    merged = incremental.merge_into_stored_fact(fact, old, new)
    found = sorted((r.transaction_id, r.date_key, r.quantity) for r in merged.collect())
    assert found == [("a", 20260101, 1), ("b", 20260103, 5), ("c", 20260103, 1), ("d", 20260104, None)]
    assert sorted(d for d in os.listdir(f"{fact.path}/rows/run=2") if d.startswith("day=")) == ["day=20260103", "day=20260104"]
    assert [r.transaction_id for r in spark.read.parquet(f"{fact.path}/quarantine").collect()] == ["d"]
    assert "dynamicpruning" in merged._jdf.queryExecution().executedPlan().toString()


def test_replaced_rows_are_not_read(spark, scratch):
    old = sale_lines(spark, 1, [("a", "2026-01-01 10:00:00", "1"), (None, "2026-01-02 10:00:00", "1"), ("c", None, "1")])
    new = sale_lines(spark, 2, [(None, "2026-01-02 10:00:00", "5"), ("d", "2026-01-02 11:00:00", "1")])
    fact = incremental.StoredFact(f"{scratch}/fact")
    fact.write(fact_sales(enrich_sales(stage_sales(old))))
    merged = incremental.merge_into_stored_fact(fact, old, new.unionByName(new))
    # Made up for the test: a file that fails to be read, so that the merged fact shows whether it is.
    for path in glob.glob(f"{fact.path}/rows/run=1/day=20260102/*.parquet"):
        with open(path, "wb") as file:
            file.write(b"replaced")
    found = sorted(((r.transaction_id, r.date_key, r.quantity) for r in merged.collect()), key=str)
    assert found == [("a", 20260101, 1), ("c", None, 1), ("d", 20260102, 1), (None, 20260102, 5)]


def test_a_write_that_was_cut_short_is_not_seen(spark, scratch):
    lines = sale_lines(spark, 1, [("a", "2026-01-01 10:00:00", "1")])
    rows = fact_sales(enrich_sales(stage_sales(lines)))
    fact = incremental.StoredFact(f"{scratch}/fact")
    fact.write(rows)
    rows.withColumn("day", F.lit(20260101)).write.partitionBy("day").parquet(f"{fact.path}/rows/run=2")
    assert fact.read(spark).count() == 1
    fact.write(rows.limit(0), spark.createDataFrame([(20260101,)], "day int"))
    assert fact.read(spark).count() == 0


@pytest.mark.parametrize("days", [0, 1])
def test_calendar_edges(spark, days):
    cal = Calendar("2026-01-05", days)
    assert cal.frame(spark).count() == days
