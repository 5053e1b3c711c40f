"""Alerts of stores that have stopped delivering, on made-up deliveries."""

import datetime as dt

import pytest

from salesmart.schemas import CSV_COLUMNS, RAW_SCHEMA
from salesmart.streaming.alerts import DeliveryWatch
from salesmart.streaming.current_lines import raw_stream


def deliveries(spark, folder, rows):
    """One file with a row for each store and day of January 2025."""
    stamps = [(s, dt.datetime(2025, 1, day, 2, tzinfo=dt.UTC)) for s, day in rows]
    table = [tuple(s if c == "store_id" else None for c in CSV_COLUMNS) + (at, "f") for s, at in stamps]
    spark.createDataFrame(table, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def found(watch, spark):
    return sorted((r.store_id, r.last_delivery.day, r.alert_date.day) for r in watch.alerts(spark).collect())


@pytest.mark.parametrize("at_once", [None, 1])
def test_one_alert_for_each_silence_also_across_restarts(spark, scratch, at_once):
    watch = DeliveryWatch(f"{scratch}/alerts", f"{scratch}/checkpoint")
    folder = f"{scratch}/raw"
    deliveries(spark, folder, [("S1", 1), (" s1", 2), ("S2", 1), ("S2", 1), (None, 1), ("S3", 1)])
    watch.run(raw_stream(spark, folder, max_files_per_trigger=at_once))
    assert found(watch, spark) == []
    deliveries(spark, folder, [("S1", 4), ("S3", 3)])
    watch.run(raw_stream(spark, folder, max_files_per_trigger=at_once))
    assert found(watch, spark) == [("S2", 1, 4)]
    watch.run(raw_stream(spark, folder, max_files_per_trigger=at_once))
    deliveries(spark, folder, [("S2", 5), ("S3", 7)])
    deliveries(spark, folder, [(None, 20)])  # shows how much time has passed
    watch.run(raw_stream(spark, folder, max_files_per_trigger=at_once))
    assert found(watch, spark) == [("S1", 4, 7), ("S2", 1, 4), ("S2", 5, 8), ("S3", 3, 6), ("S3", 7, 10)]
