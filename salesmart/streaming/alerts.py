"""A watch over the sync that tells when a store has stopped delivering."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from salesmart.operators.histories import utc_date

ALERT_SCHEMA = "store_id string, last_delivery date, alert_date date"
#: Rows of a sync may reach the stream so much later than those of a newer one.
LATENESS = dt.timedelta(hours=12)
EPOCH = dt.date(1970, 1, 1)


def silent_stores(raw: DataFrame, silent_days: int = 3) -> DataFrame:
    """One alert for every delivery day of a store that is followed by ``silent_days``
    days without a delivery, from a stream of raw rows.

    The state of a store is its last delivery day.  A timer runs out when any row of the stream,
    also one of another store or of none, shows that the silence has lasted long
    enough.  A later delivery sets it anew, so a silence gives one alert however long it
    lasts.  Repeated rows and the size of batches don't matter.
    """
    # Rows without a store share one key, so that they move the clock on like all others.
    store = F.coalesce(F.upper(F.trim("store_id")), F.lit(""))
    # The watermark lags by LATENESS; so do the timers, which therefore run out on the right day.
    deliveries = raw.withWatermark("_extracted_at", f"{int(LATENESS.total_seconds())} seconds")
    deliveries = deliveries.select(store.alias("store_id"), utc_date("_extracted_at").alias("day"), "_extracted_at")

    def follow(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, told = state.get if state.exists else (None, False)
        alerts = []

        def tell() -> None:
            if not told and key[0]:
                day = EPOCH + dt.timedelta(days=last)
                alerts.append((key[0], day, day + dt.timedelta(days=silent_days)))

        if state.hasTimedOut:
            tell()
            told = True
        else:
            for day in sorted({(d - EPOCH).days for batch in batches for d in batch["day"].unique()}):
                if last is None or day > last:
                    if last is not None and day - last > silent_days:
                        tell()
                    last, told = day, False
        state.update((last, told))
        if not told:
            due = (last + silent_days) * 86_400_000 - int(LATENESS.total_seconds() * 1000) - 1
            state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(alerts, columns=["store_id", "last_delivery", "alert_date"])

    return deliveries.groupBy("store_id").applyInPandasWithState(
        follow, ALERT_SCHEMA, "last int, told boolean", "append", GroupStateTimeout.EventTimeTimeout
    )


@dataclass(frozen=True)
class DeliveryWatch:
    """Keeps the alert table in ``alert_dir``; ``checkpoint_dir`` holds its progress."""

    alert_dir: str
    checkpoint_dir: str
    silent_days: int = 3

    def run(self, raw: DataFrame) -> None:
        """Take in what is new in the stream ``raw`` and write each new alert once.
        A run that was cut short is resumed by the next one."""
        writer = silent_stores(raw, self.silent_days).writeStream.format("parquet").outputMode("append")
        query = writer.option("checkpointLocation", self.checkpoint_dir).trigger(availableNow=True).start(self.alert_dir)
        query.awaitTermination()

    def alerts(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(ALERT_SCHEMA).parquet(self.alert_dir)
