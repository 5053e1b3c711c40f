"""Streaming upsert of current sale-line versions, with daily store totals.

The raw log is read as a stream.  Every micro-batch adds its newest version of
each line it holds, so a batch writes in proportion to its own lines whatever
the size of the table.  Readers take the newest version over all batches (in
the order of :func:`salesmart.operators.dedupe.latest_per_key`).  That is a maximum
under a total order, so the table equals ``latest_per_key`` over the whole log
whatever the batch boundaries, arrival order or restarts.

Daily totals per store are summed from the current lines when they are read, so a
corrected line counts only in its current version and no error can add up.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import parse_timestamp
from salesmart.functions.measures import money_sum, try_cast_amount, try_cast_quantity
from salesmart.operators.dedupe import latest_per_key
from salesmart.schemas import RAW_COLUMNS, RAW_SCHEMA
from salesmart.sources.tables import RAW_TABLE, table_path
from salesmart.storage import read_or_empty
from salesmart.streaming.file_sync import ANY_AGE, LOG_SCHEMA, late_dir


def daily_store_totals(lines: DataFrame) -> DataFrame:
    """Per (sale date, store): line count and sums of the staged measures; text that
    is not a number counts as NULL, since a later batch may correct it."""
    dated = lines.select(
        F.to_date(parse_timestamp("transaction_timestamp")).alias("transaction_date"),
        "store_id",
        try_cast_quantity("quantity").alias("_quantity"),
        try_cast_amount("total_amount").alias("_amount"),
    ).where(F.col("transaction_date").isNotNull())
    return dated.groupBy("transaction_date", "store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("_quantity").alias("quantity"), money_sum("_amount").alias("sales")
    )


@dataclass
class CurrentLines:
    """Keyed table of current line versions in ``table_dir``, with a folder of lines for
    every micro-batch of every stream."""

    table_dir: str

    def upsert(self, batch: DataFrame, epoch_id: int, stream: str = "") -> None:
        """Add the newest version of every line in a micro-batch of ``stream``.  A batch
        that is run again replaces its own lines and no others, so neither a restart nor
        a new checkpoint on an existing table loses or doubles any."""
        name = hashlib.sha256(stream.encode()).hexdigest()[:16]
        target = f"{self.table_dir}/stream={name}/batch={int(epoch_id)}"
        latest_per_key(batch.select(*RAW_COLUMNS)).write.mode("overwrite").parquet(target)

    def start(self, log_stream: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        def upsert(batch: DataFrame, epoch_id: int) -> None:
            self.upsert(batch, epoch_id, checkpoint_dir)

        writer = log_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def current(self, spark: SparkSession) -> DataFrame:
        return latest_per_key(read_or_empty(spark, self.table_dir, RAW_SCHEMA).select(*RAW_COLUMNS))

    def totals(self, spark: SparkSession) -> DataFrame:
        return daily_store_totals(self.current(spark))


def raw_stream(
    spark: SparkSession, folder: str, name_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files of raw rows in ``folder`` (optionally only names matching
    ``name_glob``) read as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFileAge", ANY_AGE)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder).select(*RAW_COLUMNS)


def raw_table_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw sales log of ``source_dir`` read as a stream, be it one file or a folder of files."""
    path = table_path(source_dir, RAW_TABLE)
    # A stream takes a single file only where a pattern is given.
    return raw_stream(spark, f"{path[:-1]}[{path[-1]}]")


def synced_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rows of a file-sync log read as a stream, those of files that were rewritten in
    place included."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    records = reader.parquet(log_dir).select(*LOG_SCHEMA.fieldNames()).unionByName(reader.parquet(late_dir(log_dir)))
    return records.where(F.col("record_kind") == "row").select(*RAW_COLUMNS)
