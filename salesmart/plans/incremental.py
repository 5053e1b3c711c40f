"""Incremental maintenance of the sales fact and its partitioned publication.

Without a table format that supports ``MERGE``, the fact is kept as Parquet folders
by day (:class:`StoredFact`): a merge writes only the days it touches, readers switch
to all of them at once, and a failed merge leaves the old fact in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import has_unreadable_measure, readable_measures
from salesmart.operators import reports
from salesmart.operators.dedupe import join_on_line_key, latest_per_key, versions_of, without_versions_of
from salesmart.operators.lineage import quarantine_reasons
from salesmart.operators.staging import enrich_sales, stage_rows
from salesmart.operators.star import fact_sales
from salesmart.schemas import FACT_COLUMNS, LINE_KEY, RAW_COLUMNS
from salesmart.sources.calendar import Calendar
from salesmart.storage import Workspace, read_or_empty

QUARANTINE_COLUMNS = ["transaction_id", "product_id", "_extracted_at", "_source_file", "reasons"]


def unreadable_lines(current: DataFrame) -> DataFrame:
    """Of the current versions of lines, those with a measure that is not a
    number, in the quarantine layout with all their reasons.

    Incremental jobs do not fail for such a line: it stays in every table with
    that value NULL (``readable_measures``), no older version takes its place,
    and it is listed here until a corrected version arrives.
    """
    return quarantine_reasons(current.where(has_unreadable_measure())).select(*QUARANTINE_COLUMNS)


def _lenient_fact(current: DataFrame) -> DataFrame:
    return fact_sales(enrich_sales(stage_rows(readable_measures(current))))


def merged_versions(old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """The newest version, over old and new raw rows, of every line that
    ``new_raw`` holds; best if that is stored, as it is read several times."""
    new_raw = new_raw.select(*RAW_COLUMNS)
    return latest_per_key(versions_of(old_raw.select(*RAW_COLUMNS), new_raw).unionByName(new_raw))


def merge_fact(target: DataFrame, old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """The fact after upserting the lines of ``new_raw``.

    For every line key present in the new rows, the newest version over the
    old and new raw rows (in ``latest_per_key``'s order) becomes that key's
    fact row; every other target row is kept as it is.  Only the old raw
    versions of the touched keys are read (a null-safe semi join), so the
    work grows with the new rows, not with the history.  Merging the same
    rows again gives the same fact.
    """
    changed = _lenient_fact(merged_versions(old_raw, new_raw))
    kept = join_on_line_key(target.select(*FACT_COLUMNS), new_raw, "left_anti")
    return kept.unionByName(changed.select(*FACT_COLUMNS))


def _day() -> Column:
    """Days as whole numbers, such as 20260105; rows without a date are under 0."""
    return F.coalesce("date_key", F.lit(0)).alias("day")


@dataclass
class StoredFact:
    """The fact as a table in ``path`` of which single days can be replaced.

    Every write adds a folder with the rows of the days that it replaces, and then one
    small file that lists these days.  Readers take each day from the last write that
    lists it.  They see all of a write or nothing, and a write that was cut short is
    simply done again.  Replaced rows stay on disk for readers that began before.
    """

    path: str

    def _days(self, spark: SparkSession) -> DataFrame:
        return read_or_empty(spark, f"{self.path}/days", "day int, run long")

    def next_run(self, spark: SparkSession) -> int:
        """Number of the next write, from 1."""
        return (self._days(spark).agg(F.max("run").alias("run")).first()["run"] or 0) + 1

    def read(self, spark: SparkSession, days: DataFrame | None = None) -> DataFrame:
        """The fact, or its rows of ``days`` (day); folders of other days are not read."""
        # Spark skips folders before it reads them only if the joined table has a comparison.
        listed = self._days(spark).where("run > 0")
        if days is not None:
            listed = listed.join(days, "day", "left_semi")
        latest = listed.groupBy("day").agg(F.max("run").alias("run"))
        # Day and run are compared as one value.  As two, each would be looked up alone, which
        # lets through most folders of replaced rows.
        folder = F.concat_ws("/", "run", "day").alias("folder")
        rows = spark.read.parquet(f"{self.path}/rows").withColumn("folder", folder)
        return rows.join(latest.select(folder), "folder", "left_semi").select(*FACT_COLUMNS)

    def write(self, rows: DataFrame, days: DataFrame | None = None) -> None:
        """Put ``rows`` in place of all rows of their days.  ``days`` (day) lists these days if
        they are known, and others that are left without rows; else the written rows are
        read for them."""
        spark = rows.sparkSession
        run = self.next_run(spark)
        target = f"{self.path}/rows/run={run}"
        rows.select(*FACT_COLUMNS, _day()).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(target)
        replaced = spark.read.schema("day int").parquet(target) if days is None else days.select("day")
        replaced.distinct().withColumn("run", F.lit(run).cast("long")).coalesce(1).write.mode("append").parquet(f"{self.path}/days")


def merge_into_stored_fact(fact: StoredFact, old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Upsert the lines of ``new_raw`` as :func:`merge_fact` does, and return the new fact
    as stored.

    Only days to which a touched line belongs, or belonged before, are written.  New
    lines with unreadable measures are listed in ``<path>/quarantine``, by run.
    """
    spark = new_raw.sparkSession
    work = Workspace(spark, "fact-merge")
    incoming = work.store(latest_per_key(new_raw.select(*RAW_COLUMNS)), "incoming")
    changed = work.store(_lenient_fact(merged_versions(old_raw, incoming)).select(*FACT_COLUMNS), "lines")
    replaced = work.store(versions_of(fact.read(spark), changed).select(*LINE_KEY, "date_key"), "replaced")
    days = work.store(changed.select(_day()).unionByName(replaced.select(_day())).distinct(), "days")
    kept = without_versions_of(fact.read(spark, days), replaced)
    unreadable_lines(incoming).write.mode("overwrite").parquet(f"{fact.path}/quarantine/run={fact.next_run(spark)}")
    fact.write(kept.unionByName(changed), days)
    return fact.read(spark)


def publish_fact_partitioned(fct: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by date_key, replacing every partition of an
    earlier run (rows with a NULL date_key go to the default partition), and
    return it read back with the fact's own schema.  Filters on date_key then
    read only the matching partition folders.  Rows are gathered by day first,
    so a day is one file, or a few if it is large."""
    fct = fct.select(*FACT_COLUMNS)
    fct.hint("rebalance", "date_key").write.mode("overwrite").partitionBy("date_key").parquet(path)
    return fct.sparkSession.read.schema(fct.schema).parquet(path).select(*FACT_COLUMNS)


def affected_dates(old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Sale dates whose daily figures a merge of ``new_raw`` can change: the
    dates of the new versions and of the versions they replace."""
    incoming = latest_per_key(new_raw.select(*RAW_COLUMNS))
    previous = join_on_line_key(old_raw.select(*RAW_COLUMNS), incoming, "left_semi")
    dated = _lenient_fact(latest_per_key(previous))
    fresh = _lenient_fact(incoming)
    return (
        dated.select("transaction_date")
        .unionByName(fresh.select("transaction_date"))
        .where(F.col("transaction_date").isNotNull())
        .distinct()
    )


def refresh_sales_summary(
    summary: DataFrame, fact: DataFrame, dates: DataFrame, calendar: Calendar
) -> DataFrame:
    """The daily summary with the rows of ``dates`` recomputed from ``fact``
    and every other day kept as it was.

    ``dates`` holds at most one row per calendar day, a bound known before
    anything runs, so it is broadcast to both sides; on a fact partitioned by
    date key only the touched days are read.
    """
    days = dates.where(calendar.contains("transaction_date")).select("transaction_date")
    if calendar.broadcastable():
        days = F.broadcast(days)
    fresh = reports.sales_summary(fact.join(days, "transaction_date", "left_semi"), calendar)
    kept = summary.join(days.withColumnRenamed("transaction_date", "date"), "date", "left_anti")
    return kept.unionByName(fresh)


def _touched_months(dates: DataFrame, calendar: Calendar) -> DataFrame:
    """(year, month) of the calendar days in ``dates``; at most one row per
    calendar month, so broadcast when the calendar is."""
    months = (
        dates.where(calendar.contains("transaction_date"))
        .select(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"))
        .distinct()
    )
    return F.broadcast(months) if calendar.broadcastable() else months


def _fact_in_months(fact: DataFrame, months: DataFrame) -> DataFrame:
    with_month = fact.withColumns({"year": F.year("transaction_date"), "month": F.month("transaction_date")})
    return with_month.join(months, ["year", "month"], "left_semi").drop("year", "month")


def refresh_monthly_store_sales(
    monthly: DataFrame, fact: DataFrame, dates: DataFrame, calendar: Calendar
) -> DataFrame:
    """Monthly store sales with every month containing one of ``dates``
    recomputed from ``fact`` and the other months kept.  Distinct
    transaction counts do not add up across days, so whole months are
    recomputed."""
    months = _touched_months(dates, calendar)
    fresh = reports.monthly_store_sales(_fact_in_months(fact, months), calendar)
    return monthly.join(months, ["year", "month"], "left_anti").unionByName(fresh)


def affected_customers(old_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """Customer ids (NULL included) of the new versions and of the versions
    they replace: the customers whose lifetime figures a merge can change."""
    incoming = latest_per_key(new_raw.select(*RAW_COLUMNS))
    previous = latest_per_key(join_on_line_key(old_raw.select(*RAW_COLUMNS), incoming, "left_semi"))
    return previous.select("customer_id").unionByName(incoming.select("customer_id")).distinct()


def refresh_customer_sales(customer_sales: DataFrame, fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer sales with the rows of ``customers`` recomputed from ``fact``
    and every other customer kept.  The customer list grows with the merged
    lines, not with history, and is joined null-safely (the NULL customer is
    one group); the planner decides whether to broadcast it."""
    ids = customers.select(F.col("customer_id").alias("_c")).distinct()
    touched = fact.join(ids, fact["customer_id"].eqNullSafe(ids["_c"]), "left_semi")
    kept = customer_sales.join(ids, customer_sales["customer_id"].eqNullSafe(ids["_c"]), "left_anti")
    return kept.unionByName(reports.customer_sales(touched))
