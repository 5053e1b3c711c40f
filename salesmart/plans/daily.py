"""The nightly job: sync newly landed files into the raw log, rebuild the
whole warehouse from the synced log, then run the default quality checks and
store the rows of every failing check.

Checks run after the tables are published; a failing check does not hold
back or roll back any table.  A current line whose quantity or amounts cannot
be read (text such as ``1,5`` or ``N/A``) does not fail the night: it stays in
every table with that value NULL, and is listed in ``<target>/quarantine``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.measures import has_unreadable_measure, readable_measures
from salesmart.operators.dedupe import latest_per_key
from salesmart.operators.lineage import failed_rules
from salesmart.plans import checks
from salesmart.plans.incremental import QUARANTINE_COLUMNS
from salesmart.plans.warehouse import INTERMEDIATE, build_warehouse, table_location
from salesmart.sources.calendar import Calendar
from salesmart.streaming.file_sync import FileSync, raw_log


def daily_run(
    spark: SparkSession,
    raw: DataFrame,
    sync: FileSync,
    catalog: DataFrame,
    target_dir: str,
    calendar: Calendar = Calendar(),
) -> DataFrame:
    """Sync, rebuild, check.  Returns the quality report of the default checks."""
    sync.run(spark)
    log = raw_log(spark, raw, sync.log_dir)
    # Lines are typed in the tasks that find their current versions, which also note what is
    # wrong with unreadable ones, so the raw text is neither stored nor read again.
    current = latest_per_key(log).withColumn("reasons", F.when(has_unreadable_measure(), failed_rules()))
    wh = build_warehouse(readable_measures(current), target_dir, calendar, is_current=True, keep=["_source_file", "reasons"])
    lines = spark.read.parquet(table_location(target_dir, INTERMEDIATE, "int_store_unioned"))
    unreadable = lines.where("reasons is not null").select(*QUARANTINE_COLUMNS)
    unreadable.write.mode("overwrite").parquet(os.path.join(target_dir, "quarantine"))
    specs = checks.select_checks(checks.load_catalog(catalog))
    # The report is written and read back rather than cached: a cached plan
    # would be matched again by the next night's identical plan while its
    # files have been replaced.
    report_path = os.path.join(target_dir, "quality_report")
    checks.quality_report(specs, wh).write.mode("overwrite").parquet(report_path)
    stored = spark.read.parquet(report_path)
    failing = [r["check_name"] for r in stored.where(F.col("failures") > 0).select("check_name").collect()]
    checks.store_failures([s for s in specs if s.check_name in failing], wh, target_dir)
    return stored
