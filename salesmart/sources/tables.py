"""Reading source and published tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import RAW_COLUMNS

RAW_TABLE = "store_files_raw"
CSV_LINES_TABLE = "store_csv_lines"
CHECK_CATALOG_TABLE = "check_catalog"


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``<name>.parquet``) from ``source_dir``."""
    return spark.read.parquet(table_path(source_dir, name))


def read_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw sales log: every extracted version of every sale line."""
    return read_table(spark, source_dir, RAW_TABLE).select(*RAW_COLUMNS)


def read_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physical lines of landed store files (file_name, line_no, line, modified_at)."""
    return read_table(spark, source_dir, CSV_LINES_TABLE).select("file_name", "line_no", "line", "modified_at")


def read_check_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, CHECK_CATALOG_TABLE)
