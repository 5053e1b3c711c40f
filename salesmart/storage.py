"""Stored tables: those that may not be there yet, and intermediate ones of one run in
the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.session import shared_dir


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table in ``path``, or no rows while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


class Workspace:
    """A new folder below the cluster's shared folder for the intermediate
    tables of one run.

    Stored tables cut the lineage, are computed once and outlive lost
    executors.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{shared_dir(spark).rstrip('/')}/salesmart-{job}-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it read back with its schema."""
        target = f"{self.path}/{name}"
        df.write.parquet(target)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(target)

    def drop(self, name: str) -> None:
        """Delete a table that this workspace has written."""
        if name in self._written:
            self._written.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
