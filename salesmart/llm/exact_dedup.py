"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced
to one row per digest, those already known are removed with a sort-merge
anti-join that reads the index in place, and the rest is appended.
"""

from __future__ import annotations

import uuid
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.components import join_groups
from salesmart.storage import Workspace


INDEX_COLUMNS = "digest BINARY, keep_id BIGINT, copies BIGINT"
#: A bucket is read and written by one task: texts that it should hold at most, and
#: the fewest buckets of an index.
BUCKET_TEXTS, LEAST_BUCKETS = 4_000_000, 64


class DigestIndex:
    """Digests of all texts kept so far, with the document that stays for each.

    ``path`` may hold an index written earlier; a new or empty folder starts an empty
    one.  The number of buckets is chosen once, from the ``texts`` that the index is
    expected to hold, and kept beside it.
    """

    def __init__(self, spark: SparkSession, path: str, texts: int = 0):
        self.spark, self.path = spark, path
        try:
            self.buckets = spark.read.schema("buckets int").parquet(f"{path}/layout").first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            self.buckets = max(LEAST_BUCKETS, ceil(texts / BUCKET_TEXTS))
            spark.createDataFrame([(self.buckets,)], "buckets int").coalesce(1).write.parquet(f"{path}/layout")
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} ({INDEX_COLUMNS}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}/digests'"
        )

    def close(self) -> None:
        """Take the index out of the session's catalogue; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, texts: DataFrame) -> None:
        """Append those of ``texts`` (one row per digest, columns as in the
        index) whose digest is not known yet."""
        new = texts.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        new = new.select("digest", "keep_id", "copies").repartition(self.buckets, "digest")
        new.write.format("parquet").mode("append").bucketBy(self.buckets, "digest").sortBy("digest").option(
            "path", f"{self.path}/digests"
        ).saveAsTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, work: Workspace) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and add new texts to
    ``index``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``.  Texts are equal if they are identical; null counts as
    empty.  Of equal texts within ``docs`` the row with the largest doc_id stays,
    unless the index knows the text from an earlier load: then that load's
    document stays and none of these.  ``group_size`` counts the rows of ``docs``
    with the text.  A row without a doc_id stays only if no copy has one.  An
    empty table gives an empty result; other columns are ignored.
    """
    rows = work.store(
        docs.select(
            F.col("doc_id").cast("long"), F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)).alias("digest")
        ),
        "digests",
    )
    batch = work.store(rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies")), "texts")
    index.add(batch)
    known = index.read().select("digest", F.col("keep_id").alias("kept_id"))
    groups = work.store(batch.join(known, "digest").select("digest", F.col("kept_id").alias("keep_id"), "copies"), "groups")
    return join_groups(rows, groups, "digest", "copies").select(
        "doc_id",
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_anew(docs: DataFrame, job: str) -> DataFrame:
    """:func:`deduplicate` against a new index that only this run uses."""
    work = Workspace(docs.sparkSession, job)
    index = DigestIndex(docs.sparkSession, f"{work.path}/index", docs.count())
    decided = deduplicate(docs, index, work)  # reads stored tables only
    index.close()
    return decided
