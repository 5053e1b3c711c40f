"""Prepare a training corpus from raw documents in five stages.

Low-quality documents are rejected, exact copies and near-copies are reduced to
one document each, the sources are mixed to their target weights, and the
result is tokenised.  Every stage takes the rows that the one before it kept,
written as Parquet, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import queries
from salesmart.llm.common import fresh_name
from salesmart.llm.exact_dedup import deduplicate_anew
from salesmart.llm.mixing import mix
from salesmart.llm.piece_codec import encode_documents
from salesmart.llm.quality import THRESHOLD, fit, with_scores
from salesmart.llm.simhash import near_duplicates
from salesmart.sources.tables import read_table
from salesmart.storage import Workspace


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score reaches the threshold.  Null and empty
    texts score like a usual text; repeated rows share their fate."""
    vectors, network = fit(docs, read_table(spark, sf_dir, "labels"))
    score = fresh_name(docs, "score")
    return with_scores(docs, vectors, network, score).where(F.col(score) >= THRESHOLD).select(*docs.columns)


def _digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the largest doc_id, and one row
    of it if it is repeated.  Null and empty texts are one text."""
    kept = deduplicate_anew(docs, "exact-copies").where("kept")
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.unhex("text_sha256").alias("kept_digest"))
    digest = fresh_name(docs, "digest")
    rows = docs.withColumn(digest, _digest())
    same = rows[digest].eqNullSafe(kept.kept_digest) & rows.doc_id.eqNullSafe(kept.kept_id)
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies: the one with the smallest doc_id,
    and the text with the smallest digest if several have it.  Different
    texts with one doc_id are documents of their own.  Null and empty texts are
    near-copies of each other.  Rows without a doc_id stay."""
    digest = fresh_name(docs, "digest")
    groups = near_duplicates(docs.withColumn(digest, _digest()), queries.SIMHASH_WIDTH, queries.SIMHASH_DISTANCE, [digest])
    kept = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("kept_id"), F.col("component_id"))
    kept = kept.agg(F.min(digest).alias("kept_digest"))
    rows = docs.withColumn(digest, _digest())
    stay = rows.where("doc_id is not null").join(kept, (rows.doc_id == kept.kept_id) & (rows[digest] == kept.kept_digest), "left_semi")
    return stay.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources meet their target weights.
    Rows with equal doc_id are taken equally often."""
    copies = mix(docs.select("doc_id", "text", "source"), queries.SOURCE_WEIGHTS).where("copies > 0")
    copies = copies.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("mixed_copies"))
    taken = docs.join(copies, docs.doc_id.eqNullSafe(copies.mixed_id))
    copy = fresh_name(docs, "copy")
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("mixed_copies").cast("int")))).select(*(docs[c] for c in docs.columns))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, their number and whether they give the text back.  Null counts
    as empty, and an empty text has no tokens."""
    return encode_documents(docs, queries.model_path(), keep=True)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("SentencePiece encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the rows between them."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
