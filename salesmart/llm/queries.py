"""One query per corpus operator: each takes a session and the folder with the
tables, applies the operator to its whole table and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.class_lm import score_documents
from salesmart.llm.embedding_dedup import near_duplicate_vectors
from salesmart.llm.exact_dedup import deduplicate_anew
from salesmart.llm.infilling import fill_in_middle, original_text
from salesmart.llm.mixing import mix
from salesmart.llm.piece_codec import encode_documents
from salesmart.llm.quality import score_quality
from salesmart.llm.secrets import find_secrets
from salesmart.llm.simhash import near_duplicates
from salesmart.llm.token_counts import count_tokens
from salesmart.sources.tables import read_table

#: Shingle length in words and greatest distance in bits of SimHash near-duplicates.
SIMHASH_WIDTH, SIMHASH_DISTANCE = 4, 4
#: Weights that the sources of a mix get in turn.
SOURCE_WEIGHTS = (5, 2, 1)
#: Documents of more tokens do not fit into the model's context.
TOKEN_LIMIT = 4096
MODEL_FILE = "piece_bpe_32k.model"


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def model_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents, and whether decoding gives the text back."""
    return encode_documents(_documents(spark, sf_dir), model_path())


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, from a new index."""
    return deduplicate_anew(_documents(spark, sf_dir), "exact-dedup")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from each document."""
    return mix(_documents(spark, sf_dir), SOURCE_WEIGHTS)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(_documents(spark, sf_dir))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and their groups of near-duplicates."""
    return near_duplicates(_documents(spark, sf_dir), SIMHASH_WIDTH, SIMHASH_DISTANCE)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(_documents(spark, sf_dir), model_path(), TOKEN_LIMIT)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones outside the
    held-out fold."""
    return score_quality(_documents(spark, sf_dir), read_table(spark, sf_dir, "labels"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-probabilities of all documents under the class-based language model."""
    return score_documents(_documents(spark, sf_dir))


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings of equal label."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def infilled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lengths and digests of all documents rewritten for fill-in-the-middle training."""
    made = fill_in_middle(_documents(spark, sf_dir))
    restored = original_text(F.col("output"), F.col("form"))
    digests = [F.sha2(text.cast("binary"), 256).alias(name) for name, text in (("output_sha256", F.col("output")), ("restored_sha256", restored))]
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
