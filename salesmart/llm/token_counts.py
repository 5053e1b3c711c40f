"""Count the tokens of texts by byte-pair merging, without producing tokens.

A text's count is its number of initial symbols less the number of merges.
Merging stops at chunks that no piece can span, and the count of a chunk seen
before is remembered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import pieces
from salesmart.llm.common import batch_of, bounded_batches, text_bytes

#: Chunks of up to REMEMBERED_LENGTH characters whose counts a task remembers.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 48


def chunk_tokens(chunk: str, vocabulary: pieces.Vocabulary) -> int:
    """Tokens of one chunk.  A character outside the vocabulary is one token per
    UTF-8 byte if the model has bytes, else one."""
    more = sum(len(c.encode()) - 1 for c in chunk if c not in vocabulary.ranks) if vocabulary.byte_ids else 0
    return len(chunk) + more - pieces.merge(chunk, vocabulary.ranks)[0]


class _Counts(dict):
    """Counts by chunk, worked out when first asked for."""

    def __init__(self, vocabulary: pieces.Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, chunk: str) -> int:
        count = chunk_tokens(chunk, self.vocabulary)
        if len(chunk) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[chunk] = count
        return count


def count_tokens(docs: DataFrame, model_path: str, limit: int) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every
    row, as the SentencePiece model of the byte-pair kind at ``model_path``
    encodes the text, without begin or end tokens.

    Texts are counted whole, whatever their length.  Null counts as empty and has
    no tokens.  Repeated rows are counted alike; an empty table gives an empty
    result; other columns are ignored.
    """
    bounded_batches(docs.sparkSession)
    model = pieces.model_bytes(model_path)
    fields = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, vocabulary = pieces.load(model)
        counts = _Counts(vocabulary)
        for batch in batches:
            texts = text_bytes(batch.column(1))
            tokens = [sum(map(counts.__getitem__, pieces.chunks(processor.normalize(t.decode()), vocabulary))) for t in texts]
            out = {"doc_id": batch.column(0), "n_bytes": list(map(len, texts)), "n_tokens": tokens, "over_limit": [n > limit for n in tokens]}
            yield batch_of(out, fields)

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
