"""Helpers for tables of embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """A batch of vectors in double precision, filled up with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, sorted by their first ``keys`` columns (numbers), in
    batches that divide no group of rows with equal keys."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        columns = [c.to_numpy() for c in batch.columns[:keys]]
        start = int(np.argmax(np.all([c == c[-1] for c in columns], axis=0)))  # of the last group
        if start or any(w.column(i)[0] != batch.column(i)[-1] for w in waiting[:1] for i in range(keys)):
            done = [*waiting[:-1], batch.slice(0, start)]
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
            waiting = [batch.slice(start)]
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
