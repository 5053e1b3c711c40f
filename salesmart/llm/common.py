"""Helpers shared by the corpus operators, most of them for text in Arrow batches."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Arrow batches sent to Python hold at most this much text, so that a run of
#: very long documents does not fill a worker's memory.
BATCH_BYTES = 8 << 20

#: Words are maximal runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def bounded_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes as well as by rows, unless the session has its
    own limit."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(BATCH_BYTES))


#: Tables of a few numbers per row are broadcast up to this many rows.
SMALL_ROWS = 1_000_000


def small_broadcast(numbers: DataFrame) -> DataFrame:
    """``numbers``, a stored table of a few numbers per row, to be broadcast if it
    has no more than SMALL_ROWS rows; otherwise unchanged, for an ordinary join."""
    return F.broadcast(numbers) if numbers.count() <= SMALL_ROWS else numbers


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a batch's texts; null counts as empty."""
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()


def batch_of(columns: dict[str, object], fields: Sequence[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    """A record batch with ``columns`` in the order and types of ``fields``."""
    return pa.RecordBatch.from_arrays(
        [v if isinstance(v := columns[n], pa.Array) else pa.array(v, t) for n, t in fields], names=[n for n, _ in fields]
    )
