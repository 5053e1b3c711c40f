"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint from its word shingles; documents
whose fingerprints differ in few bits are linked, and links are followed to
components.  Candidate pairs come from the pigeonhole principle: with the 64
bits cut into ``distance + 3`` blocks, fingerprints that differ in at most
``distance`` bits agree on at least three whole blocks, so they share the key
made of those blocks.  No pair within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.llm.common import batch_of, bounded_batches, small_broadcast, text_bytes
from salesmart.operators.components import connected_components, join_groups, name_components
from salesmart.storage import Workspace

HASH_SEED = 42
#: Blocks that two close fingerprints certainly share.
SHARED_BLOCKS = 3
#: Fingerprints compared with each other in one task; larger crowds are split.
CROWD = 2048


def simhash(text: bytes, width: int) -> int:
    """Fingerprint of one text: bit i is set if it is set in over half of the
    XXH64 hashes of its ``width``-word shingles, repeats included.

    ASCII letters count as lower case.  A text of fewer words is one shingle; a
    text without words has fingerprint 0.
    """
    words = text.lower().split()  # bytes: splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(width, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[: len(words) - span].tolist(), ends[span:].tolist(), strict=True)]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprint_documents(docs: DataFrame, width: int, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``fp`` (the fingerprint as a signed long) and the columns named in
    ``keep`` of every row."""
    bounded_batches(docs.sparkSession)
    docs = docs.select(F.col("text").cast("string"), F.col("doc_id").cast("long"), *keep)
    schema = StructType([StructField("fp", LongType()), *docs.schema.fields[1:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([simhash(t, width) for t in text_bytes(batch.column(0))], pa.int64())
            yield pa.RecordBatch.from_arrays([prints, *batch.columns[1:]], names=schema.names)

    return docs.mapInArrow(run, schema)


def block_masks(distance: int) -> list[int]:
    """One mask, as a signed long, for every choice of blocks that must agree."""
    blocks = distance + SHARED_BLOCKS
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(parts, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links (first member, member) that connect all of ``values`` which are
    connected by steps of at most ``distance`` bits; one link per member."""
    links, waiting = [], np.ones(len(values), bool)
    while waiting.any():
        root = int(waiting.argmax())
        waiting[root] = False
        reached = [root]
        while reached:
            near = np.flatnonzero(waiting & (np.bitwise_count(values ^ values[reached.pop()]) <= distance))
            waiting[near] = False
            reached += near.tolist()
            links += [(int(values[root]), int(values[i])) for i in near]
    return links


def close_links(prints: DataFrame, distance: int, work: Workspace) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints ``fp`` exactly
    as all pairs within ``distance`` bits do.

    Buckets of two are compared in place.  Fuller buckets are dealt in parts:
    every pair of parts of about ``CROWD / 2`` members meets in one task, which
    returns a spanning forest instead of all its pairs.
    """
    masks = block_masks(distance)
    keys = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("k", "v"))
    buckets = work.store(
        keys.groupBy("k", "v").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1"), "buckets"
    )
    pairs = buckets.where("n = 2").select("a", "b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)

    crowded = buckets.where("n > 2").select("k", "v", F.ceil(F.col("n") * 2 / CROWD).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (
        keys.join(small_broadcast(crowded), ["k", "v"])
        .select("k", "v", "fp", part.alias("p"), other.alias("q"))
        .select("k", "v", F.least("p", "q").alias("p"), F.greatest("p", "q").alias("q"), "fp")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("a", pa.int64()), ("b", pa.int64())]
        rest = None
        for batch in batches:
            rows = np.stack([c.to_numpy() for c in batch.columns])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            cuts = np.flatnonzero((rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0)) + 1
            groups = np.split(rows[-1], cuts)
            rest = rows[:, cuts[-1] if len(cuts) else 0 :]
            links = [x for g in groups[:-1] if len(g) > 1 for x in spanning_links(g, distance)]
            yield batch_of({"a": [x[0] for x in links], "b": [x[1] for x in links]}, fields)
        if rest is not None:
            links = spanning_links(rest[-1], distance)
            yield batch_of({"a": [x[0] for x in links], "b": [x[1] for x in links]}, fields)

    order = ["k", "v", "p", "q"]
    dealt = dealt.select(*[F.col(c).cast("long") for c in order], "fp").repartition(*order).sortWithinPartitions(*order)
    return pairs.unionByName(dealt.mapInArrow(run, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int, distance: int, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of
    every row: the smallest doc_id that links lead to, its own included; and the
    columns named in ``keep``.

    Null texts count as empty.  Texts without words share fingerprint 0 and are
    linked like any others.  Rows without a doc_id are linked too but never
    name a component, unless it has no other rows (then it is null).  An empty
    table gives an empty result; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "simhash")
    rows = work.store(fingerprint_documents(docs, width, keep), "fingerprints")
    prints = work.store(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "distinct")
    labels = connected_components(close_links(prints, distance, work), work)
    named = name_components(prints.withColumnRenamed("fp", "node"), labels, work).withColumnRenamed("node", "fp")
    return join_groups(rows, named, "fp", "copies").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", *keep
    )
