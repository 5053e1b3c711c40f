"""Near-duplicate embeddings.

Vectors of one label are linked if their cosine reaches a threshold, and links are
followed to components.  Candidates come from sign hashing: the signs of a vector's
products with random hyperplanes are its bucket in one table, and near vectors share
a bucket in at least one of several tables.  Every candidate pair is checked exactly.

The number of hyperplanes grows with the logarithm of the rows, so that unrelated
vectors seldom meet; the number of tables follows from it and from the share of
links at the threshold that may be missed.  Closer pairs are missed more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import batch_of
from salesmart.llm.vectors import is_finite, matrix, whole_groups
from salesmart.operators.components import connected_components, join_groups, name_components
from salesmart.storage import Workspace

#: Share of links with exactly the threshold's cosine that no table finds.
MISSED = 0.02
SEED = 11
#: Signs worked out at once, and vectors of one bucket that a task compares at once.
SIGNS_AT_ONCE, CROWD = 1 << 21, 4096
#: Buckets of up to so many vectors are compared many at a time.
FEW = 16


def table_sizes(rows: int, threshold: float) -> tuple[int, int]:
    """Hyperplanes of each table and number of tables for so many vectors."""
    planes = min(52, max(8, ceil(log2(max(rows, 1)))))
    shared = (1 - acos(threshold) / pi) ** planes
    return planes, max(1, ceil(log(MISSED) / log1p(-min(shared, 1 - 1e-9))))


class SignTables:
    """Buckets of vectors in all tables.

    All products are exact: components are rounded to whole numbers of 20 bits, and
    so are the hyperplanes.  A vector therefore has the same buckets in every task.
    """

    def __init__(self, width: int, planes: int, tables: int):
        self.planes, self.tables = planes, tables
        self.normals = np.rint(np.random.default_rng(SEED).standard_normal((width, planes * tables)) * (1 << 16))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """One number for each vector and table."""
        _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        whole = np.rint(np.ldexp(vectors, 20 - exponent))
        out = np.empty((len(vectors), self.tables), np.int64)
        step = max(1, SIGNS_AT_ONCE // self.normals.shape[1])
        for i in range(0, len(vectors), step):
            signs = (whole[i : i + step] @ self.normals > 0).reshape(-1, self.tables, self.planes)
            out[i : i + step] = signs @ np.exp2(np.arange(self.planes))
        return out


def unit_length(vectors: np.ndarray) -> np.ndarray:
    """``vectors``, none of them zero, at length one."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponent)  # keeps squares of extreme numbers in range
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def roots(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that links lead to."""
    root = np.full(len(near), -1)
    for i in range(len(near)):
        if root[i] < 0:
            reached = np.array([i])
            while len(reached):
                root[reached] = i
                reached = np.flatnonzero(near[reached].any(axis=0) & (root < 0))
    return root


def compare(batch: pa.RecordBatch, tables: SignTables, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links within the buckets of ``batch``: arrays node, other and n.

    Of small buckets every link is listed, from both ends, with the other end's
    copies.  Of larger ones each linked vector is listed once, with all copies that it is linked
    to, beside the first member that its links lead to.  A pair counts only in the first table that
    it shares a bucket in, and in parts of a crowd only across the two parts.
    """
    bucket, low, high, node, table, part, label, copies = (c.to_numpy() for c in batch.columns[:8])
    vectors = matrix(batch.column(8), len(tables.normals))
    units = unit_length(vectors)
    starts = np.flatnonzero(np.diff(bucket, prepend=bucket[0] - 1) | np.diff(low, prepend=-1) | np.diff(high, prepend=-1))
    sizes = np.diff(np.append(starts, len(bucket)))
    group, size = np.repeat(np.arange(len(starts)), sizes), np.repeat(sizes, sizes)
    apart = low != high
    found = []

    for step in range(1, FEW):
        i = np.flatnonzero((group[step:] == group[:-step]) & (size[step:] <= FEW))
        j = i + step
        ok = (label[i] == label[j]) & ~(apart[i] & (part[i] == part[j]))
        ok &= np.einsum("ij,ij->i", units[i], units[j]) >= threshold
        i, j = i[ok], j[ok]
        same = tables.buckets(vectors[i]) == tables.buckets(vectors[j]) if len(i) else np.zeros((0, 1), bool)
        first = same.any(axis=1) & (same.argmax(axis=1) == table[i])
        i, j = i[first], j[first]
        found += [(node[i], node[j], copies[j]), (node[j], node[i], copies[i])]

    for start, count in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist(), strict=True):
        own = slice(start, start + count)
        near = units[own] @ units[own].T >= threshold
        near &= label[own, None] == label[own]
        if apart[start]:
            near &= part[own, None] != part[own]
        np.fill_diagonal(near, False)
        if near.any():
            buckets, here = tables.buckets(vectors[own]), table[start]
            near &= buckets[:, here, None] == buckets[:, here]
            for earlier in range(here):
                near &= buckets[:, earlier, None] != buckets[:, earlier]
            linked = near.any(axis=1)
            found.append((node[own][linked], node[own][roots(near)][linked], (near @ copies[own].astype(float))[linked].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def link_vectors(nodes: DataFrame, threshold: float, rows: int, width: int, work: Workspace) -> DataFrame:
    """Links between different vectors, as :func:`compare` lists them: ``node``,
    ``other`` and ``n``.

    ``nodes`` has ``node``, ``label``, ``copies`` and ``embedding``.  Only vectors that
    share a bucket are sent on.  A bucket of many is dealt in parts, and every
    pair of parts meets in one task.
    """
    planes, count = table_sizes(rows, threshold)
    normals = (width, planes, count)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = SignTables(*normals)
        for batch in batches:
            found = tables.buckets(matrix(batch.column(2), width))
            lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, count, dtype=np.int32), found.ravel())
            yield batch_of({"node": batch.column(0), "label": batch.column(1), "signs": lists}, fields)

    fields = [("node", pa.int64()), ("label", pa.int64()), ("signs", pa.list_(pa.int64()))]
    signs = work.store(nodes.select("node", "label", "embedding").mapInArrow(sign, "node long, label long, signs array<long>"), "signs")
    keys = signs.select("node", "label", F.posexplode("signs").alias("table", "sign"))
    keys = keys.select("node", "table", F.xxhash64("label", "table", "sign").alias("bucket"))
    shared = work.store(keys.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "buckets")

    part = F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")
    met = join_groups(keys, shared, "bucket", "n").withColumn("parts", F.ceil(F.col("n") * 2 / CROWD))
    met = met.select("bucket", "node", "table", part, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("with"))
    met = met.select("bucket", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "node", "table", "part")
    cell = ["bucket", "low", "high"]
    met = met.join(nodes, "node").select(*cell, "node", F.col("table").cast("long"), "part", "label", "copies", "embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = SignTables(*normals)
        for batch in whole_groups(batches, len(cell)):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in compare(batch, tables, threshold)], names=["node", "other", "n"])

    met = met.repartition(*cell).sortWithinPartitions(*cell)
    return work.store(met.mapInArrow(run, "node long, other long, n long"), "links")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of
    ``vectors`` (``vec_id``, ``label``, ``embedding``).

    Rows are linked if their labels are equal and not null and the cosine of their
    vectors reaches ``threshold``; a shorter vector counts as filled up with zeros.  No
    other pair is linked, and of those at the threshold itself a share of MISSED is
    expected to be missed.  ``n_links`` counts the rows directly linked, equal vectors included, and
    ``component_id`` is the smallest vec_id that links lead to, the row's own included.
    ``kept`` tells whether that is the row's own.

    Vectors that are null, empty or zero, or that have null or non-finite components, are
    linked with nothing.  Repeated rows are linked with each other.  Rows without a
    vec_id name a component only if it has no other rows.  An empty table gives an
    empty result; other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "embedding-dedup")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    usable = F.col("label").isNotNull() & is_finite(F.col("embedding")) & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Two hashes of 64 bits stand for label and vector where rows only need to find their group.
    same = F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64("embedding", "label").alias("b"))
    distinct = rows.where(usable).groupBy(same.alias("same"), "label", "embedding")
    distinct = distinct.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = work.store(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct")
    count, width = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()

    links = link_vectors(nodes.select("node", "label", "copies", "embedding"), threshold, count, width, work)
    labels = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")), work)
    named = name_components(nodes.select("node", "first_id", "copies"), labels, work)
    linked = links.groupBy("node").agg(F.sum("n").alias("linked"))
    groups = nodes.select("node", "same").join(named, "node").join(linked, "node", "left")
    groups = work.store(groups.select("same", "copies", "component_id", F.coalesce("linked", F.lit(0)).alias("linked")), "vectors")

    known = work.store(rows.select("vec_id", F.when(usable, same).alias("same")), "rows")
    found = join_groups(known.where("same is not null"), groups, "same", "copies")
    found = found.select("vec_id", (F.col("linked") + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = known.where("same is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
