"""Joins with groups of any size, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.storage import Workspace

#: A group counts as heavy from this share of all rows on, so there are at
#: most ``1 / HEAVY_SHARE`` heavy groups.
HEAVY_SHARE = 1 / 2000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with one row per group, safe for huge groups.

    ``groups`` has ``key`` once per group and the group's row count in
    ``size``.  Heavy groups number at most 2,000 whatever the data, so they are
    broadcast and their rows stay where they are; all others meet in an
    ordinary join.  Both inputs are read twice and should be stored tables.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = groups.where(F.col(size) > max(total * HEAVY_SHARE, 1))
    light = groups.where(F.col(size) <= max(total * HEAVY_SHARE, 1))
    rest = rows.join(F.broadcast(heavy.select(key)), key, "left_anti")
    return rest.join(light, key).unionByName(rows.join(F.broadcast(heavy), key))


def connected_components(edges: DataFrame, work: Workspace, name: str = "components") -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: long) with the smallest node
    of its component: columns ``node``, ``component``.

    Alternates large-star and small-star steps, which link each node's larger,
    then its smaller neighbours to the smallest one seen.  Edges never grow in
    number.  A hub's neighbours are reduced with partial aggregates, and its
    links stay where they are (see :func:`join_groups`), so no task gets them
    all.  The steps end when the edges no longer change.
    """

    def joined_to_least(pairs: DataFrame, table: str) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"), F.count("*").alias("n"))
        return join_groups(pairs, work.store(least, table), "a", "n")

    current = work.store(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0"
    )
    step, before = 0, None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == before or not seen[0]:
            break
        before, step = seen, step + 1
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = joined_to_least(both, f"{name}-near-{step}").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = work.store(large.where("a <> b").distinct(), f"{name}-large-{step}")
        small = joined_to_least(large, f"{name}-low-{step}")
        small = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        after = work.store(small.where("a <> b").distinct(), f"{name}-{step}")
        for done in (f"{name}-{step - 1}", f"{name}-near-{step}", f"{name}-large-{step}", f"{name}-low-{step}"):
            work.drop(done)
        current = after
    nodes = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def name_components(nodes: DataFrame, labels: DataFrame, work: Workspace) -> DataFrame:
    """``node``, ``copies`` and ``component_id``, the smallest ``first_id`` in the
    node's component, for every row of ``nodes`` (``node``, ``first_id``, ``copies``).

    ``labels`` are those of :func:`connected_components`; nodes without one are
    components of their own.
    """
    known = nodes.join(labels, "node", "left").select("node", "first_id", "copies", F.coalesce("component", "node").alias("component"))
    known = work.store(known, "labelled")
    groups = known.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members"))
    groups = work.store(groups, "groups")
    return work.store(join_groups(known, groups, "component", "members").select("node", "copies", "component_id"), "named")
