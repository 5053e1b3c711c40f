"""Mix the documents of several sources to target weights.

Each source gets a target in words.  Its rate, target over size, says how often
a document is taken on average: the whole part is taken for certain, and the
rest of the target is filled by Pareto order sampling.  There a document's
rank is its random odds U / (1 - U) divided by its inclusion odds p / (1 - p);
documents are taken in rank order until the words are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import WORD
from salesmart.operators.components import join_groups
from salesmart.storage import Workspace

SEED = 17
#: No source is taken more often than this.
MAX_REPEATS = 3
#: Documents per source in which the end of the sample is settled one by one.
LAST_DOCUMENTS = 500
#: Parts into which a source's ranks are cut at once when looking for that end.
CUTS = 4096
#: Ranks are whole numbers below this.
STEPS = 1 << 52


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, get ``weights`` in turn.  All
    targets together equal all sizes together.  A target stops at
    ``max_repeats`` times its source's size; the excess goes to the other
    sources by weight until none is above.  That is the one level L with
    target = min(limit, L * weight), found over the sources in order of
    limit / weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    weighted = weighted.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levelled = weighted.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= F.col("limit"))
    settled = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return levelled.select(
        "source", "source_size", "weight", F.least("limit", F.coalesce(settled * F.col("weight"), F.col("limit"))).alias("target")
    )


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    """Take a source's last documents in rank order, each if it fits into the words left."""
    group = group.sort_values(["rank", "row_id"])
    left, taken = float(group["left"].iloc[0]), []
    for size in group["size"].tolist():
        fits = size <= left
        left -= size * fits
        taken.append(fits)
    return group.assign(extra=taken)[["row_id", "extra"]]


def mix(docs: DataFrame, weights: Sequence[float], max_repeats: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` of
    every row: its words, its source's words and target, the words the mix
    takes from it, and how often it takes the document.

    ``docs`` may have a positive column ``preference``: documents of a source are
    then included with odds in proportion to it; otherwise all documents of a
    source are equal.  Each source's taken words miss its target by less than
    its smallest document that was left out.  Null texts have no words and are
    taken as often as the whole part says.  The draw depends only on ``seed``,
    doc_id and text, so reruns agree; exact repeats of a row are drawn
    alike.  A null source is a source of its own; an empty table gives an
    empty result; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "mixing")
    preference = F.col("preference").cast("double") if "preference" in docs.columns else F.lit(1.0)
    text = F.col("text").cast("string")
    rows = work.store(
        docs.select(
            F.col("doc_id").cast("long"),
            F.struct(F.col("source").isNull().alias("none"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name")).alias("key"),
            word_count(text).alias("size"),
            preference.alias("preference"),
            F.xxhash64(F.lit(seed), "doc_id", F.coalesce(text, F.lit(""))).alias("draw"),
        ),
        "sizes",
    )
    sizes = rows.groupBy("key").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sizes = sizes.withColumn("source", F.when(~F.col("key.none"), F.col("key.name")))
    targets = source_targets(sizes.select("source", "source_size"), weights, max_repeats)
    sources = sizes.drop("source_size").join(targets, sizes.source.eqNullSafe(targets.source)).drop("source", "weight")
    sources = sources.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0)))
    sources = sources.withColumn("whole", F.floor(F.col("rate") + 1e-9)).withColumn("p", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
    sources = work.store(sources, "sources")

    # The rank r is kept as r / (1 + r), which has the same order, in steps of 2 ** -52.
    u = (F.shiftrightunsigned("draw", 12) + 0.5) / float(STEPS)
    odds = u / (1 - u) * (1 - F.col("p")) / F.col("p") / F.col("preference")
    ranked = join_groups(rows, sources, "key", "documents")
    ranked = ranked.withColumn("rank", F.when(F.col("p") > 0, F.least(F.floor(odds / (1 + odds) * STEPS), F.lit(STEPS - 1))))
    ranked = work.store(ranked.withColumn("row_id", F.monotonically_increasing_id()), "ranked")

    last = _last_ranks(ranked, sources, work)
    placed = join_groups(ranked.where("rank is not null"), last, "key", "n").where("rank >= low")
    ending = placed.where("rank < low + width").select("key", "row_id", "rank", "size", "left")
    filled = ending.groupBy("key").applyInPandas(_fill, "row_id long, extra boolean").where("extra")
    below = join_groups(ranked.where("rank is not null"), last, "key", "n").where("rank < low").select("row_id", F.lit(True).alias("extra"))
    extra = work.store(below.unionByName(filled), "extra")
    copies = F.col("whole") + F.coalesce(F.col("extra"), F.lit(False)).cast("long")
    return ranked.join(extra, "row_id", "left").select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def _last_ranks(ranked: DataFrame, sources: DataFrame, work: Workspace) -> DataFrame:
    """Per source the ranks, from ``low`` on and ``width`` wide, in which its words
    run out, with the words ``left`` before them and ``n`` documents inside.

    Every source's ranks are cut into parts, whose words are summed in rank
    order, and the part that holds the end is cut again.
    """
    span = sources.where("p > 0").select(
        "key",
        F.lit(0).cast("long").alias("low"),
        F.lit(STEPS).alias("width"),
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("left"),
        F.col("documents").alias("n"),
    )
    for step in range(2):
        cuts = F.least(F.lit(CUTS), F.ceil(F.col("n") / LAST_DOCUMENTS))
        span = work.store(span.withColumn("width", F.ceil(F.col("width") / cuts).cast("long")).withColumn("cuts", cuts), f"cuts-{step}")
        inside = join_groups(ranked.select("key", "rank", "size"), span, "key", "n").withColumn("part", F.expr("(rank - low) div width"))
        words = inside.where("rank >= low and part < cuts").groupBy("key", "part").agg(F.sum("size").alias("words"), F.count("*").alias("found"))
        upto = words.withColumn("upto", F.sum("words").over(Window.partitionBy("key").orderBy("part"))).join(span.drop("n"), "key")
        end = upto.where("upto > left").groupBy("key").agg(F.min_by(F.struct("*"), "part").alias("e"))
        span = end.select(
            "key",
            (F.col("e.low") + F.col("e.part") * F.col("e.width")).alias("low"),
            "e.width",
            (F.col("e.left") - F.col("e.upto") + F.col("e.words")).alias("left"),
            F.col("e.found").alias("n"),
        )
    return work.store(span, "last")
