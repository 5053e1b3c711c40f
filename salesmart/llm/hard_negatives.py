"""Mine hard negatives for contrastive training from a table of embeddings.

An anchor's positives are the nearest rows of its own label.  The hard negatives of
a positive are the best rows of other labels whose score lies in a window below
that of the positive: near enough to be hard, far enough not to be mislabelled.

Anchors are held against all rows in blocks of both.  A block passes on only rows that
can be among the best of an anchor.  These are shuffled by anchor and sorted by
descending score, so that one pass over a sorted partition opens a window at each
positive and fills it with the negatives that follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.vectors import is_finite, matrix
from salesmart.storage import Workspace

#: Anchors of one block, most and fewest rows that they are held against in one task.
ANCHORS, MOST_ROWS, FEWEST_ROWS = 32_768, 1 << 18, 4_096
#: Scores worked out at once.
SCORES_AT_ONCE = 1 << 21
#: Components are multiplied by this and rounded down.
SCALE = 256
#: The largest number in double precision that a long can hold.
HIGHEST = float((1 << 63) - 1024)
RESULT = pa.schema(
    [(c, pa.int32() if c == "rank" else pa.int64()) for c in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")]
)


def leading(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Positions of the first ``most`` entries of each group, higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, group))
    ranked = group[order]
    return order[np.arange(len(ranked)) - np.searchsorted(ranked, ranked) < most]


#: Picks pairs (anchor, row) from a block's scores, given which labels are equal, which
#: pairs are the anchor itself, and the scores of the anchors' positives; in one
#: or more lists, each of which is cut to an anchor's best.
Finder = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]


def positive_finder(most: int) -> Finder:
    """Rows of the anchor's label that may be among its ``most`` best."""

    def find(scores: np.ndarray, alike: np.ndarray, itself: np.ndarray, _: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        scores = np.where(alike & ~itself, scores, -np.inf)
        least = np.partition(scores, -most, axis=1)[:, -most, None] if scores.shape[1] > most else -np.inf
        yield np.nonzero((scores >= least) & (scores > -np.inf))

    return find


def negative_finder(window: tuple[int, int]) -> Finder:
    """Rows of other labels that lie in the window of each positive in turn."""

    def find(scores: np.ndarray, alike: np.ndarray, _: np.ndarray, positives: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        low, high = (positives * share for share in window)  # NaN for missing positives: nothing lies between
        hundredfold = scores * 100
        anchor, row = np.nonzero(~alike & (hundredfold >= np.fmin.reduce(low, 1)[:, None]) & (hundredfold <= np.fmax.reduce(high, 1)[:, None]))
        found = hundredfold[anchor, row]
        for k in range(positives.shape[1]):
            inside = (found >= low[anchor, k]) & (found <= high[anchor, k])
            yield anchor[inside], row[inside]

    return find


class Block:
    """Anchors of one block and the best of the rows that they were held against."""

    def __init__(self, width: int, find: Finder, most: int):
        self.width, self.find, self.most = width, find, most
        self.anchors: list[pa.RecordBatch] = []
        self.best: tuple[np.ndarray, ...] | None = None  # list, anchor, row's id, score

    def _whole(self, batch: pa.RecordBatch) -> np.ndarray:
        return np.floor(matrix(batch.column("embedding"), self.width) * SCALE)

    @cached_property
    def asked(self) -> tuple[np.ndarray, ...]:
        """Ids, labels, vectors and positives' scores of all anchors."""
        rows = pa.Table.from_batches(self.anchors).combine_chunks().to_batches()[0]
        known = rows.column("positives")
        scores = matrix(known, pc.max(pc.list_value_length(known)).as_py())
        scores[np.arange(scores.shape[1]) >= pc.list_value_length(known).to_numpy()[:, None]] = np.nan
        return rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), self._whole(rows), scores

    def hold(self, rows: pa.RecordBatch) -> None:
        """Hold all anchors against more rows."""
        if not self.anchors:
            return
        names, labels, vectors, positives = self.asked
        ids, own, theirs = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), self._whole(rows)
        found = [self.best] if self.best else []
        step = max(1, SCORES_AT_ONCE // len(ids))
        for i in range(0, len(names), step):
            part = slice(i, i + step)
            scores = vectors[part] @ theirs.T
            picked = self.find(scores, labels[part, None] == own, names[part, None] == ids, positives[part])
            found += [(np.full(len(r), k), a + i, ids[r], scores[a, r]) for k, (a, r) in enumerate(picked)]
        if found:
            each, anchor, row, score = (np.concatenate(x) for x in zip(*found, strict=True))
            top = leading(anchor * (positives.shape[1] + 1) + each, score, row, self.most)
            self.best = each[top], anchor[top], row[top], score[top]

    def result(self) -> Iterator[pa.RecordBatch]:
        if self.best:
            _, anchor, row, score = self.best
            _, once = np.unique(np.stack([anchor, row]), axis=1, return_index=True)  # a row may be in several lists
            score = np.clip(score[once], -HIGHEST, HIGHEST).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"anchor_id": self.asked[0][anchor[once]], "vec_id": row[once], "score": score})


def best_rows(rows: DataFrame, anchors: DataFrame, width: int, blocks: tuple[int, int], find: Finder, most: int) -> DataFrame:
    """``anchor_id``, ``vec_id`` and ``score`` of the best ``most`` rows of each block in
    each of the lists of ``find``.

    ``anchors`` are rows with one more column, the scores of their known ``positives``.
    ``blocks`` are the numbers of blocks that anchors and rows are dealt into.
    """
    across, down = blocks
    home = F.xxhash64("vec_id")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    columns = ["down", "across", "is_row", "vec_id", "label", "embedding", "positives"]
    rows = rows.select("*", F.pmod(home, F.lit(down)).cast("int").alias("down"), every(across).alias("across"))
    rows = rows.withColumn("is_row", F.lit(True)).withColumn("positives", F.lit(None).cast("array<long>"))
    anchors = anchors.select("*", every(down).alias("down"), F.pmod(home, F.lit(across)).cast("int").alias("across"))
    dealt = rows.select(*columns).unionByName(anchors.withColumn("is_row", F.lit(False)).select(*columns))
    dealt = dealt.repartition("down", "across").sortWithinPartitions("down", "across", "is_row")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, block = None, Block(width, find, most)
        for batch in batches:
            place = np.stack([batch.column(i).to_numpy(zero_copy_only=False).astype(int) for i in range(3)])
            cuts = [0, *(np.flatnonzero(np.diff(place).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in pairwise(cuts):
                if start == end:
                    continue
                if at != (now := tuple(place[:2, start])):
                    yield from block.result()
                    at, block = now, Block(width, find, most)
                part = batch.slice(start, end - start)
                if place[2, start]:
                    block.hold(part)
                else:
                    block.anchors.append(part)
        yield from block.result()

    return dealt.mapInArrow(run, "anchor_id long, vec_id long, score long")


def fill_windows(batches: Iterator[pa.RecordBatch], negatives: int, window: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Read rows sorted by anchor, then descending score, positives first; open a
    window at each positive and give it the first ``negatives`` that fall into it."""
    low, high = window
    anchor, windows = None, []
    for batch in batches:
        out = []
        for key, score, is_negative, row in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "is_negative", "vec_id")), strict=True):
            if key != anchor:
                anchor, windows = key, []
            if not is_negative:
                windows.append([row, score, 0])
                continue
            for opened in windows:
                positive, best, filled = opened
                if filled < negatives and low * best <= 100 * score <= high * best:
                    opened[2] += 1
                    out.append((anchor, positive, filled + 1, row, best, score))
        columns = zip(*out, strict=True) if out else [[]] * len(RESULT)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, RESULT.types, strict=True)], schema=RESULT)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``label``, ``embedding``)
    for which ``is_anchor`` holds.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.  Scores are inner products of the vectors, whose components
    are first multiplied by SCALE and rounded down; higher ones come first, ties by
    smaller vec_id.  An anchor's positives are its first ``positives`` other rows of
    the same label.  Each gets the first ``negatives`` rows of other labels whose scores
    lie within ``window`` percent of its own, or all if they are fewer.

    Rows with a null vec_id or label, a null vector, or null or non-finite components take no
    part.  Of rows with equal vec_id the one with the smallest label, then vector, counts.
    Shorter vectors count as filled up with zeros.  Scores are exact below 2^53, rounded
    above, and stop at the range of a long.  An empty table gives an empty result;
    other columns are ignored.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "hard-negatives")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", is_anchor.alias("is_anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row")).select("vec_id", "row.*")
    rows = work.store(rows, "rows")
    total, asked, width = rows.agg(F.count("*"), F.count_if("is_anchor"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    across, tasks = max(1, ceil(asked / ANCHORS)), int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = across, max(1, min(ceil(total / FEWEST_ROWS), tasks), ceil(total / MOST_ROWS))

    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    unknown = anchors.withColumn("positives", F.array().cast("array<long>"))
    near = best_rows(rows, unknown, width, blocks, positive_finder(positives), positives)
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    near = work.store(near.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")

    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("positives"))
    far = best_rows(rows, anchors.join(scores, "vec_id"), width, blocks, negative_finder(window), negatives)
    both = near.withColumn("is_negative", F.lit(False)).unionByName(far.withColumn("is_negative", F.lit(True)))
    ranked = both.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "vec_id")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return ranked.mapInArrow(lambda batches: fill_windows(batches, negatives, window), schema)
