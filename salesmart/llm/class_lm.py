"""Score documents with a class-based bigram language model.

Words belong to classes.  A text's probability is the product, over its words and
its end, of the probability of the word's class after the class before it, and
of the word within its class.  Exchange clustering finds the classes: words move
one at a time to the class that raises the likelihood of the corpus most.

The clustering starts from a table of bounded size: the most frequent words one by
one, all others in groups with equal endings.  The classes found there tell what came
before a word.  Then every other word that occurs LEAST times moves on its own, by how often
it follows each of these classes.  Those counts, and the classes of all words, are
Spark tables; the driver and tasks hold the table of class pairs and a bounded number of
frequent words, whatever the corpus.  Only words too rare to show a class keep that
of their ending.  Word counts are exact for every word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bounded_batches, text_bytes
from salesmart.operators.components import join_groups
from salesmart.storage import Workspace

#: One of so many folds of documents, and which one, is held out of training.
FOLDS, HELD_FOLD = 7, 2
#: Words whose counts go to every task; all others are looked up in a join.
CARRIED = 200_000
CARRIED_BYTES = 64
#: What the clustering starts from: so many frequent words, so many groups of other
#: words, and the boundary of texts.
FREQUENT, GROUPS = 1_536, 511
ITEMS = FREQUENT + GROUPS + 1
BOUNDARY = ITEMS - 1
#: Words that occur so often in training texts get a class of their own choice.
LEAST = 5
#: Classes of words; the boundary has one more of its own.
CLASSES, SWEEPS = 60, 5
SMOOTHING = 0.5
#: Distinct words that a task counts before it passes them on, and words of text.
COUNTED_AT_ONCE, READ_AT_ONCE = 400_000, 4_000_000
#: Words that a task moves before it looks at the class pairs again.
MOVED_AT_ONCE = 2_000
#: A word's counts by class are kept as numbers: this many times the count, plus the class.
BASE = 64


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the fold that nothing is learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_FOLD


def count_words(rows: DataFrame) -> DataFrame:
    """``word`` (bytes, lower case), ``n`` in training texts and ``n_all`` in all texts."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64()), ("n_all", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, held = Counter(), Counter()

        def passed_on() -> Iterator[pa.RecordBatch]:
            for counter, share in ((used, 1), (held, 0)):
                n = np.fromiter(counter.values(), np.int64, len(counter))
                yield pa.RecordBatch.from_arrays([pa.array(list(counter), pa.binary()), pa.array(n * share), pa.array(n)], schema=schema)
                counter.clear()

        for batch in batches:
            for text, out in zip(text_bytes(batch.column("text")), batch.column("held_out").to_pylist(), strict=True):
                (held if out else used).update(text.lower().split())
                if len(used) + len(held) > COUNTED_AT_ONCE:
                    yield from passed_on()
        yield from passed_on()

    counts = rows.select("text", "held_out").mapInArrow(run, "word binary, n long, n_all long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_all").alias("n_all"))


class _Items(dict):
    """Items by word: its own for a frequent word, else that of its ending."""

    def __init__(self, frequent: list[bytes]):
        super().__init__(zip(frequent, range(FREQUENT), strict=False))
        self.frequent = dict(self)

    def __missing__(self, word: bytes) -> int:
        item = FREQUENT + crc32(word[-2:]) % GROUPS
        if len(self) > COUNTED_AT_ONCE:
            self.clear()
            self.update(self.frequent)
        self[word] = item
        return item


def count_pairs(rows: DataFrame, frequent: list[bytes]) -> np.ndarray:
    """How often item j follows item i in the training texts (ITEMS x ITEMS)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, total = _Items(frequent), np.zeros(ITEMS * ITEMS, np.int64)
        for batch in batches:
            found = [BOUNDARY]
            for text in text_bytes(batch.column(0)):
                found += map(items.__getitem__, text.lower().split())
                found.append(BOUNDARY)
            found = np.array(found, np.int64)
            pairs, n = np.unique(found[:-1] * ITEMS + found[1:], return_counts=True)
            total[pairs] += n
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"item": pa.array(pairs // ITEMS, pa.int32()), "next": pa.array(pairs % ITEMS, pa.int32()), "n": total[pairs]})

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            item, following, n = (c.to_numpy() for c in batch.columns)
            for i in np.unique(item).tolist():
                own = item == i
                total[i] = total.get(i, 0) + np.bincount(following[own], n[own], ITEMS)
        yield pa.RecordBatch.from_pydict({"item": pa.array(list(total), pa.int32()), "counts": pa.array([x.tobytes() for x in total.values()], pa.binary())})

    counts = rows.where("not held_out").select("text").mapInArrow(run, "item int, next int, n long")
    counts = counts.repartition("item").sortWithinPartitions("item").mapInArrow(together, "item int, counts binary")
    out = np.zeros((ITEMS, ITEMS))
    for item, found in counts.toLocalIterator():  # at most ITEMS rows of ITEMS numbers, whatever the corpus
        out[item] = np.frombuffer(found)
    return out


def _xlogx(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each item; the last item stays in the last class alone.

    In every sweep each item leaves its class and joins the one that makes the
    pairs most likely, frequent items first.  Ends early when none moves.
    """
    items, count = len(pairs), classes + 1
    weight = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-weight[:-1], kind="stable")
    own = np.full(items, classes)
    own[order] = np.arange(items - 1) % classes
    member = np.eye(count)[own]
    before, after = member.T @ pairs, pairs @ member  # class x item, item x class
    table = before @ member
    others = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for item in order[weight[order] > 0]:
            old, itself = own[item], pairs[item, item]
            left, right = before[:, item].copy(), after[item].copy()
            left[old] -= itself
            right[old] -= itself
            table[:, old] -= left
            table[old] -= right
            table[old, old] -= itself
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain = (_xlogx(table + left[:, None]) - _xlogx(table)).sum(axis=0) + (_xlogx(table + right) - _xlogx(table)).sum(axis=1)
            cell = table.diagonal()
            gain += _xlogx(cell + left + right + itself) + _xlogx(cell) - _xlogx(cell + left) - _xlogx(cell + right)
            gain -= _xlogx(rows + right.sum() + itself) - _xlogx(rows) + _xlogx(columns + left.sum() + itself) - _xlogx(columns)
            new = int(gain[others].argmax())
            table[:, new] += left
            table[new] += right
            table[new, new] += itself
            if new != old:
                moved += 1
                own[item] = new
                before[old] -= pairs[item]
                before[new] += pairs[item]
                after[:, old] -= pairs[:, item]
                after[:, new] += pairs[:, item]
        if not moved:
            break
    return own


def _lists(rows: np.ndarray, count: int, values: np.ndarray) -> pa.ListArray:
    """``count`` lists of ``values``, which are sorted by the list they belong to."""
    return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(count + 1)).astype(np.int32), pa.array(values, pa.int64()))


def count_contexts(rows: DataFrame, frequent: list[bytes], own: np.ndarray) -> DataFrame:
    """``word`` and ``near`` of every word that occurs LEAST times in the training texts
    but the frequent ones: how often it follows each class of items (see BASE)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, number, cells, read = _Items(frequent), {}, [], 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            if number:
                cell, n = np.unique(np.concatenate(cells), return_counts=True)
                near = _lists(cell // BASE, len(number), n * BASE + cell % BASE)
                yield pa.RecordBatch.from_arrays([pa.array(list(number), pa.binary()), near], names=["word", "near"])
            number.clear()
            cells.clear()

        for batch in batches:
            for text in text_bytes(batch.column(0)):
                words = text.lower().split()
                path = np.fromiter(map(items.__getitem__, words), np.int64, len(words))
                at = np.flatnonzero(path >= FREQUENT)
                before = own[np.where(at > 0, path[at - 1], BOUNDARY)] if len(at) else at
                cells.append(np.array([number.setdefault(words[i], len(number)) for i in at.tolist()], np.int64) * BASE + before)
                read += len(words)
                if len(number) > COUNTED_AT_ONCE or read > READ_AT_ONCE:
                    yield from passed_on()
                    read = 0
        yield from passed_on()

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, counts = None, np.zeros(BASE, np.int64)  # of the word that the next batch may go on with

        def kept(words: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
            often = np.flatnonzero(counts.sum(axis=1) >= LEAST)
            row, label = np.nonzero(counts[often])
            near = _lists(row, len(often), counts[often][row, label] * BASE + label)
            return pa.RecordBatch.from_arrays([pa.array([words[i] for i in often.tolist()], pa.binary()), near], names=["word", "near"])

        for batch in batches:
            words, near = batch.column(0).to_pylist(), batch.column(1)
            new = np.fromiter((a != b for a, b in pairwise([last, *words])), bool, len(words))
            row, codes = np.cumsum(new)[pc.list_parent_indices(near).to_numpy()], near.flatten().to_numpy()
            size = (int(new.sum()) + 1) * BASE
            found = np.bincount(row * BASE + codes % BASE, codes // BASE, size).astype(np.int64).reshape(-1, BASE)
            found[0] += counts
            names = [last, *(words[i] for i in np.flatnonzero(new).tolist())]
            yield kept(names[:-1], found[:-1])
            last, counts = names[-1], found[-1]
        yield kept([last], counts[None])

    schema = "word binary, near array<long>"
    found = rows.where("not held_out").select("text").mapInArrow(run, schema)
    return found.repartition("word").sortWithinPartitions("word").mapInArrow(together, schema)


def _unpacked(near: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, class and count of all numbers in a batch of ``near``."""
    codes = near.flatten().to_numpy()
    return pc.list_parent_indices(near).to_numpy(), codes % BASE, codes // BASE


def count_classes(contexts: DataFrame) -> np.ndarray:
    """How often the words of ``contexts``, by their ``class``, follow each class."""
    count = CLASSES + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count * count)
        for batch in batches:
            row, before, n = _unpacked(batch.column(0))
            total += np.bincount(before * count + batch.column(1).to_numpy()[row], n, count * count)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(count * count), pa.int32()), "n": total.astype(np.int64)})

    table = np.zeros(count * count)
    for cell, n in contexts.select("near", "class").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
        table[cell] = n
    return table.reshape(count, count)


def likelihood(table: np.ndarray) -> float:
    """Log-likelihood of the corpus by its class pairs (class before x class), but for
    a part that no move of a word changes."""
    return float(_xlogx(table).sum() - _xlogx(table.sum(axis=0)).sum())


def gains(table: np.ndarray, old: np.ndarray, row: np.ndarray, before: np.ndarray, n: np.ndarray) -> np.ndarray:
    """What the likelihood gains when a word that has left class ``old`` joins each
    class (words x classes).  Word ``row`` follows class ``before`` ``n`` times."""
    cells = table[before]
    cells[np.arange(len(row)), old[row]] -= n
    gain = np.add.reduceat(_xlogx(cells + n[:, None]) - _xlogx(cells), np.flatnonzero(np.diff(row, prepend=-1)))
    total = np.bincount(row, n)
    sizes = np.tile(table.sum(axis=0), (len(old), 1))
    sizes[np.arange(len(old)), old] -= total
    return gain - _xlogx(sizes + total[:, None]) + _xlogx(sizes)


def sweep(contexts: DataFrame, start: np.ndarray) -> DataFrame:
    """``contexts`` after each word has joined its best class.

    A task keeps its copy of the class pairs ``start`` up to date with its own moves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = start.copy()
        for batch in batches:
            row, before, n = _unpacked(batch.column(1))
            new = batch.column(2).to_numpy().copy()
            for i in range(0, len(new), MOVED_AT_ONCE):
                old = new[i : i + MOVED_AT_ONCE].copy()
                own = slice(*np.searchsorted(row, [i, i + len(old)]))
                word, near, times = row[own] - i, before[own], n[own]
                best = gains(table, old, word, near, times)[:, :CLASSES].argmax(axis=1)
                np.subtract.at(table, (near, old[word]), times)
                np.add.at(table, (near, best[word]), times)
                new[i : i + MOVED_AT_ONCE] = best
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(new, pa.int32())], names=["word", "near", "class"])

    return contexts.mapInArrow(run, "word binary, near array<long>, class int")


def cluster_words(contexts: DataFrame, table: np.ndarray, work: Workspace) -> tuple[DataFrame, np.ndarray]:
    """``contexts`` with the best classes found, and the class pairs, from those given,
    after up to SWEEPS sweeps; ends when a sweep no longer raises the likelihood."""
    others = table - count_classes(contexts)
    for number in range(SWEEPS):
        moved = work.store(sweep(contexts, table), f"sweep-{number}")
        found = others + count_classes(moved)
        if likelihood(found) <= likelihood(table):
            break
        contexts, table = moved, found
    return contexts, table


@dataclass
class Model:
    """What tasks need to score texts: a bounded number of frequent words, and the
    ``lexicon``, a table of all words with their counts and classes, for the rest."""

    lexicon: DataFrame
    carried: dict[bytes, int]
    carried_log: np.ndarray
    carried_known: np.ndarray
    #: Classes that tell what comes after the carried words, and their own.
    carried_before: np.ndarray
    carried_own: np.ndarray
    #: The class that each item has as what came before.
    items: np.ndarray
    #: log10 of each class after each class, and less the size of the word's class.
    steps: np.ndarray


def most_frequent(words: DataFrame) -> DataFrame:
    """The words of up to CARRIED_BYTES from some frequency on, at most CARRIED.

    The frequency comes from a histogram with steps of a sixteenth of a doubling,
    so no task has to sort the words.
    """
    short = words.where(F.octet_length("word") <= CARRIED_BYTES).withColumn("level", F.floor(F.log2("n_all") * 16))
    least, found = 1 << 62, 0
    for level, count in sorted(short.groupBy("level").count().collect(), reverse=True):
        found += count
        if found > CARRIED:
            break
        least = level
    return short.where(F.col("level") >= least).drop("level")


def fit(rows: DataFrame, words: DataFrame, work: Workspace) -> Model:
    """Learn classes and their probabilities from the training rows."""
    top = most_frequent(words).toArrow().to_pandas().sort_values(["n_all", "word"], ascending=[False, True])
    frequent = [bytes(w) for w in top["word"][:FREQUENT]]
    pairs = count_pairs(rows, frequent)
    own = exchange(pairs)
    member = np.eye(CLASSES + 1)[own]
    table = member.T @ pairs @ member

    endings = F.lit(own[FREQUENT:BOUNDARY].tolist())
    ending = F.element_at(endings, (F.crc32(F.substring("word", -2, 2)) % GROUPS + 1).cast("int")).cast("int")
    contexts = work.store(count_contexts(rows, frequent, own).withColumn("class", ending), "contexts")
    contexts, table = cluster_words(contexts, table, work)

    spark = words.sparkSession
    placed = spark.createDataFrame([(w, int(c)) for w, c in zip(frequent, own, strict=False)], "word binary, class int")
    placed = contexts.select("word", "class").unionByName(placed)
    lexicon = words.join(placed, "word", "left").select("word", "n", "n_all", F.coalesce("class", ending).alias("class"))
    lexicon = work.store(lexicon, "lexicon")

    size = np.zeros(CLASSES + 1)
    for label, found in lexicon.where("n > 0").groupBy("class").count().collect():
        size[label] = found
    steps = np.log10((table + SMOOTHING) / (table.sum(axis=1, keepdims=True) + SMOOTHING * (CLASSES + 1)))
    steps[:, :CLASSES] -= np.log10(table.sum(axis=0) + size + 1)[:CLASSES]

    carried = most_frequent(lexicon).toArrow()
    names, n = carried["word"].to_pylist(), carried["n"].to_numpy().astype(float)
    before = own[np.fromiter(map(_Items(frequent).__getitem__, names), np.int64, len(names))]
    return Model(lexicon, {w: i for i, w in enumerate(names)}, np.log10(n + 1), n > 0, before, carried["class"].to_numpy(), own, steps)


def score_texts(rows: DataFrame, model: Model) -> DataFrame:
    """Per row the sums over its words that tasks can work out alone, and its other
    words (``rare``), each with the class ``before`` it."""
    number, log, known = model.carried, model.carried_log, model.carried_known
    befores, classes, items_own, steps = model.carried_before, model.carried_own, model.items, model.steps

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {c: [] for c in ("n_words", "known", "log_counts", "steps", "rare", "before")}
            for text in text_bytes(batch.column("text")):
                words = text.lower().split()
                found = np.fromiter((number.get(w, -1) for w in words), np.int64, len(words))
                held, missing = np.flatnonzero(found >= 0), np.flatnonzero(found < 0)
                rare, at = [words[i] for i in missing.tolist()], found[held]
                before = np.full(len(words) + 1, CLASSES)  # the boundary's class comes before the first word
                before[1:][held] = befores[at]
                before[1:][missing] = items_own[[FREQUENT + crc32(w[-2:]) % GROUPS for w in rare]] if rare else 0
                out["n_words"].append(len(words))
                out["known"].append(int(known[at].sum()))
                out["log_counts"].append(float(log[at].sum()))
                out["steps"].append(float(steps[before[held], classes[at]].sum() + steps[before[-1], CLASSES]))
                out["rare"].append(rare)
                out["before"].append(before[missing])
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int32())]
            kept = ["row_id", "doc_id", "held_out"]
            arrays = [pa.array(v, t) for v, t in zip(out.values(), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *arrays], names=[*kept, *out])

    schema = "row_id long, doc_id long, held_out boolean, n_words long, known long, log_counts double, steps double, rare array<binary>, before array<int>"
    return rows.select(F.monotonically_increasing_id().alias("row_id"), "*").mapInArrow(run, schema)


def score_rare_words(scored: DataFrame, model: Model) -> DataFrame:
    """``row_id`` with the sums over the words that tasks did not know."""
    rare = scored.select("row_id", F.explode(F.arrays_zip("rare", "before")).alias("r"))
    rare = rare.select("row_id", F.col("r.rare").alias("word"), F.col("r.before").alias("before"))
    found = join_groups(rare, model.lexicon, "word", "n_all")
    cells = [(i, j, float(step)) for (i, j), step in np.ndenumerate(model.steps)]  # at most (CLASSES + 1)^2 rows
    steps = F.broadcast(scored.sparkSession.createDataFrame(cells, "before int, class int, step double"))
    return found.join(steps, ["before", "class"]).groupBy("row_id").agg(
        F.count_if(F.col("n") > 0).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"), F.sum("step").alias("rare_steps")
    )


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every row's whole text: ``score`` by the class model and
    ``base_score`` by single words, with ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that occur in training texts) and ``train_tokens``.

    ASCII letters count as lower case.  Tokens are a text's words and one end.
    Counts of single words are raised by one, with one more for all unseen
    words.  Null counts as empty: its only token is the end.  Repeated rows count
    and score each.  An empty table gives an empty result, and without training
    rows every word is unseen; other columns are ignored.
    """
    bounded_batches(docs.sparkSession)
    work = Workspace(docs.sparkSession, "class-lm")
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), held_out(F.col("doc_id")).alias("held_out"))
    words = work.store(count_words(rows), "words")
    found, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    texts = rows.where("not held_out").count()
    tokens, kinds = found + texts, distinct + (texts > 0)

    model = fit(rows, words, work)
    scored = work.store(score_texts(rows, model), "scored")
    rare = score_rare_words(scored, model)
    none = F.lit(0.0)
    every = F.col("log_counts") + F.coalesce("rare_log", none)
    n_tokens = F.col("n_words") + 1
    return scored.drop("rare", "before").join(rare, "row_id", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (every + float(np.log10(texts + 1)) - n_tokens * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (every + F.col("steps") + F.coalesce("rare_steps", none)).alias("score"),
    )
