"""Score the quality of documents with a small neural network over random-indexing
word vectors.

Every token has a random, mostly empty index vector.  Its context vector is the
sum of its neighbours' index vectors over the whole corpus.  A document is the
mean of its tokens' vectors, and a network of two layers, trained on a bounded
sample of labelled documents, turns it into a probability.  A temperature
fitted on documents kept from training calibrates it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import bounded_batches, text_bytes

#: Tokens share this many vectors by hash, which bounds the model's size.
SLOTS, DIMENSIONS, NONZERO = 1 << 14, 64, 6
#: Labelled documents that the network learns from at most.
TRAINING_ROWS = 20_000
#: Documents that score below this are rejected.
THRESHOLD = 0.3
#: One of so many folds of documents is held out of training.
FOLDS = 5
HIDDEN, EPOCHS, RATE, DECAY = 24, 40, 0.01, 1e-4
SEED = 11
USUAL_TOKENS = 8

_TOKEN = re.compile(r"[^\W\d_]+|\d+|(?:[^\w\s]|_)+")
#: Tokens worked on at once.
_SLICE = 1 << 16
_AGAIN, _CAPITALS = 0, 1  # slots of the marks for a repeated and an all-capital word


class _Slots(dict):
    """Slots by token; the first few are kept for marks."""

    def __missing__(self, token: str) -> int:
        slot = 2 + crc32(token.encode()) % (SLOTS - 2)
        if len(self) > 500_000:
            self.clear()
        self[token] = slot
        return slot


def token_slots(text: str, slots: _Slots) -> np.ndarray:
    """Slots of a text's words (in lower case), numbers and runs of other signs.

    A word like the one before it counts as the mark for repetition, and every
    word in capitals is joined by the mark for these.
    """
    found = _TOKEN.findall(text)
    out = np.fromiter(map(slots.__getitem__, map(str.lower, found)), np.int32, len(found))
    again = np.flatnonzero(out[1:] == out[:-1]) + 1
    capitals = sum(1 for t in found if len(t) > 1 and t.isupper())
    out[again] = _AGAIN
    return np.concatenate([out, np.full(capitals, _CAPITALS, np.int32)])


def index_vectors() -> np.ndarray:
    """A fixed random vector per slot with a few entries of 1 or -1."""
    rng = np.random.default_rng(SEED)
    out = np.zeros((SLOTS, DIMENSIONS), np.int8)
    at = np.argpartition(rng.random((SLOTS, DIMENSIONS)), NONZERO, axis=1)[:, :NONZERO]
    np.put_along_axis(out, at, rng.choice(np.array([-1, 1], np.int8), at.shape), axis=1)
    return out


def _add_contexts(total: np.ndarray, texts: list[np.ndarray], index: np.ndarray) -> None:
    """Add to each slot's row the index vectors of the tokens beside it in a text."""
    slots = np.concatenate([x for text in texts for x in (text, [-1])])
    for a, b in ((slots[1:], slots[:-1]), (slots[:-1], slots[1:])):
        inside = (a >= 0) & (b >= 0)
        a, b = a[inside].astype(np.uint16), b[inside]
        for i in range(0, len(a), _SLICE):
            own = a[i : i + _SLICE]
            order = np.argsort(own, kind="stable")
            own = own[order]
            cuts = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            total[own[cuts]] += np.add.reduceat(index[b[i : i + _SLICE][order]], cuts, axis=0, dtype=np.int32)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector per slot, learnt from all documents: half its own index vector,
    half its context, both of length one.  The last row is their usual mean.

    Every task sums up its documents; the sums, a few megabytes each, are added
    slot range by slot range.
    """
    bounded_batches(docs.sparkSession)
    ranges = 32

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, index, slots = np.zeros((SLOTS, DIMENSIONS), np.int64), index_vectors(), _Slots()
        for batch in batches:
            if batch.num_rows:
                _add_contexts(total, [token_slots(t.decode(), slots) for t in text_bytes(batch.column(0))], index)
        yield pa.RecordBatch.from_pydict({"part": range(ranges), "sums": [x.tobytes() for x in np.split(total, ranges)]}, schema)

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(data, np.int64)
        yield pa.RecordBatch.from_pydict({"part": list(total), "sums": [x.tobytes() for x in total.values()]}, schema)

    schema = pa.schema([("part", pa.int32()), ("sums", pa.binary())])
    names = "part int, sums binary"
    parts = docs.select(F.col("text").cast("string")).mapInArrow(sums, names).repartition("part").mapInArrow(together, names)
    context = np.zeros((ranges, SLOTS // ranges * DIMENSIONS))
    for row in parts.collect():  # one row per range: 8 MB in all
        context[row["part"]] = np.frombuffer(row["sums"], np.int64)
    context = context.reshape(SLOTS, DIMENSIONS)
    seen = np.abs(context).sum(axis=1, keepdims=True)
    usual = context.sum(axis=0) / max(seen.sum(), 1)
    context = context / np.maximum(seen, 1) - usual * (seen > 0)
    index = index_vectors() / np.sqrt(NONZERO)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    vectors = (index + context) / 2
    usual = (seen * vectors).sum(axis=0) / max(seen.sum(), 1)
    return np.vstack([vectors, usual]).astype(np.float32)


def pool(texts: list[bytes], vectors: np.ndarray, slots: _Slots) -> np.ndarray:
    """The mean token vector of each text and USUAL_TOKENS usual tokens, so that a
    text of a few words is not judged by these alone."""
    out = np.empty((len(texts), DIMENSIONS), np.float32)
    for i, text in enumerate(texts):
        counts = np.bincount(token_slots(text.decode(), slots))
        held = np.flatnonzero(counts)
        out[i] = (counts[held] @ vectors[held] + USUAL_TOKENS * vectors[-1]) / (counts.sum() + USUAL_TOKENS)
    return out


@dataclass
class Network:
    """Two layers: tanh units, then one logistic output at a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return (np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray) -> Network:
    """Fit the network with Adam on four fifths of the rows and its temperature on
    the rest.  With labels of one kind only, it always gives their smoothed share."""
    share = (y.sum() + 1) / (len(y) + 2)
    rng = np.random.default_rng(SEED)
    width = x.shape[1]
    weights = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 1)), np.array([np.log(share / (1 - share))])]
    if len(np.unique(y)) < 2:
        return Network(np.zeros(width), np.ones(width), weights)
    order = rng.permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5 :]
    net = Network(x[used].mean(axis=0), x[used].std(axis=0) + 1e-3, weights)
    weights[2] = rng.normal(0, HIDDEN**-0.5, (HIDDEN, 1))
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // 128)):
            step += 1
            z = (x[rows] - net.mean) / net.scale
            h = np.tanh(z @ weights[0] + weights[1])
            p = 1 / (1 + np.exp(-np.clip(h @ weights[2] + weights[3], -30, 30)))
            out = (p - y[rows, None]) / len(rows)
            back = out @ weights[2].T * (1 - h * h)
            for k, g in enumerate((z.T @ back, back.sum(axis=0), h.T @ out, out.sum(axis=0))):
                g = g + DECAY * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                weights[k] = weights[k] - RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, sign = net.logits(x[held]), 2 * y[held] - 1
        choices = np.geomspace(1, 8, 40)
        net.temperature = float(choices[np.argmin([np.logaddexp(0, -sign * logits / t).mean() for t in choices])])
    return net


def held_out(doc_id: Column) -> Column:
    """Whether a document is in the fold that nothing is learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def fit(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, Network]:
    """Word vectors from all of ``docs`` and a network from those that ``labels``
    (doc_id, quality 0 or 1) covers, up to TRAINING_ROWS and not held out."""
    vectors = word_vectors(docs)
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).where(~held_out(F.col("doc_id")))
    known = known.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots()
        for batch in batches:
            x = pool(text_bytes(batch.column(0)), vectors, slots)
            yield pa.RecordBatch.from_pydict({"x": [v.tobytes() for v in x], "quality": batch.column(1), "doc_id": batch.column(2)})

    found = rows.select("text", "quality", "doc_id").mapInArrow(run, "x binary, quality int, doc_id long").toPandas()
    found = found.sort_values(["doc_id", "quality", "x"])
    x = np.frombuffer(b"".join(found["x"]), np.float32).reshape(-1, DIMENSIONS)
    return vectors, train(x.astype(np.float64), found["quality"].to_numpy(np.float64))


def with_scores(docs: DataFrame, vectors: np.ndarray, network: Network, name: str = "score") -> DataFrame:
    """All columns of ``docs`` and the probability of good quality in ``name``,
    which replaces a column of that name."""
    bounded_batches(docs.sparkSession)
    docs = docs.drop(name)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"`{name}` double"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots()
        for batch in batches:
            p = network.probability(pool(text_bytes(batch.column("text")), vectors, slots))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p, pa.float64())], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, schema)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher: better) and ``predicted``
    (1 from THRESHOLD on) of every row.

    Only the text counts.  Null and empty texts get the score of a text without
    tokens.  Repeated rows score alike.  Labels that are null are ignored; without
    labels of both kinds all scores are equal.  An empty table gives an empty
    result; other columns are ignored.
    """
    vectors, network = fit(docs, labels)
    scored = with_scores(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), vectors, network)
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
