"""Similarity digests of documents from their improbable features.

A feature is a window of 64 bytes.  Windows are ranked by how unusual their
entropy is; a window that is the rarest of its neighbourhood often enough is
selected.  Selected features go into a chain of Bloom filters, each of which
holds a limited number, and two digests are compared by the bits that their
filters share beyond chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import batch_of, bounded_batches, text_bytes

WINDOW = 64
#: Of the 64 neighbourhoods that hold a window, it must be the rarest in so many.
POPULAR = 16
#: Entropy of most 64-byte windows of prose, in bits per byte.
USUAL_BITS = 4.2
FILTER_BITS, FEATURES_PER_FILTER, HASHES = 2048, 160, 5
#: Bytes of text worked on at once, so that arrays stay in the processor's cache.
BLOCK = 1 << 17

# Entropy in whole steps, so that sums are exact: n log2 n for n equal bytes.
_SCALE = 1 << 16
_TERMS = np.round([n * np.log2(n) * _SCALE if n else 0 for n in range(WINDOW + 1)]).astype(np.int64)
_GAIN = np.diff(_TERMS)
# Sort keys: how usual a window is, and from bit 40 down where it starts.
_POSITION = (1 << 40) - 1
_NO_WINDOW = 1 << 62


def _features(data: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Starts of the selected windows among those that start at a ``valid`` position.

    Works through the data piece by piece; a window's selection depends only on
    its neighbourhood, which each piece includes.
    """
    around, found = 2 * WINDOW, []
    for start in range(0, len(data), BLOCK):
        low = max(0, start - around)
        picked = low + _features_of_piece(data[low : start + BLOCK + around], valid[low : start + BLOCK + around])
        found.append(picked[(picked >= start) & (picked < start + BLOCK)])
    return np.concatenate(found)


def _features_of_piece(data: np.ndarray, valid: np.ndarray) -> np.ndarray:
    size = len(data)
    if size < 2 * WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
    for k in range(1, WINDOW):
        same = data[k:] == data[:-k]
        before[k:] += same
        after[:-k] += same
    # Moving the window on by one adds a byte on the right and removes one on the left.
    added, removed = np.cumsum(_GAIN[before]), np.cumsum(_GAIN[after])
    terms = added[WINDOW - 1 :].copy()
    terms[1:] -= removed[: size - WINDOW]
    entropy = np.log2(WINDOW) * _SCALE * WINDOW - terms
    unusual = np.abs(entropy - USUAL_BITS * _SCALE * WINDOW).astype(np.int64)
    usual = (8 * _SCALE * WINDOW - unusual) >> 6
    key = np.where(valid[: len(terms)], usual << 40, _NO_WINDOW) | np.arange(len(terms))
    low = key
    for step in (1, 2, 4, 8, 16, 32):  # the least of 64 neighbours, leftmost first
        low = np.minimum(low[:-step], low[step:])
    return np.flatnonzero(np.bincount(low[low < _NO_WINDOW] & _POSITION, minlength=1) >= POPULAR)


def _hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    words = data[starts[:, None] + np.arange(WINDOW)].view("<u8")
    out = np.zeros(len(starts), np.uint64)
    for i in range(words.shape[1]):
        out = (out ^ words[:, i]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _chain(hashes: np.ndarray) -> np.ndarray:
    """Bloom filters, one row each, that take up distinct features in order."""
    distinct = hashes[np.sort(np.unique(hashes, return_index=True)[1])]
    filters = np.zeros((-(-len(distinct) // FEATURES_PER_FILTER), FILTER_BITS), np.uint8)
    row = np.arange(len(distinct)) // FEATURES_PER_FILTER
    for k in range(HASHES):
        filters[row, (distinct >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = 1
    return np.packbits(filters, axis=1)


def digest(texts: Sequence[bytes]) -> list[np.ndarray]:
    """The filter chain of each text (rows of 256 bytes).

    Texts shorter than a window are filled up with zero bytes and have one
    feature; an empty text has no filter.
    """
    texts = [t.ljust(WINDOW, b"\0") if t else b"" for t in texts]
    # Gaps keep the neighbourhoods of different texts apart.
    gap = b"\0" * WINDOW
    data = np.frombuffer(gap + gap.join(texts) + gap + gap, np.uint8)
    lengths = np.array([len(t) for t in texts])
    starts = WINDOW + np.cumsum(lengths + WINDOW) - lengths - WINDOW
    valid = np.zeros(len(data) + 1, np.int8)
    full = lengths > 0
    np.add.at(valid, starts[full], 1)
    np.add.at(valid, starts[full] + lengths[full] - WINDOW + 1, -1)
    found = _features(data, np.cumsum(valid[:-1]) > 0) if full.any() else np.zeros(0, np.int64)
    hashes = _hashes(data, found)
    cuts = np.searchsorted(found, np.append(starts, len(data)))
    return [_chain(hashes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Likeness of two filter chains, 0 to 1.

    Every filter of the shorter chain is held against its best match in the
    other: shared bits less those expected by chance, over the most possible.
    Filters count by their bits.  Two empty chains are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if (len(a), int(np.bitwise_count(a).sum(dtype=np.int64))) > (len(b), int(np.bitwise_count(b).sum(dtype=np.int64))):
        a, b = b, a
    a8, b8 = a.view(np.uint64), b.view(np.uint64)
    in_b = np.bitwise_count(b8).sum(axis=1, dtype=np.int64)
    total = score = 0.0
    for row in a8:
        in_a = int(np.bitwise_count(row).sum(dtype=np.int64))
        shared = np.bitwise_count(row & b8).sum(axis=1, dtype=np.int64)
        chance, most = in_a * in_b / FILTER_BITS, np.minimum(in_a, in_b)
        score += in_a * float(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max())
        total += in_a
    return score / total


def written(chain: np.ndarray) -> str:
    """A filter chain as text: base 64 of its filters one after another."""
    return base64.b64encode(chain.tobytes()).decode()


def read(text: str) -> np.ndarray:
    """The filter chain that :func:`written` gave as ``text``."""
    return np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, FILTER_BITS // 8)


def compare_versions(docs: DataFrame, versions: Sequence[str]) -> DataFrame:
    """Fingerprint ``text`` and further text columns of every row and compare them.

    Returns ``doc_id``, ``n_chars``, ``fingerprint`` and for each column named in
    ``versions`` its ``<name>_sha256``, ``<name>_fingerprint`` and ``near_<name>``,
    the likeness to ``text``.  Whole texts count; null counts as empty.  Equal
    texts have equal fingerprints and likeness 1.  An empty table gives an empty
    result; other columns are ignored.
    """
    bounded_batches(docs.sparkSession)
    fields = [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("fingerprint", pa.string())]
    for v in versions:
        fields += [(f"{v}_sha256", pa.string()), (f"{v}_fingerprint", pa.string()), (f"near_{v}", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch.column(1))
            chains = digest(texts)
            out = {"doc_id": batch.column(0), "n_chars": [len(t.decode()) for t in texts], "fingerprint": list(map(written, chains))}
            for k, v in enumerate(versions):
                others = text_bytes(batch.column(2 + k))
                theirs = digest(others)
                out[f"{v}_sha256"] = [hashlib.sha256(t).hexdigest() for t in others]
                out[f"{v}_fingerprint"] = list(map(written, theirs))
                out[f"near_{v}"] = list(map(likeness, chains, theirs))
            yield batch_of(out, fields)

    names = {pa.int64(): "long", pa.string(): "string", pa.float64(): "double"}
    schema = ", ".join(f"`{n}` {names[t]}" for n, t in fields)
    columns = [F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("text", *versions))]
    return docs.select(*columns).mapInArrow(run, schema)
