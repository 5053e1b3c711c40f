"""Encode texts to SentencePiece tokens and decode them again, in numpy batches.

Distinct chunks of equal length advance together through a Viterbi search.
At every position all substrings that end there are looked up by hash among
the sorted piece keys, and the best one is stored as backpointer.

The models are of the byte-pair kind, whose encoding does not maximise a sum of
scores.  It is, however, the only segmentation in which every two neighbours
are *stable*: merged on their own, they come out as the same two pieces.  So a
piece that is not stable beside the best piece before it scores nothing,
and exactly one piece per position remains.  The result is the same token by
token as that of merging pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import pieces
from salesmart.llm.common import batch_of, bounded_batches, text_bytes

#: Chunks whose tokens a task remembers, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 48
#: Characters that advance together at most.
TOGETHER = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS, _TESTED_BITS = 22, 18
_NEVER = np.iinfo(np.int64).max


class Lattice:
    """Piece tables for the search: every symbol that merging can pass through,
    by the sorted hash of its characters."""

    def __init__(self, vocabulary: pieces.Vocabulary):
        self.vocabulary = vocabulary
        texts = sorted(set(vocabulary.ids) | set("".join(vocabulary.ids)))
        self.longest = max(map(len, texts))
        self.powers = np.cumprod([np.uint64(1), *[_BASE] * self.longest], dtype=np.uint64)
        hashes = np.array([self._hash(t) for t in texts], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.texts = hashes[order], [texts[i] for i in order]
        if (self.keys[1:] == self.keys[:-1]).any():
            raise ValueError("two pieces of the vocabulary have the same hash")
        # Pairs of pieces tested before, each in the place its hash gives.
        self.tested = np.full(1 << _TESTED_BITS, -1)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.keys >> np.uint64(64 - _FILTER_BITS)] = True
        number = {t: i for i, t in enumerate(self.texts)}
        self.length = np.array([len(t) for t in self.texts])
        self.rank = np.array([vocabulary.ranks[t] if len(t) > 1 else -1 for t in self.texts])
        self.left, self.right = np.full(len(texts), -1), np.full(len(texts), -1)
        for i, text in enumerate(self.texts):
            if len(text) > 1:
                rank = vocabulary.ranks.pop(text)
                end = pieces.merge(text, vocabulary.ranks)[1]
                vocabulary.ranks[text] = rank
                if end[end[0]] == len(text):
                    self.left[i], self.right[i] = number[text[: end[0]]], number[text[end[0] :]]
        # A piece that merging never forms on its own is no candidate.
        self.formed = (self.length == 1) | (self.left >= 0)
        later = np.maximum(self.rank[self.left], self.rank[self.right])
        self.ordered = (self.length == 1) | (later <= self.rank)
        ids = [self._token_ids(t) for t in self.texts]
        # The one token id of a piece, -1 if it has several.
        self.id = np.array([i[0] if len(i) == 1 else -1 for i in ids], np.int32)

    def _hash(self, text: str) -> np.uint64:
        value = 0
        for c in text:
            value = (value * int(_BASE) + ord(c) + 1) & ((1 << 64) - 1)
        return np.uint64(value)

    def _token_ids(self, text: str) -> list[int]:
        """A piece's own id, or the ids that stand for an unknown character."""
        v = self.vocabulary
        if text in v.ids:
            return [v.ids[text]]
        return [v.byte_ids[b] for b in text.encode()] if v.byte_ids else [v.unknown_id]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the pieces with these hashes, -1 where there is none."""
        out = np.full(hashes.shape, -1)
        likely = np.nonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        some = hashes[likely]
        at = np.minimum(np.searchsorted(self.keys, some), len(self.keys) - 1)
        out[likely] = np.where(self.keys[at] == some, at, -1)
        return out

    def stable(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves piece ``a`` before piece ``b`` as they are; the
        answers for the latest pairs are remembered."""
        pair = a * len(self.keys) + b
        place = (pair.astype(np.uint64) * _BASE >> np.uint64(64 - _TESTED_BITS)).astype(np.int64)
        seen = self.tested[place]
        good, new = (seen & 1) > 0, np.flatnonzero(seen >> 1 != pair)
        good[new] = self._stable(a[new], b[new])
        self.tested[place[new]] = pair[new] * 2 + good[new]
        return good

    def _stable(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Test the pairs one merge at a time.

        The merges that formed both are undone, latest first.  The pair is not
        stable if at any time the symbols that touch could have merged with each
        other before the merge that was undone last.
        """
        good = np.ones(len(a), bool)
        active, limit = np.arange(len(a)), np.full(len(a), _NEVER)
        while len(active):
            across = self.find(self.keys[a] * self.powers[self.length[b]] + self.keys[b])
            # Ranks are doubled so that of equals the left one can go first.
            clash = (across >= 0) & (2 * self.rank[across] + 1 < limit)
            good[active[clash]] = False
            a_last = self.rank[a] > self.rank[b]
            more = ~clash & ((self.length[a] > 1) | (self.length[b] > 1))
            active, a, b, a_last = active[more], a[more], b[more], a_last[more]
            # A merge inside a is left of the pair's own merge, one inside b right of it.
            limit = np.where(a_last, 2 * self.rank[a], 2 * self.rank[b] + 2)
            a, b = np.where(a_last, self.right[a], a), np.where(a_last, b, self.left[b])
        return good

    def search(self, chunks: list[str]) -> list[bytes]:
        """Token ids (int32) of chunks of one length, two characters or more."""
        count, size = len(chunks), len(chunks[0])
        codes = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4").reshape(count, size).astype(np.uint64) + np.uint64(1)
        prefix = np.zeros((size + 1, count), np.uint64)
        for i in range(size):
            prefix[i + 1] = prefix[i] * _BASE + codes[:, i]
        last = np.full((size + 1, count), -1)
        back = np.ones((size + 1, count), np.int64)
        doubtful, every = np.zeros(count, bool), np.arange(count)
        for end in range(1, size + 1):
            spans = np.arange(1, min(end, self.longest) + 1)
            found = self.find(prefix[end] - prefix[end - spans] * self.powers[spans][:, None])
            row, who = np.nonzero(found >= 0)
            able = self.formed[found[row, who]]
            row, who = row[able], who[able]
            piece, start = found[row, who], end - spans[row]
            doubtful[who[~self.ordered[piece]]] = True
            previous = last[start, who]
            fits = start == 0
            test = np.flatnonzero(previous >= 0)
            fits[test] = self.stable(previous[test], piece[test])
            score = np.zeros(found.shape, np.int64)
            score[row[fits], who[fits]] = spans[row[fits]]
            best = score.argmax(axis=0)
            doubtful |= score[best, every] == 0
            back[end], last[end] = spans[best], found[best, every]
        # Follow the backpointers of all chunks at once, from the last token on.
        out, first, at = np.zeros((count, size), np.int32), np.full(count, size), np.full(count, size)
        who = np.flatnonzero(~doubtful)
        while len(who):
            first[who] -= 1
            out[who, first[who]] = token = self.id[last[at[who], who]]
            doubtful[who[token < 0]] = True
            at[who] -= back[at[who], who]
            who = who[at[who] > 0]
        ids, width = out.tobytes(), 4 * size
        starts = (np.arange(count) * width + 4 * first).tolist()
        found = [ids[a:b] for a, b in zip(starts, range(width, width * count + 1, width), strict=True)]
        for i in np.flatnonzero(doubtful).tolist():
            found[i] = self._merged(chunks[i])
        return found

    def _merged(self, chunk: str) -> bytes:
        """Token ids by merging pairs, for single characters, chunks with characters
        of several tokens, and chunks with a piece whose parts rank behind it,
        where the order of undoing is not certain."""
        end, at, out = pieces.merge(chunk, self.vocabulary.ranks)[1], 0, []
        while at < len(chunk):
            out += self._token_ids(chunk[at : end[at]])
            at = end[at]
        return np.array(out, np.int32).tobytes()

    def encode(self, chunks: Iterable[str]) -> dict[str, bytes]:
        """Token ids (int32) of distinct chunks; those of equal length advance together."""
        by_length: dict[int, list[str]] = {}
        for chunk in chunks:
            by_length.setdefault(len(chunk), []).append(chunk)
        out = {c: self._merged(c) for c in by_length.pop(1, [])}
        for size, same in by_length.items():
            step = max(1, TOGETHER // (size * self.longest))
            for i in range(0, len(same), step):
                out |= zip(same[i : i + step], self.search(same[i : i + step]), strict=True)
        return out


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> tuple[Lattice, dict[str, bytes]]:
    """Piece tables and the tokens of chunks seen, kept for a worker's next tasks."""
    return Lattice(pieces.load(model)[1]), {}


def encode_documents(docs: DataFrame, model_path: str, keep: bool = False) -> DataFrame:
    """Every row with ``token_ids`` (array<int>), ``n_tokens`` and ``lossless``:
    whether decoding the tokens gives the text again.

    Token ids are those of the SentencePiece model of the byte-pair kind at
    ``model_path``, without begin or end tokens.  ``keep`` returns all columns of
    ``docs``, else only ``doc_id``; columns of ``docs`` with the names of the new
    ones are replaced.  Null counts as empty and has no tokens.  A model that
    normalises texts may lose details, which ``lossless`` shows.  Repeated rows
    are encoded alike; an empty table gives an empty result.
    """
    bounded_batches(docs.sparkSession)
    model = pieces.model_bytes(model_path)
    added = ["token_ids", "n_tokens", "lossless"]
    kept = docs.drop(*added) if keep else docs.select("doc_id", "text")
    names = [c for c in kept.columns if keep or c == "doc_id"]
    schema = ", ".join([*(f"`{n}` {kept.schema[n].dataType.simpleString()}" for n in names), "token_ids array<int>, n_tokens int, lossless boolean"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, vocabulary = pieces.load(model)
        lattice, known = _encoder(model)
        for batch in batches:
            texts = [t.decode() for t in text_bytes(batch.column("text"))]
            cut = [pieces.chunks(processor.normalize(t), vocabulary) for t in texts]
            if len(known) > REMEMBERED:
                known.clear()
            words = list(set().union(*cut))
            parts = pieces.finer(words, vocabulary)
            new = lattice.encode({p for ps in parts for p in ps if p not in known})
            known |= new
            of_word = {w: b"".join([known[p] for p in ps]) for w, ps in zip(words, parts, strict=True)}
            tokens = [np.frombuffer(b"".join([of_word[w] for w in ws]), np.int32) for ws in cut]
            for part in new:
                if len(part) > REMEMBERED_LENGTH:
                    del known[part]
            same = [processor.decode(t.tolist()) == text for t, text in zip(tokens, texts, strict=True)]
            n_tokens = np.fromiter(map(len, tokens), np.int32, len(tokens))
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, n_tokens.cumsum()), pa.int32()), pa.array(np.concatenate(tokens)))
            columns = [*(batch.column(n) for n in names), ids, pa.array(n_tokens), pa.array(same, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, *added])

    return kept.mapInArrow(run, schema)


def decode_tokens(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``token_ids``; null gives null."""
    model = pieces.model_bytes(model_path)
    fields = [("doc_id", pa.int64()), ("text", pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, _ = pieces.load(model)
        for batch in batches:
            texts = [None if t is None else processor.decode(t) for t in batch.column(1).to_pylist()]
            yield batch_of({"doc_id": batch.column(0), "text": texts}, fields)

    return encoded.select(F.col("doc_id").cast("long"), "token_ids").mapInArrow(run, "doc_id long, text string")
