"""Rewrite documents for fill-in-the-middle training.

A document is cut at two line ends into prefix, middle and suffix, and the parts
are put in an order that asks a model to write the middle last.  The cuts fall
after a number of lines, which an index over blocks of the text finds without
going through the text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import batch_of, bounded_batches, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(m.encode() for m in (PREFIX, SUFFIX, MIDDLE))
#: Bytes of text that one leaf of the index covers.
BLOCK = 1024
NEWLINE = 10


class LineIndex:
    """A Fenwick tree over the blocks of one UTF-8 text, which holds their line ends
    and code points."""

    def __init__(self, text: bytes):
        self.text = text
        data = np.frombuffer(text, np.uint8)
        starts = np.arange(0, len(data), BLOCK)
        ends, points = data == NEWLINE, (data & 0xC0) != 0x80
        blocks = np.stack([np.add.reduceat(x, starts, dtype=np.int64) for x in (ends, points)], axis=1) if len(data) else np.zeros((0, 2), np.int64)
        #: Lines of the text; the last one may lack its line end.
        self.lines = int(ends.sum()) + (len(data) > 0 and data[-1] != NEWLINE)
        # Node i holds the sum of the lowbit(i) blocks that end with block i.
        sums = np.concatenate([np.zeros((1, 2), np.int64), blocks.cumsum(axis=0)])
        at = np.arange(len(sums))
        self.tree = (sums - sums[at - (at & -at)]).tolist()

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and code points of the text's first ``lines`` lines."""
        if lines <= 0:
            return 0, 0
        block = points = 0
        left, step = lines, 1 << (len(self.tree) - 1).bit_length()
        while step:  # descend to the last block before which fewer line ends lie
            if block + step < len(self.tree) and self.tree[block + step][0] < left:
                block += step
                left -= self.tree[block][0]
                points += self.tree[block][1]
            step >>= 1
        start = cut = block * BLOCK
        for _ in range(left):
            found = self.text.find(b"\n", cut)
            cut = found + 1 if found >= 0 else len(self.text)
        inside = np.frombuffer(self.text, np.uint8)[start:cut]
        return cut, points + int(((inside & 0xC0) != 0x80).sum())


@dataclass(frozen=True)
class Infilled:
    """One rewritten text; the lengths of its parts are in code points."""

    form: str
    lines: int
    output: bytes
    prefix_chars: int | None = None
    middle_chars: int | None = None


def infill(text: bytes, key: str, rate: int, suffix_first: int) -> Infilled:
    """Rewrite one text, with cuts and form drawn from the SHA-256 of ``key``.

    ``rate`` in a hundred texts are rewritten, ``suffix_first`` in a hundred of
    these with the suffix before the prefix.  Empty texts and those that hold one
    of the marks stay plain.
    """
    draws = [int(x, 16) for x in map("".join, zip(*[iter(sha256(key.encode()).hexdigest()[:32])] * 8, strict=True))]
    index = LineIndex(text)
    if not text or any(m in text for m in MARKS) or draws[2] % 100 >= rate:
        return Infilled("plain", index.lines, text)
    first, last = sorted(d % (index.lines + 1) for d in draws[:2])
    (a, before), (b, until) = index.after(first), index.after(last)
    prefix, suffix, middle = (m + part for m, part in zip(MARKS, (text[:a], text[b:], text[a:b]), strict=True))
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    output = suffix + prefix + middle if form == "spm" else prefix + suffix + middle
    return Infilled(form, index.lines, output, before, until - before)


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Rewrite the whole ``text`` of every row.

    Returns ``doc_id``, ``n`` (lines), ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars`` and ``middle_chars`` (code points; null if plain) and
    ``output``.  Cuts and form depend on ``seed`` and ``doc_id`` alone, so reruns
    and repeated rows agree.  Null counts as empty and stays plain, as do texts that hold
    a mark.  A row without a doc_id is cut like one with the id "None".  An empty table
    gives an empty result; other columns are ignored.
    """
    bounded_batches(docs.sparkSession)
    fields = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string())]
    fields += [("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            made = [infill(t, f"{seed}:{i}", rate, suffix_first) for i, t in zip(ids, text_bytes(batch.column(1)), strict=True)]
            columns = {"doc_id": batch.column(0), "n": [m.lines for m in made], "output": pa.array([m.output for m in made], pa.binary()).cast(pa.string())}
            yield batch_of(columns | {c: [getattr(m, c) for m in made] for c in ("form", "prefix_chars", "middle_chars")}, fields)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # rewritten texts hold each mark once
    second, third, middle = parts[1], parts[2], parts[3]
    return F.when(form == "psm", F.concat(second, middle, third)).when(form == "spm", F.concat(third, middle, second)).otherwise(output)
