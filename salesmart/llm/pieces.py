"""The vocabulary of a SentencePiece model of the byte-pair kind, and cutting
texts where no piece can reach across."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import sentencepiece

SPACE = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces that merges can form, with their ranks (lower merges first)."""

    ranks: dict[str, int]
    ids: dict[str, int]
    byte_ids: dict[int, int]
    unknown_id: int
    #: No piece has a space mark after another character, so texts can be cut
    #: before every space mark that follows one.
    cuts_at_spaces: bool
    #: Small numbers of the characters that stand beside others in pieces (else
    #: 0), and whether two of them, by number, are neighbours in any piece.
    number: np.ndarray
    neighbours: np.ndarray


def model_bytes(path: str) -> bytes:
    """The model file's content, read on the driver and sent along with the tasks
    (well below a megabyte for usual vocabularies)."""
    with open(path, "rb") as file:
        return file.read()


def _neighbours(names: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    pairs = {p[i : i + 2] for p in names for i in range(len(p) - 1)}
    characters = sorted(set("".join(pairs)))
    number = np.zeros(0x110000, np.uint16)
    number[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
    table = np.zeros((len(characters) + 1, len(characters) + 1), bool)
    for a, b in pairs:
        table[number[ord(a)], number[ord(b)]] = True
    return number, table


@lru_cache(maxsize=1)
def load(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    """Library object and vocabulary of a model, kept for a worker's next tasks."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.piece_size())
    formed = [i for i in ids if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))]
    names = {processor.id_to_piece(i): i for i in formed}
    number, neighbours = _neighbours(names)
    order = {s: r for r, s in enumerate(sorted({processor.get_score(i) for i in formed}, reverse=True))}
    return processor, Vocabulary(
        ranks={p: order[processor.get_score(i)] for p, i in names.items()},
        ids=names,
        byte_ids={int(processor.id_to_piece(i)[3:5], 16): i for i in ids if processor.is_byte(i)},
        unknown_id=processor.unk_id(),
        cuts_at_spaces=not any(SPACE in p.lstrip(SPACE) for p in names),
        number=number,
        neighbours=neighbours,
    )


_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def chunks(normalized: str, vocabulary: Vocabulary) -> list[str]:
    """Cut a normalised text into parts that are encoded independently."""
    if vocabulary.cuts_at_spaces:
        return _CHUNK.findall(normalized)
    return [normalized] if normalized else []


def finer(parts: list[str], vocabulary: Vocabulary) -> list[list[str]]:
    """Cut each part further, between any two characters that are neighbours in no
    piece, as most words and the punctuation after them."""
    joined, ends = "".join(parts), np.cumsum([0, *map(len, parts)])
    numbers = vocabulary.number[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
    cut = np.ones(len(joined) + 1, bool)
    cut[1:-1] = ~vocabulary.neighbours[numbers[:-1], numbers[1:]]
    cut[ends] = True
    cuts = np.flatnonzero(cut)
    found = [joined[a:b] for a, b in pairwise(cuts.tolist())]
    return [found[a:b] for a, b in pairwise(np.searchsorted(cuts, ends).tolist())]


#: Positions in a chunk take this many bits of a heap entry.
_BITS = 40


def merge(chunk: str, ranks: dict[str, int]) -> tuple[int, list[int]]:
    """Merge adjacent symbols of ``chunk``, first its characters, until no pair
    forms a piece; the lowest rank goes first, and the leftmost among equals.

    Returns the number of merges and, at the start of each symbol left, where it
    ends.  ``end`` and ``before`` link the symbols to a list.  The heap holds rank
    and position as one number; ``pair`` has the entry that is valid for a
    position, so outdated entries are skipped when they come up.
    """
    size, get, mask, merged = len(chunk), ranks.get, (1 << _BITS) - 1, 0
    end, before = list(range(1, size + 1)), list(range(-1, size))
    pair = [-1 if (r := get(chunk[i : i + 2])) is None else r << _BITS | i for i in range(size - 1)]
    pair.append(-1)
    heap = [x for x in pair if x >= 0]
    heapify(heap)
    while heap:
        top = heappop(heap)
        i = top & mask
        if pair[i] != top:
            continue
        merged += 1
        j = end[i]
        k = end[i] = end[j]
        pair[i] = pair[j] = -1
        if k < size:
            before[k] = i
            if (r := get(chunk[i : end[k]])) is not None:
                pair[i] = r = r << _BITS | i
                heappush(heap, r)
        if (h := before[i]) >= 0:
            if (r := get(chunk[h:k])) is None:
                pair[h] = -1
            else:
                pair[h] = r = r << _BITS | h
                heappush(heap, r)
    return merged, end
