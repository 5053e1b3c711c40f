"""Find secrets in texts with regular expressions behind a trigram index.

From every rule's expression a Boolean query over trigrams is derived: a text
can only match if it holds these trigrams.  Each batch of texts gets an
inverted index of the trigrams that the queries name; postings are
intersected and united, and only the remaining texts are searched with the
expression itself.  A rule without mandatory trigrams searches all texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import batch_of, bounded_batches, text_bytes


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least
    ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII)


#: Rules whose matches are counted per document.
COUNTED = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24),
)
#: Further formats of public services and standards.
FURTHER = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
)

#: A sequence is followed exactly while it has at most so many variants.
MAX_VARIANTS = 64

#: True (no condition), a trigram, or ("and" | "or", conditions).
Query = bool | bytes | tuple[str, tuple["Query", ...]]


def _all(parts: Sequence[Query]) -> Query:
    parts = tuple(dict.fromkeys(p for p in parts if p is not True))
    return True if not parts else parts[0] if len(parts) == 1 else ("and", parts)


def _any(parts: Sequence[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    return True if True in parts or not parts else parts[0] if len(parts) == 1 else ("or", parts)


def _holds(variants: set[str]) -> Query:
    """What a text that holds one of ``variants`` certainly holds."""
    folded = {v.lower().encode() for v in variants}
    return _any([_all([v[i : i + 3] for i in range(len(v) - 2)]) for v in folded])


def _variants(item: tuple) -> set[str] | None:
    """All strings that a parsed item matches, if they are few."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value)}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 4:
        return {chr(v) for _, v in value}
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        parts = [_joined(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 4 and (inner := _joined(value[2])) is not None:
        out = {"".join(c) for n in range(value[0], value[1] + 1) if len(inner) ** n <= MAX_VARIANTS for c in product(inner, repeat=n)}
        return out if len(inner) ** value[1] <= MAX_VARIANTS else None
    return {""} if kind is op.AT else None


def _joined(items: Sequence[tuple]) -> set[str] | None:
    found = {""}
    for item in items:
        if (more := _variants(item)) is None or len(found) * len(more) > MAX_VARIANTS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(items: Sequence[tuple]) -> Query:
    """The condition on (ASCII lower-cased) trigrams that every text with a match
    of the parsed expression ``items`` meets."""
    conditions, run = [], {""}
    for item in items:
        kind, value = item
        exact = _variants(item)
        if exact is not None and len(run) * len(exact) <= MAX_VARIANTS:
            run = {a + b for a in run for b in exact}
            continue
        conditions.append(_holds(run))
        run = exact if exact is not None else {""}
        if exact is None and kind is op.SUBPATTERN:
            conditions.append(trigram_query(value[-1]))
        elif exact is None and kind is op.BRANCH:
            conditions.append(_any([trigram_query(p) for p in value[1]]))
        elif exact is None and kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            conditions.append(trigram_query(value[2]))
    return _all([*conditions, _holds(run)])


def _named(query: Query) -> set[bytes]:
    return {query} if isinstance(query, bytes) else set() if query is True else set().union(*map(_named, query[1]))


def _postings(texts: list[bytes], trigrams: set[bytes]) -> dict[bytes, np.ndarray]:
    """For each trigram the sorted numbers of the texts that hold it."""
    data = np.frombuffer(b"\0\0".join(texts).lower() + b"\0\0\0", np.uint8).astype(np.uint32)
    starts = np.cumsum([0, *(len(t) + 2 for t in texts[:-1])])
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    wanted = np.zeros(1 << 24, bool)
    wanted[[int.from_bytes(t) for t in trigrams]] = True
    at = np.flatnonzero(wanted[codes])
    owner, found = np.searchsorted(starts, at, "right") - 1, codes[at]
    return {t: np.unique(owner[found == int.from_bytes(t)]) for t in trigrams}


def _candidates(query: Query, postings: dict[bytes, np.ndarray], everything: np.ndarray) -> np.ndarray:
    if query is True:
        return everything
    if isinstance(query, bytes):
        return postings[query]
    lists = [_candidates(q, postings, everything) for q in query[1]]
    out = lists[0]
    for other in lists[1:]:
        out = np.intersect1d(out, other, assume_unique=True) if query[0] == "and" else np.union1d(out, other)
    return out


def finder(rules: Sequence[Rule]) -> Callable[[list[bytes]], list[list[tuple[int, int, int]]]]:
    """A function from texts to the (start, rule number, end) of their secrets,
    sorted, in code points."""
    queries = [trigram_query(parser.parse(r.pattern, re.ASCII)) for r in rules]
    trigrams = set().union(*map(_named, queries))
    compiled = [r.compiled() for r in rules]
    # Runs of one repeated class are as long as they can be, so short ones need no match.
    compiled = [
        re.compile(f"{r.pattern[:-1]}{{{r.least},}}", re.ASCII) if re.fullmatch(r"\[[^\]^]+\]\+", r.pattern) else c
        for r, c in zip(rules, compiled, strict=True)
    ]

    def find(texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        postings, everything = _postings(texts, trigrams), np.arange(len(texts))
        decoded: dict[int, str] = {}
        for k, rule in enumerate(rules):
            for i in _candidates(queries[k], postings, everything).tolist():
                text = decoded.get(i) or decoded.setdefault(i, texts[i].decode())
                for m in compiled[k].finditer(text):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[i].append((m.start(), k, m.end()))
        for spans in found:
            spans.sort()
        return found

    return find


def find_secrets(docs: DataFrame, counted: Sequence[Rule] = COUNTED, further: Sequence[Rule] = FURTHER) -> DataFrame:
    """``doc_id``, the number of matches ``n_<kind>`` of each counted rule,
    ``base_sha256`` of the counted matches and ``spans`` of all matches.

    Matches are written ``kind:start:end`` (code points, end exclusive), by start
    and then in the order of the rules, joined by commas; the digest is of that
    text in UTF-8.  Matches of one rule do not overlap; those of different
    rules may.  Null and empty texts have no matches.  Repeated rows are
    searched alike; an empty table gives an empty result; other columns are
    ignored.
    """
    bounded_batches(docs.sparkSession)
    rules, base = [*counted, *further], len(counted)
    counts = [f"n_{r.kind}" for r in counted]
    fields = [("doc_id", pa.int64()), *((n, pa.int64()) for n in counts), ("base_sha256", pa.string()), ("spans", pa.string())]

    def listed(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{rules[k].kind}:{a}:{b}" for a, k, b in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder(rules)
        for batch in batches:
            found = find(text_bytes(batch.column(1))) if batch.num_rows else []
            out = {"doc_id": batch.column(0), "spans": [listed(s) for s in found]}
            out["base_sha256"] = [hashlib.sha256(listed([x for x in s if x[1] < base]).encode()).hexdigest() for s in found]
            out |= {n: [sum(x[1] == k for x in s) for s in found] for k, n in enumerate(counts)}
            yield batch_of(out, fields)

    schema = ", ".join(["doc_id long", *(f"{n} long" for n in counts), "base_sha256 string", "spans string"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
