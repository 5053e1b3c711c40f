"""Fill-in-the-middle rewriting against a plain version with regular expressions."""

import hashlib
import re

import pytest
from helpers import TEXTS, documents, no_documents

from salesmart.llm import infilling
from salesmart.llm.infilling import LineIndex, fill_in_middle, original_text

LINES = ["a\nb\n\nc", "\n", "\n\n\n", "no end", "größe\n\U0001f600\nß\n" * 700, "x" * 3000 + "\n" + "é" * 3000, "has <S> in it\nand more", "<\nP><\n"]


def rewritten(doc_id, text):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    a, b, _, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if order % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_documents_are_rewritten_and_restored(spark):
    texts = [*TEXTS, *LINES, *LINES, *LINES]
    made = fill_in_middle(documents(spark, texts))
    found = made.withColumn("restored", original_text(made.output, made.form)).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == rewritten(r.doc_id, text)
        assert r.restored == text
    assert {r.form for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("block", [1, 3, 8])
def test_every_cut_is_found(monkeypatch, block):
    monkeypatch.setattr(infilling, "BLOCK", block)
    for text in ["", "a", "é\nb\n\n\nccc ccc ccc\nß", "\n" * 20, "long line " * 9 + "\n"]:
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        index = LineIndex(text.encode())
        assert index.lines == len(lines)
        for n in range(len(lines) + 1):
            start = "".join(lines[:n])
            assert index.after(n) == (len(start.encode()), len(start))


def test_no_text_is_rewritten_at_rate_zero(spark):
    made = fill_in_middle(documents(spark), rate=0)
    assert {r.form for r in made.select("form").distinct().collect()} == {"plain"}
    assert fill_in_middle(no_documents(spark)).count() == 0
