"""Small documents made up for these tests, odd ones included."""

import os

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, source string, score string, digest int, size int, fp int, kept string, copies int"
BASE = "the quick brown fox jumps over the lazy dog while many other animals watch from the edge of a wide green field"

TEXTS = [
    BASE,
    BASE,
    BASE + " today",
    None,
    "",
    " \n\t ",
    "one",
    "Größe und Maß, l'été à Paris 北京 \U0001f600\x00",
    " ".join(f"word{i % 977} and{i % 31}" for i in range(20_000)),
    "x" * 5_000,
    "UPPER case Words UPPER",
    "a  b   c \r\n d ▁ <s> <0x41>",
]


def documents(spark, texts=TEXTS):
    """One row per text with ids from 0, columns whose names clash with those that
    operators add, and a repeated row."""
    rows = [(i, t, [None, "a", "b"][i % 3], "s", 1, 2, 3, "k", 4) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
