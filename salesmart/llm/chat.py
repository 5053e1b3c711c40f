"""Format conversations for training as one string each, with a loss mask.

A turn is written as ``<|turn|>role<|text|>content<|end|>``.  All control strings
start with ``<|``, which is escaped wherever it stands in a role or a text, so a
conversation can be read back exactly, whatever its texts say.

Content may consist of typed parts.  Text parts are written out; images, audio
and documents leave a placeholder each, and are listed with their references and
the number of tokens they take up in the model.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Kinds of attachments with the tokens that one takes up unless its part says so.
ATTACHMENT_TOKENS = {"image": 256, "audio": 750, "document": 1024}
PARTS = "array<struct<type:string,text:string,ref:string,tokens:int>>"


def escape(text: Column) -> Column:
    """``text`` without the start of a control string.  A leading bar is escaped
    too, since the text before it may end with ``<``."""
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))
    return F.when(escaped.startswith("|"), F.concat(F.lit("\\"), escaped)).otherwise(escaped)


def unescape(text: Column) -> Column:
    return F.when(text.contains("\\"), F.regexp_replace(text, r"(?s)\\(.)", "$1")).otherwise(text)


def _kind(part: Column) -> Column:
    """Text unless the part names another type; unknown types are documents."""
    named = F.coalesce(part["type"], F.lit("text"))
    return F.when(named.isin("text", *ATTACHMENT_TOKENS), named).otherwise("document")


def format_conversations(turns: DataFrame, attachment_tokens: Mapping[str, int] = ATTACHMENT_TOKENS) -> DataFrame:
    """One row per ``conv_id`` from rows with ``turn``, ``role`` and ``text`` or, if
    there is such a column, ``parts`` (see ``PARTS``).

    Returns ``conv_id``, ``formatted``, ``segments`` (the same string in pieces,
    each with ``in_loss``: true for the assistant's contents), ``attachments``
    (turn, type, ref and tokens in order) and ``attached_tokens``, their sum.

    Turns follow the ``turn`` number, those without one first, and rows with
    equal numbers by role and content; repeated rows stay.  Null roles, texts
    and parts count as empty.  An empty table gives an empty result; other
    columns are ignored.  One conversation becomes one value, so it has to fit
    into a row.
    """
    default = F.create_map(*[F.lit(x) for pair in attachment_tokens.items() for x in pair])

    def attachment(part: Column) -> Column:
        tokens = F.coalesce(part["tokens"], F.element_at(default, _kind(part)), F.lit(0))
        return F.struct(F.col("turn"), _kind(part).alias("type"), part["ref"].alias("ref"), tokens.cast("long").alias("tokens"))

    if "parts" in turns.columns:
        given = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    else:  # a plain text is one part
        given = F.array(F.struct(F.lit("text"), F.col("text").cast("string"), F.lit(None), F.lit(None))).cast(PARTS)
    parts = F.filter(given, lambda p: p.isNotNull())

    def visit(part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), _kind(part), F.lit("|>"))
        return F.when(_kind(part) == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)

    content = F.array_join(F.transform(parts, visit), "")
    attached = F.transform(F.filter(parts, lambda p: _kind(p) != "text"), attachment)

    row = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        content.alias("content"),
        attached.alias("attached"),
    )
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))

    def pieces(r: Column) -> Column:
        def piece(text: Column, in_loss: Column) -> Column:
            return F.struct(text.alias("text"), in_loss.alias("in_loss"))

        opening = F.concat(F.lit(TURN), escape(r["role"]), F.lit(TEXT))
        return F.array(piece(opening, F.lit(False)), piece(r["content"], r["role"] == "assistant"), piece(F.lit(END), F.lit(False)))

    out = grouped.select(
        "conv_id",
        F.flatten(F.transform("rows", pieces)).alias("segments"),
        F.flatten(F.transform("rows", lambda r: r["attached"])).alias("attachments"),
    )
    return out.select(
        "conv_id",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "segments",
        "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attached_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, unescaped;
    placeholders stay in the text."""

    def turn(piece: Column) -> Column:
        content = F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)
        return F.struct(unescape(F.substring_index(piece, TEXT, 1)).alias("role"), unescape(content).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != ""), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Check values of formatted conversations, read back from the output.

    ``n_turns``; ``turns_sha256`` of role, newline, text, newline per turn;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask;
    ``formatted_chars`` and the attachments' ``attached_tokens``.
    """
    out = format_conversations(turns)
    in_loss = F.filter("segments", lambda s: s["in_loss"])
    out = out.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(in_loss, lambda s: unescape(s["text"])), "").alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "attached_tokens",
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        "attached_tokens",
    )
