"""Hashed surrogate keys and audit stamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_key(*cols: Column | str, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the values joined by ``sep``, NULL taken as empty.

    ``(NULL, 'x')`` and ``('', 'x')`` therefore give the same key, as do
    values that contain the separator.  Use strings, integers and dates as
    parts: the text form of a double is engine specific.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def audit_columns(df: DataFrame, at: str | None = None) -> DataFrame:
    """Add created_at and updated_at, both ``at`` (default: query start time)."""
    stamp = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return df.withColumns({"created_at": stamp, "updated_at": stamp})
