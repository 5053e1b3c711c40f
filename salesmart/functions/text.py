"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(df: DataFrame, trim_cols: Iterable[str] = (), lower_cols: Iterable[str] = ()) -> DataFrame:
    """Strip outer spaces from ``trim_cols`` and lower-case ``lower_cols``.

    Only the space character is stripped; tabs and other white space stay.
    """
    updates = {c: F.trim(F.col(c)) for c in trim_cols}
    for c in lower_cols:
        updates[c] = F.lower(updates.get(c, F.col(c)))
    return df.withColumns(updates) if updates else df


def null_if_blank(c: Column | str) -> Column:
    """The value without outer spaces, or NULL when nothing is left."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


# Payment-method spellings accepted for each standard method, after trimming
# and lower-casing; every other value, NULL included, becomes "other".
PAYMENT_METHOD_SPELLINGS = {
    "card": ["card", "credit card"],
    "cash": ["cash"],
    "transfer": ["transfer", "bank transfer"],
}


def standardize_payment_method(c: Column | str) -> Column:
    """Map a payment method onto card, cash, transfer or other."""
    v = F.lower(F.trim(_col(c)))
    out = None
    for method, spellings in PAYMENT_METHOD_SPELLINGS.items():
        cond = v.isin(*spellings)
        out = F.when(cond, F.lit(method)) if out is None else out.when(cond, F.lit(method))
    return out.otherwise(F.lit("other"))
