"""Latest version of each sale line.

Stores resend corrected lines in later syncs and the sync can read a line
twice, so the raw log holds several versions of a line key.  The current
version is the one extracted last; ties on the stamp are broken on the other
raw columns so that the result never depends on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.schemas import BASKET, CSV_COLUMNS, LINE_KEY, RAW_COLUMNS

# Columns that break ties between versions extracted at the same instant,
# compared in this order; the greatest value wins and NULL is the least.
TIE_BREAK_COLUMNS = [c for c in CSV_COLUMNS if c not in LINE_KEY] + ["_source_file"]


def version_order(order_col: str = "_extracted_at", tie_break: Sequence[str] = TIE_BREAK_COLUMNS) -> list[Column]:
    """Newest first: a NULL stamp counts as latest, ties by greatest value."""
    return [F.col(order_col).desc_nulls_first()] + [F.col(c).desc_nulls_last() for c in tie_break]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = LINE_KEY,
    order_col: str = "_extracted_at",
    tie_break: Sequence[str] = TIE_BREAK_COLUMNS,
) -> DataFrame:
    """Keep one row per key: the most recently extracted version.

    Keys compare exactly and NULL keys group together.  Rows are dealt out before the
    window, so they are sorted once, in shuffle partitions of bounded size, and not in
    the tasks that read them, whose memory would grow with the files.  Sale lines are
    dealt by basket: lines side by side with their basket's others take less room.
    The sort looks at a hash of what they are dealt by first: ids mostly begin alike, so
    comparing the ids themselves takes far longer.
    """
    dealt_by = BASKET if list(keys) == LINE_KEY else keys
    df = df.repartition(*dealt_by).withColumn("_key_hash", F.xxhash64(*dealt_by))
    w = Window.partitionBy("_key_hash", *keys).orderBy(*version_order(order_col, tie_break))
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank", "_key_hash")


def join_on_line_key(left: DataFrame, keys: DataFrame, how: str, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Join ``left`` with the distinct keys of ``keys`` (NULL equal to NULL).

    Null-safe equality stays an equi-join, so Spark still hashes or sorts on
    the key and AQE can split a skewed key.
    """
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in key]).distinct()
    return left.join(k, [left[c].eqNullSafe(k[f"_k_{c}"]) for c in key], how)


# Bits that _split_by_key sets for keys, 32 MB at most whatever their number.
KEY_BITS = 2**28


def _split_by_key(table: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of ``table`` that may have the line key of one of ``lines``, rows that have none).

    Each key of ``lines`` sets the bit of its hash, and rows are looked up there, so
    ``table`` is not shuffled.
    """
    bit = F.pmod(F.xxhash64(*LINE_KEY), F.lit(KEY_BITS))
    bucket, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bitmaps = lines.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1, F.lit(False))
    looked_up = table.join(F.broadcast(bitmaps), bucket == F.col("_bucket"), "left")
    return looked_up.where(is_set).select(*table.columns), looked_up.where(~is_set).select(*table.columns)


def versions_of(table: DataFrame, lines: DataFrame) -> DataFrame:
    """Rows of ``table`` whose line key is among those of ``lines``, which should be stored,
    as it is read twice."""
    return join_on_line_key(_split_by_key(table, lines)[0], lines, "left_semi")


def without_versions_of(table: DataFrame, lines: DataFrame) -> DataFrame:
    """The other rows of ``table``; both tables should be stored, as they are read twice."""
    likely, others = _split_by_key(table, lines)
    return others.unionByName(join_on_line_key(likely, lines, "left_anti"))


def raw_as_of(raw: DataFrame, cutoff: str) -> DataFrame:
    """Current line versions as they stood at extraction time ``cutoff``."""
    return latest_per_key(raw.where(F.col("_extracted_at") <= F.lit(cutoff).cast("timestamp"))).select(*RAW_COLUMNS)


_ORDER_SQL = ", ".join(["_extracted_at DESC NULLS FIRST"] + [f"{c} DESC NULLS LAST" for c in TIE_BREAK_COLUMNS])

# Reference SQL (DuckDB) for the current version of every line.
LATEST_PER_KEY_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)}
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id, product_id ORDER BY {_ORDER_SQL}) AS rn
  FROM store_files_raw
) WHERE rn = 1
"""
