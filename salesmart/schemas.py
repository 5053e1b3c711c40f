"""Column lists and schemas shared by the layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven CSV columns of a store file, in file order.
CSV_COLUMNS = [
    "transaction_id",
    "transaction_timestamp",
    "store_id",
    "product_id",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "payment_method",
    "customer_id",
]

# The raw log adds the extraction stamp and the file a line came from.
RAW_COLUMNS = CSV_COLUMNS + ["_extracted_at", "_source_file"]

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in CSV_COLUMNS]
    + [
        T.StructField("_extracted_at", T.TimestampType(), True),
        T.StructField("_source_file", T.StringType(), True),
    ]
)

# A sale line is identified by this pair; NULL compares equal to NULL.
LINE_KEY = ["transaction_id", "product_id"]

# The lines of one sale have this in common.
BASKET = ["transaction_id"]

STAGED_COLUMNS = [
    "transaction_id",
    "store_id",
    "product_id",
    "customer_id",
    "transaction_timestamp",
    "product_name",
    "category",
    "quantity",
    "unit_price",
    "total_amount",
    "payment_method",
    "_extracted_at",
]

ENRICHED_COLUMNS = STAGED_COLUMNS + ["calculated_amount", "transaction_date", "year", "month"]

FACT_COLUMNS = [
    "transaction_id",
    "store_id",
    "customer_id",
    "product_id",
    "transaction_timestamp",
    "transaction_date",
    "quantity",
    "unit_price",
    "total_amount",
    "date_key",
]
