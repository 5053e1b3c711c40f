"""Column-level functions (all built from Spark's native expressions)."""

from salesmart.functions.dates import (
    as_of_date,
    current_period_flags,
    date_key,
    date_parts,
    day_name,
    is_weekend,
    iso_weekday,
    month_name,
    parse_timestamp,
    quarter_name,
    year_month,
    year_month_key,
)
from salesmart.functions.keys import audit_columns, surrogate_key
from salesmart.functions.measures import (
    avg_order_value,
    cast_amount,
    cast_measures,
    cast_quantity,
    line_amount,
    money_mean,
    money_sum,
    safe_divide,
    try_cast_amount,
    try_cast_quantity,
    validate_total_amount,
)
from salesmart.functions.text import clean_text, null_if_blank, standardize_payment_method

__all__ = [
    "as_of_date",
    "audit_columns",
    "avg_order_value",
    "cast_amount",
    "cast_measures",
    "cast_quantity",
    "clean_text",
    "current_period_flags",
    "date_key",
    "date_parts",
    "day_name",
    "is_weekend",
    "iso_weekday",
    "line_amount",
    "money_mean",
    "money_sum",
    "month_name",
    "null_if_blank",
    "parse_timestamp",
    "quarter_name",
    "safe_divide",
    "standardize_payment_method",
    "surrogate_key",
    "try_cast_amount",
    "try_cast_quantity",
    "validate_total_amount",
    "year_month",
    "year_month_key",
]
