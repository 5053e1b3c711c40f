"""Numeric expressions: typed measures, amounts and safe arithmetic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# What counts as a number wherever raw text is typed, checked or set aside: an
# optional sign and plain decimal digits.  NaN, exponents and type suffixes,
# which a cast would accept, do not.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"


def is_unreadable(c: Column | str) -> Column:
    """True for text that is not a number; false for numbers and NULL."""
    c = _col(c)
    return c.isNotNull() & ~F.trim(c).rlike(NUMBER_PATTERN)


def _strict(c: Column, value: Column) -> Column:
    return F.coalesce(value, F.when(c.isNotNull(), F.raise_error(F.concat(F.lit("not a number: "), c))))


def cast_quantity(c: Column | str) -> Column:
    """Text quantity to a whole number, rounding half away from zero.

    Going through ``decimal(38,0)`` rounds ``2.5`` to 3 and ``-2.5`` to -3,
    where a direct cast would fail or truncate.  Text that is not a number, or
    one too large for a long, raises whatever the session's ANSI mode: staging
    must not silently lose a current sale line.
    """
    return _strict(_col(c), try_cast_quantity(c))


def cast_amount(c: Column | str) -> Column:
    """Text amount to a double; text that is not a number raises."""
    return _strict(_col(c), try_cast_amount(c))


def try_cast_quantity(c: Column | str) -> Column:
    """Like :func:`cast_quantity` but NULL for text that is not a number."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38,0)").try_cast("long"))


def try_cast_amount(c: Column | str) -> Column:
    """Like :func:`cast_amount` but NULL for text that is not a number."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


MEASURES = ("quantity", "unit_price", "total_amount")


def has_unreadable_measure() -> Column:
    """True for a raw row of which a measure is not a number."""
    return reduce(Column.__or__, [is_unreadable(m) for m in MEASURES])


def readable_measures(df: DataFrame) -> DataFrame:
    """Raw rows with the measures that are not numbers set to NULL."""
    return df.withColumns({m: F.when(~is_unreadable(m), F.col(m)) for m in MEASURES})


def line_amount(qty: Column | str, price: Column | str) -> Column:
    """Unrounded quantity times unit price in double arithmetic."""
    return _col(qty).cast("double") * _col(price)


def safe_divide(n: Column | str, d: Column | str) -> Column:
    """True division, NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(_col(n).cast("double"), _col(d).cast("double"))


def avg_order_value(sales: Column | str, transactions: Column | str) -> Column:
    """Sales per transaction."""
    return safe_divide(sales, transactions)


def validate_total_amount(
    qty: Column | str, price: Column | str, total: Column | str, tolerance: float = 0.0
) -> Column:
    """True when quantity x price equals the total (within ``tolerance``).

    NULL when any input is NULL.  With the default tolerance of 0 the
    comparison is exact, so ``3 x 0.10`` against ``0.30`` is false.
    """
    expected = line_amount(qty, price)
    if tolerance and tolerance > 0:
        return F.abs(expected - _col(total)) <= F.lit(float(tolerance))
    return expected == _col(total)


# Money is summed as a fixed-point decimal so that the result does not depend
# on the order in which partitions are combined.  Amounts are assumed finite
# with at most six decimals.
MONEY_DECIMAL = "decimal(28,6)"


def money_sum(c: Column | str) -> Column:
    """Order-independent sum of a double amount; NULL when all are NULL."""
    return F.sum(_col(c).cast(MONEY_DECIMAL)).cast("double")


def money_mean(c: Column | str) -> Column:
    """Mean of the non-NULL amounts, from :func:`money_sum`."""
    return F.try_divide(money_sum(c), F.count(_col(c)).cast("double"))


def cast_measures(df: DataFrame) -> DataFrame:
    """Type the three text measures of raw rows: quantity to a whole number,
    unit_price and total_amount to doubles (strict)."""
    return df.withColumns(
        {
            "quantity": cast_quantity("quantity"),
            "unit_price": cast_amount("unit_price"),
            "total_amount": cast_amount("total_amount"),
        }
    )
