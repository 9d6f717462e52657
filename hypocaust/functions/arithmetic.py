"""Integer arithmetic: exact sums, truncating division and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def overflow_safe_sum(value: Column | str) -> Column:
    """Sum BIGINT values exactly, as decimals so that an extreme outlier cannot cause overflow."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value.cast("decimal(28,0)"))


def integer_divide(dividend: Column | str, divisor: Column | str | int) -> Column:
    """Return the integer quotient as a BIGINT, truncated toward zero."""
    return F.call_function(
        "div", dividend, F.lit(divisor) if isinstance(divisor, int) else divisor
    )


def round_half_up(col_name: str) -> Column:
    """Round to the nearest integer, with ties toward positive infinity: 2.5 to 3, -2.5 to -2."""
    return F.floor(F.col(col_name) + 0.5)
