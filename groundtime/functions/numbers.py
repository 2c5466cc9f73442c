"""Column expressions for parsing and aggregating numeric cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, try_sum, when

# Stricter than a cast, which also accepts "nan", "1e3" and "2d".
DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"


def plain_number(text: Column) -> Column:
    """Parse a plain decimal string as a double. Return null for any other text."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def mean_percent(share: Column, decimals: int | None = None) -> Column:
    """Return a group's mean share as a percentage. A mean of at most 1 is treated as a fraction.

    If ``decimals`` is given, the mean is rounded to that many places for the comparison. Otherwise a mean
    close to 1 is checked using a decimal sum, so that floating-point error cannot change the outcome.
    """
    mean = avg(share)
    if decimals is None:
        is_fraction_exact = try_sum(share.try_cast("decimal(38, 20)")) <= count(share)
        is_fraction = when(F.abs(mean - 1) < 1e-6, is_fraction_exact).otherwise(
            mean <= 1
        )
    else:
        is_fraction = F.round(mean, decimals) <= 1
    return when(is_fraction, mean * 100).otherwise(mean)


def null_if_negative(hours: Column) -> Column:
    """Null out negative hours so that sums skip them. They occur when the recorded release precedes the start."""
    return when(hours >= 0, hours)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))
