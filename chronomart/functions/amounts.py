"""Exact decimal sums and means."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum `amount` as a decimal with enough precision for any table."""
    return F.sum(amount).cast(TOTAL_TYPE)


def money_or_zero(total: Column | str) -> Column:
    """Cast `total` to `TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(total, F.lit(0)).cast(TOTAL_TYPE)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return `total / count`, rounded half away from zero to two decimal places.

    Uses integer division on hundredths to avoid the double rounding that decimal division would cause.
    """
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    hundredths = F.call_function("div", total * 200 + rounding_offset, count * 2)
    return (hundredths.cast("decimal(18,0)") / 100).cast("decimal(18,2)")
