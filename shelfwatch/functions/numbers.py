"""Ratios and means with exact rounding, so reports are reproducible to two decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide integers to two decimals, rounding half away from zero; null unless denominator > 0.

    Uses integer arithmetic to avoid floating-point error: as a double, 201 / 200 is below 1.005.
    """
    dividend = numerator.cast("decimal(20, 0)")
    divisor = denominator.cast("decimal(20, 0)")
    rounding_offset = F.when(dividend < 0, -divisor).otherwise(divisor)
    return F.when(
        divisor > 0,
        F.call_function("div", dividend * 200 + rounding_offset, divisor * 2) / 100.0,
    )


def rounded_mean(values: Column) -> Column:
    """Aggregate: return the mean of non-null integers to two decimals, or 0 if there are none."""
    return F.coalesce(rounded_ratio(F.sum(values), F.count(values)), F.lit(0.0))


def total(values: Column | str) -> Column:
    """Aggregate: return the sum of non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))
