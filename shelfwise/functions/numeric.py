"""Exact ratios and rounding.

Sums of decimals and integers are exact in Spark, but a plain decimal division
may keep as few as six fractional digits, and a double sum depends on the
order in which partitions are merged.  These helpers divide exact sums with
at least twelve fractional digits and round half away from zero only at the
end, so results do not depend on partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operand type of an exact quotient: 20 integer and 6 fractional digits.  The
# quotient of two such values is decimal(38,12).
OPERAND = "decimal(26,6)"
_COUNT = "decimal(20,0)"


def quotient(num: Column, den: Column, operand: str = OPERAND) -> Column:
    """num / den as an exact decimal; NULL when den is 0 or either is NULL."""
    return F.try_divide(num.cast(operand), den.cast(operand))


def percent(num: Column, den: Column, operand: str = OPERAND) -> Column:
    """100 * num / den as an exact decimal; NULL on a zero divisor."""
    return quotient(num.cast(operand) * F.lit(100).cast("decimal(3,0)"), den, operand)


def mean_of(total: Column, n: Column, total_type: str = OPERAND) -> Column:
    """total / n for a count n: 18 or more fractional digits."""
    return F.try_divide(total.cast(total_type), n.cast(_COUNT))


def exact_mean(col: Column | str, total_type: str = OPERAND) -> Column:
    """Aggregate: mean of the non-NULL values as an exact decimal quotient."""
    c = F.col(col) if isinstance(col, str) else col
    return mean_of(F.sum(c), F.count(c), total_type)


def round2(value: Column) -> Column:
    """Round half away from zero to two decimals and return a double."""
    return F.round(value, 2).cast("double")


def variance_pop_exact(col: Column | str) -> Column:
    """Aggregate: population variance of an integer column.

    Uses n * sum(x^2) - sum(x)^2 over n^2 with exact decimal sums, so the
    result does not depend on the order rows are merged in (unlike a
    streaming double-precision update).  Returns a double.
    """
    c = F.col(col) if isinstance(col, str) else col
    x = c.cast("decimal(20,0)")
    n = F.count(c).cast("decimal(20,0)")
    s = F.sum(x)
    ss = F.sum(x * x)
    # The numerator and n^2 are exact integers; one double division keeps the
    # relative error near 1e-16.
    return F.try_divide((n * ss - s * s).cast("double"), (n * n).cast("double"))


def rounded_quotient(num: Column, den: Column) -> Column:
    """num / den for whole numbers, rounded once, half away from zero, to two
    decimals: the hundredths come from whole-number division, so no digit is
    lost before.  NULL when den is 0 or either is NULL."""
    n, d = num.cast("decimal(38,0)"), F.nullif(den.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    size = F.call_function("div", F.abs(n) * 200 + F.abs(d), F.abs(d) * 2)
    hundredths = size * F.signum(n).cast("long") * F.signum(d).cast("long")
    return (hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(22,2)")


def product_ratio(a: Column, c: Column, b: Column) -> Column:
    """a * c / b for integer aggregates, rounded once to two decimals.

    Used where a ratio divides by a mean: a / (b / c).
    """
    return rounded_quotient(a.cast("decimal(20,0)") * c.cast("decimal(18,0)"), b)
