"""Numeric column helpers: finiteness, two-decimal rounding and limit comparisons.

Rounding follows the exact binary value of a double with ties to even, the way
Python's ``round(x, 2)`` and ``'%.2f'`` behave: 4999.995 is stored as
4999.99499999... and rounds to 4999.99, 89.996 rounds to 90.0.  Spark's
``round``/``bround`` work on the decimal expansion and disagree on such values,
while ``format_number(x, '0.00')`` (Java ``DecimalFormat``, HALF_EVEN on the
binary value) agrees, so every two-decimal value goes through it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def is_finite(value: Column) -> Column:
    """True for a present, finite double; false for NaN or +-inf; null for null.

    Spark orders NaN above every number, so ``abs(NaN) < inf`` is false.
    """
    return F.abs(value) < F.lit(_INF)


def finite_or_null(value: Column) -> Column:
    """The value when finite, otherwise null."""
    return F.when(is_finite(value), value)


def fmt2(value: Column) -> Column:
    """Text with exactly two decimals, no thousands separators ('-' kept for negatives)."""
    return F.call_function("format_number", value, F.lit("0.00"))


def round2(value: Column) -> Column:
    """Double rounded to two decimals from its exact binary value; -0.0 becomes 0.0."""
    return fmt2(value).cast("double") + F.lit(0.0)


def ge_rounded(value: Column, limit) -> Column:
    """``round2(value) >= limit`` without formatting values far from the limit.

    Rounding moves a value by at most 0.005, so only values within 0.01 of the
    limit need the exact rounding; all others compare the same either way.
    """
    limit = limit if isinstance(limit, Column) else F.lit(float(limit))
    return F.when(F.abs(value - limit) < F.lit(0.01), round2(value) >= limit).otherwise(value >= limit)


def gt_rounded(value: Column, bound) -> Column:
    """``round2(value) > bound`` with the same shortcut as :func:`ge_rounded`."""
    bound = bound if isinstance(bound, Column) else F.lit(float(bound))
    return F.when(F.abs(value - bound) < F.lit(0.01), round2(value) > bound).otherwise(value > bound)


# Decimal type used to add values exactly: ten decimals and 28 integer digits.
EXACT_SUM_TYPE = "decimal(38,10)"
# Largest value added exactly, so that sums of many such values stay in range.
EXACT_SUM_LIMIT = 1e15


def exact_sum(value: Column) -> Column:
    """Sum of a double column per group as a decimal, or null if a value can't be held exactly."""
    exact = F.when(F.abs(value) < F.lit(EXACT_SUM_LIMIT), value).try_cast(EXACT_SUM_TYPE)
    return F.when(F.min(F.coalesce(exact.cast("double") == value, value.isNull())), F.sum(exact))


def exact_mean(value: Column) -> Column:
    """Mean of a double column per group, the same for any order of rows.

    A float sum depends on the order rows are added in, so a mean on a two-decimal
    tie could round either way depending on partitioning; an exact decimal sum does
    not.  A group with a value that the decimal type can't hold exactly takes the
    plain average instead, so that every finite reading counts.
    """
    return F.coalesce(exact_sum(value).cast("double") / F.count(value), F.avg(value))
