"""Exact arithmetic for metrics that are published as rounded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, rint, when

WIDE_INTEGER = "decimal(38,0)"


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers, rounding half away from zero. Return null for a zero denominator.

    Dividing first and rounding afterwards would round twice, which can give the wrong result near
    a tie, so the rounding is done by integer division.
    """
    abs_num = F.abs(numerator.cast(WIDE_INTEGER))
    abs_den = F.abs(denominator.cast(WIDE_INTEGER))
    scaled = call_function("div", abs_num * (2 * 10**decimals) + abs_den, abs_den * 2)
    signed = when((numerator < 0) == (denominator < 0), scaled).otherwise(-scaled)
    return when(denominator != 0, signed / float(10**decimals))


def to_basis_points(percentage_col: str) -> Column:
    """Convert a two-decimal percentage to integer basis points, which sum exactly in any order."""
    return rint(col(percentage_col) * 100).cast("long")


def mean_percentage(total_basis_points: Column, total_weight: Column) -> Column:
    """Return the mean percentage, to two decimals, from a (weighted) sum of basis points."""
    return rounded_ratio(total_basis_points, total_weight.cast(WIDE_INTEGER) * 100, 2)


def weighted_percentage(percentage_col: str, weight_col: str) -> Column:
    """Aggregate percentages to a two-decimal weighted mean, or null if the total weight is zero."""
    weighted_basis_points = to_basis_points(percentage_col) * col(weight_col)
    return mean_percentage(
        F.sum(weighted_basis_points.cast(WIDE_INTEGER)), F.sum(weight_col)
    )
