"""Numeric column helpers: NaN cleaning, guarded ratios and exact rounding.

Reports round rates and means *half to even on the exact value*.  Doubles
cannot hold those values exactly and a float sum depends on the order rows
are added, so means are summed as decimals (order independent and exact for
readings with up to 18 decimals) and ratios of counts are rounded with
integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.schema import RATIO_EPSILON

# Sum type for exact means: exact for values with up to 18 decimals and up to
# 20 integer digits of total.
_SUM_TYPE = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; other values, nulls and infinities pass through."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def ratio(numerator: Column | str, divisor: Column | str, epsilon: float = RATIO_EPSILON) -> Column:
    """numerator / (divisor + epsilon); null when an operand is null or the guarded divisor is 0."""
    return F.try_divide(_col(numerator), _col(divisor) + F.lit(epsilon))


def _finite(c: Column | str) -> Column:
    """Null for null, NaN, infinities and magnitudes of 1e20 or more, which no sum of readings can hold."""
    return F.when(F.abs(_col(c)) < 1e20, _col(c))


def decimal_sum(c: Column | str) -> Column:
    """Order-independent exact sum of the finite values of a double column."""
    return F.sum(_finite(c).cast(_SUM_TYPE))


def finite_count(c: Column | str) -> Column:
    """How many values ``decimal_sum`` adds up."""
    return F.count(_finite(c))


def exact_mean_rounded(total: Column, count: Column, decimals: int) -> Column:
    """Half-to-even rounding of total / count, for a decimal total and an integer count.

    The quotient is taken with 18 decimals before rounding, so only means
    within 5e-19 of a rounding tie could round differently from the exact
    rational value.  Null when count is 0 or null.
    """
    quotient = total.cast(_SUM_TYPE) / F.nullif(count, F.lit(0)).cast("decimal(20,0)")
    return F.bround(quotient, decimals).cast("double")


def round_ratio_half_even(numerator: Column, denominator: Column, decimals: int, scale: int = 1) -> Column:
    """Exact half-to-even rounding of scale * numerator / denominator for integer columns.

    Uses integer division and remainder, so ties such as 14.995 are decided on
    the exact rational value.  Null when the denominator is 0 or null.
    """
    factor = scale * 10**decimals
    num = numerator.cast("long") * F.lit(factor)
    den = F.nullif(denominator.cast("long"), F.lit(0))
    # Exact integer quotient: the remainder is taken in integers, so the
    # division below is of an exact multiple and rint recovers it exactly.
    remainder = F.pmod(num, den)
    quotient = F.rint((num - remainder) / den).cast("long")
    twice = remainder * 2
    bump = (
        F.when(twice > den, F.lit(1))
        .when(twice == den, F.pmod(quotient, F.lit(2)))
        .otherwise(F.lit(0))
    )
    return ((quotient + bump).cast("double") / F.lit(float(10**decimals))).alias("rounded")


def rounded_half_even(c: Column | str, decimals: int) -> Column:
    """Half-to-even rounding of a double at its shortest decimal form."""
    return F.bround(_col(c), decimals)


def fixed_decimal_string(c: Column | str, decimals: int) -> Column:
    """Text with exactly ``decimals`` digits after the point, rounded half to even; null stays null."""
    c = _col(c)
    return F.bround(c.cast("decimal(38,12)"), decimals).cast(f"decimal(38,{decimals})").cast("string")


def short_decimal_string(c: Column | str) -> Column:
    """Shortest text of a double with at least one decimal, such as 25.0 or 14.99."""
    return _col(c).cast("string")
