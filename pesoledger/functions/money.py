"""Exact arithmetic on monetary amounts.

Reports round products and quotients and then compare them with thresholds, so floating-point
error could push an amount across a rounding boundary: 50 x 1.15 must give 58, not 57. All
results here are exact, and ties round away from zero.
"""

from collections.abc import Sequence
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

from pesoledger.functions import ColumnOrName, as_column

Number = int | float | str | Decimal

TOTAL_TYPE = "decimal(28,2)"


def exact(value: Number, name: str = "value") -> Decimal:
    """Convert a runtime parameter to a Decimal; raise ``ValueError`` if not a finite number."""
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        number = Decimal("NaN")
    if not number.is_finite():
        raise ValueError(f"{name} must be a number, got {value!r}")
    return Decimal(f"{number:f}")


def round_to_long(amount: ColumnOrName) -> Column:
    """Round the amount to the nearest integer and cast it to long."""
    return F.round(amount).cast("long")


def percent_of(amount: ColumnOrName, percent: ColumnOrName | int) -> Column:
    """Return the given percentage of the amount, unrounded."""
    percent_col = lit(percent) if isinstance(percent, int) else as_column(percent)
    return as_column(amount) * (percent_col * Decimal("0.01"))


def truncated_quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the exact quotient truncated toward zero, as a long."""
    return call_function("div", as_column(dividend), as_column(divisor))


def rounded_quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the exact quotient rounded to the nearest integer.

    Spark's ``/`` rounds to a fixed scale, so double rounding can turn .4999... into a tie.
    Computing the quotient in half units avoids this, as it needs only integer division.
    """
    return _round_from_halves(truncated_quotient(as_column(dividend) * 2, divisor))


def rounded_int_quotient(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Like ``rounded_quotient`` for integer divisors; several times faster if 64 bits suffice."""
    doubled = as_column(total) * 2
    long_quotient = truncated_quotient(doubled.try_cast("long"), count)
    return _round_from_halves(
        coalesce(long_quotient, truncated_quotient(doubled, count))
    )


def rounded_mean(amount: ColumnOrName) -> Column:
    """Aggregate: return the exact mean of the non-null amounts, rounded; null if there are none."""
    return rounded_int_quotient(F.sum(amount), F.count(amount))


def fraction_exceeds(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Evaluate ``a / b > c / d`` exactly, for positive ``b`` and ``d``.

    The cross products can overflow a decimal, so they are compared as doubles unless nearly equal.
    """
    left = a.cast("double") * d.cast("double")
    right = c.cast("double") * b.cast("double")
    return when(F.abs(left - right) > 1e-12 * F.abs(right), left > right).otherwise(
        a * d > c * b
    )


def bracket_number(
    amount: ColumnOrName, upper_limits: Sequence[int | Decimal]
) -> Column:
    """Return the amount's 1-based bracket number; upper limits are inclusive."""
    amount = as_column(amount)
    return sum(((amount > limit).cast("int") for limit in upper_limits), lit(1))


def sum_or_zero(amount: ColumnOrName) -> Column:
    """Aggregate: return the sum of the non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def null_to_zero(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def _round_from_halves(half_units: Column) -> Column:
    """Round ``half_units / 2`` to an integer, with ties away from zero."""
    return half_units - truncated_quotient(half_units, lit(2))
