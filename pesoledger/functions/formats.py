"""Number formatting and parsing for the printed reports.

``digits`` defines a fixed-width field: an amount with more integer digits fills the field with
``#`` instead of being truncated. Without ``digits`` there is no limit. Nulls propagate.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    lpad,
    replace,
    rtrim,
    translate,
    when,
)

from pesoledger.functions import ColumnOrName, as_column

_HALF = Decimal("0.5")


@dataclass(frozen=True)
class Separators:
    """Thousands and decimal separator characters."""

    thousands: str = ","
    decimal: str = "."

    def __post_init__(self) -> None:
        chars = (self.thousands, self.decimal)
        if chars[0] == chars[1] or any(
            len(c) != 1 or c in "$%-0123456789" for c in chars
        ):
            raise ValueError(f"separators must be two different marks, got {chars}")


COMMA_THOUSANDS = Separators(",", ".")
DOT_THOUSANDS = Separators(".", ",")


def format_thousands(
    amount: ColumnOrName,
    digits: int | None = None,
    separators: Separators = COMMA_THOUSANDS,
) -> Column:
    """Round the amount and format it with thousands separators: ``0``, ``-1,234``."""
    amount = as_column(amount)
    text = _replace_literal(
        format_number(F.round(amount), 0), ",", separators.thousands
    )
    if digits is None:
        return text
    return _mask_overflow(text, amount, 10**digits - _HALF, _grouped_width(digits))


def format_thousands_sql(amount: str, digits: int) -> str:
    """Return the SQL equivalent of ``format_thousands`` with commas, for view definitions."""
    overflows, mask = f"abs({amount}) >= {10**digits - _HALF}", "#" * _grouped_width(
        digits
    )
    return f"if({overflows}, '{mask}', format_number(round({amount}), 0))"


def format_currency(
    amount: ColumnOrName,
    digits: int | None = None,
    separators: Separators = COMMA_THOUSANDS,
) -> Column:
    """Round the amount and format it as pesos: ``$0``, ``-$1,234``."""
    amount = as_column(amount)
    text = _replace_literal(
        concat(lit("$"), format_thousands(amount, separators=separators)), "$-", "-$"
    )
    if digits is None:
        return text
    return _mask_overflow(text, amount, 10**digits - _HALF, _grouped_width(digits) + 1)


def format_padded(
    amount: ColumnOrName, digits: int, separators: Separators = COMMA_THOUSANDS
) -> Column:
    """Apply ``format_thousands`` and right-align in a field for ``digits`` digits and a sign."""
    return lpad(
        format_thousands(amount, digits, separators), _grouped_width(digits), " "
    )


def format_two_decimals(
    amount: ColumnOrName,
    digits: int | None = None,
    separators: Separators = COMMA_THOUSANDS,
) -> Column:
    """Format the amount with exactly two decimals and no leading zero: ``.50``, ``-12.00``."""
    rounded = as_column(amount).cast("decimal(38,2)")
    text = _replace_literal(
        _strip_leading_zero(rounded.cast("string"), rounded), ".", separators.decimal
    )
    if digits is None:
        return text
    return _mask_overflow(text, rounded, Decimal(10**digits), digits + len("-.00"))


def format_plain(
    amount: ColumnOrName, separators: Separators = COMMA_THOUSANDS
) -> Column:
    """Format the unrounded amount in its shortest form: ``1200``, ``7.5``, ``-.25``, ``0``."""
    # Add 0.0 to force a decimal point, so trimming trailing zeros cannot reach the integer part.
    amount = as_column(amount) + Decimal("0.0")
    trimmed = rtrim(rtrim(amount.cast("string"), lit("0")), lit("."))
    return _replace_literal(
        _strip_leading_zero(trimmed, amount), ".", separators.decimal
    )


def format_integer(amount: ColumnOrName) -> Column:
    """Round the amount and format it without separators: ``1234``."""
    return F.round(amount).cast("string")


def parse_number(
    text: ColumnOrName, separators: Separators = COMMA_THOUSANDS
) -> Column:
    """Parse a formatted amount or percentage as a decimal; return null if it is not numeric."""
    normalized = translate(text, f"{separators.decimal}{separators.thousands}$% ", ".")
    return normalized.try_cast("decimal(38,2)")


def _grouped_width(digits: int) -> int:
    """Return the field width needed for the digits, thousands separators and a sign."""
    return digits + (digits - 1) // 3 + 1


def _mask_overflow(text: Column, amount: Column, limit: Decimal, width: int) -> Column:
    return when(F.abs(amount) >= limit, "#" * width).otherwise(text)


def _strip_leading_zero(text: Column, amount: Column) -> Column:
    return when(F.abs(amount) < 1, _replace_literal(text, "0.", ".")).otherwise(text)


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return text if old == new else replace(text, lit(old), lit(new))
