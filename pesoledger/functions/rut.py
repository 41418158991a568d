"""Formatting and validation of the RUT, a national id: a number plus a modulo-11 check digit."""

from functools import reduce
from itertools import cycle
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, pmod, substr, translate, when

from pesoledger.functions import ColumnOrName, as_column
from pesoledger.functions.formats import format_thousands, format_padded
from pesoledger.functions.money import truncated_quotient
from pesoledger.functions.text import empty_to_null, concat_null_as_empty

PRINTED_DIGITS = 8
MAX_DIGITS = 10

# Checksum weights, applied cyclically starting from the rightmost digit.
CHECK_WEIGHTS = (2, 3, 4, 5, 6, 7)


def format_rut(number: ColumnOrName, check_digit: ColumnOrName) -> Column:
    """Format a RUT as ``12345678-5``."""
    return concat_null_as_empty("-", number, check_digit)


def format_grouped_rut(number: ColumnOrName, check_digit: ColumnOrName) -> Column:
    """``12,345,678-5``."""
    return concat_null_as_empty(
        "-", format_thousands(number, PRINTED_DIGITS), check_digit
    )


def format_padded_rut(number: ColumnOrName, check_digit: ColumnOrName) -> Column:
    """Format a RUT with thousands separators, right-aligned so that the hyphens line up."""
    return concat_null_as_empty("-", format_padded(number, PRINTED_DIGITS), check_digit)


def normalize_rut(raw_rut: ColumnOrName) -> Column:
    """Strip dots, commas, hyphens and spaces from a manually entered RUT and upper-case ``k``."""
    return translate(raw_rut, "k.,- ", "K")


def is_well_formed(normalized_rut: Column) -> Column:
    """Test if a normalized RUT is a number followed by one check digit (0-9 or ``K``)."""
    return normalized_rut.rlike(rf"\A[0-9]{{1,{MAX_DIGITS}}}[0-9K]\z")


def compute_check_digit(number: ColumnOrName) -> Column:
    """Compute the check digit; return null if the number is negative or too long."""
    number = as_column(number)
    weighted_digits = (
        truncated_quotient(number, lit(10**position)) % 10 * weight
        for position, weight in zip(range(MAX_DIGITS), cycle(CHECK_WEIGHTS))
    )
    checksum = pmod(-reduce(add, weighted_digits), lit(11)).cast("int")
    check_digit = substr(lit("0123456789K"), checksum + 1, lit(1))
    return when(number.between(0, 10**MAX_DIGITS - 1), check_digit)


def rut_join_key(raw_rut: ColumnOrName) -> Column:
    """Build a join key that ignores RUT formatting differences; return null if the key is empty."""
    return empty_to_null(ltrim(translate(raw_rut, "k.- ", "K"), lit("0")))
