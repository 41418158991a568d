"""Reporting periods, date differences and Spanish date formatting.

Source timestamps are timezone-naive, and nothing here depends on the session time zone.
"""

from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    element_at,
    extract,
    lit,
    lpad,
    months_between,
    trunc,
)

from pesoledger.functions import ColumnOrName, as_column

# Default as-of date for jobs. Jobs never read the system clock themselves,
# so reruns are reproducible.
REPORT_DATE = datetime(2025, 6, 15)

# Spanish month names, January first.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


class Period(NamedTuple):
    """The half-open time interval ``[start, end)``."""

    start: datetime
    end: datetime

    @classmethod
    def year(cls, year: int) -> Self:
        return cls.years(year, year)

    @classmethod
    def years(cls, first_year: int, last_year: int) -> Self:
        return cls(datetime(first_year, 1, 1), datetime(last_year + 1, 1, 1))

    @classmethod
    def month(cls, year: int, month: int) -> Self:
        return cls(
            datetime(year, month, 1), datetime(year + month // 12, month % 12 + 1, 1)
        )

    def holds(self, ts: ColumnOrName) -> Column:
        """Test if the timestamp is in the period, using a range predicate Spark can push down."""
        ts = as_column(ts)
        return (ts >= timestamp_ntz_lit(self.start)) & (
            ts < timestamp_ntz_lit(self.end)
        )


def timestamp_ntz_lit(ts: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``F.lit`` alone would apply the system time zone."""
    return lit(ts.isoformat()).cast("timestamp_ntz")


def truncate_to_day(ts: ColumnOrName) -> Column:
    """Return the timestamp's calendar date."""
    return as_column(ts).cast("date")


def truncate_to_month(ts: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(ts), "month")


def to_epoch_seconds(ts: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (as_column(ts) - timestamp_ntz_lit(datetime(1970, 1, 1))).cast("long")


def elapsed_years(start: ColumnOrName, as_of: datetime | Column) -> Column:
    """Return age or tenure in full years, ignoring the time of day and truncating toward zero."""
    end = as_of if isinstance(as_of, Column) else timestamp_ntz_lit(as_of)
    return (
        months_between(truncate_to_day(end), truncate_to_day(start), roundOff=False)
        / 12
    ).cast("int")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods, so 23:00 to 01:00 the next day is 0."""
    return extract(lit("DAY"), as_column(end) - as_column(start)).cast("long")


def is_open_as_of(end: ColumnOrName, as_of: datetime) -> Column:
    """Test if ``end`` is null (still open) or later than ``as_of``."""
    end = as_column(end)
    return end.isNull() | (end > timestamp_ntz_lit(as_of))


def format_spanish_day_month(ts: ColumnOrName) -> Column:
    """Format as ``05 de Mayo``, padding the month to the longest name so that columns line up."""
    width = max(map(len, MONTH_NAMES))
    month_labels = lit([f" de {name:<{width}}" for name in MONTH_NAMES])
    day = lpad(dayofmonth(ts).cast("string"), 2, "0")
    return concat(day, element_at(month_labels, F.month(ts)))


def format_year(ts: ColumnOrName) -> Column:
    """Format the year as four digits."""
    return lpad(F.year(ts).cast("string"), 4, "0")
