"""Storage layouts that enable data skipping for lookups, similar to a database index.

Each layout skips data at two levels: Spark prunes the partitions that cannot match, and rows are
sorted within each partition so that Parquet min/max statistics rule out most of the rest.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofyear, least, lit, split, upper, zeroifnull

from pesoledger.functions.dates import Period
from pesoledger.operators.sorting import sort_with_salt
from pesoledger.sources.date_keys import key_name, key_value, filter_to_period


@dataclass(frozen=True)
class DateLayout:
    """Layout partitioned by the ``grain`` (``"year"`` or ``"month"``) of ``time``, sorted by time.

    The layout is based on date keys, so reports that read such a table use it automatically.
    """

    time: str
    grain: str
    then_by: tuple[str, ...] = ()

    @property
    def folder_column(self) -> str:
        return key_name(self.time, self.grain)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add date keys and sort the rows for a write partitioned by ``folder_column``."""
        keys = {
            key_name(self.time, grain): key_value(self.time, grain)
            for grain in ("day", self.grain)
        }
        return sort_with_salt(
            df.withColumns(keys), self.folder_column, self.time, *self.then_by
        )

    def lookup(self, stored_df: DataFrame, period: Period) -> DataFrame:
        """Return the rows whose ``time`` is in ``period``, dropping the layout columns."""
        return filter_to_period(stored_df, self.time, period, keys_complete=True)


@dataclass(frozen=True)
class ZOrderDateLayout:
    """Layout that supports lookups on either of two time columns from one copy of the data.

    Data is partitioned by the year of both columns. Within a partition, rows are Z-ordered by the
    two days, so every file, row group and page covers a narrow range of both. With a lexicographic
    sort, each would cover nearly the full range of the second column.
    """

    first: str
    second: str

    @property
    def folder_columns(self) -> list[str]:
        return [key_name(time_col, "year") for time_col in (self.first, self.second)]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add date keys and Z-order the rows for a write partitioned by ``folder_columns``."""
        keys = {
            key_name(time_col, grain): key_value(time_col, grain)
            for grain in ("day", "year")
            for time_col in (self.first, self.second)
        }
        z_value = 2 * _spread_day_bits(self.first) + _spread_day_bits(self.second)
        keyed_df = df.withColumns(keys).withColumn("_curve", z_value)
        return sort_with_salt(keyed_df, *self.folder_columns, "_curve").drop("_curve")

    def lookup(self, stored_df: DataFrame, time_col: str, period: Period) -> DataFrame:
        """Return the rows whose ``time_col`` is in ``period``, dropping the layout columns."""
        (other_col,) = {self.first, self.second} - {time_col}
        filtered_df = filter_to_period(stored_df, time_col, period, keys_complete=True)
        return filtered_df.drop(key_name(other_col, "day"), key_name(other_col, "year"))


@dataclass(frozen=True)
class CaseInsensitiveLayout:
    """Layout sorted by upper-cased ``text`` (stored as ``key``) and partitioned by first letter.

    A filter on ``upper(text)`` cannot use Parquet statistics, but a filter on the stored key can.
    """

    text: str
    key: str
    then_by: tuple[str, ...] = ()

    folder_column: ClassVar[str] = "stored_initial"

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the lookup key and sort the rows for a write partitioned by ``folder_column``."""
        keyed_df = df.withColumn(self.key, upper(self.text))
        keyed_df = keyed_df.withColumn(
            self.folder_column, _first_code_point(col(self.key))
        )
        return sort_with_salt(keyed_df, self.folder_column, self.key, *self.then_by)

    def lookup(self, stored_df: DataFrame, value: str) -> DataFrame:
        """Return the rows whose ``text`` equals ``value``, ignoring case."""
        target = upper(lit(value))
        return stored_df.filter(
            (col(self.folder_column) == _first_code_point(target))
            & (col(self.key) == target)
        ).drop(self.folder_column)


def _spread_day_bits(time_col: str) -> Column:
    """Return the day of year (0 if null) with its bits interleaved with zeros, for Z-ordering."""
    lookup_csv = lit(",".join(str(int(f"{day:b}", 4)) for day in range(367)))
    return split(lookup_csv, ",").cast("array<int>")[zeroifnull(dayofyear(time_col))]


def _first_code_point(text: Column) -> Column:
    """Return the first code point, or 256 if null or beyond Latin-1, to cap the partition count."""
    return least(F.ascii(text), lit(256))
