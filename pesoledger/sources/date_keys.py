"""Date columns derived from a timestamp, used for partition pruning and row group skipping.

Spark does not use Parquet statistics for TIMESTAMP_NTZ columns, so filtering on the timestamp alone
scans the whole table. A date key is named ``<time_col>_year``, ``<time_col>_month`` or
``<time_col>_day`` and holds the timestamp's date truncated to that grain.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, trunc

from pesoledger.functions import ColumnOrName
from pesoledger.functions.dates import Period, truncate_to_day, timestamp_ntz_lit

GRAINS = ("year", "month", "day")


def key_name(time_col: str, grain: str) -> str:
    return f"{time_col}_{grain}"


def key_value(time_col: ColumnOrName, grain: str) -> Column:
    return (
        truncate_to_day(time_col)
        if grain == "day"
        else trunc(truncate_to_day(time_col), grain)
    )


def filter_to_period(
    df: DataFrame, time_col: str, period: Period, keys_complete: bool = False
) -> DataFrame:
    """Filter rows to the period on ``time_col``, pruning by any date keys and dropping them."""
    return prune_by_date_keys(df, time_col, *period, keys_complete).filter(
        period.holds(time_col)
    )


def prune_by_date_keys(
    df: DataFrame,
    time_col: str,
    start: datetime | None,
    end: datetime | None,
    keys_complete: bool = False,
) -> DataFrame:
    """Filter out rows whose date keys fall outside the bounds, then drop the key columns.

    Unless ``keys_complete`` is set, rows with a null key are kept, since they may come from files
    written before the key was introduced.
    """
    for key, condition in _key_conditions(
        df.columns, time_col, start, end, keys_complete
    ).items():
        df = df.filter(condition).drop(key)
    return df


def period_condition(columns: Collection[str], time_col: str, period: Period) -> str:
    """Return the ``filter_to_period`` predicate as SQL, for a view over a table with ``columns``."""
    key_conditions = _key_conditions(
        columns, time_col, *period, keys_complete=False
    ).values()
    start, end = (f"TIMESTAMP_NTZ '{bound.isoformat()}'" for bound in period)
    return " AND ".join(
        [*key_conditions, f"{time_col} >= {start}", f"{time_col} < {end}"]
    )


def is_between(
    columns: Collection[str],
    time_col: str,
    start: datetime | None,
    end: datetime | None,
) -> Column:
    """Build a predicate for ``start <= time_col < end`` that also filters on any date keys.

    The date keys are assumed to be fully populated.
    """
    condition = col(time_col) >= timestamp_ntz_lit(start) if start else lit(True)
    condition &= col(time_col) < timestamp_ntz_lit(end) if end else lit(True)
    for key_condition in _key_conditions(
        columns, time_col, start, end, keys_complete=True
    ).values():
        condition &= expr(key_condition)
    return condition


def _key_conditions(
    columns: Collection[str],
    time_col: str,
    start: datetime | None,
    end: datetime | None,
    keys_complete: bool,
) -> dict[str, str]:
    conditions = {}
    for grain in GRAINS:
        if (key := key_name(time_col, grain)) in columns:
            lower = (
                f"{key} >= DATE '{_truncate_date(start, grain)}'" if start else "true"
            )
            upper = (
                f"{key} <= DATE '{(end - timedelta.resolution).date()}'"
                if end
                else "true"
            )
            conditions[key] = (
                f"({lower} AND {upper}{'' if keys_complete else f' OR {key} IS NULL'})"
            )
    return conditions


def _truncate_date(timestamp: datetime, grain: str) -> date:
    return date(
        timestamp.year,
        1 if grain == "year" else timestamp.month,
        timestamp.day if grain == "day" else 1,
    )
