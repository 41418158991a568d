"""Daily roll-forward of the library's overdue loan backlog."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from pesoledger.functions.dates import (
    REPORT_DATE,
    Period,
    truncate_to_day,
    timestamp_ntz_lit,
)
from pesoledger.operators.layout import ZOrderDateLayout
from pesoledger.operators.skew import join_parent
from pesoledger.reports.loans import library_year, is_returned_late
from pesoledger.sources.date_keys import is_between, key_name
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.names import create_cost_based_session
from pesoledger.sources.warehouse import Warehouse

DUE, RETURNED = "fecha_termino", "fecha_entrega"

LOANS_BY_BOTH_DATES_TABLE = "loans_by_both_dates"
BY_BOTH_DATES = ZOrderDateLayout(DUE, RETURNED)

# Daily movement types. Loans already overdue before the period are carried into its first day.
MOVEMENTS = ("carried", "due", "fell_overdue", "returned", "cleared")


def store_loans_by_both_dates(warehouse: Warehouse, data_dir: str) -> None:
    """Rebuild the copy of all loans, Z-ordered by due and return date, and compute statistics."""
    loans = BY_BOTH_DATES.arrange(read_extract(warehouse.spark, data_dir, "prestamo"))
    warehouse.rebuild(
        LOANS_BY_BOTH_DATES_TABLE, loans, partition_by=BY_BOTH_DATES.folder_columns
    )
    warehouse.analyse(LOANS_BY_BOTH_DATES_TABLE)


def overdue_backlog_rollforward(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute the daily opening and closing overdue loan counts for each study programme.

    Covers the year two years before ``as_of``. A loan is overdue if it is not returned by its due
    time. It enters the backlog on its due date and is cleared on its return date, which may be the
    same day. Loans with an unknown borrower or programme are grouped under a null programme. Days
    on which all counts are 0 are omitted.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    store_loans_by_both_dates(warehouse, data_dir)
    cbo_session = create_cost_based_session(spark)
    year = library_year(as_of)
    loans = filter_loans_for_period(
        warehouse.read(LOANS_BY_BOTH_DATES_TABLE, cbo_session), year
    )
    programmes = read_extract(cbo_session, data_dir, "cliente").filter(
        col("carreraid").isNotNull()
    )
    programmes = programmes.select(col("numrun").alias("alumnoid"), "carreraid")
    enriched_loans = join_parent(
        loans, programmes, "alumnoid", "left", spread_by=[DUE], sparse=True
    )
    return compute_running_backlog(daily_movements(enriched_loans, year), year)


def filter_loans_for_period(loans: DataFrame, period: Period) -> DataFrame:
    """Return the stored loans that were due or returned in the period, or overdue throughout it."""

    def is_in_range(
        time_column: str, start: datetime | None, end: datetime | None
    ) -> Column:
        return is_between(loans.columns, time_column, start, end)

    is_outstanding = col(key_name(RETURNED, "year")).isNull() | is_in_range(
        RETURNED, period.end, None
    )
    return loans.filter(
        is_in_range(DUE, *period)
        | is_in_range(RETURNED, *period)
        | (is_in_range(DUE, None, period.start) & is_outstanding)
    )


def daily_movements(loans: DataFrame, period: Period) -> DataFrame:
    """Count the ``MOVEMENTS`` per ``carreraid`` and ``backlog_day`` from due and return dates."""
    start = timestamp_ntz_lit(period.start)
    is_unreturned = col(RETURNED).isNull()
    is_overdue = col(DUE).isNotNull() & (is_unreturned | is_returned_late())
    due_in_period = period.holds(DUE)
    returned_in_period = period.holds(RETURNED)
    is_carried_over = (
        is_overdue & (col(DUE) < start) & (is_unreturned | (col(RETURNED) >= start))
    )

    def build_event(
        condition: Column, timestamp: Column, **movement_flags: Column
    ) -> Column:
        flags = (movement_flags.get(name, lit(False)).alias(name) for name in MOVEMENTS)
        return struct(
            when(condition, truncate_to_day(timestamp)).alias("backlog_day"), *flags
        )

    events = array(
        build_event(
            due_in_period | is_carried_over,
            greatest(DUE, start),
            carried=is_carried_over,
            due=due_in_period,
            fell_overdue=due_in_period & is_overdue,
        ),
        build_event(
            returned_in_period,
            col(RETURNED),
            returned=returned_in_period,
            cleared=is_overdue,
        ),
    )
    return (
        loans.select("carreraid", inline(events))
        .filter(col("backlog_day").isNotNull())
        .groupBy("carreraid", "backlog_day")
        .agg(*(count_if(name).alias(name) for name in MOVEMENTS))
    )


def compute_running_backlog(movements: DataFrame, period: Period) -> DataFrame:
    """Compute each programme's running backlog, forward-filling date gaps while it is positive.

    Each window partition has at most one row per day, regardless of the programme's loan count.
    """
    programme_window = Window.partitionBy("carreraid").orderBy("backlog_day")
    net_change = col("fell_overdue") - col("cleared")
    last_day = lit((period.end - timedelta.resolution).date())
    running_totals = movements.withColumns(
        {
            "closing": F.sum(col("carried") + net_change).over(programme_window),
            "until": coalesce(
                date_sub(lead("backlog_day").over(programme_window), 1), last_day
            ),
        }
    )
    days_to_fill = when(col("closing") > 0, datediff("until", "backlog_day")).otherwise(
        0
    )
    daily_backlog = running_totals.withColumn(
        "days_on", explode(sequence(lit(0), days_to_fill))
    ).withColumns(
        {name: when(col("days_on") == 0, col(name)).otherwise(0) for name in MOVEMENTS}
    )
    return daily_backlog.select(
        "carreraid",
        date_add("backlog_day", "days_on").alias("backlog_day"),
        "due",
        "returned",
        (col("closing") - net_change).alias("opening"),
        "fell_overdue",
        "cleared",
        "closing",
    )
