"""Year-end consulting close: two fee reports, then a raise with before and after control reports."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from pesoledger.functions.dates import REPORT_DATE, Period
from pesoledger.functions.money import TOTAL_TYPE, sum_or_zero
from pesoledger.operators.stacking import union_with_label
from pesoledger.plans.overlapping import run_concurrently
from pesoledger.reports.fees import (
    SUMMARY_MONTH,
    cross_sector_fees,
    read_ended_engagements,
    fee_summary,
    is_booked_before,
)
from pesoledger.reports.raises import (
    STAFF_TABLE,
    commit_raise,
    control_report,
    compute_reference_fees,
    raise_reference_month,
    raise_batch,
    raised_salary,
    get_or_create_staff_table,
    open_staff_table,
)
from pesoledger.sources.schemas import AMOUNT
from pesoledger.sources.warehouse import Warehouse

# Maps each output of the close to the column summed for its control total.
CONTROL_COLUMNS = {
    "cross_sector": "total_count",
    "april": "engagements",
    "before": "sueldo_base",
    "after": "sueldo_base",
    STAFF_TABLE: "sueldo_base",
}


def close_table_name(as_of: datetime, name: str) -> str:
    """Return an output's table name. Reports are stored per year; the staff table is shared."""
    return name if name == STAFF_TABLE else f"close_{as_of.year - 1}/{name}"


def run_close(
    warehouse: Warehouse,
    data_dir: str,
    as_of: datetime,
    stop_after_raise: bool = False,
    booked_before: datetime | None = None,
) -> None:
    """Run the pending steps of this year's close in order.

    A step is complete once its table for the year exists, and the raise is recorded in the staff
    table's own commit. No separate log can fall out of sync with the data, so a restart never
    applies the raise twice. With ``booked_before``, later bookings are deferred to a refresh.
    """
    spark = warehouse.spark
    salary_batch = raise_batch(as_of)

    def get_or_compute(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table = warehouse.table(close_table_name(as_of, name))
        if not table.exists:
            table.replace(compute())
        return table.read()

    get_or_compute(
        "cross_sector",
        lambda: cross_sector_fees(spark, data_dir, booked_before=booked_before),
    )
    get_or_compute(
        "april",
        lambda: fee_summary(spark, data_dir, _summary_month(as_of), booked_before),
    )

    # Snapshot the fees so the raise and both reports stay consistent even if new bookings arrive.
    fees_df = get_or_compute(
        "deciding_fees",
        lambda: compute_reference_fees(spark, data_dir, as_of, booked_before),
    )
    staff_table = get_or_create_staff_table(warehouse, data_dir)
    # The raise may already have been applied separately, before the close started.
    get_or_compute(
        "before", lambda: control_report(staff_table.before(salary_batch), fees_df)
    )
    commit_raise(staff_table, fees_df, as_of)
    if not stop_after_raise:
        get_or_compute(
            "after", lambda: control_report(staff_table.after(salary_batch), fees_df)
        )


def refresh_close(warehouse: Warehouse, data_dir: str, as_of: datetime) -> None:
    """Rebuild the reports of a completed close from all engagements booked to date.

    The staff table is not modified. The reference fees and the pre-raise report are retained as an
    audit trail, and the original April summary is preserved as ``april_at_close``.
    """
    spark = warehouse.spark
    if not warehouse.table(close_table_name(as_of, "after")).exists:
        raise ValueError(f"the close of {as_of.year - 1} is not finished")
    snapshot_table = warehouse.table(close_table_name(as_of, "april_at_close"))
    if not snapshot_table.exists:
        snapshot_table.replace(warehouse.table(close_table_name(as_of, "april")).read())
    post_raise_df = open_staff_table(warehouse).after(raise_batch(as_of))
    reports = {
        "cross_sector": cross_sector_fees(spark, data_dir),
        "april": fee_summary(spark, data_dir, _summary_month(as_of)),
        "after": control_report(
            post_raise_df, compute_reference_fees(spark, data_dir, as_of)
        ),
    }
    run_concurrently(
        spark,
        lambda name: warehouse.rebuild(close_table_name(as_of, name), reports[name]),
        reports,
    )


def control_totals(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the row count and control total for each output of the close."""
    totals = {}
    for name, column in CONTROL_COLUMNS.items():
        control_total = sum_or_zero(column).cast(TOTAL_TYPE).alias("control_total")
        output_df = warehouse.read(close_table_name(as_of, name))
        totals[name] = output_df.agg(count("*").alias("row_count"), control_total)
    return union_with_label("output_name", totals)


def consulting_close_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the consulting close and return its control totals.

    The close is stopped after the raise is committed and then restarted, so the final report
    depends only on persisted state, as it would after a real interruption.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    run_close(warehouse, data_dir, as_of, stop_after_raise=True)
    run_close(warehouse, data_dir, as_of)
    return control_totals(warehouse, as_of)


def late_booking_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    cutoff: datetime = datetime(2024, 5, 1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Refresh the close with late-arriving bookings and return the affected professionals.

    An incomplete close is first completed using the engagements booked before ``cutoff``. Each
    professional with a late or undated booking for March or April is returned with their original
    and restated April fees, their stored salary, and the salary due based on all bookings. The
    restatement does not change any salary.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    run_close(warehouse, data_dir, as_of, booked_before=cutoff)
    refresh_close(warehouse, data_dir, as_of)

    def read_april_fees(summary_name: str, output_col: str) -> DataFrame:
        return warehouse.read(close_table_name(as_of, summary_name)).select(
            col("id_profesional").alias("numrut"), col("total_fee").alias(output_col)
        )

    march = raise_reference_month(as_of)
    in_march = march.holds("fin_asesoria")
    affected_df = (
        read_ended_engagements(
            spark, data_dir, Period(march.start, _summary_month(as_of).end)
        )
        .groupBy(col("id_profesional").alias("numrut"))
        .agg(
            count_if(~is_booked_before(cutoff)).alias("late_rows"),
            bool_or(in_march).alias("is_due"),
            F.sum(when(in_march, col("honorario"))).alias("fees"),
        )
        .filter(col("late_rows") > 0)
    )
    salary = col("sueldo_base")
    due_salary = when(col("is_due"), raised_salary(salary, "fees")).otherwise(salary)
    staff_table = open_staff_table(warehouse)
    return (
        staff_table.before(raise_batch(as_of))
        .join(affected_df, "numrut")
        .select("numrut", "late_rows", due_salary.cast(AMOUNT).alias("due_salary"))
        .join(
            staff_table.read().withColumnRenamed("sueldo_base", "stored_salary"),
            "numrut",
        )
        .join(read_april_fees("april_at_close", "april_before"), "numrut", "left")
        .join(read_april_fees("april", "april_after"), "numrut", "left")
        .select(
            "numrut",
            "late_rows",
            "april_before",
            "april_after",
            "stored_salary",
            "due_salary",
        )
    )


def _summary_month(as_of: datetime) -> Period:
    return Period.month(as_of.year - 1, SUMMARY_MONTH)
