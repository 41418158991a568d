"""Annual salary raises for professionals, based on their March engagement fees."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from pesoledger.functions import ColumnOrName, as_column
from pesoledger.functions.dates import REPORT_DATE, Period
from pesoledger.functions.money import (
    TOTAL_TYPE,
    percent_of,
    sum_or_zero,
    round_to_long,
)
from pesoledger.reports.fees import read_ended_engagements
from pesoledger.sources.changes import TrackedTable
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.tables import Batch
from pesoledger.sources.warehouse import Warehouse

STAFF_TABLE = "staff"

# Fees in the reference month (March) determine the raise percentage: the lower rate applies
# to totals below the threshold, and the higher rate to totals at or above it.
RAISE_MONTH = 3
HIGHER_RAISE_THRESHOLD = 1_000_000
LOWER_RAISE = 10
HIGHER_RAISE = 15


def raise_percent(fees: ColumnOrName) -> Column:
    """Return the raise percentage for an unrounded fee total; null if the total is null."""
    fees = as_column(fees)
    return when(fees < HIGHER_RAISE_THRESHOLD, LOWER_RAISE).when(
        fees.isNotNull(), HIGHER_RAISE
    )


def raised_salary(salary: ColumnOrName, fees: ColumnOrName) -> Column:
    """Compute the salary after the raise, rounded to whole pesos; null if either input is null."""
    return F.round(percent_of(salary, raise_percent(fees) + 100))


def raise_reference_month(as_of: datetime) -> Period:
    """Return March of the year before ``as_of``."""
    return Period.month(as_of.year - 1, RAISE_MONTH)


def compute_reference_fees(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    booked_before: datetime | None = None,
) -> DataFrame:
    """Sum ``fees`` per ``numrut`` for engagements that ended in the reference month."""
    return (
        read_ended_engagements(
            spark, data_dir, raise_reference_month(as_of), booked_before
        )
        .groupBy(col("id_profesional").alias("numrut"))
        .agg(F.sum("honorario").alias("fees"))
    )


def control_report(staff: DataFrame, fees: DataFrame) -> DataFrame:
    """Return the fees and current salary of each professional eligible for the raise."""
    return (
        staff.join(fees, "numrut")
        .select("numrut", "dvrut", round_to_long("fees").alias("fees"), "sueldo_base")
        .orderBy("numrut")
    )


def open_staff_table(warehouse: Warehouse) -> TrackedTable:
    """Open the warehouse's staff table, which records each raise in a separate change table."""
    return TrackedTable(warehouse, STAFF_TABLE, "numrut")


def get_or_create_staff_table(warehouse: Warehouse, data_dir: str) -> TrackedTable:
    """Open the staff table, initialising it from the extract if it does not exist."""
    staff_table = warehouse.table(STAFF_TABLE)
    if not staff_table.exists:
        staff_table.replace(read_extract(warehouse.spark, data_dir, "trabajador"))
    return open_staff_table(warehouse)


def raise_batch(as_of: datetime) -> Batch:
    """Return the raise's batch identifier, keyed by fee year so that reruns are idempotent."""
    return Batch(f"raise-{as_of.year - 1}")


def commit_raise(staff_table: TrackedTable, fees: DataFrame, as_of: datetime) -> None:
    """Update stored salaries in a single commit, unless this year's raise is already applied."""
    staff_table.update(
        fees, raise_batch(as_of), sueldo_base=raised_salary("sueldo_base", "fees")
    )


def fees_before_raise(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Return reference-month fees and pre-raise salaries for eligible professionals."""
    fees = compute_reference_fees(spark, data_dir, as_of)
    return control_report(read_extract(spark, data_dir, "trabajador"), fees)


def apply_salary_raise(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Commit the raise to the staff table and return the resulting pay for all staff.

    A professional whose March fees are all null ends up with a null salary.
    ``raise_cost_by_profession`` previews these cases under a null rate.
    """
    staff_table = get_or_create_staff_table(
        warehouse or Warehouse.scratch(spark), data_dir
    )
    commit_raise(staff_table, compute_reference_fees(spark, data_dir, as_of), as_of)
    return staff_table.read().select(
        "numrut",
        "dvrut",
        "nombre",
        "appaterno",
        "cod_profesion",
        "comision",
        "sueldo_base",
    )


def fees_after_raise(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Commit the raise if needed, then return reference-month fees and post-raise salaries."""
    staff_table = get_or_create_staff_table(
        warehouse or Warehouse.scratch(spark), data_dir
    )
    fees = compute_reference_fees(spark, data_dir, as_of)
    commit_raise(staff_table, fees, as_of)
    return control_report(staff_table.read(), fees)


def salary_raise_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Read the old and new value of each changed salary from the raise's change table.

    The staff table was updated from that table, so it reflects the changes actually applied. A
    supplied warehouse is only read, and the job fails if the raise was not committed there. If no
    warehouse is given, the job does a dry run on a scratch copy of the staff table.
    """
    if warehouse is None:
        warehouse = Warehouse.scratch(spark)
        apply_salary_raise(spark, data_dir, as_of=as_of, warehouse=warehouse)
    old_salary = col("old_sueldo_base")
    new_salary = col("new_sueldo_base")
    return (
        open_staff_table(warehouse)
        .changes(raise_batch(as_of))
        .filter(~old_salary.eqNullSafe(new_salary))
        .select(
            "numrut",
            old_salary.alias("old_salary"),
            new_salary.alias("new_salary"),
            (new_salary - old_salary).cast(TOTAL_TYPE).alias("increase"),
        )
    )


def raise_cost_by_profession(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Preview the cost of the raise by profession and rate, without modifying any table."""
    fees = compute_reference_fees(spark, data_dir, as_of)
    old_salary = col("sueldo_base")
    new_salary = raised_salary("sueldo_base", "fees")
    return (
        read_extract(spark, data_dir, "trabajador")
        .join(fees, "numrut")
        .groupBy("cod_profesion", raise_percent("fees").alias("raise_pct"))
        .agg(
            count("*").alias("workers"),
            sum_or_zero(old_salary).alias("old_payroll"),
            sum_or_zero(new_salary).cast(TOTAL_TYPE).alias("new_payroll"),
            sum_or_zero(new_salary - old_salary).cast(TOTAL_TYPE).alias("extra_cost"),
        )
    )


def compound_salary_raises(
    spark: SparkSession, data_dir: str, *, first_year: int = 2021, last_year: int = 2025
) -> DataFrame:
    """Compound each worker's raises over a range of years, rounding the salary after each raise.

    Fee totals for all years are computed in one scan of the engagements and joined to staff once.
    """
    if first_year > last_year:
        raise ValueError(f"first_year {first_year} is after last_year {last_year}")
    month_filters = {
        year: Period.month(year, RAISE_MONTH).holds("fin_asesoria")
        for year in range(first_year, last_year + 1)
    }
    fee_totals = (
        read_ended_engagements(spark, data_dir, Period.years(first_year, last_year))
        .filter(reduce(or_, month_filters.values()))
        .groupBy(col("id_profesional").alias("numrut"))
        .agg(
            *(
                bool_or(in_month).alias(f"worked_{year}")
                for year, in_month in month_filters.items()
            ),
            *(
                F.sum(when(in_month, col("honorario"))).alias(f"fees_{year}")
                for year, in_month in month_filters.items()
            ),
        )
    )

    salary = col("final_salary")
    raise_count = col("rounds_matched")
    initial_salaries = read_extract(spark, data_dir, "trabajador").select(
        "numrut",
        col("sueldo_base").alias("start_salary"),
        lit(0).alias("rounds_matched"),
        col("sueldo_base").cast(TOTAL_TYPE).alias("final_salary"),
    )
    staff = initial_salaries.join(fee_totals, "numrut", "left")
    for year in month_filters:
        is_eligible = col(f"worked_{year}")
        new_salary = raised_salary(salary, f"fees_{year}").cast(TOTAL_TYPE)
        staff = staff.withColumns(
            {
                "rounds_matched": when(is_eligible, raise_count + 1).otherwise(
                    raise_count
                ),
                "final_salary": when(is_eligible, new_salary).otherwise(salary),
            }
        )
    return staff.select(*initial_salaries.columns)
