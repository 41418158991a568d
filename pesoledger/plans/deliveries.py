"""Report export jobs, one per line of business.

Each report is written to ``<output_dir>/<report>``, overwriting any previous export.
A job builds all query plans before writing, so it fails fast on an invalid parameter or extract.
It then writes the reports concurrently and returns row counts computed from the exported files.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, substring_index

from pesoledger.functions.dates import REPORT_DATE
from pesoledger.functions.money import Number
from pesoledger.operators.stacking import union_with_label
from pesoledger.plans.overlapping import run_concurrently
from pesoledger.reports import (
    bonuses,
    books,
    cards,
    companies,
    customers,
    fines,
    invoices,
    rentals,
    staff,
    stock,
    tickets,
)
from pesoledger.reports.headings import with_headings
from pesoledger.sources.delivery import DelimitedExport, ParquetExport
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.scratch import new_scratch_folder
from pesoledger.sources.warehouse import Warehouse


def export_report(report_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a report as CSV with Spanish headers and read it back with its original column names."""
    export = DelimitedExport(report_df.sparkSession, output_dir, name)
    export.replace(with_headings(report_df))
    return export.read().toDF(*report_df.columns)


def product_report_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all products as CSV with Spanish headers and return the data read back from it."""
    products_df = read_extract(spark, data_dir, "producto").drop("procedencia")
    return export_report(
        products_df, output_dir or new_scratch_folder(spark), "products"
    )


def sales_reports_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    rate: Number = stock.PESOS_PER_DOLLAR,
    low: Number = 25,
    high: Number = 70,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the invoice, credit and stock reports as Parquet and return row counts by category."""
    if not isinstance(as_of, datetime):
        raise ValueError(f"as_of must be a datetime, got {as_of!r}")
    reports = {
        "invoice_analysis": invoices.invoice_analysis(spark, data_dir, as_of=as_of),
        "credit_standing": customers.credit_standing(spark, data_dir),
        "stock_alerts": stock.stock_alerts(
            spark, data_dir, rate=rate, low=low, high=high
        ),
    }
    labels = {
        "invoice_analysis": col("size_class"),
        "credit_standing": substring_index("standing", " ", 1),
        "stock_alerts": col("alert"),
    }

    output_dir = output_dir or new_scratch_folder(spark)

    def export_and_count(name: str) -> DataFrame:
        export = ParquetExport(spark, output_dir, name)
        export.replace(reports[name])
        by_label = export.read().groupBy(labels[name].alias("label"))
        return by_label.agg(count("*").alias("row_count"))

    return union_with_label(
        "report", run_concurrently(spark, export_and_count, reports)
    )


def rental_reports_run(
    spark: SparkSession,
    data_dir: str,
    *,
    lowest: Number = customers.LOWEST_INCOME,
    highest: Number = customers.HIGHEST_INCOME,
    minimum: Number = staff.MINIMUM_MEAN_SALARY,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the rental agency's tenant income, branch salary and rent reports as CSV."""
    reports = {
        "income_brackets": customers.income_brackets(
            spark, data_dir, lowest=lowest, highest=highest
        ),
        "branch_salary": staff.branch_salary(spark, data_dir, minimum=minimum),
        "rent_per_area": rentals.rent_per_area(spark, data_dir),
    }
    return _export_all(spark, reports, output_dir)


def payroll_reports_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Export the worker roster, cashier sales and worker benefits reports as CSV."""
    reports = {
        "worker_roster": staff.worker_roster(spark, data_dir),
        "cashier_sales": tickets.cashier_sales(spark, data_dir, warehouse=warehouse),
        "worker_benefits": bonuses.worker_benefits(spark, data_dir, as_of=as_of),
    }
    return _export_all(spark, reports, output_dir)


def card_reports_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Rebuild the high-credit cards table, then export it and the recent enrolments as CSV."""
    high_credit_df = cards.high_credit_cards(
        spark, data_dir, as_of=as_of, warehouse=warehouse
    )
    reports = {
        "recent_enrolments": customers.recent_enrolments(spark, data_dir),
        "high_credit_cards": high_credit_df.orderBy(*cards.age_order()),
    }
    return _export_all(spark, reports, output_dir)


def library_reports_run(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the book stock and fines, then export high-use books and payable fines as CSV."""
    warehouse = warehouse or Warehouse.scratch(spark)
    high_use_books_df = books.high_use_books(
        spark, data_dir, as_of=as_of, warehouse=warehouse
    )
    payable_fines_df = fines.payable_fines(
        spark, data_dir, as_of=as_of, warehouse=warehouse
    )
    reports = {
        "high_use_books": high_use_books_df.orderBy("libroid"),
        "payable_fines": payable_fines_df.orderBy("prestamoid"),
    }
    return _export_all(spark, reports, output_dir)


def advisory_reports_run(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the company loyalty tiers, store the pay statements, and export both as CSV."""
    warehouse = warehouse or Warehouse.scratch(spark)
    reports = {
        "company_loyalty": companies.company_loyalty(
            spark, data_dir, warehouse=warehouse
        ),
        "pay_statement": staff.pay_statement(spark, data_dir, warehouse=warehouse),
    }
    return _export_all(spark, reports, output_dir)


def _export_all(
    spark: SparkSession, reports: Mapping[str, DataFrame], output_dir: str | None
) -> DataFrame:
    output_dir = output_dir or new_scratch_folder(spark)

    def export_and_count(name: str) -> DataFrame:
        return export_report(reports[name], output_dir, name).agg(
            count("*").alias("row_count")
        )

    return union_with_label(
        "report", run_concurrently(spark, export_and_count, reports)
    )
