"""Audit for values that overflow the reports' fixed-width fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from pesoledger.functions.dates import REPORT_DATE
from pesoledger.operators.codes import CodeLists
from pesoledger.operators.stacking import union_with_label
from pesoledger.plans.bonus_detail import get_top_tickets, bonus_details
from pesoledger.reports import (
    bonuses,
    cards,
    customers,
    fees,
    invoices,
    staff,
    stock,
    tickets,
)
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.warehouse import Warehouse

# Fixed-width numeric fields by report. None of these contains free text.
FIXED_WIDTH_FIELDS = {
    "invoice_analysis": ("net_text", "tax_text", "total_text"),
    "invoice_amount_formats": ("padded_text",),
    "credit_standing": ("standing",),
    "stock_alerts": ("cost_usd", "cost_pesos", "offer"),
    "income_brackets": ("rut",),
    "branch_salary": ("mean_text",),
    "worker_roster": ("rut", "salary"),
    "cashier_sales": ("rut", "sold_text", "commission_text"),
    "worker_benefits": ("rut", "salary", "health_bonus", "tenure_bonus"),
    "recent_enrolments": ("rut", "mean_year"),
    "high_credit_cards": ("rut", "credit_text", "bar_text"),
    "cross_sector_fees": ("bank_fees", "retail_fees", "total_fees"),
    "bonus_load": ("salary",),
    "education_raise": ("salary", "raise_amount", "new_salary"),
}

# The narrowest field is five characters wide.
OVERFLOW_MARK = "#####"


def field_overflow_audit(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count the rows that show ``#`` instead of a number, for each fixed-width report field.

    Counts come from the reports' own DataFrames, so the audit cannot drift from them. Nothing is
    sorted, written or published, and Spark prunes all other columns.
    """
    counts = {}
    for report_name, report_df in _build_reports(spark, data_dir, warehouse).items():
        field_stats = (
            struct(
                lit(field).alias("field"),
                count("*").alias("row_count"),
                count_if(col(field).contains(OVERFLOW_MARK)).alias("overflowing"),
            )
            for field in FIXED_WIDTH_FIELDS[report_name]
        )
        counts[report_name] = report_df.agg(array(*field_stats).alias("fields")).select(
            inline("fields")
        )
    return union_with_label("report", counts)


def _build_reports(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None
) -> dict[str, DataFrame]:
    report_jobs = (
        invoices.invoice_analysis,
        invoices.invoice_amount_formats,
        customers.credit_standing,
        stock.stock_alerts,
        customers.income_brackets,
        staff.branch_salary,
        staff.worker_roster,
        customers.recent_enrolments,
        fees.cross_sector_fees,
    )
    workers, cardholders, catalog = (
        read_extract(spark, data_dir, table)
        for table in ("trabajador", "cliente", "catalogo")
    )
    codes = CodeLists(catalog)
    return {job.__name__: job(spark, data_dir) for job in report_jobs} | {
        "cashier_sales": tickets.cashier_sales(spark, data_dir, warehouse=warehouse),
        "worker_benefits": bonuses.benefit_rows(workers, codes, REPORT_DATE),
        "high_credit_cards": cards.high_credit_rows(cardholders, REPORT_DATE),
        "bonus_load": bonus_details(
            workers, get_top_tickets(spark, data_dir), codes, REPORT_DATE
        ),
        "education_raise": bonuses.education_raises(workers, catalog),
    }
