"""Invoice reports: yearly listing, monthly payment mix, register and formatted amounts."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count, lit, lpad, when

from pesoledger.functions import formats
from pesoledger.functions.dates import (
    REPORT_DATE,
    Period,
    truncate_to_month,
    format_spanish_day_month,
)
from pesoledger.functions.money import Number, exact, rounded_int_quotient, sum_or_zero
from pesoledger.functions.text import empty_to_null
from pesoledger.operators.numbering import add_row_numbers
from pesoledger.operators.sorting import ascending, descending
from pesoledger.reports.stock import PESOS_PER_DOLLAR
from pesoledger.sources.extracts import read_extract, read_period
from pesoledger.sources.warehouse import Warehouse

# Payment method codes. Any other code, including null, is treated as a cheque.
CASH, DEBIT_CARD, CREDIT_CARD = 1, 2, 3
PAYMENT_LABELS = {
    CASH: "EFECTIVO",
    DEBIT_CARD: "TARJETA DEBITO",
    CREDIT_CARD: "TARJETA CREDITO",
}
CHEQUE_LABEL = "CHEQUE"


def payment_label() -> Column:
    """Map an invoice's payment method code to its label."""
    cases = (
        when(col("codpago") == code, label) for code, label in PAYMENT_LABELS.items()
    )
    return coalesce(*cases, lit(CHEQUE_LABEL))


def size_class() -> Column:
    """Classify an invoice by its total.

    Range bounds are whole pesos. Any total outside both ranges is classified as ``Alto``.
    """
    total = col("total")
    return (
        when(total.between(0, 50_000), "Bajo")
        .when(total.between(50_001, 100_000), "Medio")
        .otherwise("Alto")
    )


def register_order() -> list[Column]:
    """Return the register's sort keys: date and net amount descending, then invoice number."""
    return [descending("fecha"), descending("neto"), ascending("numfactura")]


def invoice_analysis(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """List last year's invoices, newest first, with formatted amounts, size and payment method."""
    return (
        read_period(spark, data_dir, "factura", "fecha", Period.year(as_of.year - 1))
        .orderBy(*register_order())
        .select(
            "numfactura",
            format_spanish_day_month("fecha").alias("issued"),
            lpad(empty_to_null("rutcliente"), 10, "0").alias("rut"),
            formats.format_currency("neto", digits=8).alias("net_text"),
            formats.format_currency("iva", digits=8).alias("tax_text"),
            formats.format_currency("total", digits=8).alias("total_text"),
            size_class().alias("size_class"),
            payment_label().alias("payment"),
        )
    )


def invoice_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billing by month and invoice size, broken down by payment method.

    Undated invoices are grouped under a null month, so totals reconcile with the full register.
    """
    payment_code = col("codpago")
    total = col("total")
    is_cheque = payment_code.isNull() | ~payment_code.isin(*PAYMENT_LABELS)
    return (
        read_extract(spark, data_dir, "factura")
        .groupBy(
            truncate_to_month("fecha").alias("invoice_month"),
            size_class().alias("size_class"),
        )
        .agg(
            count("*").alias("invoices"),
            sum_or_zero(total).alias("billed"),
            sum_or_zero(when(payment_code == CASH, total)).alias("cash"),
            sum_or_zero(when(payment_code == DEBIT_CARD, total)).alias("debit"),
            sum_or_zero(when(payment_code == CREDIT_CARD, total)).alias("credit"),
            sum_or_zero(when(is_cheque, total)).alias("cheque"),
        )
    )


def invoice_register_order(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the invoice register table with consecutive line numbers in register order."""
    warehouse = warehouse or Warehouse.scratch(spark)
    invoices = read_extract(spark, data_dir, "factura")
    numbered_invoices = add_row_numbers(
        invoices.select("numfactura", "fecha", "neto", "total"),
        register_order(),
        "line_no",
    )
    return warehouse.rebuild(
        "invoice_register",
        numbered_invoices.select("line_no", "numfactura", "fecha", "total"),
    )


def invoice_amount_formats(
    spark: SparkSession,
    data_dir: str,
    *,
    thousands: str = ".",
    decimal: str = ",",
    rate: Number = PESOS_PER_DOLLAR,
) -> DataFrame:
    """Render each invoice total in every number format, and in US dollars at ``rate``."""
    separators = formats.Separators(thousands, decimal)
    total = col("total")
    rate_numerator, rate_denominator = exact(rate, "rate").as_integer_ratio()
    if rate_numerator <= 0:
        raise ValueError(f"rate must be positive, got {rate}")
    usd_cents = rounded_int_quotient(
        total * (100 * rate_denominator), lit(rate_numerator)
    )
    usd_text = formats.format_two_decimals(
        usd_cents * Decimal("0.01"), separators=separators
    )
    return read_extract(spark, data_dir, "factura").select(
        "numfactura",
        formats.format_thousands(total, separators=separators).alias("grouped_text"),
        formats.format_currency(total, separators=separators).alias("currency_text"),
        formats.format_padded(total, digits=7, separators=separators).alias(
            "padded_text"
        ),
        formats.format_plain(total, separators).alias("plain_text"),
        concat(usd_text, lit(" USD")).alias("usd_text"),
    )
