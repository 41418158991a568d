"""Validation of invoices and national IDs (RUTs) before reporting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    lit,
    substring,
    translate,
    when,
)

from pesoledger.functions import rut
from pesoledger.functions.money import sum_or_zero
from pesoledger.operators.stacking import union_with_label
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.warehouse import Warehouse

# Tables that store a RUT, mapped to their (number, check digit) columns.
STORED_IDS = {"cliente": ("numrun", "dvrun"), "trabajador": ("numrut", "dvrut")}


def rejection_reason() -> Column:
    """Return the first validation rule that an invoice fails, or null if it is valid."""
    net, tax, total, customer_rut = map(col, ("neto", "iva", "total", "rutcliente"))
    return (
        when(col("fecha").isNull(), "no_date")
        .when(customer_rut.isNull() | ~customer_rut.rlike("[0-9]"), "no_customer")
        .when(net.isNull() | tax.isNull() | total.isNull(), "no_amount")
        .when(total < 0, "negative_total")
        .when(net + tax != total, "sum_mismatch")
    )


def invoice_validated_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split invoices into accepted and quarantine tables, and return each invoice's outcome.

    Both tables keep all source columns, so a quarantined invoice can be corrected and reloaded.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    invoices = read_extract(spark, data_dir, "factura").withColumn(
        "reason", rejection_reason()
    )
    is_valid = col("reason").isNull()
    accepted = warehouse.rebuild(
        "invoices_accepted", invoices.filter(is_valid).drop("reason")
    )
    quarantined = warehouse.rebuild("invoices_quarantined", invoices.filter(~is_valid))
    return (
        accepted.withColumn("outcome", lit("accepted"))
        .unionByName(
            quarantined.withColumn("outcome", lit("quarantined")),
            allowMissingColumns=True,
        )
        .select("numfactura", "outcome", "reason", "total")
    )


def invoice_rut_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the free-text RUT on each invoice, and format it in canonical form."""
    normalized_rut = col("bare")
    well_formed_rut = col("readable")
    validation_status = (
        when(normalized_rut.isNull() | (normalized_rut == ""), "missing")
        .when(well_formed_rut.isNull(), "unreadable")
        .when(col("check_char") == rut.compute_check_digit("id_number"), "valid")
        .otherwise("wrong_check")
    )
    return (
        read_extract(spark, data_dir, "factura")
        .withColumn("bare", rut.normalize_rut("rutcliente"))
        .withColumn(
            "readable", when(rut.is_well_formed(normalized_rut), normalized_rut)
        )
        .withColumn(
            "id_number", left(well_formed_rut, length(well_formed_rut) - 1).cast("long")
        )
        .withColumn("check_char", substring(well_formed_rut, -1, 1))
        .select(
            "numfactura",
            "id_number",
            "check_char",
            when(
                well_formed_rut.isNotNull(), rut.format_rut("id_number", "check_char")
            ).alias("rut"),
            validation_status.alias("verdict"),
        )
    )


def stored_rut_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and workers with a missing or incorrect check digit, with the expected one.

    The reports print RUTs as stored, without validating them. Numbers that cannot be a valid RUT
    are also listed, with a null ``expected`` digit.
    """
    ids_by_table = {
        table: read_extract(spark, data_dir, table)
        .select(*columns)
        .toDF("id_number", "stored")
        for table, columns in STORED_IDS.items()
    }
    is_valid = translate("stored", "k", "K") == col("expected")
    return (
        union_with_label("table_name", ids_by_table)
        .withColumn("expected", rut.compute_check_digit("id_number"))
        .filter(is_valid.isNull() | ~is_valid)
    )


def unmatched_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billing for each invoice RUT that matches no customer after normalization.

    No customer's exposure includes these amounts. Invoices with no RUT are grouped under null.
    """
    join_key = rut.rut_join_key("rutcliente").alias("typed_id")
    customer_keys = read_extract(spark, data_dir, "cliente").select(join_key).distinct()
    return (
        read_extract(spark, data_dir, "factura")
        .groupBy(join_key)
        .agg(
            count("*").alias("invoices"),
            sum_or_zero("total").alias("billed"),
            F.max("fecha").alias("last_invoice"),
        )
        .join(customer_keys, "typed_id", "left_anti")
    )
