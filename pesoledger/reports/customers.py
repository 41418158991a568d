"""Customer reports on credit standing and exposure, income brackets and recent enrolments."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    lpad,
    upper,
    when,
    year,
)

from pesoledger.functions.dates import REPORT_DATE, Period, format_year
from pesoledger.functions.formats import format_currency
from pesoledger.functions.money import (
    Number,
    bracket_number,
    exact,
    null_to_zero,
    rounded_mean,
)
from pesoledger.functions.rut import format_grouped_rut, rut_join_key, format_padded_rut
from pesoledger.functions.text import (
    substring_after,
    capitalised,
    empty_to_null,
    concat_null_as_empty,
    text_or_default,
)
from pesoledger.operators.codes import CodeLists
from pesoledger.operators.skew import join_parent
from pesoledger.operators.sorting import ascending
from pesoledger.sources.extracts import read_extract, read_period

ACTIVE = "A"

# Credit utilisation upper bounds: exclusive for good standing, inclusive for fair.
GOOD_UTILISATION_LIMIT = Decimal("0.5")
FAIR_UTILISATION_LIMIT = Decimal("0.8")
GOOD = "Bueno"
FAIR = "Regular"
CRITICAL = "Crítico"

# Default monthly income range for the income bracket report.
LOWEST_INCOME = 200_000
HIGHEST_INCOME = 2_000_000

# Inclusive monthly income upper bounds for brackets 1 to 3; anything above is bracket 4.
INCOME_LIMITS = (500_000, 1_000_000, 1_500_000)

# Customer type and occupation filters for the enrolment report, in upper case.
EMPLOYED = "TRABAJADORES DEPENDIENTES"
ENROLMENT_OCCUPATIONS = ("CONTADOR", "VENDEDOR")


def filter_active_with_credit(customers: DataFrame) -> DataFrame:
    """Return active customers with a positive credit limit."""
    return customers.filter((col("estado") == ACTIVE) & (col("credito") > 0))


def standing() -> Column:
    """Classify credit standing by utilisation of a positive limit. A null balance is critical.

    Multiplying the limit instead of dividing the balance keeps the comparison exact.
    """
    balance, limit = col("saldo"), col("credito")
    return (
        when(balance < limit * GOOD_UTILISATION_LIMIT, GOOD)
        .when(balance <= limit * FAIR_UTILISATION_LIMIT, FAIR)
        .otherwise(CRITICAL)
    )


def credit_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact details and credit standing for active customers, sorted by name.

    Good standing shows the available credit; fair standing shows the outstanding balance.
    """
    label, balance = standing(), col("saldo")
    amount = when(label == GOOD, col("credito") - balance).when(label == FAIR, balance)
    amount_suffix = concat(lit("("), format_currency(amount, digits=9), lit(")"))
    name = empty_to_null("nombre")
    return (
        filter_active_with_credit(read_extract(spark, data_dir, "cliente"))
        .orderBy(ascending(name), "numrun")
        .select(
            "numrun",
            lpad(empty_to_null("rutcliente"), 14, "*").alias("rut"),
            capitalised(name).alias("name"),
            text_or_default("telefono", "Sin teléfono").alias("phone"),
            text_or_default("codcomuna", "Sin comuna").alias("district"),
            "estado",
            concat_ws(" ", label, amount_suffix).alias("standing"),
            text_or_default(substring_after("mail", "@"), "Correo no registrado").alias(
                "mail_domain"
            ),
        )
    )


def credit_exposure(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Return each active customer's credit standing and total billed last year.

    Invoices reference customers by a manually entered RUT, so the join key is normalised on both
    sides. Customers who share a key are each attributed all of its invoices.
    """
    join_key = rut_join_key("rutcliente").alias("typed_id")
    billing = (
        read_period(spark, data_dir, "factura", "fecha", Period.year(as_of.year - 1))
        .groupBy(join_key)
        .agg(count("*").alias("invoices"), F.sum("total").alias("billed"))
    )
    customers = filter_active_with_credit(
        read_extract(spark, data_dir, "cliente")
    ).select("numrun", "credito", standing().alias("standing"), join_key)
    return join_parent(
        customers, billing, "typed_id", "left", spread_by=["numrun"]
    ).select(
        "numrun",
        "standing",
        null_to_zero("invoices").alias("invoices"),
        null_to_zero("billed").alias("billed"),
        (null_to_zero("billed") > col("credito")).alias("above_credit"),
    )


def income_brackets(
    spark: SparkSession,
    data_dir: str,
    *,
    lowest: Number = LOWEST_INCOME,
    highest: Number = HIGHEST_INCOME,
) -> DataFrame:
    """Assign income brackets to customers with a mobile number and an income in the given range."""
    in_range = col("renta").between(exact(lowest, "lowest"), exact(highest, "highest"))
    return (
        read_extract(spark, data_dir, "cliente")
        .filter(in_range & col("celular").isNotNull())
        .withColumn(
            "full_name", concat_null_as_empty(" ", "nombre", "appaterno", "apmaterno")
        )
        .orderBy("full_name", "numrun")
        .select(
            "numrun",
            format_grouped_rut("numrun", "dvrun").alias("rut"),
            "full_name",
            "celular",
            "renta",
            concat_null_as_empty(
                " ", lit("TRAMO"), bracket_number("renta", INCOME_LIMITS)
            ).alias("bracket"),
        )
    )


def recent_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employed accountants and salespeople who enrolled after the overall mean year."""
    codes = CodeLists.read(spark, data_dir)
    customers = read_extract(spark, data_dir, "cliente")
    enrolment_year = year("fecha_inscripcion")
    mean_year = customers.agg(rounded_mean(enrolment_year)).scalar()

    enrolments = customers.filter(enrolment_year > mean_year)
    enrolments = codes.attach(
        enrolments,
        "tipo_cliente",
        "cod_tipo_cliente",
        label="customer_type",
        shown=upper,
    )
    enrolments = codes.attach(
        enrolments,
        "profesion_oficio",
        "cod_prof_ofic",
        label="occupation",
        shown=capitalised,
    )
    return (
        enrolments.filter(col("customer_type") == EMPLOYED)
        .filter(upper("occupation").isin(*ENROLMENT_OCCUPATIONS))
        .orderBy("numrun")
        .select(
            "numrun",
            format_padded_rut("numrun", "dvrun").alias("rut"),
            capitalised(concat_null_as_empty(" ", "nombre", "appaterno")).alias("name"),
            "occupation",
            "customer_type",
            format_year("fecha_inscripcion").alias("enrol_year"),
            lpad(mean_year.cast("string"), 5, " ").alias("mean_year"),
        )
    )
