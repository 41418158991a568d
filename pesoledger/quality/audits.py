"""Audits for rows that the reports' joins would silently drop or duplicate."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from pesoledger.functions.dates import (
    REPORT_DATE,
    timestamp_ntz_lit,
    is_open_as_of,
    elapsed_years,
)
from pesoledger.functions.lists import count_non_null
from pesoledger.functions.money import null_to_zero, sum_or_zero
from pesoledger.operators.bands import BandLookup
from pesoledger.operators.codes import CodeLists
from pesoledger.operators.stacking import union_with_label
from pesoledger.reports.bonuses import get_tenure_bands
from pesoledger.reports.fines import get_fine_bands
from pesoledger.reports.loans import days_late, is_returned_late
from pesoledger.reports.tickets import read_tickets_and_commissions
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.schemas import (
    CODED_COLUMNS,
    CODED_LIST_FIELDS,
    PRIMARY_KEYS,
    FOREIGN_KEYS,
)
from pesoledger.sources.warehouse import Warehouse


def reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows and unreferenced parents for each foreign key between large tables."""
    findings = {}
    for table, column, parent_table in FOREIGN_KEYS:
        child_df = read_extract(spark, data_dir, table).select(column)
        parent_df = read_extract(spark, data_dir, parent_table).select(
            *PRIMARY_KEYS[parent_table]
        )
        findings[f"{table}.{column}"] = compute_referential_integrity_counts(
            child_df, parent_df
        )
    return union_with_label("link", findings)


def code_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with null or unknown codes, and unused code list entries, per coded column.

    Reports that look up the code's label drop such rows. Each array element counts as a row.
    """
    codes = CodeLists.read(spark, data_dir)
    findings = {}
    for table, coded_columns in CODED_COLUMNS.items():
        df = read_extract(spark, data_dir, table)
        for column, list_name in coded_columns.items():
            valid_codes = codes.entries(list_name).select("codigo")
            findings[f"{table}.{column}"] = compute_referential_integrity_counts(
                df.select(column), valid_codes
            )
    for table, column, field, list_name in CODED_LIST_FIELDS:
        elements = read_extract(spark, data_dir, table).select(
            explode(f"{column}.{field}")
        )
        valid_codes = codes.entries(list_name).select("codigo")
        findings[f"{table}.{column}[].{field}"] = compute_referential_integrity_counts(
            elements, valid_codes
        )
    return union_with_label("link", findings).withColumnRenamed(
        "childless_parents", "unused_entries"
    )


def compute_referential_integrity_counts(
    child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Return one row of integrity counts for a foreign key and the parent key it references.

    Both sides are unioned and counted per key in one aggregation, avoiding join skew on hot keys.
    """
    child_keys = child_df.toDF("key").withColumn("is_child", lit(True))
    parent_keys = parent_df.toDF("key").withColumn("is_child", lit(False))
    counts_by_key = (
        child_keys.unionByName(parent_keys)
        .groupBy("key")
        .agg(
            count_if("is_child").alias("children"),
            count_if(~col("is_child")).alias("parents"),
        )
    )
    key, child_count = col("key"), col("children")
    is_orphan = key.isNotNull() & (col("parents") == 0)
    return counts_by_key.agg(
        sum_or_zero(child_count).alias("row_count"),
        sum_or_zero(when(key.isNull(), child_count)).alias("null_rows"),
        sum_or_zero(when(is_orphan, child_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        sum_or_zero(when(child_count == 0, col("parents"))).alias("childless_parents"),
    )


def band_coverage_audit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Find observed tenure and days-late values that match no rate band or multiple bands."""
    codes = CodeLists.read(spark, data_dir)
    workers = read_extract(spark, data_dir, "trabajador").filter(
        col("fecing").isNotNull()
    )
    late_loans = read_extract(spark, data_dir, "prestamo").filter(is_returned_late())
    tenure_bands = get_tenure_bands(codes)
    fine_bands = get_fine_bands(codes)
    return union_with_label(
        "tariff",
        {
            tenure_bands.name: find_band_coverage_errors(
                workers, elapsed_years("fecing", as_of), tenure_bands
            ),
            fine_bands.name: find_band_coverage_errors(
                late_loans, days_late(), fine_bands
            ),
        },
    )


def find_band_coverage_errors(
    df: DataFrame, measure: Column, band_lookup: BandLookup
) -> DataFrame:
    """Return the values of ``measure`` that do not match exactly one band, with row counts."""
    value_counts = df.groupBy(measure.cast("long").alias("measure")).agg(
        count("*").alias("affected_rows")
    )
    band_count = col("bands")
    return (
        band_lookup.join(value_counts, "measure", value="value", how="left")
        .groupBy("measure")
        .agg(
            count("band").alias("bands"), F.max("affected_rows").alias("affected_rows")
        )
        .filter(band_count != 1)
        .withColumn("problem", when(band_count == 0, "gap").otherwise("overlap"))
    )


def commission_reconciliation(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find tickets with zero or multiple commissions, and commissions with no matching ticket.

    Multiple commissions are ``repeated`` if their amounts are identical and ``split`` otherwise.
    No shuffle is needed when the warehouse has up-to-date bucketed copies.
    """
    tickets, commissions = read_tickets_and_commissions(spark, data_dir, warehouse)
    amount = col("valor_comision")
    all_amounts_equal = (count(amount) == 0) | (
        (count(amount) == count("*")) & (F.min(amount) == F.max(amount))
    )
    commissions_by_ticket = commissions.groupBy("nro_ticket").agg(
        count("*").alias("bookings"),
        F.sum(amount).alias("commission"),
        all_amounts_equal.alias("all_alike"),
    )
    commission_count = null_to_zero("bookings")
    finding = (
        when(col("is_sold").isNull(), "no_ticket")
        .when(commission_count == 0, "no_commission")
        .when(
            commission_count > 1, when(col("all_alike"), "repeated").otherwise("split")
        )
    )
    return (
        tickets.withColumn("is_sold", lit(True))
        .join(commissions_by_ticket, "nro_ticket", "full")
        .select(
            "nro_ticket",
            "numrut_t",
            "monto_ticket",
            commission_count.alias("commission_rows"),
            "commission",
            finding.alias("finding"),
        )
        .filter(col("finding").isNotNull())
    )


def marital_history_audit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Find workers without exactly one current marital status; their benefits are misreported."""
    open_entries = F.filter(
        "est_civil", lambda entry: is_open_as_of(entry["fecter_estcivil"], as_of)
    )
    past_end_dates = F.filter(
        "est_civil.fecter_estcivil", lambda end: end <= timestamp_ntz_lit(as_of)
    )
    return (
        read_extract(spark, data_dir, "trabajador")
        .withColumn("statuses", open_entries["id_estcivil_est"])
        .select(
            "numrut",
            count_non_null("statuses").alias("current_entries"),
            count_non_null(array_distinct("statuses")).alias("current_statuses"),
            array_max(past_end_dates).alias("last_ended"),
        )
        .filter(col("current_entries") != 1)
    )
