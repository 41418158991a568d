"""Library fine reports. Each fine is a flat amount per days-late band, less a programme discount."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, year

from pesoledger.functions.dates import (
    REPORT_DATE,
    elapsed_days,
    timestamp_ntz_lit,
    is_open_as_of,
)
from pesoledger.functions.money import sum_or_zero, round_to_long
from pesoledger.operators.bands import BandLookup
from pesoledger.operators.codes import CodeLists
from pesoledger.operators.sorting import descending
from pesoledger.reports.fines_view import (
    CODE_LISTS,
    LOOKUP_RELATIONS,
    build_fines_query,
    publish_fines,
)
from pesoledger.reports.library_names import (
    publish_for_period,
    publish_relations,
    relation_alias,
)
from pesoledger.reports.loans import library_year
from pesoledger.reports.lookups import LOANS_TABLE, store_loans_by_due_date
from pesoledger.sources.catalog import quoted
from pesoledger.sources.extracts import read_extract, read_period
from pesoledger.sources.names import create_cost_based_session
from pesoledger.sources.warehouse import Warehouse


def get_fine_bands(codes: CodeLists) -> BandLookup:
    """Return the band lookup that maps days late to a flat fine."""
    return codes.tariff("valor_multa_prestamo", upper_included=False)


def compute_late_fines(
    loans: DataFrame, data_dir: str, known_books: bool = True
) -> DataFrame:
    """Run the fines query against the given loans, selecting IDs instead of names.

    If ``known_books`` is False, loans are included even if their book is not in the extract.
    """
    spark = loans.sparkSession
    codes = CodeLists.read(spark, data_dir)
    relations = {name: codes.entries(name) for name in CODE_LISTS}
    relations |= {"prestamo": loans, "alumno": read_extract(spark, data_dir, "cliente")}
    if known_books:
        relations["libro"] = read_extract(spark, data_dir, "libro")
    columns = "prestamoid, alumnoid, carreraid, programme, fecha_termino, days_late"
    return spark.sql(build_fines_query(relations, columns), **relations)


def late_fines(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the fines view for loans due two years ago and read it sorted by loan ID."""
    warehouse = warehouse or Warehouse.scratch(spark)
    due_period = library_year(as_of)
    aliases = publish_for_period(
        warehouse, data_dir, LOOKUP_RELATIONS, "fecha_termino", due_period
    )
    view_name = publish_fines(warehouse, aliases, due_period)
    return spark.table(quoted(view_name)).orderBy("prestamoid")


def payable_fines(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the fines view and read fines with a positive net amount in a separate session.

    The view reads a copy of the loans organised by due date, so each query scans a single year.
    The reader session uses that table's statistics for cost-based optimisation. The view reflects
    the new data whenever the table is rewritten.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    store_loans_by_due_date(warehouse, data_dir)
    warehouse.analyse(LOANS_TABLE)
    loans_alias = warehouse.publish(
        relation_alias(LOANS_TABLE), warehouse.qualified(LOANS_TABLE)
    )
    aliases = publish_relations(warehouse, data_dir, LOOKUP_RELATIONS) | {
        "prestamo": loans_alias
    }
    view_name = publish_fines(warehouse, aliases, library_year(as_of))
    fines = create_cost_based_session(spark).table(quoted(view_name))
    return fines.filter(col("net_fine") > 0).drop("title", "student")


def student_fine_statements(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Return each student's total fines on loans due two years ago, largest total first.

    Payable fines are aggregated per student so that each receives a single notice.
    """
    due_loans = read_period(
        spark, data_dir, "prestamo", "fecha_termino", library_year(as_of)
    )
    return (
        compute_late_fines(due_loans, data_dir)
        .filter(col("net_fine") > 0)
        .groupBy("alumnoid", "programme")
        .agg(
            count("*").alias("fined_loans"),
            F.max("days_late").alias("longest_delay"),
            F.sum("net_fine").alias("owed"),
        )
        .orderBy(descending("owed"), "alumnoid")
    )


def fines_by_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate late returns, gross fines and net fines by due year and study programme."""
    fines = compute_late_fines(read_extract(spark, data_dir, "prestamo"), data_dir)
    return fines.groupBy(year("fecha_termino").alias("due_year"), "carreraid").agg(
        count("*").alias("late_loans"),
        count_if(col("fine").isNull()).alias("unpriced"),
        count_distinct("alumnoid").alias("students"),
        sum_or_zero("fine").alias("fines"),
        sum_or_zero("net_fine").alias("net_fines"),
    )


def overdue_loans(
    spark: SparkSession, data_dir: str, *, at: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Return loans that were unreturned and overdue as of ``at``, with their accrued fines."""
    overdue = (
        read_extract(spark, data_dir, "prestamo")
        .filter(
            (col("fecha_termino") < timestamp_ntz_lit(at))
            & is_open_as_of("fecha_entrega", at)
        )
        .select(
            "prestamoid",
            "libroid",
            "alumnoid",
            elapsed_days("fecha_termino", timestamp_ntz_lit(at)).alias("days_overdue"),
        )
    )
    bands = get_fine_bands(CodeLists.read(spark, data_dir))
    return bands.lookup(overdue, "days_overdue", value="fine").withColumn(
        "fine", round_to_long("fine")
    )
