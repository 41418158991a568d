"""Load the detail table of each worker's ticket and tenure bonuses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from pesoledger.functions.dates import REPORT_DATE, elapsed_years
from pesoledger.functions.formats import format_thousands, parse_number, format_integer
from pesoledger.functions.money import percent_of
from pesoledger.functions.rut import format_rut
from pesoledger.functions.text import concat_null_as_empty, text_or_default
from pesoledger.operators.codes import CodeLists
from pesoledger.operators.sorting import descending
from pesoledger.reports.bonuses import (
    EDUCATION_VIEW,
    publish_education_raises,
    get_tenure_bands,
)
from pesoledger.reports.tickets import ticket_bonus, top_ticket
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.schemas import INT, LONG, TEXT, make_schema
from pesoledger.sources.scratch import materialise
from pesoledger.sources.tables import StagedWrite, StoredTable
from pesoledger.sources.warehouse import Warehouse

BONUS_TABLE = "bonus_detail"
BONUS_SCHEMA = make_schema(
    num=LONG,
    numrut=LONG,
    band=INT,
    rut=TEXT,
    name=TEXT,
    salary=TEXT,
    ticket=TEXT,
    address=TEXT,
    health=TEXT,
    amount=TEXT,
    bonus=TEXT,
    with_bonus=TEXT,
    with_tenure=TEXT,
)

# Workers are eligible below this age if their pension or health deduction exceeds this percentage.
AGE_LIMIT = 50
DEDUCTION_THRESHOLD = 4

NO_TICKET = "No hay info"


def get_top_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's ``top`` ticket, keyed by ``numrut``."""
    tickets_df = read_extract(spark, data_dir, "tickets_concierto")
    return tickets_df.groupBy(col("numrut_t").alias("numrut")).agg(
        top_ticket().alias("top")
    )


def bonus_details(
    workers_df: DataFrame, best: DataFrame, codes: CodeLists, as_of: datetime
) -> DataFrame:
    """Return one row per eligible worker and tenure band, with the salary after each bonus.

    Workers matching no tenure band are dropped; those in overlapping bands get one row per band.
    """
    candidates_df = workers_df.filter(elapsed_years("fecnac", as_of) < AGE_LIMIT)
    candidates_df = codes.attach(
        candidates_df, "comuna_ciudad", "id_ciudad", label="city"
    )
    candidates_df = codes.attach(
        candidates_df, "afp", "cod_afp", label="fund", value="pension_pct"
    )
    candidates_df = codes.attach(
        candidates_df, "isapre", "cod_isapre", label="insurer", value="health_pct"
    )
    eligible_df = candidates_df.filter(
        greatest("pension_pct", "health_pct") > DEDUCTION_THRESHOLD
    )
    banded_df = get_tenure_bands(codes).join(
        eligible_df.withColumn("tenure", elapsed_years("fecing", as_of)),
        "tenure",
        value="tenure_pct",
    )
    salary = col("sueldo_base")
    bonus = ticket_bonus("top.monto_ticket")
    return banded_df.join(best, "numrut", "left").select(
        "numrut",
        "band",
        format_rut("numrut", "dvrut").alias("rut"),
        concat_null_as_empty(" ", "nombre", "appaterno", "apmaterno").alias("name"),
        format_thousands(salary, digits=7).alias("salary"),
        text_or_default("top.nro_ticket", NO_TICKET).alias("ticket"),
        concat_null_as_empty(", ", "direccion", "city").alias("address"),
        concat_null_as_empty(" / ", "fund", "insurer").alias("health"),
        text_or_default(format_integer("top.monto_ticket"), NO_TICKET).alias("amount"),
        format_integer(bonus).alias("bonus"),
        format_integer(salary + bonus).alias("with_bonus"),
        format_integer(salary + percent_of(salary, "tenure_pct")).alias("with_tenure"),
    )


def get_or_create_bonus_table(warehouse: Warehouse) -> StoredTable:
    """Return the bonus table, creating an empty one if it does not exist."""
    return warehouse.table(BONUS_TABLE).create(BONUS_SCHEMA)


def stage_reload(
    table: StoredTable, data_dir: str, as_of: datetime, best: DataFrame
) -> StagedWrite:
    """Stage a full reload of the table, continuing the row number sequence from previous loads."""
    workers_df = read_extract(table.spark, data_dir, "trabajador")
    details_df = bonus_details(
        workers_df, best, CodeLists.read(table.spark, data_dir), as_of
    )
    return table.draft_insert(details_df, truncate=True, number_into="num")


def bonus_load(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Truncate and reload the bonus table in one commit, and return it with highest pay first."""
    table = get_or_create_bonus_table(warehouse or Warehouse.scratch(spark))
    table.commit(stage_reload(table, data_dir, as_of, get_top_tickets(spark, data_dir)))
    return table.read().orderBy(
        descending(parse_number("with_bonus")), "name", "numrut", "band"
    )


def run_payroll(
    warehouse: Warehouse,
    data_dir: str,
    as_of: datetime,
    commit: bool = True,
    best: DataFrame | None = None,
) -> None:
    """Drop the last run's catalog entries, reload the bonus table and republish education raises.

    With ``commit=False``, the run stops after staging the new rows and leaves the table unchanged.
    ``best`` is an optional precomputed result of ``get_top_tickets``.
    """
    warehouse.drop_names(EDUCATION_VIEW)
    warehouse.drop_view(EDUCATION_VIEW)
    table = get_or_create_bonus_table(warehouse)
    best = get_top_tickets(warehouse.spark, data_dir) if best is None else best
    staged_write = stage_reload(table, data_dir, as_of, best)
    if commit:
        table.commit(staged_write)
        publish_education_raises(warehouse, data_dir)


def bonus_reload_rerun(
    spark: SparkSession,
    data_dir: str,
    *,
    earlier_as_of: datetime = datetime(2024, 6, 15),
    as_of: datetime = REPORT_DATE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Simulate recovery: run payroll over last year's bonus table, abort before commit, and rerun.

    If the bonus table has no data yet, it is seeded as of ``earlier_as_of``. Returns the final
    table with ``earlier_max``, the previous highest row number, which all new row numbers exceed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    # Top tickets do not depend on the date, so scan the largest table once for all three loads.
    top_tickets_df = materialise(get_top_tickets(spark, data_dir))
    previous_table = get_or_create_bonus_table(warehouse)
    if not previous_table.locations:
        previous_table.commit(
            stage_reload(previous_table, data_dir, earlier_as_of, top_tickets_df)
        )
    earlier_max = (
        lit(previous_table.version.last_row_number).cast("long").alias("earlier_max")
    )

    run_payroll(warehouse, data_dir, as_of, commit=False, best=top_tickets_df)
    run_payroll(warehouse, data_dir, as_of, best=top_tickets_df)
    return (
        get_or_create_bonus_table(warehouse)
        .read()
        .select("num", "numrut", "band", "with_bonus", earlier_max)
    )
