"""Payroll bonus and cost reports for health insurance, tenure, education and ticket sales."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    inline,
    when,
    year,
)

from pesoledger.functions.dates import (
    REPORT_DATE,
    truncate_to_day,
    timestamp_ntz_lit,
    is_open_as_of,
    elapsed_years,
)
from pesoledger.functions.formats import (
    format_thousands_sql,
    format_padded,
    parse_number,
)
from pesoledger.functions.lists import count_non_null
from pesoledger.functions.money import percent_of, sum_or_zero, round_to_long
from pesoledger.functions.rut import format_padded_rut
from pesoledger.functions.text import capitalised, concat_null_as_empty
from pesoledger.operators.bands import BandLookup
from pesoledger.operators.codes import CodeLists
from pesoledger.operators.sorting import ascending
from pesoledger.reports.tickets import CASHIER, ticket_bonus
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.names import publish_private
from pesoledger.sources.warehouse import Warehouse

PUBLIC_INSURER = "FONASA"
EDUCATION_VIEW = "education_raise"


def health_bonus(insurer_col: str) -> Column:
    """Return 1% of base salary for members of the public health insurer, otherwise 0."""
    return when(
        col(insurer_col) == PUBLIC_INSURER, percent_of("sueldo_base", 1)
    ).otherwise(0)


def tenure_bonus(tenure: Column) -> Column:
    """Return 10% of base salary for up to ten years of service, otherwise 15%."""
    return percent_of("sueldo_base", when(tenure <= 10, 10).otherwise(15))


def get_tenure_bands(codes: CodeLists) -> BandLookup:
    """Return the band lookup that maps years of service to a salary percentage."""
    return codes.tariff("bono_antiguedad", upper_included=True)


def worker_benefits(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Return tenure, dependants, health and tenure bonuses per worker and current marital status.

    Workers with no current status are excluded, and a duplicate status record doubles the
    dependant count. The marital history audit reports both cases.
    """
    # Range-partition by worker ID so the aggregation and the final sort share one shuffle.
    workers = read_extract(spark, data_dir, "trabajador").repartitionByRange("numrut")
    benefits = benefit_rows(workers, CodeLists.read(spark, data_dir), as_of)
    return benefits.orderBy("numrut", ascending("status"), ascending("status_end"))


def benefit_rows(workers: DataFrame, codes: CodeLists, as_of: datetime) -> DataFrame:
    """Compute the unsorted rows of ``worker_benefits``."""
    workers = codes.attach(workers, "isapre", "cod_isapre", label="insurer")
    workers = codes.attach(workers, "afp", "cod_afp", label="fund")
    cols = [
        "numrut",
        "dvrut",
        "nombre",
        "appaterno",
        "fecing",
        "sueldo_base",
        "insurer",
        "fund",
    ]
    current_statuses = (
        workers.select(
            *cols, "est_civil", count_non_null("asignacion_familiar").alias("family")
        )
        .select(*cols, "family", inline("est_civil"))
        .filter(is_open_as_of("fecter_estcivil", as_of))
    )
    tenure = elapsed_years("fecing", as_of)
    return (
        codes.attach(
            current_statuses, "estado_civil", "id_estcivil_est", label="status"
        )
        .groupBy(*cols, "status", col("fecter_estcivil").alias("status_end"))
        .agg(F.sum("family").alias("dependants"))
        .select(
            "numrut",
            "status",
            "status_end",
            format_padded_rut("numrut", "dvrut").alias("rut"),
            capitalised(concat_null_as_empty(" ", "nombre", "appaterno")).alias("name"),
            year("fecing").alias("hire_year"),
            tenure.alias("tenure"),
            "dependants",
            "insurer",
            format_padded("sueldo_base", digits=7).alias("salary"),
            format_padded(health_bonus("insurer"), digits=4).alias("health_bonus"),
            format_padded(tenure_bonus(tenure), digits=7).alias("tenure_bonus"),
            "fund",
        )
    )


def education_raise(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the education raise view with a private alias and read it sorted by rate and name."""
    publish_education_raises(warehouse or Warehouse.scratch(spark), data_dir)
    return spark.table(EDUCATION_VIEW).orderBy(
        ascending(parse_number("rate")), "name", "numrut"
    )


def publish_education_raises(warehouse: Warehouse, data_dir: str) -> None:
    """Create or replace the education raise view and register its private alias."""
    view = warehouse.create_view(
        EDUCATION_VIEW,
        _build_education_query(CodeLists.read(warehouse.spark, data_dir)),
        workers=warehouse.guarded_extract(data_dir, "trabajador"),
        codes=warehouse.guarded_extract(data_dir, "catalogo"),
    )
    publish_private(warehouse.spark, EDUCATION_VIEW, view)


def education_raises(workers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Run the education raise query against the given workers and code lists."""
    query = _build_education_query(CodeLists(catalog))
    return workers.sparkSession.sql(query, workers=workers, codes=catalog)


def _build_education_query(codes: CodeLists) -> str:
    """Build the education raise SQL for cashiers and for workers with one or two dependants.

    The query fails at execution time if more than one category has the cashier description.
    """
    raise_sql = "sueldo_base * (valor * 0.01)"
    # Format the rate compactly: strip trailing decimal zeros here and the leading zero below.
    rate_sql = "trim(TRAILING '.' FROM trim(TRAILING '0' FROM string(valor + 0.0)))"
    return f"""
SELECT {codes.broadcast_hint("level")} numrut,
    array_join(array(string(numrut), dvrut), '-', '') AS rut,
    array_join(array(nombre, appaterno, apmaterno), ' ', '') AS name,
    descripcion AS education,
    concat_ws('', regexp_replace({rate_sql}, '^(-?)0[.]', '$1.'), '%') AS rate,
    {format_thousands_sql("sueldo_base", digits=7)} AS salary,
    {format_thousands_sql(raise_sql, digits=7)} AS raise_amount,
    {format_thousands_sql(f"sueldo_base + {raise_sql}", digits=7)} AS new_salary
FROM {{workers}}
JOIN {{codes}} AS level ON tabla = 'bono_escolar' AND codigo = id_escolaridad_t
WHERE array_size(asignacion_familiar) IN (1, 2) OR id_categoria_t = (
    SELECT codigo FROM {{codes}} WHERE tabla = 'tipo_trabajador' AND descripcion = '{CASHIER}')
"""


def payroll_cost_by_branch(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Compute salary and bonus costs per branch, applying all four bonus rules to every worker.

    Amounts are rounded per worker, as they would be paid. A missing code means no bonus.
    """
    codes = CodeLists.read(spark, data_dir)
    # A null amount ranks as the seller's top ticket and earns no bonus.
    has_no_nulls = count("monto_ticket") == count("*")
    top_tickets = (
        read_extract(spark, data_dir, "tickets_concierto")
        .groupBy(col("numrut_t").alias("numrut"))
        .agg(when(has_no_nulls, F.max("monto_ticket")).alias("top_amount"))
    )
    workers = read_extract(spark, data_dir, "trabajador").join(
        top_tickets, "numrut", "left"
    )
    workers = codes.attach(workers, "isapre", "cod_isapre", label="insurer", how="left")
    workers = codes.attach(
        workers, "bono_escolar", "id_escolaridad_t", value="percent", how="left"
    )
    costs = {
        "salaries": col("sueldo_base"),
        "health_bonus": health_bonus("insurer"),
        "tenure_bonus": tenure_bonus(elapsed_years("fecing", as_of)),
        "education_bonus": percent_of("sueldo_base", "percent"),
        "ticket_bonus": ticket_bonus("top_amount"),
    }
    return (
        workers.groupBy("id_sucursal")
        .agg(
            count("*").alias("workers"),
            *(
                sum_or_zero(round_to_long(amount)).alias(name)
                for name, amount in costs.items()
            ),
        )
        .withColumn("total_cost", sum(col(name) for name in costs))
    )


def tenure_bonus_projection(
    spark: SparkSession, data_dir: str, *, as_of: datetime = REPORT_DATE, years: int = 5
) -> DataFrame:
    """Project headcount and bonus cost per tenure band on ``as_of`` and its anniversaries.

    Current staff and salaries are held constant. Workers matching no band are grouped under null.
    """
    base_date = truncate_to_day(timestamp_ntz_lit(as_of))
    anniversaries = array(
        *(add_months(base_date, 12 * offset) for offset in range(years))
    )
    projection = (
        read_extract(spark, data_dir, "trabajador")
        .select("fecing", "sueldo_base", explode(anniversaries).alias("plan_day"))
        .withColumn("tenure", elapsed_years("fecing", col("plan_day")))
    )
    return (
        get_tenure_bands(CodeLists.read(spark, data_dir))
        .join(projection, "tenure", value="percent", how="left")
        .groupBy(year("plan_day").alias("plan_year"), "band")
        .agg(
            count("*").alias("workers"),
            sum_or_zero(round_to_long(percent_of("sueldo_base", "percent"))).alias(
                "bonus_cost"
            ),
        )
    )
