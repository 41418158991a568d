"""Staff reports: rosters, mean salaries and pay statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pesoledger.functions.formats import (
    DOT_THOUSANDS,
    format_currency,
    format_thousands,
    parse_number,
)
from pesoledger.functions.money import (
    Number,
    exact,
    null_to_zero,
    percent_of,
    rounded_mean,
    round_to_long,
)
from pesoledger.functions.rut import format_padded_rut, format_rut
from pesoledger.functions.text import capitalised, concat_null_as_empty
from pesoledger.operators.codes import CodeLists
from pesoledger.operators.numbering import add_row_numbers
from pesoledger.operators.sorting import ascending, descending
from pesoledger.sources.catalog import quoted
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.warehouse import Warehouse

MINIMUM_MEAN_SALARY = 900_000


def worker_roster(
    spark: SparkSession,
    data_dir: str,
    *,
    lowest: Number = 650_000,
    highest: Number = 3_000_000,
) -> DataFrame:
    """List workers within the salary range, sorted by city descending and then by salary."""
    codes = CodeLists.read(spark, data_dir)
    workers = read_extract(spark, data_dir, "trabajador").filter(
        col("sueldo_base").between(exact(lowest, "lowest"), exact(highest, "highest"))
    )
    workers = codes.attach(
        workers, "tipo_trabajador", "id_categoria_t", label="category"
    )
    workers = codes.attach(
        workers, "comuna_ciudad", "id_ciudad", label="city", shown=capitalised
    )
    return workers.orderBy(descending("city"), "sueldo_base", "numrut").select(
        "numrut",
        format_padded_rut("numrut", "dvrut").alias("rut"),
        capitalised(
            concat_null_as_empty(" ", "nombre", "appaterno", "apmaterno")
        ).alias("full_name"),
        "category",
        "city",
        format_currency("sueldo_base", digits=7).alias("salary"),
    )


def branch_salary(
    spark: SparkSession, data_dir: str, *, minimum: Number = MINIMUM_MEAN_SALARY
) -> DataFrame:
    """Compute mean salary by staff category and branch, keeping means of at least ``minimum``.

    Rows are grouped by label and sorted by the formatted mean in descending lexicographic order,
    so ``900,000`` comes before ``1,200,000``.
    """
    codes = CodeLists.read(spark, data_dir)
    workers = read_extract(spark, data_dir, "trabajador")
    workers = codes.attach(
        workers, "tipo_trabajador", "id_categoria_t", label="category"
    )
    workers = codes.attach(workers, "sucursal", "id_sucursal", label="branch")
    return (
        workers.groupBy("category", "branch")
        .agg(rounded_mean("sueldo_base").alias("mean_salary"))
        .filter(col("mean_salary") >= exact(minimum, "minimum"))
        .withColumn("mean_text", format_thousands("mean_salary", digits=11))
        .orderBy(descending("mean_text"), ascending("category"), ascending("branch"))
    )


def salary_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank workers by formatted salary, both lexicographically and by its parsed numeric value.

    Differing ranks show where sorting a report on the formatted amount would be misleading.
    """
    salaries = (
        read_extract(spark, data_dir, "trabajador")
        .select(
            "numrut",
            format_thousands("sueldo_base", separators=DOT_THOUSANDS).alias(
                "salary_text"
            ),
        )
        .withColumn("parsed", parse_number("salary_text", DOT_THOUSANDS).cast("long"))
    )
    text_ranked = add_row_numbers(
        salaries, [descending("salary_text"), ascending("numrut")], "text_place"
    )
    return add_row_numbers(
        text_ranked, [descending("parsed"), ascending("numrut")], "number_place"
    )


def pay_statement(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write each professional's pay statement, including commission and a salary-tiered fee.

    The output table is in a different namespace from its inputs, which are read only through
    their public aliases.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    workers, catalog = (
        spark.table(
            quoted(warehouse.publish(table, warehouse.guarded_extract(data_dir, table)))
        )
        for table in ("trabajador", "catalogo")
    )
    return warehouse.rebuild(
        "pay_statement", build_pay_statements(workers, CodeLists(catalog))
    )


def build_pay_statements(workers: DataFrame, codes: CodeLists) -> DataFrame:
    """Build a pay statement for each worker with a known profession and health insurer."""
    salary = col("sueldo_base")
    # Tier bounds are whole pesos; a salary outside both tiers falls through to the top rate.
    fee_percent = (
        when(salary <= 500_000, 5)
        .when(salary.between(500_001, 900_000), 8)
        .otherwise(12)
    )
    workers = codes.attach(workers, "profesion", "cod_profesion", label="profession")
    workers = codes.attach(workers, "isapre", "cod_isapre", label="insurer")
    return workers.select(
        "numrut",
        format_rut("numrut", "dvrut").alias("rut"),
        concat_null_as_empty(" ", "nombre", "appaterno").alias("name"),
        "profession",
        "insurer",
        "sueldo_base",
        percent_of(salary, null_to_zero("comision"))
        .cast("decimal(38,6)")
        .alias("commission"),
        round_to_long(percent_of(salary, fee_percent)).alias("fee"),
    )
