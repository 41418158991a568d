"""Generate surrogate keys for engagements, which have no key in the source data."""

from pyspark.sql import DataFrame, SparkSession

from pesoledger.operators.numbering import add_row_numbers
from pesoledger.operators.sorting import ascending
from pesoledger.sources.extracts import read_extract
from pesoledger.sources.warehouse import Warehouse

KEY_ORDER = (
    "fin_asesoria",
    "id_profesional",
    "cod_empresa",
    "honorario",
    "fecha_registro",
)


def engagement_surrogate_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = 1000,
    warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the engagements with deterministic, consecutive IDs beginning at ``start``.

    The sort order includes every column, so only exact duplicates tie, and their relative order
    does not affect the result.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    engagements_df = read_extract(spark, data_dir, "asesoria")
    sort_cols = [ascending(column) for column in KEY_ORDER]
    numbered_df = add_row_numbers(engagements_df, sort_cols, "engagement_id", start)
    return warehouse.rebuild(
        "engagements", numbered_df.select("engagement_id", *engagements_df.columns)
    )
