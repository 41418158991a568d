"""Library fines, computed incrementally as returns arrive."""

from pyspark.sql import DataFrame, SparkSession

from pesoledger.reports.fines import compute_late_fines
from pesoledger.sources.extracts import stream_extract
from pesoledger.sources.schemas import INT, LONG, make_schema
from pesoledger.sources.tables import Batch
from pesoledger.sources.warehouse import Warehouse
from pesoledger.streaming.batches import process_available_batches

FINES_SCHEMA = make_schema(
    prestamoid=LONG, alumnoid=LONG, carreraid=INT, days_late=LONG, net_fine=LONG
)


def stream_late_fines(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Compute fines for students' late returns and append them to the fines table exactly once."""
    table = (warehouse or Warehouse.scratch(spark)).table("fines").create(FINES_SCHEMA)

    def append_fines(loans: DataFrame, batch: Batch) -> None:
        fines = compute_late_fines(loans, data_dir, known_books=False)
        table.append(fines.select(*FINES_SCHEMA.names), batch)

    returns = stream_extract(spark, data_dir, "prestamo", files_per_batch)
    process_available_batches(
        returns.drop("libroid", "fecha_inicio"), table, append_fines
    )
    return table.read()
