"""Catalog registration of the source extracts under their qualified names and aliases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from pesoledger.functions.money import sum_or_zero
from pesoledger.operators.stacking import union_with_label
from pesoledger.operators.tally import compute_partial_counts
from pesoledger.plans.overlapping import run_concurrently
from pesoledger.reports.library_names import (
    LIBRARY_RELATIONS,
    publish_relations,
    relation_alias,
)
from pesoledger.sources.catalog import quoted
from pesoledger.sources.names import publish_private, create_reader_session
from pesoledger.sources.schemas import PRIMARY_KEYS, SCHEMAS
from pesoledger.sources.warehouse import Warehouse


def source_tables_load(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register every extract with its declared schema, and count its rows and key violations.

    A file with a missing column or a type mismatch fails the job. No data is copied.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def register_and_count(table: str) -> DataFrame:
        df = spark.table(
            quoted(warehouse.register_extract(data_dir, table, exact_types=True))
        )
        return key_counts(df, PRIMARY_KEYS.get(table, df.columns))

    return union_with_label(
        "table_name", run_concurrently(spark, register_and_count, SCHEMAS)
    )


def key_counts(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Count all rows, duplicates beyond the first per key, and nulls in the first key column."""
    return compute_partial_counts(df, key_columns).agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(col("rows") - col("values")).alias("surplus_rows"),
        sum_or_zero(when(col("least").isNull(), col("rows"))).alias("null_first"),
    )


def publish_library_aliases(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create a private and a public alias for each library relation, and count rows per alias.

    Both aliases are named ``library_<relation>``. Public aliases are queried from a separate
    session, as their consumers would query them.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    for relation in LIBRARY_RELATIONS:
        warehouse.drop_names(relation_alias(relation))

    reader_session = create_reader_session(spark)
    row_count = count("*").alias("row_count")
    counts = {}
    for relation, public_name in publish_relations(warehouse, data_dir).items():
        publish_private(spark, relation_alias(relation), warehouse.qualified(relation))
        counts[relation] = union_with_label(
            "visibility",
            {
                "private": spark.table(relation_alias(relation)).agg(row_count),
                "public": reader_session.table(quoted(public_name)).agg(row_count),
            },
        )
    return union_with_label("relation", counts)
