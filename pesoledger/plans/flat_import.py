"""Denormalise flat parent and child tables into the nested tables used by the reports.

A relational source stores cards, marital statuses, dependants and book copies in separate tables.
The reports read them as array columns on the customer, worker or book, which avoids a join.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, size
from pyspark.sql.types import StructField, StructType

from pesoledger.operators.nesting import ChildRelation, count_distinct_sorted
from pesoledger.operators.stacking import union_with_label
from pesoledger.plans.overlapping import run_concurrently
from pesoledger.sources.conformity import DeclaredSchema
from pesoledger.sources.extracts import read_declared
from pesoledger.sources.schemas import PRIMARY_KEYS, SCHEMAS
from pesoledger.sources.warehouse import Warehouse

# Each array is stored in one row, which must fit in task memory. This many cards take about 50 MB.
MAX_CHILDREN = 1_000_000


class ChildTable(NamedTuple):
    """Maps a child table to a parent's array. For scalar arrays, ``value`` is the source column."""

    parent: str
    list_name: str
    value: str | None = None

    @property
    def key(self) -> str:
        return PRIMARY_KEYS[self.parent][0]

    @property
    def schema(self) -> StructType:
        element_type = SCHEMAS[self.parent][self.list_name].dataType.elementType
        fields = (
            [StructField(self.value, element_type)]
            if self.value
            else element_type.fields
        )
        return StructType([SCHEMAS[self.parent][self.key], *fields])


CHILD_TABLES = {
    "tarjeta_cliente": ChildTable("cliente", "tarjetas"),
    "est_civil": ChildTable("trabajador", "est_civil"),
    "asignacion_familiar": ChildTable(
        "trabajador", "asignacion_familiar", "numrut_carga"
    ),
    "ejemplar": ChildTable("libro", "ejemplares", "ejemplarid"),
}
PARENTS = tuple(dict.fromkeys(child.parent for child in CHILD_TABLES.values()))

FLAT_SCHEMAS = {
    parent: StructType(
        [field for field in SCHEMAS[parent] if field.dataType.typeName() != "array"]
    )
    for parent in PARENTS
} | {name: child.schema for name, child in CHILD_TABLES.items()}


def quarantine_table_name(child_table: str) -> str:
    return f"quarantine/{child_table}"


def import_flat_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    max_children: int = MAX_CHILDREN,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Nest seven flat extracts into customers, staff and books, and return child counts per parent.

    The three tables are named after their extracts, so reports can read them through
    ``catalog:<namespace>``. Orphaned child rows are written unchanged to
    ``quarantine_<child table>``. Each run overwrites all outputs, staging every write before
    committing any. It raises an error naming the table if a parent key is null or duplicated, or
    if a parent has more than ``max_children`` rows in one array.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    flat_dfs = {
        name: read_declared(spark, data_dir, DeclaredSchema(name, schema))
        for name, schema in FLAT_SCHEMAS.items()
    }
    relations = {
        name: ChildRelation(flat_dfs[name], flat_dfs[child.parent], child.key)
        for name, child in CHILD_TABLES.items()
    }
    _check_keys(flat_dfs, relations, max_children)

    results = {parent: flat_dfs[parent] for parent in PARENTS}
    for name, child in CHILD_TABLES.items():
        results[child.parent] = relations[name].nested_in(
            results[child.parent], child.list_name
        )
        results[quarantine_table_name(name)] = relations[name].orphans()
    results |= {parent: results[parent].to(SCHEMAS[parent]) for parent in PARENTS}

    tables = {name: warehouse.table(name) for name in results}
    staged_writes = run_concurrently(
        spark, lambda name: tables[name].draft_replace(results[name]), results
    )
    for name, staged_write in staged_writes.items():
        tables[name].commit(staged_write)
    return import_counts(warehouse)


def import_counts(warehouse: Warehouse) -> DataFrame:
    """Count total and distinct children, imported or quarantined, per child table and parent."""
    counts = {}
    for name, child in CHILD_TABLES.items():
        imported_df = warehouse.read(child.parent).select(
            col(child.key).alias("parent_id"),
            size(child.list_name).cast("long").alias("children"),
            count_distinct_sorted(child.list_name).alias("distinct_children"),
        )
        quarantined_df = (
            warehouse.read(quarantine_table_name(name))
            .groupBy(*child.schema.names)
            .count()
            .groupBy(col(child.key).alias("parent_id"))
            .agg(
                F.sum("count").alias("children"), count("*").alias("distinct_children")
            )
        )
        counts[name] = union_with_label(
            "outcome", {"imported": imported_df, "quarantined": quarantined_df}
        )
    return union_with_label("child_table", counts).select(
        "child_table", "parent_id", "outcome", "children", "distinct_children"
    )


def _check_keys(
    flat_dfs: dict[str, DataFrame],
    relations: dict[str, ChildRelation],
    max_children: int,
) -> None:
    error_dfs = []
    for parent in PARENTS:
        key = PRIMARY_KEYS[parent][0]
        invalid_keys_df = (
            flat_dfs[parent]
            .groupBy(key)
            .count()
            .filter(col(key).isNull() | (col("count") > 1))
        )
        error_template = f"{parent} has %d rows with the key {key} = %s"
        error_dfs.append(
            invalid_keys_df.select(format_string(error_template, "count", key))
        )
    for name, relation in relations.items():
        oversized_df = relation.sizes().filter(col("count") > max_children)
        error_template = (
            f"{name} has %d rows for {relation.key} = %s, more than max_children"
        )
        error_dfs.append(
            oversized_df.select(format_string(error_template, "count", relation.key))
        )
    if (
        error_message := reduce(DataFrame.union, error_dfs)
        .toDF("fault")
        .agg(F.min("fault"))
        .first()[0]
    ):
        raise ValueError(error_message)
