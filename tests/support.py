"""Test helpers for building small extracts and comparing results with DuckDB."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    StructType,
    TimestampNTZType,
)

from pesoledger.sources.schemas import SCHEMAS

Rows = Sequence[Mapping | tuple]

# Operators that jobs must not use, mapped to regexes that detect them in a physical plan.
UNSCALABLE_OPERATORS = {
    "all pairs": "CartesianProduct|NestedLoopJoin",
    "Python per row": "EvalPython|InPandas|InArrow",
    "window over a whole table": r"windowspecdefinition\(([^,]* (ASC|DESC) |specified)",
}


def write_extracts(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write all twelve extracts as single-file Parquet directories. Omitted tables are empty."""
    assert tables.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def add_file(
    data_dir: Path | str, table: str, rows: Rows, schema: StructType | None = None
) -> None:
    """Add a Parquet file to an extract. Each row is a dict or a tuple of leading column values."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(_to_arrow_table(schema or SCHEMAS[table], rows), file_path)


def create_df(spark: SparkSession, schema_ddl: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema such as ``"id long, name string"``."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def _to_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(
        [_coerce_value(row, schema) for row in rows], to_arrow_schema(schema)
    )


def _coerce_value(value: object, data_type: DataType) -> object:
    """Coerce a value so tests can use numbers or strings as decimals and ISO strings as timestamps."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        fields = (
            value if isinstance(value, Mapping) else dict(zip(data_type.names, value))
        )
        assert fields.keys() <= set(data_type.names)
        return {
            name: _coerce_value(item, data_type[name].dataType)
            for name, item in fields.items()
        }
    if isinstance(data_type, ArrayType):
        return [_coerce_value(item, data_type.elementType) for item in value]
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, TimestampNTZType) and isinstance(value, str):
        return datetime.fromisoformat(value)
    return value


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each extract registered as a view."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def assert_same_as_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert schema, rows and any final ORDER BY ordering match DuckDB; return the row count."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types

    actual_rows, expected_rows = _to_tuples(actual), _to_tuples(expected)
    if pa.float64() in expected.schema.types:
        actual_rows, expected_rows = sorted(
            actual_rows, key=_non_float_sort_key
        ), sorted(expected_rows, key=_non_float_sort_key)
        assert actual_rows == [
            tuple(map(_approx_if_float, row)) for row in expected_rows
        ]
    else:
        unexpected = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert (list(unexpected)[:3], list(missing)[:3]) == ([], [])
    if re.search("^ORDER BY", sql, re.MULTILINE):
        assert [pair for pair in zip(actual_rows, expected_rows) if pair[0] != pair[1]][
            :1
        ] == []
    return len(actual_rows)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) in row order, as tuples or single-column scalars."""
    names = columns or df.columns
    rows = [tuple(row[name] for name in names) for row in df.collect()]
    return [row[0] for row in rows] if len(names) == 1 else rows


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(values(df))


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect the given columns into a dict indexed by a unique key column."""
    rows = values(df, key, *columns)
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def only_scalable_steps(spark: SparkSession) -> Iterator[None]:
    """Assert that no query run in the block, including writes, uses an unscalable operator."""
    with _capture_executions(spark) as executions:
        yield
    plans = [execution.physicalPlanDescription() for execution in executions]
    assert plans
    for operator, pattern in UNSCALABLE_OPERATORS.items():
        assert not any(re.search(pattern, plan) for plan in plans), operator


def track_rows_scanned(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track the output row count of each Parquet scan. The list is populated on exit."""
    return _track_metric(spark, "Scan parquet", "number of output rows")


def track_files_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    return _track_metric(spark, "Scan parquet", "number of files read")


def track_rows_shuffled(spark: SparkSession) -> AbstractContextManager[list[int]]:
    return _track_metric(spark, "Exchange", "shuffle records written")


@contextmanager
def sorting_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Track the partition counts of range-partitioned shuffles. The list is populated on exit."""
    partition_counts = []
    with _capture_executions(spark) as executions:
        yield partition_counts
    for plan in (execution.physicalPlanDescription() for execution in executions):
        partition_counts += map(
            int, set(re.findall(r"rangepartitioning\([^()]*, (\d+)\)", plan))
        )


@contextmanager
def _track_metric(spark: SparkSession, step: str, metric: str) -> Iterator[list[int]]:
    counts = []
    with _capture_executions(spark) as executions:
        yield counts
    status_store = spark._jsparkSession.sharedState().statusStore()
    for execution_id in (execution.executionId() for execution in executions):
        dot_graph = status_store.planGraph(execution_id).makeDotFile(
            status_store.executionMetrics(execution_id)
        )
        matches = re.findall(rf"<b>{step}[^\"]*?{metric}: ([\d,]+)", dot_graph)
        counts += [int(count.replace(",", "")) for count in matches]


@contextmanager
def _capture_executions(spark: SparkSession) -> Iterator[list]:
    def list_executions() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    last_execution_id = max(
        (execution.executionId() for execution in list_executions()), default=-1
    )
    captured = []
    yield captured
    captured += [
        execution
        for execution in list_executions()
        if execution.executionId() > last_execution_id
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-6) if isinstance(value, float) else value
    )
