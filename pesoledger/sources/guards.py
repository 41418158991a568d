"""Views that raise an error when any query uses a column that is missing from a file.

Spark reads a missing column as nulls, and a published view also picks up files that arrive later.
If the table declares a default for the column, however, Spark returns that instead. The files are
therefore registered with sentinel defaults, and a view over them turns a sentinel into an error
that names the file and the column. This costs one comparison per value and no extra I/O.
"""

from collections.abc import Sequence

from pyspark.sql import Row
from pyspark.sql.types import StructType

from pesoledger.sources.catalog import identifier, sql_literal
from pesoledger.sources.footers import FILE_IDENTITY_COLUMNS

# An arbitrary sentinel for each declared type, far outside the range of real data. Arrays of
# structs cannot have a default, and date keys are optional.
_MISSING_COLUMN_SENTINELS = {
    "int": "-2146398517",
    "bigint": "-9220145637211987301L",
    "decimal(18,2)": "-9998736150294817.63",
    "string": "'absent-5f0c1d7e9b3a'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-02-03 04:05:06.789012'",
    "array<bigint>": "array(-9220145637211987301L)",
}


def backing_table_name(view: str) -> str:
    """Return the name of the internal table, with sentinel defaults, behind a guarded view."""
    return f"{view}_files"


def get_sentinel_defaults(schema: StructType) -> dict[str, str]:
    """Return the SQL default to register for each column that can be guarded."""
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    return {
        name: _MISSING_COLUMN_SENTINELS[dtype]
        for name, dtype in column_types.items()
        if dtype in _MISSING_COLUMN_SENTINELS
    }


def guarded_columns(extract: str, schema: StructType) -> list[str]:
    """Return a SQL expression per column; guarded columns raise an error on their sentinel."""
    select_exprs = []
    sentinels = get_sentinel_defaults(schema)
    for name in schema.names:
        expr = column = identifier(name)
        if name in sentinels:
            message_sql = f"{sql_literal(f'{extract}.{name} is missing in ')} || {FILE_IDENTITY_COLUMNS['uri']}"
            expr = f"if({column} = {sentinels[name]}, raise_error({message_sql}), {column})"
        select_exprs.append(f"{expr} AS {column}")
    return select_exprs


def build_guarded_query(
    extract: str, schema: StructType, rejected_files: Sequence[Row] = ()
) -> str:
    """Build a guarded query over the ``{files}`` table placeholder, excluding ``rejected_files``.

    Rejected files are never opened. If one is overwritten, its replacement is read.
    """
    query = f"SELECT {', '.join(guarded_columns(extract, schema))} FROM {{files}}"
    if not rejected_files:
        return query
    # Compare the size first, because Spark re-evaluates the predicate for every row it reads.
    sizes_sql = ", ".join(str(file.size) for file in rejected_files)
    identities_sql = ", ".join(
        sql_literal(" ".join(str(file[name]) for name in FILE_IDENTITY_COLUMNS))
        for file in rejected_files
    )
    identity_expr = f"concat_ws(' ', {', '.join(FILE_IDENTITY_COLUMNS.values())})"
    return f"{query} WHERE {FILE_IDENTITY_COLUMNS['size']} NOT IN ({sizes_sql}) OR {identity_expr} NOT IN ({identities_sql})"


def build_file_skipping_query(
    extract: str, schema: StructType, skipped_hashes: Sequence[int]
) -> str:
    """Build a guarded query over ``{files}`` that skips files with the given identity hashes.

    The query uses an exclusion list, so files that arrive or change later are still read.
    """
    hashes_sql = ", ".join(f"{value:d}L" for value in skipped_hashes)
    hash_expr = f"xxhash64({', '.join(FILE_IDENTITY_COLUMNS.values())})"
    return f"{build_guarded_query(extract, schema)} WHERE {hash_expr} NOT IN ({hashes_sql})"
