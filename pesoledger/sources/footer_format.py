"""Parse row counts, field types and date and timestamp ranges from Parquet footers.

This module imports nothing else from the library. It is shipped to executors with the task that
uses it, so they only need PyArrow.
"""

import json
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

# The first three columns identify a file. ``fields`` is a JSON object mapping each leaf field's
# path, such as ``.tarjetas[].cupo_disp_compra``, to its Spark type. ``ranges`` omits time columns
# without statistics and has null bounds for those without values. For a corrupt file, only the
# identity columns and ``error`` are set.
ENTRY_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
        "row_count": pa.int64(),
        "fields": pa.string(),
        "ranges": pa.map_(
            pa.string(),
            pa.struct({"least": pa.timestamp("us"), "greatest": pa.timestamp("us")}),
        ),
        "error": pa.string(),
    }
)

# Maps Arrow type names to Spark type names where they differ.
_SPARK_TYPE_NAMES = {
    "bool": "boolean",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "large_string": "string",
    "string_view": "string",
    "large_binary": "binary",
    "binary_view": "binary",
    "date32[day]": "date",
    "date64[ms]": "date",
}

_MICROSECONDS_PER_UNIT = {
    "microseconds": 1,
    "milliseconds": 1000,
    "days": 86_400_000_000,
}


def parse_footer(tail: bytes) -> dict:
    """Parse an entry's metadata from a file's trailing bytes, which must include the footer."""
    try:
        return _summarise_footer(pq.read_metadata(pa.BufferReader(tail)))
    except (OSError, ValueError) as error:
        return {"error": str(error).strip()}


def describe_tails(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield metadata entries for files whose ``tail`` bytes have already been fetched."""
    for batch in batches:
        entries = [file | parse_footer(file["tail"]) for file in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)


def describe_files(
    mount: tuple[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield metadata entries read through Arrow; unreadable files get only the identity columns.

    ``mount`` holds the logical URI used to list the files and the resolved storage URI. If the
    resolved file's size differs from the listing, it is a different file and counts as unreadable.
    """
    resolve_uri = lru_cache(FileSystem.from_uri)

    def read_footer_summary(uri: str, size: int) -> dict:
        directory, _, name = (
            uri.replace(*mount, 1).replace("s3a://", "s3://", 1).rpartition("/")
        )
        try:
            # Spark leaves non-ASCII characters unescaped, which Arrow rejects.
            fs, path = resolve_uri(quote(directory, punctuation))
            with fs.open_input_file(f"{path}/{unquote(name)}") as file:
                return (
                    _summarise_footer(pq.read_metadata(file))
                    if file.size() == size
                    else {}
                )
        except (OSError, ValueError, NotImplementedError):
            return {}

    for batch in batches:
        entries = [
            file | read_footer_summary(file["uri"], file["size"])
            for file in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(entries, ENTRY_SCHEMA)


def _summarise_footer(footer: pq.FileMetaData) -> dict:
    field_types, ranges = {}, {}
    for column_index, (path, data_type) in enumerate(
        _iter_leaf_fields(pa.struct(footer.schema.to_arrow_schema()))
    ):
        column = footer.schema.column(column_index)
        logical_type = json.loads(column.logical_type.to_json())
        unit = (
            logical_type.get("timeUnit", "days")
            if logical_type["Type"] in ("Timestamp", "Date")
            else None
        )
        if column.physical_type == "INT96":
            field_types[path] = "timestamp"
        elif logical_type["Type"] == "Timestamp" and unit in _MICROSECONDS_PER_UNIT:
            field_types[path] = (
                "timestamp" if logical_type["isAdjustedToUTC"] else "timestamp_ntz"
            )
        elif pa.types.is_decimal(data_type):
            field_types[path] = f"decimal({data_type.precision},{data_type.scale})"
        else:
            field_types[path] = _SPARK_TYPE_NAMES.get(str(data_type), str(data_type))
        is_top_level = column.path == column.name
        if (
            is_top_level
            and unit in _MICROSECONDS_PER_UNIT
            and (raw_bounds := _get_row_group_bounds(footer, column_index)) is not None
        ):
            bounds_us = [bound * _MICROSECONDS_PER_UNIT[unit] for bound in raw_bounds]
            min_us = min(bounds_us, default=None)
            max_us = max(bounds_us, default=None)
            ranges[column.name.lower()] = {"least": min_us, "greatest": max_us}
    fields_json = json.dumps(field_types, sort_keys=True)
    return {"row_count": footer.num_rows, "fields": fields_json, "ranges": ranges}


def _iter_leaf_fields(
    kind: pa.DataType, path: str = ""
) -> Iterator[tuple[str, pa.DataType]]:
    """Yield the path and type of each leaf field, in Parquet column order."""
    if isinstance(kind, pa.BaseExtensionType):
        yield from _iter_leaf_fields(kind.storage_type, path)
    elif pa.types.is_dictionary(kind):
        yield from _iter_leaf_fields(kind.value_type, path)
    elif pa.types.is_struct(kind):
        for field in kind:
            yield from _iter_leaf_fields(field.type, f"{path}.{field.name.lower()}")
    elif kind.num_fields:
        yield from _iter_leaf_fields(kind.field(0).type, f"{path}[]")
    else:
        yield path, kind


def _get_row_group_bounds(
    footer: pq.FileMetaData, column_index: int
) -> list[int] | None:
    """Return the column's raw min and max for each row group, skipping empty and all-null groups.

    Returns None if any other row group lacks min/max statistics.
    """
    bounds = []
    for row_group in map(footer.row_group, range(footer.num_row_groups)):
        stats = row_group.column(column_index).statistics
        if stats is not None and stats.has_min_max:
            bounds += [stats.min_raw, stats.max_raw]
        elif row_group.num_rows and (
            stats is None or stats.null_count != row_group.num_rows
        ):
            return None
    return bounds
