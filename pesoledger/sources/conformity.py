"""Validate files and tables against their declared schemas."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import ArrayType, DataType, DateType, StructField, StructType

from pesoledger.sources.date_keys import GRAINS, key_name
from pesoledger.sources.schemas import TIME, SchemaMismatch

# Maps each leaf field's path, such as ``.tarjetas[].cupo_disp_compra``, to its type.
Fields = Mapping[str, str]

# For each declared type, a regex of the types that Spark can losslessly widen to it.
_NARROWER_TYPES = {
    "int": "tinyint|smallint",
    "bigint": "tinyint|smallint|int",
    "decimal(18,2)": r"tinyint|smallint|int|decimal\(((\d|1[0-6]),[0-2]|17,[12])\)",
    "string": "binary",
    "timestamp_ntz": "date|timestamp",
}


@dataclass(frozen=True)
class DeclaredSchema:
    """An extract's name and expected schema."""

    name: str
    schema: StructType

    @property
    def times(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == TIME]

    def missing(self, actual_types: Fields) -> list[str]:
        return [
            path[1:]
            for path in flatten_field_types(self.schema)
            if path not in actual_types
        ]

    def problems(self, actual_types: Fields, exact_types: bool = False) -> list[str]:
        """Return an error message for each field that is missing or cannot be widened.

        With ``exact_types``, any type difference is an error.
        """
        errors = []
        for path, expected_type in flatten_field_types(self.schema).items():
            if path not in actual_types:
                errors.append(f"{self.name}{path} is missing")
            elif actual_types[path] != expected_type and (
                exact_types
                or not re.fullmatch(_NARROWER_TYPES[expected_type], actual_types[path])
            ):
                errors.append(
                    f"{self.name}{path} is {actual_types[path]}, not {expected_type}"
                )
        return errors

    def check(
        self, types_by_source: Mapping[str, Fields], exact_types: bool = False
    ) -> StructType:
        """Validate each file or table, and return the declared schema plus any date keys found.

        Raises ``SchemaMismatch`` on the first invalid source, naming it and the offending fields.
        """
        date_cols = set()
        for source, actual_types in types_by_source.items():
            if errors := self.problems(actual_types, exact_types):
                raise SchemaMismatch(f"{'; '.join(errors)} in {source}")
            date_cols |= {
                path[1:]
                for path, data_type in actual_types.items()
                if data_type == "date"
            }
        date_keys = [
            key_name(time_col, grain) for time_col in self.times for grain in GRAINS
        ]
        return StructType(
            [
                *self.schema,
                *(
                    StructField(key, DateType())
                    for key in date_keys
                    if key in date_cols
                ),
            ]
        )

    def in_folders(self, partition_schema: StructType) -> Fields:
        """Return the partition columns' types, preferring the declared type where there is one."""
        declared_types = flatten_field_types(self.schema)
        return {
            path: declared_types.get(path, data_type)
            for path, data_type in flatten_field_types(partition_schema).items()
        }


def flatten_field_types(data_type: DataType, path: str = "") -> dict[str, str]:
    if isinstance(data_type, ArrayType):
        return flatten_field_types(data_type.elementType, f"{path}[]")
    if not isinstance(data_type, StructType):
        return {path: data_type.simpleString()}
    field_types = {}
    for field in data_type:
        field_types |= flatten_field_types(
            field.dataType, f"{path}.{field.name.lower()}"
        )
    return field_types
