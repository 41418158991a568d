"""Update a target table's columns from matching source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, when
from pyspark.sql.types import StructField

# Column name prefixes for the values before and after an update.
OLD, NEW = "old_", "new_"


def update_matched(
    target: DataFrame, source: DataFrame, key: str, **assignments: Column
) -> DataFrame:
    """Return all target rows, applying ``assignments`` to those whose ``key`` is in the source.

    The source must have one row per key. Assignments may reference columns from either side and
    are applied even when they evaluate to null. A value that overflows its column fails the job.
    """
    _require_columns(target, assignments)
    joined_df = target.join(source.withColumn("_matched", lit(True)), key, "left")
    updated_cols = {
        name: when(col("_matched"), _strict_cast(value, target.schema[name])).otherwise(
            col(name)
        )
        for name, value in assignments.items()
    }
    return joined_df.withColumns(updated_cols).select(*target.columns)


def preview_update(
    target: DataFrame, source: DataFrame, key: str, **assignments: Column
) -> DataFrame:
    """Dry-run ``update_matched``, returning each matched key with its old and new values."""
    _require_columns(target, assignments)
    diff_cols = []
    for name, value in assignments.items():
        new_value = _strict_cast(value, target.schema[name])
        diff_cols += [col(name).alias(f"{OLD}{name}"), new_value.alias(f"{NEW}{name}")]
    return target.join(source, key).select(key, *diff_cols)


def _require_columns(target: DataFrame, assignments: dict[str, Column]) -> None:
    if missing_cols := sorted(assignments.keys() - set(target.columns)):
        raise ValueError(f"the target has no column {', '.join(missing_cols)}")


def _strict_cast(value: Column, field: StructField) -> Column:
    """Cast to the field's type, raising on overflow even in sessions where a cast returns null."""
    cast_value = value.try_cast(field.dataType)
    error_message = (
        f"new value does not fit {field.name} {field.dataType.simpleString()}"
    )
    return coalesce(cast_value, when(value.isNotNull(), raise_error(error_message)))
