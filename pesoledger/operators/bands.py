"""Range joins between an integer measure, such as years of tenure or days late, and tariff bands.

A pure range join would compare every row with every band. Adding the order of magnitude as an
equi-join key on both sides turns it into a hash join. Each band is replicated once per power of two
that it spans, so even an open-ended band expands to only a few dozen rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import DataType

from pesoledger.operators.skew import join_parent


@dataclass(frozen=True)
class BandLookup:
    """Range lookup table with columns ``band``, ``low``, ``high`` (both inclusive) and ``value``.

    Bands may have gaps or overlap. A band with a null bound matches nothing. ``small`` indicates
    that the table has passed a size check and can be broadcast.
    """

    name: str
    bands: DataFrame
    small: bool = False

    def join(
        self, df: DataFrame, measure: str, value: str, how: str = "inner"
    ) -> DataFrame:
        """Join each row to every band that contains its measure, adding ``band`` and ``value``."""
        exploded_df = self.bands.filter("low <= high").selectExpr(
            "*", _explode_magnitudes_sql()
        )
        return self._match(df, measure, exploded_df, value, how)

    def lookup(self, df: DataFrame, measure: str, value: str) -> DataFrame:
        """Return each row once with its band's ``value``, or null if no band matches.

        A row that matches multiple bands is ambiguous and fails the job. Overlaps that no row
        falls in are allowed.
        """
        query = build_segments_query("{bands}", self.bands.schema["value"].dataType)
        segments_df = self.bands.sparkSession.sql(query, bands=self.bands)
        # Also check in a filter, since column pruning drops the check if the value is not selected.
        return (
            self._match(df, measure, segments_df, value, "left")
            .filter(unambiguous_value_sql("true", measure, self.name))
            .withColumn(value, F.expr(unambiguous_value_sql(value, measure, self.name)))
            .drop("_matches")
        )

    def _match(
        self, df: DataFrame, measure: str, ranges_df: DataFrame, value: str, how: str
    ) -> DataFrame:
        ranges_df = ranges_df.withColumnsRenamed(
            {"low": "_low", "high": "_high", "value": value}
        )
        same_magnitude = F.expr(magnitude_sql(measure)) == col("_magnitude")
        join_condition = same_magnitude & col(measure).between(
            col("_low"), col("_high")
        )
        if self.small:
            joined_df = df.join(broadcast(ranges_df), join_condition, how)
        else:
            # Magnitude is a low-cardinality shuffle key, so range-join only the distinct measures.
            lookup_df = df.select(measure).distinct().join(ranges_df, join_condition)
            joined_df = join_parent(df, lookup_df, measure, how)
        added_cols = ranges_df.drop("_magnitude", "_low", "_high").columns
        return joined_df.select(*df.columns, *added_cols)


def magnitude_sql(expr: str) -> str:
    """Return SQL for the signed bit length of ``expr``, which is monotonically non-decreasing."""
    return f"int(signum({expr}) * ceil(log2(abs(double({expr})) + 1)))"


def build_segments_query(bands_table: str, value_type: DataType) -> str:
    """Build SQL for the segments between band edges, each with its ``_matches`` count and value.

    This is a sweep line: each band adds to a running count and sum at ``low`` and subtracts from
    them at ``high + 1``. Wherever the count is 1, the sum is the value of the only matching band.
    """
    window = "OVER (PARTITION BY _magnitude ORDER BY edge)"
    return f"""
SELECT * FROM (
    SELECT _magnitude, edge AS low, lead(edge) {window} - 1 AS high,
        sum(step) {window} AS _matches,
        if(sum(if(value IS NULL, 0, step)) {window} > 0,
            try_cast(sum(value * step) {window} AS {value_type.simpleString()}), NULL) AS value
    FROM (SELECT *, {_explode_magnitudes_sql()} FROM {bands_table} WHERE low <= high)
    LATERAL VIEW stack(2, low, 1, high + 1, -1) AS edge, step)
WHERE low <= high AND _matches > 0"""


def unambiguous_value_sql(value: str, measure: str, tariff_name: str) -> str:
    """Return SQL that evaluates to ``value``, or raises an error if multiple bands match."""
    error_message = (
        f"'{measure} ' || {measure} || ' matches several {tariff_name} bands'"
    )
    return f"if(_matches > 1, raise_error({error_message}), {value})"


def _explode_magnitudes_sql() -> str:
    return f"explode(sequence({magnitude_sql('low')}, {magnitude_sql('high')})) AS _magnitude"
