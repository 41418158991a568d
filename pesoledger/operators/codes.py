"""Lookups in the code lists and tariffs of the ``catalogo`` extract."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from pesoledger.operators.bands import BandLookup
from pesoledger.operators.skew import estimated_bytes, join_parent
from pesoledger.sources.extracts import read_extract

# Code lists do not grow with business volume. If their files ever exceed this size, lookups fall
# back to shuffle joins that split hot keys.
MAX_BROADCAST_BYTES = 8 * 1024 * 1024


class CodeLists:
    """Lookup tables of labels and values, keyed by ``tabla`` and ``codigo``."""

    def __init__(self, catalog_df: DataFrame) -> None:
        self._catalog = catalog_df
        self._small = estimated_bytes(catalog_df) <= MAX_BROADCAST_BYTES

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        return cls(read_extract(spark, data_dir, "catalogo"))

    def entries(self, name: str) -> DataFrame:
        """Return the rows of the named code list."""
        return self._catalog.filter(col("tabla") == name)

    def attach(
        self,
        df: DataFrame,
        name: str,
        code_col: str,
        *,
        label: str | None = None,
        value: str | None = None,
        how: str = "inner",
        shown: Callable[[str], Column] = col,
    ) -> DataFrame:
        """Join to a code list on ``code_col``, adding the entry's ``label`` and ``value``.

        Unmatched rows are dropped, or kept with nulls if ``how`` is ``"left"``.
        ``shown`` formats the label, once per entry instead of once per row.
        """
        columns = [
            (col("codigo"), code_col),
            (shown("descripcion"), label),
            (col("valor"), value),
        ]
        lookup_df = self.entries(name).select(
            *(source.alias(target) for source, target in columns if target)
        )
        if self._small:
            return df.join(broadcast(lookup_df), code_col, how)
        return join_parent(df, lookup_df, code_col, how)

    def broadcast_hint(self, *aliases: str) -> str:
        """Return a SQL broadcast hint for the aliases, or ``""`` if the lists are too large."""
        return f"/*+ BROADCAST({', '.join(aliases)}) */" if self._small else ""

    def tariff(self, name: str, *, upper_included: bool) -> BandLookup:
        """Build a band lookup from a code list whose entries range from ``desde`` to ``hasta``."""
        bands_df = self.entries(name).select(
            col("codigo").alias("band"),
            col("desde").cast("long").alias("low"),
            (col("hasta").cast("long") - (0 if upper_included else 1)).alias("high"),
            col("valor").alias("value"),
        )
        return BandLookup(name, bands_df, self._small)
