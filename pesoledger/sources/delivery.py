"""Export reports as plain files for consumers that have neither Spark nor this library.

``<output_dir>/<name>`` contains only the latest export. Each export is written to a staging
directory and moved into place once complete. The previous export is archived under
``<output_dir>/_superseded`` for the retention job.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pesoledger.sources.files import HadoopFileSystem

# Stores the schema and marks the directory as written by this library.
MANIFEST = "_delivery.json"

# Quotes are doubled as in RFC 4180, so a backslash is an ordinary character. The line separator is
# set explicitly because auto-detection on read would rewrite carriage returns inside values.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so cap their size.
ROWS_PER_FILE = 1_000_000


class ParquetExport:
    """Exports a report as Parquet files."""

    def __init__(self, spark: SparkSession, output_dir: str, name: str) -> None:
        self.spark = spark
        self.location = f"{output_dir}/{name}"
        self._output_dir, self._name = output_dir, name
        self._files = HadoopFileSystem(spark, output_dir)

    def replace(self, df: DataFrame) -> None:
        """Replace any previous export with ``df``; never overwrite a directory with no manifest.

        Readers see the old files, the new files or briefly none, but never a mix.
        """
        target_exists = self._files.exists(self.location)
        if target_exists and not self._files.exists(f"{self.location}/{MANIFEST}"):
            raise FileExistsError(
                f"{self.location} exists and is not an earlier delivery"
            )
        export_id = f"{self._name}-{uuid4().hex[:12]}"
        staging_dir = f"{self._output_dir}/_unfinished/{export_id}"
        self._write(df, staging_dir)
        self._files.create_json(f"{staging_dir}/{MANIFEST}", df.schema.jsonValue())
        if target_exists:
            self._files.move(
                self.location, f"{self._output_dir}/_superseded/{export_id}"
            )
        self._files.move(staging_dir, self.location)

    def read(self) -> DataFrame:
        """Read the export using the schema stored in its manifest."""
        return self._read(
            StructType.fromJson(self._files.read_json(f"{self.location}/{MANIFEST}"))
        )

    def _write(self, df: DataFrame, location: str) -> None:
        df.write.parquet(location)

    def _read(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location)


class DelimitedExport(ParquetExport):
    """Exports a report as spreadsheet-compatible UTF-8 CSV files, each with a header row.

    CSV does not distinguish empty strings from nulls, so both read back as null. Reading fails on a
    malformed record or a header that does not match the exported schema.
    """

    def _write(self, df: DataFrame, location: str) -> None:
        df.write.options(**DIALECT, maxRecordsPerFile=ROWS_PER_FILE).csv(location)

    def _read(self, schema: StructType) -> DataFrame:
        reader = self.spark.read.options(
            **DIALECT, multiLine=True, mode="FAILFAST", enforceSchema=False
        )
        return reader.schema(schema).csv(self.location)
