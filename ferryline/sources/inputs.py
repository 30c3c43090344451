"""Readers for input tables stored in a folder or in the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ferryline.settings import TransitionSettings
from ferryline.sources.configuration import PropertyMappings, load_won_stages
from ferryline.sources.schemas import MAPPINGS, SNAPSHOT, WON_STAGES, TableSpec
from ferryline.storage.folders import Folder

BYTES_PER_TRIGGER = 32 * 2**30


def read_catalog_table(
    spark: SparkSession, table_name: str, spec: TableSpec
) -> DataFrame:
    """Refresh and read a catalog table or view with the schema of ``spec``. All columns must be present."""
    df = _refresh_and_read(spark, table_name)
    if missing_columns := sorted(
        {*spec.schema.names} - {column.lower() for column in df.columns}
    ):
        raise ValueError(f"{table_name} lacks the columns {missing_columns}")
    return df.to(spec.schema.toNullable())


def _refresh_and_read(spark: SparkSession, table_name: str) -> DataFrame:
    spark.catalog.refreshTable(table_name)
    return spark.read.table(table_name)


@dataclass(frozen=True)
class InputTables:
    """A read-only folder with one Parquet file or folder per table, named ``<name>.parquet``.

    A table listed in ``named`` is read from the corresponding catalog table or view instead.
    """

    spark: SparkSession
    folder: str
    bytes_per_trigger: int = BYTES_PER_TRIGGER
    named: Mapping[str, str] = field(default_factory=dict)

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def has(self, spec: TableSpec) -> bool:
        return spec.name in self.named or Folder(self.spark, self.folder).has(
            f"{spec.name}.parquet"
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema."""
        if spec.name in self.named:
            return read_catalog_table(self.spark, self.named[spec.name], spec)
        return self.spark.read.schema(spec.schema).parquet(self.path(spec))

    def read_as_stored(self, spec: TableSpec) -> DataFrame:
        """Read a table with its source schema instead of the declared one."""
        if spec.name in self.named:
            return _refresh_and_read(self.spark, self.named[spec.name])
        return self.spark.read.parquet(self.path(spec))

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read a table as a file stream, limited to about ``bytes_per_trigger`` per micro-batch."""
        return self._stream(spec, maxBytesPerTrigger=self.bytes_per_trigger)

    def stream_all(self, spec: TableSpec) -> DataFrame:
        """Stream a table with no per-trigger limit, for jobs that sort all available data by time."""
        return self._stream(spec)

    def snapshot(self) -> DataFrame:
        """Read the invoice snapshot. ``id`` keeps its source type; operators compare it as a string."""
        status = col("status").cast(SNAPSHOT.schema["status"].dataType)
        return self.read_as_stored(SNAPSHOT).select("id", status)

    def mappings(self) -> PropertyMappings:
        return PropertyMappings.from_table(self.read(MAPPINGS))

    def transition_settings(
        self, base_settings: TransitionSettings = TransitionSettings()
    ) -> TransitionSettings:
        """Return a copy of ``base_settings`` with the won stages loaded from the input tables."""
        return replace(base_settings, won_stages=load_won_stages(self.read(WON_STAGES)))

    def _stream(self, spec: TableSpec, **options: int) -> DataFrame:
        reader = self.spark.readStream.options(**options)
        if spec.name in self.named:
            return reader.table(self.named[spec.name]).to(spec.schema.toNullable())
        # A streaming source path must be a directory or a glob; the braces let it match a single file too.
        return reader.schema(spec.schema).parquet(
            f"{self.folder}/{{{spec.name}.parquet}}"
        )
