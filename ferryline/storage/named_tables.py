"""Atomic updates to Parquet tables in the Spark catalog.

Each run modifies its own working copy. Publishing writes that copy to a new folder and switches the table
location to it, so readers see either all of the run's writes or none, and no files are deleted.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql.functions import col

from ferryline.sources.inputs import read_catalog_table
from ferryline.sources.schemas import TableSpec
from ferryline.storage.folders import Folder, generate_unique_name
from ferryline.storage.guard import ConcurrentWriteError, Lease
from ferryline.storage.runs import Run
from ferryline.storage.tables import StoredTable


def quote_sql_string(value: str) -> str:
    """Quote ``value`` as a SQL string literal, for clauses that do not support parameter markers."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable:
    """A run's view of the catalog table ``name``. New table locations are created under ``publish_folder``."""

    def __init__(self, run: Run, spec: TableSpec, name: str, publish_folder: Folder):
        self._run = run.child(spec.name)
        self._name = name
        self._home = publish_folder
        self._spark = run.spark
        self._working = StoredTable(self._run.folder / "working", spec)
        self._journal = self._run.folder / "files"

    def open(self) -> StoredTable:
        """Return the run's working copy, based on the table's files when first opened, even after a restart.

        The table must be unpartitioned, unbucketed Parquet with exactly the declared columns.
        """
        spec = self._working.spec
        declared_schema = read_catalog_table(self._spark, self._name, spec).schema
        details = self._details()
        schema = self._spark.table(self._name).schema
        if details.get("Provider", "").lower() != "parquet" or {
            "# Partition Information",
            "Num Buckets",
        } & {*details}:
            raise ValueError(
                f"{self._name} must be a Parquet table without partitions or buckets"
            )
        if len(schema) > len(declared_schema):
            raise ValueError(
                f"{self._name} has columns besides {declared_schema.names}, which a run would lose"
            )
        snapshot = self._run.remember(
            "opened", lambda: {"folders": [self._folder_name()], "known": self._files()}
        )
        self._journal.create_entry(1, {**snapshot, "inserted": []})
        if not snapshot["known"]:
            return self._working
        return replace(
            self._working,
            initial=self._spark.read.schema(schema)
            .parquet(*snapshot["known"])
            .to(declared_schema),
        )

    def publish(self, lease: Lease) -> None:
        """Publish the run's writes, if any, to the catalog table, preserving concurrently inserted rows.

        Fails if the table changes while the new folder is being written, and is then safe to retry.
        """
        if self._working.exists():
            self._run.remember(
                f"published-v{self._working.version()}", lambda: self._move(lease)
            )

    def _move(self, lease: Lease) -> str:
        sequence_number, last_entry = self._journal.newest_entry()
        if self._folder_name() not in last_entry["folders"]:
            raise ConcurrentWriteError(
                f"another run has replaced {self._name} since {self._run.name} read it"
            )
        files = self._files()
        schema = self._spark.table(self._name).schema
        inserted_files = last_entry["inserted"] + sorted(
            {*files} - {*last_entry["known"]}
        )
        df = self._working.read().select(
            *(col(column.name).cast(column.dataType) for column in schema)
        )
        if inserted_files:
            df = df.unionByName(
                self._spark.read.schema(schema).parquet(*inserted_files)
            )
        folder_name = generate_unique_name()
        path = (self._home / folder_name).qualified_path()
        df.write.parquet(path)

        known_files = sorted(
            {
                *last_entry["known"],
                *files,
                *self._spark.read.schema(schema).parquet(path).inputFiles(),
            }
        )
        new_entry = {
            "folders": [*last_entry["folders"], folder_name],
            "known": known_files,
            "inserted": inserted_files,
        }
        lease.renew()
        if (
            not self._journal.create_entry(sequence_number + 1, new_entry)
            or self._files() != files
        ):
            raise ConcurrentWriteError(
                f"{self._name} changed while it was being written"
            )
        self._spark.sql(
            f"ALTER TABLE IDENTIFIER({quote_sql_string(self._name)}) SET LOCATION {quote_sql_string(path)}"
        )
        self._spark.catalog.refreshTable(self._name)
        return path

    def _details(self) -> dict[str, str]:
        details_df = self._spark.sql(
            f"DESCRIBE TABLE EXTENDED IDENTIFIER({quote_sql_string(self._name)})"
        )
        return {row.col_name: row.data_type for row in details_df.collect()}

    def _folder_name(self) -> str:
        return self._details()["Location"].rpartition("/")[2]

    def _files(self) -> list[str]:
        self._spark.catalog.refreshTable(self._name)
        return sorted(self._spark.table(self._name).inputFiles())
