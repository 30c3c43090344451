"""Checkpointing of a run's completed steps and their outputs."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from ferryline.storage.folders import Folder, generate_unique_name
from ferryline.storage.guard import ConcurrentWriteError
from ferryline.storage.tables import StoredTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """A job's counters and, optionally, its persisted row-level results."""

    counters: dict[str, int]
    rows: DataFrame | None = None


@dataclass(frozen=True)
class Run:
    """One execution of a job at the time ``as_of``.

    A run is identified by its name. Reopening it after an interruption skips the completed steps.
    The name is also used as the label (idempotency key) for the run's table writes.
    """

    root: Folder
    name: str
    as_of: datetime
    started: float = field(default_factory=time.monotonic, compare=False)

    @property
    def folder(self) -> Folder:
        return self.root / self.name

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def child(self, name: str, as_of: datetime | None = None) -> Run:
        """Return a nested run with its own steps."""
        return Run(self.root, f"{self.name}/{name}", as_of or self.as_of)

    def based_on(self, table: StoredTable) -> Run:
        """Return a child run scoped to the version of ``table`` that this run's write is based on.

        Use it for steps that are derived from the table and feed that write. A restart reuses them,
        unless another job has written to the table first, in which case they are stale and are recomputed.
        """
        return self.child(f"{table.spec.name}-v{table.version_before(self.name)}")

    def remember(self, step: str, compute_fn: Callable[[], Any]) -> Any:
        """Return the small JSON value checkpointed for ``step``, computing and storing it if missing."""
        folder, filename = self.folder, f"{step}.json"
        value = folder.read_json(filename)
        if value is None:
            value = compute_fn()
            if not folder.create_json(filename, value):
                raise ConcurrentWriteError(f"{self.name} is running twice")
        return value

    def has(self, step: str) -> bool:
        """Return whether ``step`` has completed."""
        return self.folder.has(f"{step}.json")

    def stage(
        self, step: str, build_fn: Callable[[], DataFrame], **metrics: Column
    ) -> DataFrame:
        """Materialize the output of ``step`` once and return it, read from storage.

        ``metrics`` are aggregates observed during the write; see :meth:`measured`.
        """

        def write_output() -> dict:
            df = build_fn()
            relative_path = f"{step}/{generate_unique_name()}"
            observation = Observation()
            if metrics:
                df = df.observe(
                    observation, *(metric.alias(key) for key, metric in metrics.items())
                )
            df.write.parquet((self.folder / relative_path).path)
            return {
                "folder": relative_path,
                "schema": df.schema.jsonValue(),
                "measured": observation.get if metrics else {},
            }

        return self._read([self.remember(step, write_output)])

    def staged(self, steps: Sequence[str]) -> DataFrame:
        """Return the union of the outputs of completed steps that share a schema."""
        return self._read([self._description(step) for step in steps])

    def measured(self, step: str) -> dict[str, Any]:
        """Return the observed metrics of a completed step."""
        return self._description(step)["measured"]

    def size_of(self, step: str) -> int:
        """Return the size in bytes of a completed step's output."""
        return (self.folder / self._description(step)["folder"]).size()

    def duration_ms(self) -> int:
        return int((time.monotonic() - self.started) * 1000)

    def report(
        self, counters: dict[str, int], results_df: DataFrame | None = None
    ) -> RunReport:
        """Log and return the counters with the run's duration, persisting them unless all counters are zero."""
        metrics = {**counters, "duration_ms": self.duration_ms()}
        logger.info("%s finished: %s", self.name, metrics)
        if any(counters.values()):
            self.remember("counters", lambda: metrics)
        return RunReport(metrics, results_df)

    def _description(self, step: str) -> dict:
        return self.folder.read_json(f"{step}.json")

    def _read(self, manifests: Sequence[dict]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(manifests[0]["schema"]))
        return reader.parquet(
            *((self.folder / manifest["folder"]).path for manifest in manifests)
        )
