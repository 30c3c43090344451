"""Hadoop file system helpers, and DataFrame materialization to truncate lineage."""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# File systems where rename is atomic and fails if the destination exists.
ATOMIC_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "abfs", "abfss", "ofs")


def generate_unique_name() -> str:
    return uuid.uuid4().hex


def _format_entry_filename(sequence_number: int) -> str:
    return f"{sequence_number:012d}.json"


@dataclass(frozen=True)
class Folder:
    """A folder on any file system accessible to Spark. It need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the fully qualified path. A catalog would resolve a relative path differently."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        paths = (
            status.getPath().toString()
            for status in self._files.globStatus(self._locate(pattern)) or []
        )
        return [
            "/".join(path.rsplit("/", pattern.count("/") + 1)[1:]) for path in paths
        ]

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._locate(".")).getLength()

    def add_rows(self, df: DataFrame) -> None:
        """Append ``df`` as complete Parquet files. Unlike Spark's append mode, this allows concurrent writers."""
        staging_folder = self / f"_draft-{generate_unique_name()}"
        df.write.parquet(staging_folder.path)
        for name in staging_folder.names("*.parquet"):
            if not self._files.rename(staging_folder._locate(name), self._locate(name)):
                raise OSError(f"could not move {name} into {self.path}")
        self._files.delete(staging_folder._locate("."), True)

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file, or return ``None`` if it does not exist."""
        path = self._locate(name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> bool:
        """Atomically create a small JSON file. Return True only for the first writer to create ``name``."""
        temp_path = self._locate(f"{name}.draft-{generate_unique_name()}")
        stream = self._files.create(temp_path, False)
        try:
            try:
                stream.write(json.dumps(content).encode())
            finally:
                stream.close()
            return self._publish(temp_path, name)
        finally:
            self._files.delete(temp_path, False)

    def create_entry(self, sequence_number: int, content: Any) -> bool:
        """Create a log entry with :meth:`create_json`. Sequence numbers must start at 1 and have no gaps."""
        return self.create_json(_format_entry_filename(sequence_number), content)

    def newest_entry(self) -> tuple[int, Any]:
        """Return the latest sequence number and its content, found by exponential search, or ``(0, None)``."""
        low, high = 0, 1
        while self.has(_format_entry_filename(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self.has(_format_entry_filename(mid)) else (low, mid)
            )
        return low, self.read_json(_format_entry_filename(low)) if low else None

    def _publish(self, temp_path, name: str) -> bool:
        uri = self._files.resolvePath(temp_path).toUri()
        scheme, path = uri.getScheme(), uri.getPath()
        if scheme in ATOMIC_RENAME_SCHEMES:
            return self._files.rename(temp_path, self._locate(name))
        if scheme != "file":
            raise OSError(
                f"{scheme} cannot keep two writers from creating one file, so it cannot hold {self.path}"
            )
        # A local rename would overwrite an earlier writer's file, whereas a hard link fails if it exists.
        try:
            os.link(path, path.rpartition(".draft-")[0])
        except FileExistsError:
            return False
        return True

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._locate(".").getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder for intermediate tables that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose tasks all run on this machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ferryline-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path) / "ferryline"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = (get_shared_folder(spark) / generate_unique_name()).path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
