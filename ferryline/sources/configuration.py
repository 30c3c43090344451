"""User configuration: property mappings and won stages.

Configuration is validated before a run starts and then compiled into literal expressions, so applying
it needs no join. Size limits are enforced on load.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import explode

from ferryline.functions.json_values import map_literal
from ferryline.sources.schemas import MAPPINGS, WON_STAGES, TableSpec
from ferryline.storage.folders import Folder

MAX_ENTRIES = 50_000
MAX_FILE_BYTES = 16 * 2**20


def _collect_config_rows(table: DataFrame, spec: TableSpec) -> list[Row]:
    rows = spec.enforce(table).take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        raise ValueError(
            f"{spec.name} has over {MAX_ENTRIES} rows, too many for configuration"
        )
    return rows


class PropertyMappings:
    """Mappings from source keys to destination properties, per object type.

    Within a type the mapping must be one-to-one: if two keys mapped to the same property, the value
    sent would depend on the order of the keys in the JSON text.
    """

    def __init__(self, entries: Iterable[tuple[str, str, str]]):
        self.entries = sorted({tuple(entry) for entry in entries})
        self._by_type: dict[str, dict[str, str]] = {}
        seen_targets = set()
        for object_type, source_key, target_property in self.entries:
            type_mapping = self._by_type.setdefault(object_type, {})
            if source_key in type_mapping:
                raise ValueError(
                    f"{object_type}: source key {source_key!r} is mapped twice"
                )
            if (object_type, target_property) in seen_targets:
                raise ValueError(
                    f"{object_type}: two source keys feed {target_property!r}"
                )
            type_mapping[source_key] = target_property
            seen_targets.add((object_type, target_property))

    @classmethod
    def from_dict(
        cls, mappings_by_type: Mapping[str, Mapping[str, str]]
    ) -> PropertyMappings:
        """Build mappings from ``{object_type: {source_key: target_property}}``."""
        entries = []
        for object_type, type_mapping in mappings_by_type.items():
            if not isinstance(type_mapping, Mapping) or not all(
                isinstance(name, str) for name in type_mapping.values()
            ):
                raise ValueError(
                    f"{object_type}: expected source keys with property names"
                )
            entries += [(object_type, key, name) for key, name in type_mapping.items()]
        return cls(entries)

    @classmethod
    def from_json_file(cls, spark: SparkSession, path: str) -> PropertyMappings:
        """Load mappings from a JSON file in the :meth:`from_dict` format, on any file system Spark supports."""
        if Folder(spark, path).size() > MAX_FILE_BYTES:
            raise ValueError(
                f"{path} has over {MAX_FILE_BYTES} bytes, too many for configuration"
            )
        return cls.from_dict(
            json.loads(spark.read.text(path, wholetext=True).first().value)
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> PropertyMappings:
        """Load mappings from a table with ``object_type``, ``source_key`` and ``target_property`` columns."""
        return cls(_collect_config_rows(table, MAPPINGS))

    def fingerprint(self) -> str:
        """Return a SHA-256 hash of the entries that is independent of their input order."""
        return hashlib.sha256(json.dumps(self.entries).encode()).hexdigest()

    def as_column(self) -> Column:
        """Return a nested map literal from object type to source key to target property."""
        return map_literal(self._by_type, "map<string,string>")

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per entry, in the schema that :meth:`from_table` accepts."""
        return (
            spark.range(1, numPartitions=1)
            .select(explode(self.as_column()).alias("object_type", "names"))
            .select(
                "object_type", explode("names").alias("source_key", "target_property")
            )
        )


def load_won_stages(table: DataFrame) -> dict[str, str]:
    """Load the won stage of each pipeline. Raise ``ValueError`` if a pipeline has more than one."""
    pairs = {tuple(row) for row in _collect_config_rows(table, WON_STAGES)}
    stages = dict(sorted(pairs))
    if len(stages) < len(pairs):
        raise ValueError("a pipeline has more than one won stage")
    return stages
