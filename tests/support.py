"""Helpers for building test tables and comparing results. All names, addresses and IDs are synthetic."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ferryline.sources import schemas
from ferryline.sources.configuration import PropertyMappings

NOW = datetime(2025, 4, 1, tzinfo=timezone.utc)
TICK = timedelta(microseconds=1)

MAPPINGS = PropertyMappings.from_dict(
    {
        "contacts": {"src_mail": "email", "src_spend": "spend", "src_tags": "tags"},
        "companies": {"src_site": "website"},
    }
)


class SimulatedCrash(Exception):
    """Raised by tests to simulate a job crash."""


def stop(*_arguments):
    """Raise ``SimulatedCrash``. Patch this over the step at which a job should crash."""
    raise SimulatedCrash("stopped by the test")


def minutes_from_now(minutes):
    """Return ``NOW`` offset by the given number of minutes."""
    return NOW + timedelta(minutes=minutes)


def change(row_id, **overrides):
    defaults = {
        "object_type": "contacts",
        "target_id": "1",
        "properties": '{"src_spend": 1}',
        "last_changed_at": minutes_from_now(-1),
        "sync_status": "PENDING",
        "retry_count": 0,
    }
    return {"row_id": row_id, **defaults, **overrides}


def record(target_id, object_type="contacts", **columns):
    return {"target_id": target_id, "object_type": object_type, **columns}


def make_deal(target_id, **overrides):
    return record(
        target_id, "deals", **{"pipeline": "sales", "dealstage": "open", **overrides}
    )


def make_state_row(invoice_id, status, target_id=None):
    return {"id": invoice_id, "last_known_status": status, "target_id": target_id}


def make_arrow_table(spec, rows):
    schema = pa.schema(
        [field.with_nullable(True) for field in to_arrow_schema(spec.schema)]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, spec, rows):
    """Create a DataFrame with the schema of ``spec``. Columns missing from a row are null."""
    return spark.createDataFrame(make_arrow_table(spec, rows)).coalesce(2)


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting the rows Spark reads from it."""
    spark = df.sparkSession
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    return spark.createDataFrame(df.rdd.map(count_row), df.schema), rows_read


def write_rows(path, spec, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(spec, rows), path)


def write_export(folder, **tables):
    """Write an export containing only the given tables, the test mappings and one won stage."""
    mapping_columns = ("object_type", "source_key", "target_property")
    config_tables = {
        "property_mappings": [
            dict(zip(mapping_columns, entry)) for entry in MAPPINGS.entries
        ],
        "won_stages": [{"pipeline": "sales", "won_stage": "won"}],
    }
    specs = {
        spec.name: spec
        for spec in vars(schemas).values()
        if isinstance(spec, schemas.TableSpec)
    }
    for name, rows in {**config_tables, **tables}.items():
        write_rows(Path(folder, f"{name}.parquet"), specs[name], rows)
    return str(folder)


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df, key, *columns):
    """Collect ``{key: value}`` for one column, or ``{key: (values)}`` for several. Keys must be unique."""
    rows = collect_dicts(df)
    values_by_key = {row[key]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return (
        values_by_key
        if len(columns) > 1
        else {row_key: value for row_key, (value,) in values_by_key.items()}
    )


def run_duckdb_sql(folder, sql):
    """Run DuckDB SQL with the Parquet tables in ``folder`` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_pattern)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def normalize_for_comparison(table, json_column=None):
    """Convert an Arrow table to a multiset of rows, normalizing JSON and rounding doubles to 11 significant digits."""

    def normalize_value(column, value):
        if value is not None and column == json_column:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        return float(f"{value:.11g}") if isinstance(value, float) else value

    return Counter(
        tuple(normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    )
