"""Expected query results, defined independently as DuckDB SQL over the same tables."""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files("ferryline.queries") / "sql"
_SHARED_CTES_FILE = "_terms"

# Columns that hold JSON strings. Their formatting can vary, so they must be parsed before comparison.
JSON_COLUMNS = {
    "build_payloads": "payload",
    "batch_requests": "body",
    "batch_sink": "body",
}

# Queries that also return their own duration, which the reference SQL omits.
TIMED_QUERIES = ("queue_run_stats", "transition_run_stats")

# Columns that hold generated ids or call timestamps, which the reference SQL also omits.
NONDETERMINISTIC_COLUMNS = {
    "logged_sync": "called_at",
    "capture_source_changes": "row_id",
    "backfill_new_mappings": "new_row_id",
}


def _read_sql_file(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to ``statement`` to make it self-contained."""
    return f"{_read_sql_file(_SHARED_CTES_FILE)}SELECT * FROM (\n{statement})"


def load_expected_sql(query_name: str) -> str:
    """Return the reference SQL for the named query, including the shared CTEs."""
    return with_shared_ctes(_read_sql_file(query_name))


def list_queries_with_sql() -> list[str]:
    """List the queries whose results are exact enough to have reference SQL."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return sorted(name for name in names if name != _SHARED_CTES_FILE)
