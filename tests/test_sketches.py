"""Tests that the approximate reports stay within their error bounds of the exact results."""

from math import ceil, floor

import pytest

from ferryline.queries import insights
from ferryline.queries.expected import with_shared_ctes
from tests.support import collect_dicts, run_duckdb_sql

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    """Write a synthetic queue large enough to force every sketch to approximate, and return its directory."""
    export_dir = tmp_path_factory.mktemp("large_queue")
    changes_df = spark.range(200_000, numPartitions=6).selectExpr(
        "string(id) AS row_id",
        "IF(id % 11 = 0, 'deals', 'contacts') AS object_type",
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 = 0 THEN NULL
                WHEN id % 5 = 0 THEN string(floor(sqrt(id % 3001)))
                ELSE string(id % 90001) END AS target_id""",
        "IF(id % 2 = 0, 'hot', '') AS business_key",
        "'email' AS business_key_property",
        "'{}' AS properties",
        "timestamp_seconds(1741000000 + id % 4 * 3 * 86400 + id % 1000) AS last_changed_at",
        "timestamp(NULL) AS sync_attempted_at",
        """IF(id % 13 = 0, NULL, last_changed_at + make_dt_interval(0, 0, 0, id * 7919 % 100003 / 8 - 50))
           AS sync_succeeded_at""",
        "IF(id % 17 = 0, 'FAILED', 'SUCCESS') AS sync_status",
        "string(NULL) AS sync_error",
        "0L AS retry_count",
    )
    changes_df.union(changes_df.filter("target_id = '7'")).write.parquet(
        str(export_dir / "change_queue.parquet")
    )
    return str(export_dir)


def index_by_columns(rows, *columns):
    return {tuple(row[name] for name in columns): row for row in rows}


def compute_exact_results(export_dir, sql, *key_columns):
    return index_by_columns(
        run_duckdb_sql(export_dir, with_shared_ctes(sql)).to_pylist(), *key_columns
    )


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, export):
    key_columns = ("change_date", "object_type")
    sql = """
        SELECT change_date, object_type, list(seconds ORDER BY seconds) AS latencies
        FROM (SELECT *, (epoch_us(sync_succeeded_at) - epoch_us(last_changed_at)) / 1e6 AS seconds
              FROM changes)
        WHERE sync_status = 'SUCCESS' AND seconds >= 0 GROUP BY ALL"""
    exact = compute_exact_results(export, sql, *key_columns)
    estimates = index_by_columns(
        collect_dicts(insights.approx_sync_latency(spark, export)), *key_columns
    )
    assert estimates.keys() == exact.keys()
    for key, estimate in estimates.items():
        latencies = exact[key]["latencies"]
        count = len(latencies)
        assert estimate["synced"] == count
        for column, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            min_rank = floor((quantile - 0.005) * count)
            max_rank = ceil((quantile + 0.005) * count)
            assert latencies[min_rank - 1] <= estimate[column] <= latencies[max_rank]


def test_distinct_record_counts_are_within_five_percent(spark, export):
    key_columns = ("change_date", "object_type")
    sql = """
        SELECT d.change_date, d.object_type, count(*) FILTER (c.change_date = d.change_date) AS changes,
            count(DISTINCT (id_property, target_key)) FILTER (c.change_date = d.change_date) AS day_records,
            count(DISTINCT (id_property, target_key)) AS week_records
        FROM (SELECT DISTINCT change_date, object_type FROM changes WHERE target_key IS NOT NULL) d
        JOIN changes c ON c.object_type = d.object_type AND d.change_date - c.change_date BETWEEN 0 AND 6
        WHERE target_key IS NOT NULL GROUP BY ALL"""
    exact = compute_exact_results(export, sql, *key_columns)
    estimates = index_by_columns(
        collect_dicts(insights.approx_distinct_records(spark, export)), *key_columns
    )
    assert estimates.keys() == exact.keys()
    for key, estimate in estimates.items():
        assert estimate["changes"] == exact[key]["changes"]
        for column in ("day_records", "week_records"):
            assert estimate[column] == pytest.approx(exact[key][column], rel=0.05)


def test_hot_records_report_includes_all_hot_keys_and_no_cold_keys(spark, export):
    key_columns = ("object_type", "id_property", "target_key")
    sql = f"SELECT {', '.join(key_columns)}, count(*) AS n FROM changes WHERE target_key <> '' GROUP BY ALL"
    exact_counts = {
        key: row["n"]
        for key, row in compute_exact_results(export, sql, *key_columns).items()
    }
    total = sum(exact_counts.values())
    reported = index_by_columns(
        collect_dicts(insights.approx_hot_records(spark, export)), *key_columns
    )

    hot_keys = {key for key, count in exact_counts.items() if count >= 0.002 * total}
    assert len(hot_keys) > 10 and hot_keys <= reported.keys()
    for key, row in reported.items():
        assert exact_counts[key] >= 0.001 * total
        assert row["changes"] == pytest.approx(exact_counts[key], abs=0.001 * total)
