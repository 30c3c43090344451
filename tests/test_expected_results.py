"""Compare each query with its reference SQL on the sample, edge-case and empty exports."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ferryline.queries.catalog import QUERIES
from ferryline.queries.expected import (
    JSON_COLUMNS,
    NONDETERMINISTIC_COLUMNS,
    TIMED_QUERIES,
    load_expected_sql,
    list_queries_with_sql,
)
from tests.awkward_export import write_edge_case_export
from tests.support import normalize_for_comparison, run_duckdb_sql


@pytest.fixture(scope="module")
def exports(sample_export, tmp_path_factory):
    return {
        "sample": sample_export,
        "awkward": write_edge_case_export(tmp_path_factory.mktemp("awkward")),
        "empty": write_edge_case_export(tmp_path_factory.mktemp("empty"), empty=True),
    }


@pytest.fixture(scope="module")
def sessions(spark):
    """Map each export to a SparkSession. The edge-case export uses shuffle joins, as a large dataset would."""
    default_session = spark.newSession()
    shuffle_join_session = spark.newSession()
    for config_key in (
        "codegen.factoryMode",
        "adaptive.enabled",
        "autoBroadcastJoinThreshold",
    ):
        default_session.conf.unset(f"spark.sql.{config_key}")
    default_session.conf.set("spark.sql.shuffle.partitions", "8")
    shuffle_join_session.conf.set("spark.sql.shuffle.partitions", "3")
    return {
        "sample": default_session,
        "awkward": shuffle_join_session,
        "empty": default_session,
    }


@pytest.fixture(scope="module")
def results(request, sessions, exports):
    """Map each selected test case to a future of its result. Queries run concurrently, as each uses about one core."""

    def run_query(export, query):
        return QUERIES[query](sessions[export], exports[export]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["export"], params["query"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", list_queries_with_sql())
@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(exports, results, export, query):
    actual = results[export, query].result()
    expected = run_duckdb_sql(exports[export], load_expected_sql(query))
    if query in TIMED_QUERIES:
        assert actual["duration_ms"][0].as_py() >= 0
        actual = actual.drop_columns("duration_ms")
    if query in NONDETERMINISTIC_COLUMNS:
        assert all(actual[NONDETERMINISTIC_COLUMNS[query]].to_pylist())
        actual = actual.drop_columns(NONDETERMINISTIC_COLUMNS[query])

    assert actual.column_names == expected.column_names
    assert normalize_for_comparison(
        actual, JSON_COLUMNS.get(query)
    ) == normalize_for_comparison(expected, JSON_COLUMNS.get(query))
    assert expected.num_rows > 0 or export == "empty"


@pytest.mark.parametrize("query", sorted(set(QUERIES) - set(list_queries_with_sql())))
@pytest.mark.parametrize("export", ["awkward", "empty"])
def test_query_without_reference_sql_returns_rows_unless_input_is_empty(
    results, export, query
):
    assert (results[export, query].result().num_rows == 0) == (export == "empty")
