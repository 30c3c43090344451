"""Tests for the failure risk model and error template extraction."""

import pytest
from pyspark.sql.functions import concat

from ferryline.learning.error_templates import assign_templates
from ferryline.learning.failure_risk import (
    RiskModel,
    extract_change_features,
    evaluate_predictions,
)
from ferryline.queries.expected import with_shared_ctes
from ferryline.queries.insights import learn_error_templates, predict_sync_failure
from ferryline.sources.schemas import QUEUE, RECORDS
from tests.support import (
    MAPPINGS,
    NOW,
    collect_by_key,
    change,
    collect_dicts,
    make_df,
    record,
    run_duckdb_sql,
)


def area_under_curve(predictions):
    risks_by_label = {
        label: [risk for risk, actual_label in predictions if actual_label == label]
        for label in (0, 1)
    }
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in risks_by_label[1]
        for neg in risks_by_label[0]
    )
    return u_statistic / (len(risks_by_label[0]) * len(risks_by_label[1]))


def test_model_ranks_holdout_failures_higher_and_is_deterministic(
    spark, sample_export, tmp_path, monkeypatch
):
    scored_dfs = [
        predict_sync_failure(spark, sample_export, model_folder=model_dir)
        for model_dir in (None, str(tmp_path))
    ]
    monkeypatch.setattr(RiskModel, "train", pytest.fail)
    scored_dfs.append(
        predict_sync_failure(spark, sample_export, model_folder=str(tmp_path))
    )
    scores = [
        collect_by_key(scored_df, "row_id", "failure_risk", "label")
        for scored_df in scored_dfs
    ]
    holdout = run_duckdb_sql(
        sample_export,
        with_shared_ctes("FROM changes WHERE change_date >= '2025-03-25'"),
    )
    assert scores[0] == scores[1] == scores[2]
    assert scores[0].keys() == set(holdout["row_id"].to_pylist())
    assert all(0 < risk < 1 for risk, _ in scores[0].values())
    assert area_under_curve(scores[0].values()) >= 0.8


@pytest.fixture
def describe(spark):
    records_df = make_df(spark, RECORDS, [record("1")])
    return lambda changes: extract_change_features(
        make_df(spark, QUEUE, changes), MAPPINGS, records_df
    )


def test_saved_model_predicts_failure_causes_seen_in_training(describe, workspace):
    scenarios = {
        "fine": {},
        "gone": {"target_id": "2"},
        "quoted": {"properties": '{"src_spend": "n/a"}'},
    }
    training_rows = [
        change(
            f"{scenario}{i}",
            sync_status="SUCCESS" if scenario == "fine" else "FAILED",
            **overrides,
        )
        for scenario, overrides in scenarios.items()
        for i in range(20)
    ]
    RiskModel.train(describe(training_rows)).save(workspace.folder)
    model = RiskModel.load(workspace.folder)

    test_rows = [
        change(scenario, **overrides) for scenario, overrides in scenarios.items()
    ] + [change("odd", properties="{")]
    risks = collect_by_key(model.score(describe(test_rows)), "row_id", "failure_risk")
    assert risks["fine"] < 0.2 < 0.8 < min(risks["gone"], risks["quoted"])
    assert 0 < risks["odd"] < 1
    assert evaluate_predictions(model.score(describe(training_rows)))["auc"] == 1


def test_features_do_not_leak_sync_outcome(describe):
    outcome_fields = {
        "sync_status": "FAILED",
        "sync_error": "no",
        "retry_count": 3,
        "sync_attempted_at": NOW,
    }
    features = collect_by_key(
        describe([change("fresh"), change("failed", **outcome_fields)]),
        "row_id",
        "traits",
    )
    assert features["fresh"] == features["failed"]


def test_single_class_training_falls_back_to_smoothed_failure_rate(describe):
    features_df = describe([change(row_id, sync_status="SUCCESS") for row_id in "ab"])
    scored_df = RiskModel.train(features_df).score(features_df)
    assert collect_by_key(scored_df, "row_id", "failure_risk") == pytest.approx(
        {"a": 0.25, "b": 0.25}
    )
    assert evaluate_predictions(scored_df)["auc"] is None


def test_extracts_templates_from_messages(spark):
    # All messages are synthetic.
    fields = ("total", "crew_size", "tier")
    teams = ("north", "south", "east")
    messages_by_template = {
        "answered <*> (trace <*>)": [
            "answered 503 (trace 9f2c-11)",
            "answered  500 (trace 7)",
        ],
        'value "<*>" is not a number for <*>': [
            f'value "1 k" is not a number for {field}' for field in fields
        ],
        "field <*> is held by team <*>": [
            f"field {field} is held by team {team}"
            for field in fields
            for team in teams
        ],
        "mail to <*> bounced": ["mail to a.b@x.example bounced"],
        "check failed: [règle 🧩 non remplie;]+": [
            ("check failed: " + "règle 🧩 non remplie; " * 5000)[:end]
            for end in (1024, 1030, 1035, None)
        ],
        "record is locked": ["record is locked"] * 2,
        "record is missing": ["record is missing"],
        "record is archived": ["record is archived"],
        "[" + "x" * 500_000: ["[" + "x" * 500_000],
        "": ["", " "],
    }
    rows = [
        (template, message)
        for template, messages in messages_by_template.items()
        for message in messages
    ]
    assigned_rows = collect_dicts(
        assign_templates(spark.createDataFrame(rows, "expected string, message string"))
    )
    assert len(assigned_rows) == len(rows)
    for row in assigned_rows:
        assert (row["template"], row["template_size"]) == (
            row["expected"],
            len(messages_by_template[row["expected"]]),
        )
    assert len({row["template_id"] for row in assigned_rows}) == len(
        messages_by_template
    )


def test_all_recorded_errors_map_to_small_template_set(spark, sample_export):
    error_count_sql = """
        SELECT (SELECT count(sync_error) FROM changes) + (SELECT count(message) FROM entries)
            + (SELECT count(sync_error) FROM (SELECT DISTINCT * FROM dead_letters))
            + (SELECT count(error) FROM replies) + (SELECT count(error) FROM deal_replies) AS errors"""
    assigned_df = learn_error_templates(spark, sample_export).withColumn(
        "key", concat("source", "source_key")
    )
    templates = collect_by_key(assigned_df, "key", "template")
    assert (
        len(templates)
        == run_duckdb_sql(sample_export, with_shared_ctes(error_count_sql))["errors"][
            0
        ].as_py()
    )
    assert 5 <= len(set(templates.values())) <= 25
