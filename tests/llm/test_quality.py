"""Tests for quality scoring, checked against reference SQL, hand-computed values and held-out labels."""

import re

import pytest

from ferryline.llm import queries
from ferryline.llm.quality import (
    LikelihoodRatioModel,
    QualityRules,
    fit_likelihood_ratio,
    score_quality,
)
from tests.llm.corpus import (
    make_documents_df,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    collect_by_key,
    normalize_for_comparison,
    collect_dicts,
    run_duckdb_sql,
)

NEUTRAL_MODEL = LikelihoodRatioModel((0.0,))
STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_numbered_words(count):
    return " ".join(f"{number:06}" for number in range(count))


def test_sample_corpus_statistics_match_reference_sql(spark, sample_export, capsys):
    scored_df = queries.quality_verdicts(spark, sample_export)
    sql = queries.expected_sql("word_statistics")
    assert normalize_for_comparison(
        scored_df.select("doc_id", *STAT_COLUMNS).toArrow()
    ) == normalize_for_comparison(run_duckdb_sql(sample_export, sql))
    scored_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_predictions_match_held_out_labels(spark, sample_export, sample_labels):
    corpus_df = queries.read_table(spark, sample_export, "documents")
    model = fit_likelihood_ratio(
        corpus_df,
        queries.read_trusted_ids(spark, sample_export).filter("doc_id % 2 = 0"),
    )
    predictions = collect_by_key(
        score_quality(corpus_df, model).filter("NOT base_failed AND doc_id % 2 = 1"),
        "doc_id",
        "kept",
    )
    pairs = [
        (predictions[key], row["quality"])
        for key, row in sample_labels.items()
        if key in predictions
    ]
    assert set(pairs) == {(True, 1), (False, 0)}


def test_handles_edge_cases_and_rule_boundaries(spark):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        "": (0, 0, 0, 0, 0, True),
        "a a a": (3, 3, 0, 0, 0, True),
        "a a a a": (4, 4, 0, 0, 4, True),
        "<😀\xa0b>\n \n<😀\xa0b>\n \n<😀\xa0b> ": (3, 15, 6, 1, 0, True),
        make_numbered_words(49): (49, 294, 0, 0, 0, True),
        make_numbered_words(50): (50, 300, 0, 0, 0, False),
        f"{make_numbered_words(45)}\v{make_numbered_words(15)}": (
            60,
            360,
            0,
            0,
            30,
            False,
        ),
        f"{make_numbered_words(44)}\f{make_numbered_words(15)}": (
            59,
            354,
            0,
            0,
            30,
            True,
        ),
        # Long enough to cause 32-bit hash collisions between distinct windows.
        make_numbered_words(300_000): (300_000, 1_800_000, 0, 0, 0, False),
    }
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in [*expected, ""]]),
        "kept",
        "N_Words",
    )
    rows = collect_dicts(
        score_quality(df, NEUTRAL_MODEL, QualityRules(min_log_ratio=0.0))
    )
    assert [tuple(row[name] for name in STAT_COLUMNS) for row in rows] == [
        *expected.values(),
        expected[""],
    ]
    assert all(
        row["kept"] != row["base_failed"] for row in rows
    ) and conflicting_columns_preserved(rows)


def test_log_ratio_uses_smoothed_counts(spark):
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "good"), (2, "bad"), (None, "bad"), (3, None)]),
        "trusted",
    )
    model = fit_likelihood_ratio(
        corpus_df, make_documents_df(spark, [(1,), (1,), (None,)]), prior=1.0
    )
    # A third of the n-grams are trusted: log((1 + 1) / (1/3 + 1)) and log((0 + 1) / (2/3 + 1)).
    scores = collect_by_key(score_quality(corpus_df, model), "doc_id", "log_ratio")
    assert scores == pytest.approx({1: 0.405465, 2: -0.510826, None: -0.510826, 3: 0.0})


def test_likelihood_ratio_rejects_nothing_without_trusted_documents(spark):
    empty_df = make_documents_df(spark, [])
    corpus_df = make_documents_df(spark, [(1, generate_text(60, 0))])
    assert collect_by_key(
        score_quality(corpus_df, fit_likelihood_ratio(corpus_df, empty_df)),
        "doc_id",
        "kept",
    ) == {1: True}
    assert (
        collect_dicts(
            score_quality(empty_df, fit_likelihood_ratio(empty_df, corpus_df))
        )
        == []
    )
