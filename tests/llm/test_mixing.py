"""Tests for corpus mixing, checked against hand-computed targets and sort-based sampling."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from ferryline.llm import mixing, queries
from ferryline.llm.mixing import CorpusMixer, cycled_weights, allocate_budget
from tests.llm.corpus import (
    make_documents_df,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 1000, "empty": 0, "unwanted": 5}
    targets = allocate_budget(
        Fraction(1000), {"a": 3, "b": 1, "c": 1, "empty": 2}, sizes, 3
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "empty": 0, "unwanted": 0}
    tilde = "\N{FULLWIDTH TILDE}"
    assert cycled_weights([None, "😀", tilde, "Z"]) == {
        "Z": 1,
        tilde: 2,
        "😀": 3,
        None: 1,
    }


def test_sample_corpus_mix_is_within_half_a_document_of_each_target(
    spark, sample_export, sample_documents
):
    rows = collect_dicts(queries.source_mix(spark, sample_export))
    sizes = {row["doc_id"]: len(row["text"].split()) for row in sample_documents}
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert all(row["taken"] <= 3 * row["size"] for row in source_rows)


def test_thresholds_select_nested_prefixes_of_hash_order(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BITS_PER_LEVEL", 3)
    df = make_documents_df(
        spark, [(key, "word " * (1 + key % 9), "only") for key in range(900)]
    )
    mixer = CorpusMixer()
    rows_by_hash = collect_dicts(
        df.orderBy(shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4))
    )
    sorted_ids = [row["doc_id"] for row in rows_by_hash]
    budgets = [0.1234, 0.5001, 0.9]
    for budget, quotas in zip(budgets, mixer.plan(df, {"only": 1}, budgets)):
        cutoff = min(
            range(901),
            key=lambda count: abs(
                sum(1 + key % 9 for key in sorted_ids[:count]) - budget * 4500
            ),
        )
        assert {row["doc_id"] for row in collect_dicts(mixer.take(df, quotas))} == set(
            sorted_ids[:cutoff]
        )


def test_copy_counts_for_edge_case_rows(spark):
    rows = [
        (None, "one two", None),
        (1, None, None),
        (2, "", "wordless"),
        (3, "twin", "twins"),
        (3, "twin", "twins"),
    ]
    rows.append((4, "long " * 200_000, "large"))
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "copies", "size", "planned"
    )
    mixer = CorpusMixer()
    (quotas,) = mixer.plan(df, cycled_weights)
    assert collect_by_key(
        mixer.count_copies(df, quotas).distinct(), "doc_id", "size", "target", "copies"
    ) == {
        None: (2, 6.0, 3),
        1: (0, 6.0, 3),
        2: (0, 0.0, 0),
        3: (1, 6.0, 3),
        4: (200_000, 199_992.0, 1),
    }
    mixed_rows = collect_dicts(mixer.take(df, quotas))
    assert Counter(row["doc_id"] for row in mixed_rows) == {None: 3, 1: 3, 3: 6, 4: 1}
    assert list(mixed_rows[0]) == df.columns and conflicting_columns_preserved(
        mixed_rows
    )


def test_handles_empty_input_and_rejects_too_many_sources(spark, monkeypatch):
    empty_df = make_documents_df(spark, [])
    assert CorpusMixer().plan(empty_df, cycled_weights) == [[]]
    assert collect_dicts(CorpusMixer().take(empty_df, [])) == []
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="at most 1 sources"):
        CorpusMixer().plan(
            make_documents_df(spark, [(1, "x", "a"), (2, "x", "b")]), cycled_weights
        )
