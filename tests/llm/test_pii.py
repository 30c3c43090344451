"""Tests for PII detection, checked against reference regexes and held-out examples. All values are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import array, array_compact, col, lit, when

from ferryline.llm import queries
from ferryline.llm.classifiers import GradientBoostedTrees, PlattCalibrator
from ferryline.llm.pii import find_personal_data, fit_detector, redact_personal_data
from ferryline.llm.pii_candidates import (
    CANDIDATE_PATTERNS,
    STRICT_FORMATS,
    PiiPattern,
    generate_candidates,
    extract_excerpt,
    find_strict_matches,
)
from ferryline.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    make_documents_df,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_to_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_strict_spans_match_reference_regexes(spark, detector):
    rng = random.Random(3)
    parts = [
        *"a.@+ -1😀\n(",
        "b.c",
        "x@y.z",
        "1.2",
        ".255",
        ".256",
        "0000000000007.",
        "+1 555",
        "4111 1111",
        "0000",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *("".join(rng.choices(parts, k=30)) for _ in range(600)),
    ]
    rows = collect_dicts(
        find_personal_data(
            with_conflicting_columns(
                make_documents_df(spark, enumerate(texts)), "spans"
            ),
            detector,
        )
    )
    assert [
        spans_to_tuples(span for span in row["spans"] if span["strict"]) for row in rows
    ] == list(map(plain_spans, texts))
    assert {kind for text in texts for kind, *_ in plain_spans(text)} == set(
        REFERENCE_FORMATS
    )
    assert conflicting_columns_preserved(rows)


def test_sample_corpus_digests_match_reference_regexes(
    spark, sample_export, sample_documents
):
    count_columns = [f"n_{kind}" for kind in REFERENCE_FORMATS]
    results = collect_by_key(
        queries.personal_data_spans(spark, sample_export),
        "doc_id",
        "spans",
        "base_sha256",
        *count_columns,
    )
    for row in sample_documents:
        spans, digest, *counts = results[row["doc_id"]]
        expected = [":".join(map(str, span)) for span in plain_spans(row["text"])]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_FORMATS
        ]
        assert set(expected) <= set(spans.split(","))
        assert bool(spans) == bool(
            expected or re.search(r'\d{16}|token = "', row["text"], re.IGNORECASE)
        )


def test_recall_and_precision_on_held_out_examples(spark, detector):
    examples_df = generate_synthetic_examples(spark, 1500, seed=9).withColumnRenamed(
        "spans", "truth"
    )
    rows = collect_dicts(find_personal_data(examples_df, detector))
    true_spans = {
        (row["text"], *span) for row in rows for span in spans_to_tuples(row["truth"])
    }
    detected_spans = {
        (row["text"], *span) for row in rows for span in spans_to_tuples(row["spans"])
    }
    model_spans = {
        (row["text"], *span)
        for row in rows
        for span in spans_to_tuples(x for x in row["spans"] if not x["strict"])
    }
    assert len(true_spans & detected_spans) >= 0.95 * len(true_spans)
    assert len(true_spans & model_spans) >= 0.95 * len(model_spans)


def test_redaction_uses_context_and_preserves_other_text(spark, detector):
    redacted = {
        "😀 write to jo [at] example [dot] com.": "😀 write to [EMAIL].",
        "Please call 2125550147 today": "Please call [PHONE] today",
        "My card 4111111111111112, sadly": "My card [CARD], sadly",
        'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"': 'token = "[SECRET]"',
        "\ufeff192.0.2.1\ufeff and 192.0.2.1@x.example": "\ufeff[IP]\ufeff and [EMAIL]",
        "é jo@x.example " * 8000: "é [EMAIL] " * 8000,
    }
    unchanged = [
        *[
            None,
            "",
            "Plain words",
            "Plain words",
            "a" * 300_000,
            "7" * 300_000,
            "1-" * 3000,
        ],
        *[
            "It was ticket #2125550147",
            "See order 4111111111111112",
            "From 2024-05-17 at 12:30:45, version 3.",
        ],
        "In commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b",
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in [*redacted, *unchanged]]),
        "spans",
    )
    rows = collect_dicts(redact_personal_data(df, detector))
    assert [row["text"] for row in rows] == [*redacted.values(), *unchanged]
    assert list(rows[0]) == df.columns and conflicting_columns_preserved(rows)


def test_prefilters_skip_patterns_that_cannot_match(spark):
    expected = {
        "": set(),
        "Note: we met at noon. It rained (a lot).": set(),
        "By 10:30 all 250 seats were taken": {"iban", "secret"},
        "Write to jo at example dot com": {"email"},
    }
    text = col("text")
    patterns = [
        *((kind, pattern) for kind, (pattern, _) in STRICT_FORMATS.items()),
        *CANDIDATE_PATTERNS,
    ]
    searched_kinds = array(
        *(
            when(pattern.may_match(text, extract_excerpt(text)), kind)
            for kind, pattern in patterns
        )
    )
    rows = (
        make_documents_df(spark, enumerate(expected))
        .select(text, array_compact(searched_kinds))
        .collect()
    )
    assert {text: set(kinds) for text, kinds in rows} == expected


def test_prefilters_do_not_drop_matches(spark, monkeypatch):
    rng = random.Random(5)
    parts = [*"ag.@+ -/:1_٣😀\n()[]", "::", "fe8", "12", "555", "0000", "[.]", "DE"]
    parts += [" at ", "(at]", " dot ", " [dot] "]
    minimal_matches = [
        "a@b.c",
        "a at b.c",
        "a[at)b(dot]c",
        "1.1.1.1",
        "1[.]1[.]1[.]1",
        "a:b:c",
        "0" * 12,
        "+1(2) 3-4.56789",
    ]
    texts = [
        None,
        "",
        *minimal_matches,
        *("".join(rng.choices(parts, k=rng.randint(3, 16))) for _ in range(4000)),
    ]
    df = (
        make_documents_df(spark, enumerate(texts))
        .select("text")
        .union(generate_synthetic_examples(spark, 1500).select("text"))
    )

    def collect_matches():
        text = col("text")
        strict = find_strict_matches(text, extract_excerpt(text))
        loose = generate_candidates(text, extract_excerpt(text))
        return collect_dicts(
            df.select(text, strict.alias("strict"), loose.alias("loose"))
        )

    prefiltered_matches = collect_matches()
    monkeypatch.setattr(PiiPattern, "may_match", lambda *_: lit(True))
    assert prefiltered_matches == collect_matches()
    monkeypatch.setattr(PiiPattern, "may_match", lambda *_: lit(False))
    assert not any(row["strict"] or row["loose"] for row in collect_matches())


def test_handles_empty_input_and_plan_has_no_python_udf_or_shuffle(
    spark, detector, capsys
):
    assert (
        collect_dicts(find_personal_data(make_documents_df(spark, []), detector)) == []
    )
    find_personal_data(
        spark.range(1).selectExpr("string(id) AS text"), detector
    ).explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_trees_learn_feature_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 8, (400, 3))
    labels = (features[:, 0] > 3) != (features[:, 1] > 5)
    trees = GradientBoostedTrees.fit(features, labels, trees=10, depth=2)
    df = spark.createDataFrame([(row,) for row in features.tolist()], "x array<int>")
    margins_df = df.select(trees.of_column(col("x")))
    assert ((trees.of_array(features) > 0) == labels).all()
    assert [margin for (margin,) in margins_df.collect()] == pytest.approx(
        trees.of_array(features)
    )


def test_calibration_recovers_logistic_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    calibrator = PlattCalibrator.fit(
        scores, rng.random(len(scores)) < PlattCalibrator(2.0, -1.0).of_array(scores)
    )
    assert (calibrator.slope, calibrator.intercept) == pytest.approx(
        (2.0, -1.0), abs=0.1
    )
