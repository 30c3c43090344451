"""Detect and redact personally identifiable information (PII).

Matches of four strict formats are always reported. In addition, loose patterns generate overlapping
candidate spans, gradient-boosted trees score them by format and context, and a calibrated threshold per
PII kind filters them. Detection and redaction are row-level expressions, so they take one scan and no shuffle.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    concat,
    decode,
    element_at,
    encode,
    explode,
    greatest,
    length,
    lit,
    size,
    sort_array,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from ferryline.llm.classifiers import GradientBoostedTrees, PlattCalibrator
from ferryline.llm.expressions import (
    bind_once,
    nested_literal,
    record,
    prefix_scan,
    text_or_empty,
)
from ferryline.llm.pii_candidates import (
    PII_KINDS,
    generate_candidates,
    extract_excerpt,
    extract_features,
    find_strict_matches,
)

# Probability thresholds to try during tuning. Ties go to the earliest entry.
CANDIDATE_THRESHOLDS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9)


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees, a margin-to-probability calibrator, and a decision threshold for each of ``PII_KINDS``."""

    trees: GradientBoostedTrees
    calibration: PlattCalibrator
    thresholds: tuple[float, ...]

    def probability(self, candidate: Column) -> Column:
        return self.calibration.of_column(
            bind_once(extract_features(candidate), self.trees.of_column)
        )


def fit_detector(
    examples: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 2.0
) -> PiiDetector:
    """Train a detector on ``text`` and its ground-truth ``spans`` (structs of ``kind``, ``start`` and ``end``).

    A candidate is labelled positive if it exactly matches a ground-truth span. At most ``max_candidates``
    are sampled, by a hash of their source text. Candidates from a third of the texts are held out from
    tree training to calibrate the scores and tune the thresholds, with each false negative weighted as
    ``false_negative_cost`` false positives.
    """
    text = text_or_empty("text")
    candidates_df = examples.select(
        xxhash64("text").alias("draw"),
        "spans",
        explode(generate_candidates(text, extract_excerpt(text))).alias("found"),
    )
    candidate = col("found")
    candidate_span = record(
        kind=_kind_name(candidate), start=candidate["start"], end=candidate["end"]
    )
    label = array_contains("spans", candidate_span).eqNullSafe(True)
    labelled_df = candidates_df.select(
        "draw",
        "found.kind",
        label.alias("right"),
        extract_features(candidate).alias("features"),
    )
    sample = labelled_df.orderBy("draw", "features", "right").take(max_candidates)
    if not sample:
        raise ValueError("the examples hold nothing that looks like personal data")
    text_hashes, kinds, labels, features = map(np.array, zip(*sample))
    is_holdout = text_hashes % 3 == 0
    trees = GradientBoostedTrees.fit(features[~is_holdout], labels[~is_holdout])
    margins, kinds, labels = (
        trees.of_array(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    calibrator = PlattCalibrator.fit(margins, labels)
    probabilities = calibrator.of_array(margins)

    def tune_threshold(kind: int) -> float:
        positive_probs = probabilities[(kinds == kind) & labels]
        negative_probs = probabilities[(kinds == kind) & ~labels]
        return min(
            CANDIDATE_THRESHOLDS,
            key=lambda threshold: false_negative_cost
            * (positive_probs < threshold).sum()
            + (negative_probs >= threshold).sum(),
        )

    return PiiDetector(
        trees, calibrator, tuple(map(tune_threshold, range(len(PII_KINDS))))
    )


def find_personal_data(
    documents: DataFrame, detector: PiiDetector, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column: structs of ``kind``, ``start``, ``end``, ``strict`` and ``probability``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind in
    ``PII_KINDS`` order. All strict matches are included, even if they overlap. A candidate whose
    probability is at or above its threshold is included unless it is contained in another span.

    Each row is scanned in full and independently, so duplicate rows get the same result. Null or empty
    text has no spans. An existing ``spans`` column is replaced, and all other columns pass through.
    """
    return documents.withColumn("spans", _detect_spans(text_or_empty(text), detector))


def redact_personal_data(
    documents: DataFrame, detector: PiiDetector, text: str = "text"
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Null text, text without spans and
    all other columns are left unchanged.
    """
    original_text = col(text)
    spans = _detect_spans(text_or_empty(text), detector)
    return documents.withColumn(
        text,
        bind_once(
            spans,
            lambda detected: when(
                size(detected) > 0, _mask_spans(original_text, detected)
            ).otherwise(original_text),
        ),
    )


def _kind_name(span: Column) -> Column:
    return nested_literal(PII_KINDS, "array<string>")[span["kind"]]


def _detect_spans(text: Column, detector: PiiDetector) -> Column:
    def build_span(match: Column, from_model: bool, probability: Column) -> Column:
        # Sorting by these fields places each span after every span that contains it.
        sort_keys = {
            "start": match["start"],
            "shortness": -match["end"],
            "learned": lit(from_model),
        }
        return record(
            **sort_keys, kind=match["kind"], end=match["end"], probability=probability
        )

    def drop_nested_candidates(spans: Column) -> Column:
        return bind_once(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda x, i: ~x["learned"] | (x["end"] > max_ends[i])
            ),
        )

    def find_spans(excerpt: Column) -> Column:
        thresholds = nested_literal(detector.thresholds, "array<double>")
        strict_spans = transform(
            find_strict_matches(text, excerpt),
            lambda match: build_span(match, False, lit(1.0)),
        )
        scored_spans = transform(
            generate_candidates(text, excerpt),
            lambda match: build_span(match, True, detector.probability(match)),
        )
        return concat(
            strict_spans,
            F.filter(scored_spans, lambda x: x["probability"] >= thresholds[x["kind"]]),
        )

    filtered_spans = bind_once(
        sort_array(bind_once(extract_excerpt(text), find_spans)), drop_nested_candidates
    )
    sorted_spans = sort_array(
        transform(
            filtered_spans, lambda x: record(start=x["start"], kind=x["kind"], span=x)
        )
    )["span"]
    return transform(
        sorted_spans,
        lambda x: record(
            kind=_kind_name(x),
            start=x["start"],
            end=x["end"],
            strict=~x["learned"],
            probability=x["probability"],
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element ``i`` is the maximum end offset of the first ``i`` spans."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Fixed-width UTF-32 allows slicing without rescanning from the start."""

    def build_masked_text(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            with_bom = concat(
                lit(codecs.BOM_UTF32_BE),
                substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
            )
            return decode(with_bom, "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    return bind_once(
        encode(text, "UTF-32"),
        lambda utf32_bytes: bind_once(
            _running_max_end(spans),
            lambda max_ends: build_masked_text(utf32_bytes, max_ends),
        ),
    )
