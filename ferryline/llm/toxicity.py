"""Score texts for toxicity after deobfuscating them.

The scorer uses a lexicon learned from labelled documents. Each term (a word or word prefix) is weighted by
how far the lower confidence bound of its toxic rate exceeds the base rate. A text's evidence score is the
sum of its word weights divided by the square root of its length, so incidental matches in a long clean
text score below a few matches in a short toxic one. Platt scaling converts the evidence to a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    avg,
    broadcast,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    left,
    lit,
    min_by,
    regexp_extract_all,
    sqrt,
    transform,
    xxhash64,
)

from ferryline.llm.classifiers import PlattCalibrator
from ferryline.llm.deobfuscation import (
    Deobfuscator,
    count_character_ngrams,
    deobfuscate_texts,
)
from ferryline.llm.expressions import bind_once, top_n_per_bucket
from ferryline.llm.text_functions import MemoCache, map_text, lazy_init_per_worker
from ferryline.storage.folders import materialize

# Prefix lengths for stemming, so that inflected forms unseen in training still get a weight.
STEM_LENGTHS = (5, 7)

# Z-score for the lower confidence bound on a term's toxic rate.
WEIGHT_SHRINKAGE = 3.0

# Smoothing constant added to the word count, so that one word cannot dominate a short text's score.
LENGTH_PRIOR = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A character n-gram language model, term weights, and a calibrator for the evidence score."""

    ngrams: Mapping[str, int]
    weights: Mapping[str, float]
    calibration: PlattCalibrator


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 50_000,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit the language model on all documents, and the lexicon on those labelled 0 or 1 in ``labels_df``.

    At most ``max_examples`` labelled documents are sampled by key hash, and about ``max_terms`` of the
    highest-weighted terms are kept. Null keys and labels are ignored; a key with conflicting labels is
    treated as toxic. Exact and near duplicates are removed, since otherwise the rare words of one heavily
    duplicated text would all look toxic. If there are no toxic examples, every text scores close to 0.
    """
    ngrams = count_character_ngrams(documents_df, text_col)
    sampled_labels_df = (
        labels_df.select(
            col(key_col).alias("key"), col(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("key")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("key"), "key")
        .limit(max_examples)
    )
    labelled_df = documents_df.select(
        col(key_col).alias("key"), col(text_col).alias("text")
    ).join(broadcast(sampled_labels_df), "key")
    examples_df = materialize(
        deobfuscate_texts(_deduplicate_examples(labelled_df), ngrams).select(
            "toxic", "restored"
        )
    )
    base_rate = examples_df.agg(avg(col("toxic").cast("int"))).first()[0]
    if not base_rate:
        return ToxicityModel(ngrams, {}, PlattCalibrator(0.0, -10.0))

    terms_df = _build_lexicon(examples_df, base_rate)
    lexicon = top_n_per_bucket(
        terms_df, "term", "weight", math.ceil(max_terms / 500), 500
    ).collect()
    weights = {row.term: row.weight for row in lexicon if row.weight > 0}
    return ToxicityModel(ngrams, weights, _calibrate(examples_df, lexicon))


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite ``score``, the probability that the text is toxic.

    The score depends only on the full text, so duplicates get the same score. A null or empty text
    scores the same as one with no lexicon matches. Other columns pass through unchanged.
    """

    def build_scorer(
        ngrams: Mapping[str, int], weights: Mapping[str, float]
    ) -> Callable[[str], float]:
        deobfuscator = Deobfuscator(ngrams)
        return _make_evidence_scorer(weights, deobfuscator.pieces, deobfuscator.restore)

    scorer = lazy_init_per_worker(
        documents_df.sparkSession, build_scorer, model.ngrams, model.weights
    )
    return documents_df.withColumn(
        "score", model.calibration.of_column(map_text(text_col, scorer, pa.float64()))
    )


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(col(text_col), lit(r"\p{L}+"), 0)


def _deduplicate_examples(labelled_df: DataFrame) -> DataFrame:
    """Deduplicate by key, then by label and the MinHash of word 4-grams (``family``).

    Near duplicates usually share a MinHash. Only texts that share a key or a MinHash need to be
    compared, so only those are shuffled.
    """

    def min_hash(words: Column) -> Column:
        return array_min(
            transform(
                words, lambda _, i: xxhash64(*(get(words, i + j) for j in range(4)))
            )
        )

    sample_df = materialize(
        labelled_df.withColumn("family", bind_once(_extract_words("text"), min_hash))
    )
    # Safe to broadcast: the sample has at most ``max_examples`` keys regardless of corpus size.
    singleton_keys_df = broadcast(_find_singleton_keys(sample_df))
    duplicates_df = sample_df.join(singleton_keys_df, "key", "left_anti")
    one_per_key_df = duplicates_df.groupBy("key", "toxic").agg(
        F.min("text").alias("text"), min_by("family", "text").alias("family")
    )
    deduplicated_df = one_per_key_df.groupBy("toxic", "family").agg(
        F.min("text").alias("text")
    )
    return (
        sample_df.join(singleton_keys_df, "key", "left_semi")
        .drop("key")
        .unionByName(deduplicated_df)
    )


def _find_singleton_keys(sample_df: DataFrame) -> DataFrame:
    """Return the keys that occur once and share their label and MinHash with no other row."""
    unique_keys_df = sample_df.groupBy("key").count().filter("count = 1")
    clusters_df = sample_df.groupBy("toxic", "family").agg(
        F.min("key").alias("key"), count("*").alias("members")
    )
    return (
        clusters_df.filter("members = 1")
        .join(broadcast(unique_keys_df), "key", "left_semi")
        .select("key")
    )


def _build_lexicon(examples_df: DataFrame, base_rate: float) -> DataFrame:
    """Compute each term's ``weight``, and its leave-one-out weights without one toxic or one clean example."""

    def extract_terms(words: Column) -> Column:
        def extract_stems(length: int) -> Column:
            eligible_words = F.filter(words, lambda word: F.length(word) >= length)
            return transform(
                eligible_words, lambda word: concat(left(word, lit(length)), lit("-"))
            )

        return array_distinct(concat(words, *map(extract_stems, STEM_LENGTHS)))

    def compute_weight(toxic_count: Column, total_count: Column) -> Column:
        # Lower bound of the Wilson score interval minus the base rate, clipped at zero.
        margin = WEIGHT_SHRINKAGE * sqrt(
            toxic_count * (total_count - toxic_count) / total_count
            + WEIGHT_SHRINKAGE**2 / 4
        )
        return greatest(
            (toxic_count + WEIGHT_SHRINKAGE**2 / 2 - margin)
            / (total_count + WEIGHT_SHRINKAGE**2)
            - base_rate,
            lit(0.0),
        )

    toxic_count = col("toxic")
    total_count = col("total")
    return (
        examples_df.select(
            "toxic",
            explode(
                bind_once(array_distinct(_extract_words("restored")), extract_terms)
            ).alias("term"),
        )
        .groupBy("term")
        .agg(count_if("toxic").alias("toxic"), count("*").alias("total"))
        .filter(toxic_count > 1)
        .select(
            "term",
            compute_weight(toxic_count, total_count).alias("weight"),
            compute_weight(toxic_count - 1, greatest(total_count - 1, lit(1))).alias(
                "without_toxic"
            ),
            compute_weight(
                toxic_count, greatest(total_count - 1, toxic_count, lit(1))
            ).alias("without_clean"),
        )
        .filter("without_clean > 0")
    )


def _calibrate(examples_df: DataFrame, lexicon: list) -> PlattCalibrator:
    """Fit the calibrator on leave-one-out scores, so each example is scored like unseen text."""

    def score_examples(is_toxic: bool, weight_col: str) -> DataFrame:
        weights = {row.term: row[weight_col] for row in lexicon}
        evidence = map_text(
            "restored",
            lazy_init_per_worker(
                examples_df.sparkSession, _make_evidence_scorer, weights
            ),
            pa.float64(),
        )
        return examples_df.filter(col("toxic") == is_toxic).select(evidence, "toxic")

    scored_rows = (
        score_examples(True, "without_toxic")
        .union(score_examples(False, "without_clean"))
        .collect()
    )
    return PlattCalibrator.fit(*map(np.array, zip(*sorted(scored_rows))))


def _make_evidence_scorer(
    weights: Mapping[str, float],
    split: Callable[[str], list[str]] = str.split,
    restore: Callable[[str], str] = str,
) -> Callable[[str], float]:
    """Build a function that computes a text's evidence score.

    Most tokens repeat, so the result of deobfuscating and scoring each one is memoized.
    """
    word_pattern = re.compile(r"[^\W\d_]+")
    min_stem_length = min(STEM_LENGTHS)
    prefixes = {
        term.rstrip("-")[:min_stem_length] for term, weight in weights.items() if weight
    }

    def score_word(word: str) -> float:
        return max(
            weights.get(word, 0.0),
            *[weights.get(f"{word[:length]}-", 0.0) for length in STEM_LENGTHS],
        )

    def score_token(token: str) -> float:
        return sum(
            [
                score_word(word)
                for word in word_pattern.findall(restore(token))
                if word[:min_stem_length] in prefixes
            ]
        )

    score_cache = MemoCache(score_token)

    def score_text(text: str) -> float:
        tokens = split(text)
        return sum(map(score_cache.__getitem__, tokens)) / math.sqrt(
            len(tokens) + LENGTH_PRIOR
        )

    return score_text
