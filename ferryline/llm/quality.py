"""Quality filtering by the likelihood ratio of trusted text to the raw corpus.

Both are modelled as multinomials over hashed terms and pairs of terms, as in Xie et al., "Data Selection
for Language Models via Importance Resampling" (NeurIPS 2023). Fitting is one scan that shuffles a row
per bucket and task; judging is one scan without a shuffle. All of it runs in built-in functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
)

from ferryline.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    broadcast_if_small,
    nested_literal,
    record,
    text_or_empty,
    with_struct_fields,
    split_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Punctuation is a term of its own, so the same decoration on different words falls into one bucket.
TERM_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"


@dataclass(frozen=True)
class QualityRules:
    """A document must have enough words, not too many of them repeated, and a high enough score.

    Most of a usable corpus is like the trusted text and scores about 0, so ``min_log_ratio`` lies
    below that: it rejects what is clearly unlike trusted text, not a fixed share of the corpus.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """For each hash bucket, the log of its probability in trusted text over that in the corpus."""

    log_ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """The mean log ratio of a text's n-grams, or 0 if it has none."""
        table = nested_literal(self.log_ratios, "array<double>")

        def mean(buckets: Column) -> Column:
            total = aggregate(
                buckets, lit(0.0), lambda so_far, bucket: so_far + table[bucket]
            )
            return total / greatest(size(buckets), lit(1))

        return bind_once(_ngram_buckets(text, len(self.log_ratios)), mean)


def fit_likelihood_ratio(
    documents: DataFrame,
    trusted: DataFrame,
    buckets: int = 2**14,
    prior: float = 5.0,
    key: str = "doc_id",
    text: str = "text",
) -> LikelihoodRatioModel:
    """Count the n-grams of all ``documents``, and of those whose ``key`` is listed in ``trusted``.

    The trusted counts are smoothed towards the corpus with ``prior`` n-grams per bucket, so a small
    trusted set gives ratios near 1, and an empty one rejects nothing. Every row counts, repeated or
    not; a row with a null key is never trusted.
    """
    listed = broadcast_if_small(
        trusted.select(col(key).alias("key"), lit(True).alias("trusted")).distinct()
    )
    counts = (
        documents.select(col(key).alias("key"), col(text).alias("text"))
        .join(listed, "key", "left")
        .select(
            "trusted", explode(_ngram_buckets(col("text"), buckets)).alias("bucket")
        )
        .groupBy("bucket")
        .agg(count("*").alias("raw"), count("trusted").alias("trusted"))
        .collect()
    )
    trusted_share = sum(row.trusted for row in counts) / max(
        1, sum(row.raw for row in counts)
    )
    ratios = {
        row.bucket: (row.trusted + prior) / (row.raw * trusted_share + prior)
        for row in counts
    }
    return LikelihoodRatioModel(
        tuple(round(math.log(ratios.get(bucket, 1.0)), 6) for bucket in range(buckets))
    )


def score_quality(
    documents: DataFrame,
    model: LikelihoodRatioModel,
    rules: QualityRules = QualityRules(),
    text: str = "text",
) -> DataFrame:
    """Add each document's statistics, its score and the verdict.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of ``SYMBOL``).
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words in any run of three words that the text holds more than once.
    - ``base_failed``: too few words, or too many repeated ones.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least the threshold; a tie is kept.

    Every row is judged by its whole text alone, so repeated rows agree. A null or empty text has
    zeros and fails. The new columns replace any of the same names, and the others pass through.
    """
    whole = text_or_empty(text)

    def verdict(words: Column, repeated: Column, score: Column) -> Column:
        n_words = size(words).cast("long")
        failed = (n_words < rules.min_words) | (
            100 * repeated > rules.max_repeated_percent * n_words
        )
        return record(
            n_words=n_words,
            word_chars=length(array_join(words, "")).cast("long"),
            n_symbols=regexp_count(whole, lit(SYMBOL_PATTERN)).cast("long"),
            n_dup_lines=_count_duplicate_lines(whole).cast("long"),
            n_repeat_words=repeated,
            base_failed=failed,
            kept=~failed & (score >= rules.min_log_ratio),
            log_ratio=score,
        )

    def judge(words: Column) -> Column:
        measures = record(
            repeated=_count_repeated_words(words).cast("long"), score=model.score(whole)
        )
        return bind_once(
            measures, lambda found: verdict(words, found["repeated"], found["score"])
        )

    return with_struct_fields(documents, bind_once(split_words(text), judge))


def _ngram_buckets(text: Column, buckets: int) -> Column:
    """Two buckets per term: one for the term, and one for the pair that it ends."""

    def with_pairs(singles: Column) -> Column:
        pairs = transform(
            singles, lambda term, i: pmod(F.hash(get(singles, i - 1), term), buckets)
        )
        return concat(singles, pairs)

    terms = regexp_extract_all(text, lit(TERM_PATTERN), 0)
    return bind_once(
        transform(terms, lambda term: pmod(F.hash(term), buckets)), with_pairs
    )


def _count_duplicate_lines(text: Column) -> Column:
    filled = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(filled, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Sorting numbers that pack a window's hash and start finds suspects; only those compare as text."""

    def window(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    starts = sequence(lit(0), size(words) - 3)
    packed = transform(
        starts, lambda start: shiftleft(F.hash(*window(start)).cast("long"), 32) + start
    )
    suspects = transform(
        _filter_duplicates_by_key(packed, lambda x: shiftright(x, 32)),
        lambda x: x.bitwiseAND(2**32 - 1),
    )
    spelled = transform(
        suspects, lambda start: record(text=concat_ws(" ", *window(start)), start=start)
    )
    covered = transform(
        _filter_duplicates_by_key(spelled, lambda x: x["text"]),
        lambda x: sequence(x["start"], x["start"] + 2),
    )
    return when(size(words) > 3, size(array_distinct(flatten(covered)))).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The elements whose ``key`` another element has too. Elements must sort by their key first."""

    def keep(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: (key(x) == key(get(ordered, i - 1)))
            | (key(x) == key(get(ordered, i + 1))),
        )

    return bind_once(sort_array(values), keep)
