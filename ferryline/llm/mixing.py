"""Mix sources to target weights using deterministic, hash-based sampling.

Each source's target consists of a number of full passes plus a remainder, which is filled by the documents
whose hash is below a threshold. The threshold is found without sorting: word counts are summed by source
and hash prefix, and only the boundary bucket, where the running total crosses the remainder, is subdivided.
A document's hash does not depend on the budget, so a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from ferryline.llm.expressions import nested_literal, unpack_row, split_words
from ferryline.storage.folders import materialize

Source = str | None
Weights = Mapping[Source, float]

# The plan has one row per source and is broadcast. Exceeding this limit raises an error instead of truncating.
MAX_SOURCES = 200_000

HASH_BITS = 60
BITS_PER_LEVEL = 12


class SamplingQuota(NamedTuple):
    """A source's quota: each document is sampled ``passes`` times, plus once if its hash is below ``threshold``."""

    source: Source
    source_size: int
    target: float
    passes: int
    threshold: int


class _ThresholdSearch(NamedTuple):
    """Search state for a threshold with leading bits ``prefix`` and ``missing`` words still needed below it."""

    number: int
    source: Source
    prefix: int
    missing: float


@dataclass(frozen=True)
class CorpusMixer:
    """Plans and samples corpus mixes, with sizes measured in words.

    Null text counts as zero words, null is a valid source, and a null id is hashed like any other value.
    Rows with the same id and text share a hash, so they are sampled the same number of times. Empty input
    produces an empty plan and an empty mix.
    """

    max_passes: int = 3
    seed: int = 0
    key: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def plan(
        self,
        documents: DataFrame,
        weights: Weights | Callable[[list[Source]], Weights],
        budgets: Sequence[float] = (1.0,),
    ) -> list[list[SamplingQuota]]:
        """Compute the sampling quotas for each budget, given as a fraction of the total word count.

        ``weights`` may be a function of the sources in the data. Sources without a weight are not sampled.
        Each source's word count is within half a document of its target, counting duplicate rows as one document.
        """
        measured = materialize(documents.select(*self._measures()))
        source_totals = (
            measured.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1)
        )
        if len(source_totals) > MAX_SOURCES:
            raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
        sizes = dict(source_totals)
        weights = weights(list(sizes)) if callable(weights) else weights

        quotas, searches = [], []
        for budget in budgets:
            targets = allocate_budget(
                Fraction(budget) * sum(sizes.values()), weights, sizes, self.max_passes
            )
            for source, target in targets.items():
                passes, remainder = divmod(target, sizes[source] or 1)
                if remainder:
                    searches.append(
                        _ThresholdSearch(len(quotas), source, 0, float(remainder))
                    )
                quotas.append(
                    SamplingQuota(source, sizes[source], float(target), passes, 0)
                )
        for quota_index, threshold in _find_thresholds(measured, searches).items():
            quotas[quota_index] = quotas[quota_index]._replace(threshold=threshold)
        return [
            quotas[index * len(sizes) : (index + 1) * len(sizes)]
            for index in range(len(budgets))
        ]

    def count_copies(
        self, documents: DataFrame, quotas: Sequence[SamplingQuota]
    ) -> DataFrame:
        """Add or replace the ``size``, ``source_size``, ``target`` and ``copies`` columns."""
        return unpack_row(
            self._with_copies(documents, quotas),
            ["size", "source_size", "target", "copies"],
        )

    def take(self, documents: DataFrame, quotas: Sequence[SamplingQuota]) -> DataFrame:
        """Return the mix, with each row unchanged and repeated as many times as it is sampled."""
        sampled_df = self._with_copies(documents, quotas).selectExpr(
            "explode(array_repeat(row, copies)) AS row"
        )
        return unpack_row(sampled_df, [])

    def _measures(self) -> list[Column]:
        sample_hash = shiftrightunsigned(
            xxhash64(lit(self.seed), self.key, self.text), 64 - HASH_BITS
        )
        word_count = size(split_words(self.text)).cast("long")
        return [
            col(self.source).cast("string").alias("source"),
            word_count.alias("size"),
            sample_hash.alias("draw"),
        ]

    def _with_copies(
        self, documents: DataFrame, quotas: Sequence[SamplingQuota]
    ) -> DataFrame:
        fields = "source:string, source_size:bigint, target:double, passes:int, threshold:bigint"
        quotas_df = _inline_table(
            documents.sparkSession, quotas, fields
        ).withColumnRenamed("source", "planned")
        measured = documents.select(struct("*").alias("row"), *self._measures())
        joined_df = measured.join(
            broadcast(quotas_df), expr("source <=> planned"), "left"
        )
        return joined_df.withColumn(
            "copies", expr("coalesce(passes + int(draw < threshold), 0)")
        )


def cycled_weights(
    sources: list[Source], cycle: Sequence[float] = (1, 2, 3)
) -> Weights:
    """Assign weights from ``cycle`` round-robin to the sources, sorted by code point with null last."""
    sorted_sources = sorted(sources, key=lambda source: (source is None, source or ""))
    return {
        source: cycle[index % len(cycle)] for index, source in enumerate(sorted_sources)
    }


def allocate_budget(
    budget: Fraction, weights: Weights, sizes: Mapping[Source, int], max_passes: int
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, capping each source at ``max_passes`` and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()) or budget < 0:
        raise ValueError("weights and budgets cannot be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    # Sort by size-to-weight ratio so that sources that hit the cap are allocated first.
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            Fraction(max_passes * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def _find_thresholds(
    measured: DataFrame, searches: list[_ThresholdSearch]
) -> dict[int, int]:
    """Refine each search with one histogram per level until its boundary bucket contains a single hash."""
    thresholds, shift = {}, HASH_BITS
    while searches:
        shift -= BITS_PER_LEVEL
        boundaries = _find_boundary_buckets(measured, searches, shift).collect()
        searches = []
        for boundary in boundaries:
            if boundary.least == boundary.greatest:
                thresholds[boundary.number] = boundary.least + (
                    2 * boundary.missing >= boundary.words
                )
            else:
                searches.append(
                    _ThresholdSearch(
                        boundary.number,
                        boundary.source,
                        boundary.bucket,
                        boundary.missing,
                    )
                )
    return thresholds


def _find_boundary_buckets(
    measured: DataFrame, searches: list[_ThresholdSearch], shift: int
) -> DataFrame:
    """For each search, return the bucket under its prefix where the cumulative word count first exceeds ``missing``."""
    fields = "number:int, source:string, prefix:bigint, missing:double"
    searches_df = _inline_table(
        measured.sparkSession, searches, fields
    ).withColumnRenamed("source", "searched")
    join_condition = expr(
        f"source <=> searched AND shiftright(draw, {shift + BITS_PER_LEVEL}) = prefix"
    )
    histogram = (
        measured.filter("size > 0")
        .join(broadcast(searches_df), join_condition)
        .groupBy(
            "number", "source", "missing", shiftright("draw", shift).alias("bucket")
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("least"),
            F.max("draw").alias("greatest"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("number").orderBy("bucket")
    ) - col("words")
    return histogram.withColumn("missing", col("missing") - preceding_words).filter(
        "missing >= 0 AND missing < words"
    )


def _inline_table(
    spark: SparkSession, rows: Sequence[SamplingQuota | _ThresholdSearch], fields: str
) -> DataFrame:
    return spark.tvf.inline(
        nested_literal([row._asdict() for row in rows], f"array<struct<{fields}>>")
    )
