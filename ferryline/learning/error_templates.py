"""Mine templates from free-text error messages.

Each message is first normalized to a *shape*: quoted text, email addresses and numbers become
wildcards, and repeated phrases are collapsed. Further wildcards are then learned from the data: where
several shapes differ in only one word, that word also becomes a wildcard.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    regexp_replace,
    trim,
    xxhash64,
)

from ferryline.operators.joins import skew_aware_join
from ferryline.operators.queue import deduplicate_changes
from ferryline.operators.reconcile import deduplicate_replies, explode_reply_entries
from ferryline.storage.folders import materialize

WILDCARD = "<*>"

# Regex replacements that normalize a message, applied in order.
_NORMALIZATION_RULES = (
    (r"\s+", " "),
    (r'"[^"]*"', f'"{WILDCARD}"'),
    (r"(?<![\w.+-])[\w.+-]++@[\w.-]++", WILDCARD),
    (r"(?<![\w-])(?=[\w-]*?\d)[\w-]++(?:[.,:]\d[\w-]*+)*+", WILDCARD),
    (r"(?<!\S)(\S++(?: \S++){0,11}?)(?: \1(?!\S))++", "[$1]+"),
    # A truncated message can end with a partial repetition.
    (r"(\[(?=[^\[\]]*+\]\+ )([^\[\]]+)[^\[\]]*+\]\+) \2$", "$1"),
)


def collect_errors(
    queue_df: DataFrame,
    dead_letters_df: DataFrame,
    batch_replies_df: DataFrame,
    deal_replies_df: DataFrame,
) -> DataFrame:
    """Return every recorded error ``message``, with its ``source`` and the ``source_key`` of its row."""

    def select_errors(
        df: DataFrame, source: str, message_col: str, *key_exprs: str
    ) -> DataFrame:
        return df.selectExpr(
            f"'{source}' AS source",
            f"concat_ws('/', {', '.join(key_exprs)}) AS source_key",
            f"{message_col} AS message",
        )

    unique_dead_letters_df = dead_letters_df.dropDuplicates(
        ["row_id", "dlq_inserted_at"]
    )
    failed_df = deduplicate_changes(queue_df.filter("sync_error IS NOT NULL"))
    error_dfs = [
        select_errors(failed_df, "change_queue", "sync_error", "row_id"),
        select_errors(
            unique_dead_letters_df,
            "dead_letters",
            "sync_error",
            "row_id",
            "unix_micros(dlq_inserted_at)",
        ),
        select_errors(
            deduplicate_replies(batch_replies_df),
            "batch_replies",
            "error",
            "batch_id",
            "attempt",
        ),
        select_errors(
            explode_reply_entries(batch_replies_df),
            "batch_items",
            "message",
            "batch_id",
            "attempt",
            "entry_no",
        ),
        select_errors(deal_replies_df, "deal_replies", "error", "call_id"),
    ]
    return reduce(DataFrame.unionByName, error_dfs).filter("message IS NOT NULL")


def normalize_message(message: Column | str) -> Column:
    """Mask obviously variable values with wildcards and collapse repeated phrases to ``[phrase]+``."""
    return reduce(
        lambda text, rule: trim(regexp_replace(text, *rule)),
        _NORMALIZATION_RULES,
        message,
    )


def learn_templates(
    shapes_df: DataFrame, min_variants: int = 3, min_fixed_words: int = 3
) -> DataFrame:
    """Return the ``template`` of each distinct ``shape``.

    A word becomes a wildcard if at least ``min_variants`` templates differ only at that position, or if
    one of them already has a wildcard there, provided ``min_fixed_words`` remain. Each iteration adds
    at most one wildcard per template, until convergence.
    """
    templates_df = materialize(
        shapes_df.select("shape").distinct().withColumn("template", col("shape"))
    )
    while True:
        generalized_df = materialize(
            _generalize_templates(
                templates_df.select("template").distinct(),
                min_variants,
                min_fixed_words,
            )
        )
        if generalized_df.isEmpty():
            return templates_df
        templates_df = materialize(
            skew_aware_join(templates_df, generalized_df, ["template"]).selectExpr(
                "shape", "coalesce(wider, template) AS template"
            )
        )


def _generalize_templates(
    templates_df: DataFrame, min_variants: int, min_fixed_words: int
) -> DataFrame:
    """Return the generalized form (``wider``) of each template that can take one more wildcard.

    Avoids pairwise comparison. Each word gets a hash of its *context* (all other words and their
    positions), so templates that differ only in that word share a grouping key.
    """
    tokenized_df = templates_df.selectExpr(
        "*", "md5(template) AS template_key", "split(template, ' ') AS words"
    )
    positions_df = (
        tokenized_df.selectExpr(
            "template_key",
            "words",
            "aggregate(transform(words, (word, i) -> xxhash64(i, word)), 0L, (a, b) -> a ^ b) AS whole",
            f"size(filter(words, word -> NOT contains(word, '{WILDCARD}'))) AS fixed_words",
        )
        .selectExpr(
            "template_key", "whole", "fixed_words", "posexplode(words) AS (place, word)"
        )
        .filter(
            f"fixed_words - IF(contains(word, '{WILDCARD}'), 0, 1) >= {min_fixed_words}"
        )
        .selectExpr(
            "template_key",
            "place",
            "whole ^ xxhash64(place, word) AS context",
            f"word = '{WILDCARD}' AS open",
        )
    )
    candidates_df = (
        positions_df.groupBy("place", "context")
        .agg(count("*").alias("variants"), bool_or("open").alias("any_open"))
        .filter(f"variants >= {min_variants} OR (variants > 1 AND any_open)")
    )
    best_positions_df = (
        skew_aware_join(
            positions_df.filter("NOT open"),
            candidates_df,
            ["place", "context"],
            "inner",
        )
        .groupBy("template_key")
        .agg(expr("max_by(place, struct(variants, place)) AS place"))
    )
    generalized_expr = f"array_join(transform(words, (word, i) -> IF(i = place, '{WILDCARD}', word)), ' ') AS wider"
    return tokenized_df.join(best_positions_df, "template_key").selectExpr(
        "template", generalized_expr
    )


def assign_templates(errors_df: DataFrame) -> DataFrame:
    """Add ``template``, a stable ``template_id`` and ``template_size`` to each error."""
    normalized_df = materialize(
        errors_df.withColumn("shape", normalize_message("message"))
    )
    shape_counts_df = (
        normalized_df.groupBy("shape")
        .count()
        .join(learn_templates(normalized_df), "shape")
    )
    template_sizes_df = shape_counts_df.groupBy("template").agg(
        F.sum("count").alias("template_size")
    )
    templates_df = skew_aware_join(shape_counts_df, template_sizes_df, ["template"])
    return skew_aware_join(normalized_df, templates_df, ["shape"]).select(
        *errors_df.columns,
        xxhash64("template").alias("template_id"),
        "template",
        "template_size",
    )
