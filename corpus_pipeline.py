"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

Each stage takes a Spark session, the previous stage's output and the input table directory. Every stage
except the last preserves its input columns, regardless of their names. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from ferryline.llm import byte_bpe
from ferryline.llm.jaccard import jaccard_join, deduplicate_by_component
from ferryline.llm.mixing import CorpusMixer, cycled_weights
from ferryline.llm.pii import fit_detector, redact_personal_data
from ferryline.llm.pii_examples import generate_synthetic_examples
from ferryline.llm.quality import fit_likelihood_ratio, score_quality
from ferryline.llm.queries import (
    read_table,
    round_trip_digests,
    load_standard_vocabulary,
    read_trusted_ids,
)
from ferryline.storage.folders import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or unlike the trusted set. Identical texts get the same result."""
    model = fit_likelihood_ratio(docs, read_trusted_ids(spark, sf_dir))
    return (
        score_quality(docs.select(struct("*").alias("row"), "text"), model)
        .filter("kept")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact or near duplicates. Rows with no words or no id are kept."""
    return deduplicate_by_component(docs, jaccard_join(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted_df = redact_personal_data(
        docs, fit_detector(generate_synthetic_examples(spark))
    )
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that source weights cycle through 1, 2, 3. Null counts as a source."""
    mixer = CorpusMixer()
    (quotas,) = mixer.plan(docs, cycled_weights)
    return mixer.take(docs, quotas)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` with digests of the ids and the decoded text. Null text yields no ids."""
    vocabulary = load_standard_vocabulary()
    encoded_df = byte_bpe.encode(docs.select("doc_id", "text"), vocabulary).drop("text")
    return byte_bpe.decode(encoded_df, vocabulary).select(
        "doc_id", *round_trip_digests(), "token_ids"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
