"""Queries that run the corpus operators with standard settings, given a session and a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Queries return a compact summary per row;
call the operators directly to get the texts, spans, ids and files.
"""

from __future__ import annotations

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    replace,
    sha2,
    size,
    substring,
    to_json,
    transform,
)

from ferryline.llm import byte_bpe
from ferryline.llm.expressions import bind_once, text_or_empty
from ferryline.llm.jaccard import jaccard_join
from ferryline.llm.mixing import CorpusMixer, cycled_weights
from ferryline.llm.pii import find_personal_data, fit_detector
from ferryline.llm.pii_candidates import STRICT_FORMATS
from ferryline.llm.pii_examples import generate_synthetic_examples
from ferryline.llm.quality import fit_likelihood_ratio, score_quality
from ferryline.llm.search import top_k
from ferryline.llm.sharding import interleave_shards
from ferryline.llm.token_files import read_token_files, write_token_files
from ferryline.llm.toxicity import fit_toxicity, score_toxicity
from ferryline.storage.folders import get_shared_folder, generate_unique_name

NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 5
QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the documents labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.from_rank_file(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word statistics, its likelihood ratio, and whether it passes the quality filter."""
    documents_df = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return score_quality(
        documents_df,
        fit_likelihood_ratio(documents_df, read_trusted_ids(spark, sf_dir)),
    ).drop("text")


def interleaved_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, with the stored size and checksum of its text after sharding.

    Shards are balanced by row count. Adding a shard would move rows between all shards, so ``grown_shard`` is null.
    """
    sharded_df = interleave_shards(
        read_table(spark, sf_dir, "documents").select("doc_id", "text", "source"),
        NUM_SHARDS,
    )
    text_bytes = text_or_empty("text").cast("binary")
    return sharded_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and a digest of each document's strict PII matches, and all spans as ``kind:start:end``."""
    documents_df = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    pii_df = find_personal_data(
        documents_df, fit_detector(generate_synthetic_examples(spark))
    )
    strict_spans = F.filter("spans", lambda span: span["strict"])

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *map(count_strict_spans, STRICT_FORMATS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score. About a quarter of the labels are ``held_out`` for evaluation."""
    documents_df = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_toxicity(
        documents_df, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents_df, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component of exact and near duplicates, and its number of direct neighbours."""
    return jaccard_join(read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five nearest neighbours, by inner product over all embeddings, of every fiftieth embedding."""
    embeddings_df = read_table(spark, sf_dir, "embeddings")
    return top_k(
        embeddings_df.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        embeddings_df,
        NUM_NEIGHBOURS,
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_path = (get_shared_folder(spark) / generate_unique_name()).path
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        output_path,
        resolve_tokenizer_path("byte_bpe_50k.json"),
    )
    return read_token_files(spark, output_path, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights cycling 1, 2, 3."""
    documents_df = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "source"
    )
    mixer = CorpusMixer()
    (quotas,) = mixer.plan(documents_df, cycled_weights)
    return mixer.count_copies(documents_df, quotas).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = load_standard_vocabulary()
    encoded_df = byte_bpe.encode(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return byte_bpe.decode(encoded_df.drop("text"), vocabulary).select(
        "doc_id", *round_trip_digests()
    )


def round_trip_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``token_ids`` and ``decoded``."""
    # to_json is the fastest way to stringify the ids, and casting to binary lets us strip the brackets without a scan.
    bracketed_ids = replace(to_json("token_ids"), lit(","), lit(" ")).cast("binary")
    serialised_ids = bind_once(
        bracketed_ids, lambda value: substring(value, 2, length(value) - 2)
    )
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialised_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def expected_sql(name: str) -> str:
    """Load the reference DuckDB SQL that independently computes a query's expected result from the same tables."""
    return (files("ferryline.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
