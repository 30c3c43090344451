"""Tests for the output of each corpus pipeline stage. All texts and addresses are synthetic."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from ferryline.storage.folders import materialize
from tests.llm.corpus import (
    make_documents_df,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_dicts


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"doc_id": [*range(10), None], "quality": [1] * 11}),
        tmp_path / "labels.parquet",
    )
    return str(tmp_path)


def test_each_stage_processes_full_output_of_previous_stage(spark, folder):
    clean_rows = [(key, generate_text(200, key), "large") for key in range(20)]
    rows = [
        *clean_rows,
        clean_rows[0],
        (20, clean_rows[1][1] + " more", "large"),
        (21, generate_text(200, 21) + " jo@mail.example", "small"),
        (None, generate_text(200, 22), None),
        (23, generate_text(20_000, 23), "large"),
        *[
            (30, None, None),
            (31, "", "large"),
            (32, generate_text(3000, 32).replace(" ", " | "), "large"),
        ],
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "spans", "copies", "component_id", "token_ids"
    )
    columns, outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns and conflicting_columns_preserved(
            collect_dicts(docs_df)
        )
        docs_df = materialize(stage(spark, docs_df, folder))
        outputs[name] = collect_dicts(docs_df)

    id_counts = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    assert id_counts["quality"] == Counter([*range(20), 0, 20, 21, None, 23])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter([*range(20), 21, None, 23])
    )
    redacted_texts = {row["text"] for row in outputs["personal_data"]} - {
        text for _, text, _ in rows
    }
    assert redacted_texts == {generate_text(200, 21) + " [EMAIL]"}
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["personal_data"])
    assert (id_counts["mixing"][21], id_counts["mixing"][None]) == (3, 3) and len(
        id_counts["mixing"]
    ) < len(id_counts["personal_data"])
    assert Counter(
        (row["doc_id"], row["decoded_sha256"]) for row in outputs["byte_bpe"]
    ) == Counter(
        (row["doc_id"], hashlib.sha256(row["text"].encode()).hexdigest())
        for row in outputs["mixing"]
    )


def test_empty_corpus_produces_no_tokens(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, folder)
    assert (
        encoded_df.columns
        == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"]
        and encoded_df.isEmpty()
    )
