"""Tests for token files and Elias-Fano encoding, checked against the tokenizers library and uncompressed arrays."""

import itertools
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ferryline.llm import queries, tokenizing
from ferryline.llm.elias_fano import EliasFano
from ferryline.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns
from tests.support import collect_by_key, collect_dicts


def encode_with_reference_tokenizer(tokenizer_path, texts):
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50)),
    st.integers(1, 60),
    st.data(),
)
def test_elias_fano_round_trips_any_range(values, copies, data):
    values = sorted(values * copies)
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(values))] * 2)))
    assert encoded.values(start, stop).tolist() == values[start:stop]


def test_encoded_offsets_use_near_optimal_space():
    end_offsets = np.random.default_rng(0).integers(1, 2000, 100_000).cumsum()
    bits_per_offset = (
        8 * len(EliasFano.encode(end_offsets).to_bytes()) / len(end_offsets)
    )
    assert bits_per_offset < 2.2 + math.log2(end_offsets[-1] / len(end_offsets))
    with pytest.raises(ValueError, match="decrease"):
        EliasFano.encode(end_offsets[::-1])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 200_000)
    parts = [
        *"ab Z'st1   \n\t.,\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}é漢😀",
        "<|endoftext|>",
        "the",
        "...",
    ]
    encoder = tokenizing.BatchEncoder((tokenizer_dir / name).read_text())
    rng = random.Random(0)
    for _ in range(6):
        texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(2000)]
        ids, end_offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
        assert [
            part.tolist() for part in np.split(ids, end_offsets[:-1])
        ] == encode_with_reference_tokenizer(tokenizer_dir / name, texts)


def test_edge_case_rows_are_stored_in_order_and_readable_by_index(
    spark, tokenizer_dir, tmp_path, many_partitions
):
    rows = [
        (None, "no id"),
        (None, None),
        (2**63 - 1, ""),
        (-(2**63), None),
        (5, "twice"),
        (5, "twice"),
        (5, "other"),
    ]
    rows += [
        (7, generate_text(200_000, 0)),
        *((key, generate_text(key, key)) for key in range(90, 10, -1)),
    ]
    tokenizer_path = tokenizer_dir / "byte_bpe_50k.json"
    store_dir = tmp_path / "a store"
    write_token_files(
        with_conflicting_columns(make_documents_df(spark, rows), "start"),
        str(store_dir),
        str(tokenizer_path),
        end_id=9,
    )

    stored = collect_dicts(read_token_files(spark, str(store_dir)).orderBy("start"))
    expected = [
        (key, (*ids, 9))
        for (key, _), ids in zip(
            rows,
            encode_with_reference_tokenizer(tokenizer_path, [text for _, text in rows]),
        )
    ]
    assert Counter(
        (row["doc_id"], tuple(row["token_ids"])) for row in stored
    ) == Counter(expected)
    assert [row["doc_id"] for row in stored] == [
        None,
        None,
        *sorted(key for key, _ in rows[2:]),
    ]
    assert [row["start"] for row in stored] == [
        0,
        *itertools.accumulate(len(row["token_ids"]) for row in stored),
    ][:-1]

    indexed_reads = []
    paths = sorted(store_dir.glob("*.bin"))
    for path in paths:
        with TokenFile(str(path)) as token_file:
            indexed_reads += [
                token_file[index].tolist() for index in range(len(token_file))
            ]
    assert len(paths) > 1 and indexed_reads == [row["token_ids"] for row in stored]

    # Simulate a truncated file left behind by a failed task attempt.
    (store_dir / "tokens-lost.bin").write_bytes(paths[0].read_bytes()[:-3])
    assert read_token_files(spark, str(store_dir)).count() == len(rows)
    with pytest.raises(ValueError, match="not a whole"):
        TokenFile(str(store_dir / "tokens-lost.bin"))


def test_empty_input_writes_empty_store(spark, tokenizer_dir, tmp_path):
    write_token_files(
        make_documents_df(spark, []),
        str(tmp_path / "store"),
        str(tokenizer_dir / "byte_bpe_50k.json"),
    )
    assert collect_dicts(read_token_files(spark, str(tmp_path / "store"))) == []


def test_sample_corpus_index_matches_reference_tokenizer(
    spark, tokenizer_dir, sample_export, sample_documents
):
    sorted_docs = sorted(sample_documents, key=lambda row: row["doc_id"])
    expected = {}
    start = 0
    for row, ids in zip(
        sorted_docs,
        encode_with_reference_tokenizer(
            tokenizer_dir / "byte_bpe_50k.json", [row["text"] for row in sorted_docs]
        ),
    ):
        expected[row["doc_id"]] = (
            start,
            len(ids) + 1,
            zlib.crc32(np.array([*ids, 0], "<u4").tobytes()),
        )
        start += len(ids) + 1
    index_df = queries.token_file_index(spark, sample_export)
    assert (
        collect_by_key(index_df, "doc_id", "start", "n_tokens", "ids_crc32") == expected
    )
