"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random

import pytest
import tiktoken

from ferryline.llm import queries
from ferryline.llm.byte_bpe import Vocabulary, decode, encode
from tests.llm.corpus import (
    make_documents_df,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

WHITESPACE_CHARS = "  \n\t\r\x1c\x85\xa0\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_CHARS = (
    WHITESPACE_CHARS
    + "ab AZ'sdtlm09\0é漢😀\N{COMBINING ACUTE ACCENT}\N{ARABIC-INDIC DIGIT THREE}½.,!<|>-"
)


def make_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, tokenizer_dir, file):
    vocabulary = Vocabulary.from_rank_file(str(tokenizer_dir / file))
    rng = random.Random(1)
    texts = [
        *[
            None,
            "",
            " ",
            "a",
            "aaaaaaa",
            "I'll  say it's 1234 <|endoftext|>\n\n",
            "same",
            "same",
        ],
        *[
            "a" * 100_001,
            "=" * 5000,
            generate_text(30_000, 0),
            "".join(rng.choices("ACGT", k=3000)),
        ],
        "\n".join(token.decode(errors="ignore") for token in vocabulary.ranks),
        *("".join(rng.choices(EDGE_CASE_CHARS, k=40)) for _ in range(200)),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]),
        "token_ids",
        "rank_map",
    )
    # With so few buckets, most words miss the frequent-word lookup table.
    rows = collect_dicts(decode(encode(df, vocabulary, word_buckets=16), vocabulary))
    reference_encoder = make_reference_encoder(vocabulary)
    assert [row["token_ids"] for row in rows] == [
        reference_encoder(text or "") for text in texts
    ]
    assert [row["decoded"] for row in rows] == [(text or "").encode() for text in texts]
    assert conflicting_columns_preserved(rows)


def test_merge_pair_is_derived_from_token_bytes():
    tokens = [b"a", b"b", b"c", b"bc", b"ab", b"abc", b"cca"]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    assert [vocabulary.halves(x) for x in (b"a", b"ab", b"abc", b"cca")] == [
        [],
        [b"a", b"b"],
        [b"a", b"bc"],
        [],
    ]


def test_word_lookup_does_not_match_substrings_or_token_ids_in_same_bucket(spark):
    vocabulary = queries.load_standard_vocabulary()
    frequent_words = ["band", " band", "ÿþ", "😀", "1", "and"]
    rare_words = [
        "ban",
        "nd",
        " ban",
        "ÿ",
        "þ",
        ",",
        *(str(token_id) for token_id in make_reference_encoder(vocabulary)("band")),
    ]
    texts = [*frequent_words, *frequent_words, *rare_words]
    rows = collect_dicts(
        encode(
            make_documents_df(spark, list(enumerate(texts))), vocabulary, word_buckets=1
        )
    )
    assert [row["token_ids"] for row in rows] == list(
        map(make_reference_encoder(vocabulary), texts)
    )


def test_sample_corpus_digests_match_tiktoken(spark, sample_export, sample_documents):
    reference_encoder = make_reference_encoder(queries.load_standard_vocabulary())

    def compute_digests(text):
        token_ids = reference_encoder(text)
        return len(token_ids), *(
            hashlib.sha256(x.encode()).hexdigest()
            for x in (" ".join(map(str, token_ids)), text)
        )

    actual = collect_by_key(
        queries.bpe_round_trip(spark, sample_export),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        row["doc_id"]: compute_digests(row["text"]) for row in sample_documents
    }


def test_decode_handles_unknown_ids_and_partial_utf8_sequences(spark):
    vocabulary = queries.load_standard_vocabulary()
    id_lists = [[vocabulary.ranks[b"\xc3"]], [-1, None, 10**6], [], None]
    decoded_df = decode(
        spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>"),
        vocabulary,
    )
    assert [row["decoded"] for row in collect_dicts(decoded_df)] == [
        b"\xc3",
        b"\xef\xbf\xbd" * 3,
        b"",
        None,
    ]


def test_encode_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(
            encode(make_documents_df(spark, []), queries.load_standard_vocabulary())
        )
        == []
    )


def test_digest_of_empty_single_and_multiple_token_ids(spark):
    df = spark.createDataFrame(
        [(ids, b"") for ids in ([], [7], [1, 20])],
        "token_ids array<int>, decoded binary",
    )
    digests = [
        row["ids_sha256"]
        for row in collect_dicts(df.select(*queries.round_trip_digests()))
    ]
    assert digests == [
        hashlib.sha256(text).hexdigest() for text in (b"", b"7", b"1 20")
    ]
