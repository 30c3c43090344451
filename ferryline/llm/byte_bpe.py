"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

A word is represented as a byte array with one four-byte symbol per token. Each step of a fold looks up
all adjacent pairs in a constant rank map and replaces the lowest-ranked pair with its merged symbol.

The corpus's distinct words are counted, and each frequent word is encoded once into a fixed-size cache
that is available to every task. On a cache miss the word is encoded inline, with the same result. The
documents themselves are therefore never shuffled or exploded into rows.
"""

from __future__ import annotations

import base64
import zlib
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_repeat,
    call_function,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    explode,
    from_json,
    get,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
    zip_with,
)

from ferryline.llm.expressions import (
    bind_once,
    top_n_per_bucket,
    record,
    text_or_empty,
    unpack_row,
)

# Standard byte-level BPE pre-tokenization: letters, contractions, digits, other characters, whitespace.
SPLIT_PATTERN = (
    r""" ?+\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?+\p{N}+| ?+[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points from here on take four bytes in UTF-8, so symbols are fixed-width and sort by rank.
FIRST_SYMBOL = 0x10000
SYMBOL_BYTES = 4

# Spark map lookups are linear scans, so large maps are hash-bucketed into arrays of small maps.
RANK_BUCKETS = 2**16

# The word cache takes about 26 MB when full. With five-digit ids it cannot exceed 180 MB.
WORD_BUCKETS = 2**17
WORDS_PER_BUCKET = 6
MAX_FREQUENT_WORD_BYTES = 32

# Each cache bucket is one string, with these delimiters before each word and its ids. Neither occurs in UTF-8.
BEFORE_WORD, BEFORE_IDS = b"\xff", b"\xfe"


@dataclass(frozen=True)
class Vocabulary:
    """A trained BPE vocabulary that maps byte strings to ranks, which are also their token ids.

    Which characters ``pattern`` matches as letters or digits depends on the JVM's Unicode version.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one Base64-encoded token and its rank per line."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def split(self, text: Column | str) -> Column:
        """Pre-tokenize a text into words, which are encoded independently."""
        return regexp_extract_all(text_or_empty(text), lit(f"(?U){self.pattern}"), 0)

    def symbol(self, token: bytes) -> str:
        return chr(FIRST_SYMBOL + self.ranks[token])

    def halves(self, token: bytes) -> list[bytes]:
        """Return the two tokens that merge into ``token``, or an empty list if no merge produces it.

        Merges within a byte span apply in the same order in every word, so no other pair can produce it.
        """
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [
                (self.ranks[a + b], i)
                for i, (a, b) in enumerate(pairwise(parts))
                if a + b in self.ranks
            ]
            if not merges:
                break
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts if len(parts) == 2 else []

    @cached_property
    def rank_map(self) -> pa.Array:
        """A hash-bucketed map from each mergeable symbol pair to its merged symbol followed by the pair."""
        buckets = [[] for _ in range(RANK_BUCKETS)]
        for token in self.ranks:
            if pair := "".join(map(self.symbol, self.halves(token))):
                buckets[zlib.crc32(pair.encode()) % RANK_BUCKETS].append(
                    (pair, self.symbol(token) + pair)
                )
        return pa.array(buckets, pa.map_(pa.string(), pa.string()))

    @cached_property
    def pieces(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    word_buckets: int = WORD_BUCKETS,
) -> DataFrame:
    """Encode the full text into a ``token_ids`` column, replacing any existing column of that name.

    Null or empty text yields no ids, and there are no special tokens. Among overlapping pairs of equal
    rank, the leftmost merges. Every row is encoded, including duplicates, and other columns pass through.
    ``word_buckets`` sets the size of the word cache and does not affect the result.
    """
    pretokenized_df = documents_df.select(
        struct("*").alias("row"),
        vocabulary.split(text_col).alias("words"),
        _build_word_cache(documents_df, vocabulary, text_col, word_buckets)
        .scalar()
        .alias("frequent"),
        _array_scalar_subquery(documents_df.sparkSession, vocabulary.rank_map).alias(
            "rank_map"
        ),
    )

    def lookup_word(word: Column) -> Column:
        return _lookup_cached_ids(
            col("frequent")[pmod(F.hash(word), word_buckets)], word
        )

    def encode_word(word: Column, cached_ids: Column) -> Column:
        return when(octet_length(cached_ids) > 0, cached_ids).otherwise(
            _apply_merges(word, vocabulary, col("rank_map"))
        )

    ids_per_word = bind_once(
        col("words"),
        lambda words: zip_with(words, transform(words, lookup_word), encode_word),
    )
    token_ids = from_json(
        concat(lit("["), concat_ws(",", ids_per_word), lit("]")), "array<int>"
    )
    return unpack_row(
        pretokenized_df.select("row", token_ids.alias("token_ids")), ["token_ids"]
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column, replacing any existing column of that name.

    The output is binary because a slice of tokens may end mid-character. A null or unknown id decodes
    to U+FFFD, and a null array to null.
    """
    # Only string arrays can be joined, and casts between binary and string preserve the bytes.
    token_lookup = _array_scalar_subquery(
        encoded_df.sparkSession, vocabulary.pieces, "CAST(value AS array<string>)"
    )
    packed_df = encoded_df.select(
        struct("*").alias("row"),
        col(ids_col).alias("ids"),
        token_lookup.alias("pieces"),
    )
    tokens = transform("ids", lambda token_id: get("pieces", token_id))
    decoded = array_join(tokens, "", "\N{REPLACEMENT CHARACTER}").cast("binary")
    return unpack_row(packed_df.select("row", decoded.alias("decoded")), ["decoded"])


def _array_scalar_subquery(
    spark: SparkSession, values: pa.Array, select_expr: str = "value"
) -> Column:
    """Wrap a large constant array in a scalar subquery, so it is serialized as binary and kept out of plan strings.

    A lambda cannot contain the subquery, only a column that aliases it. If the next projection uses each
    column once, Spark collapses the two projections and the array is never copied into a row.
    """
    array_df = spark.createDataFrame(
        pa.table({"value": pa.ListArray.from_arrays([0, len(values)], values)})
    )
    return array_df.selectExpr(select_expr).scalar()


def _raw_string_literal(content: bytes) -> Column:
    return lit(content).cast("string")


def _bucket_entry_prefix(word: Column) -> Column:
    return concat(
        _raw_string_literal(BEFORE_WORD), word, _raw_string_literal(BEFORE_IDS)
    )


def _lookup_cached_ids(bucket: Column, word: Column) -> Column:
    """Return the ids stored for ``word`` in a cache bucket, or an empty string on a cache miss."""
    suffix = call_function(
        "substring_index", bucket, _bucket_entry_prefix(word), lit(-1)
    )
    return call_function(
        "substring_index", suffix, _raw_string_literal(BEFORE_WORD), lit(1)
    )


def _apply_merges(word: Column, vocabulary: Vocabulary, rank_map: Column) -> Column:
    """Encode a non-empty word as comma-separated ids. The fold state is its ``symbols`` and their ``best`` merge."""

    def find_best_merge(symbols: Column) -> Column:
        offsets = sequence(
            lit(1), greatest(length(symbols) - SYMBOL_BYTES, lit(1)), lit(SYMBOL_BYTES)
        )
        pairs = transform(
            offsets, lambda offset: substring(symbols, offset, 2 * SYMBOL_BYTES)
        )
        return array_min(
            transform(
                pairs, lambda x: rank_map[crc32(x) % RANK_BUCKETS][x.cast("string")]
            )
        )

    def apply_best_merge(state: Column, _: Column) -> Column:
        pair = substr(state["best"], lit(2))
        merged = substring(state["best"], 1, 1)
        next_symbols = replace(state["symbols"].cast("string"), pair, merged).cast(
            "binary"
        )
        next_state = bind_once(
            next_symbols,
            lambda symbols: record(symbols=symbols, best=find_best_merge(symbols)),
        )
        return when(state["best"].isNull(), state).otherwise(next_state)

    def format_ids(state: Column) -> Column:
        symbols = F.split(state["symbols"].cast("string"), "")
        return concat_ws(
            ",",
            transform(
                symbols, lambda symbol: (F.ascii(symbol) - FIRST_SYMBOL).cast("string")
            ),
        )

    # Decoding as Latin-1 maps each byte to one character.
    byte_symbols = "".join(vocabulary.symbol(bytes([byte])) for byte in range(256))
    initial_symbols = translate(
        F.decode(word.cast("binary"), "ISO-8859-1"),
        bytes(range(256)).decode("latin-1"),
        byte_symbols,
    )
    initial_state = record(symbols=initial_symbols.cast("binary"), best=lit(""))
    return aggregate(
        array_repeat(lit(0), octet_length(word)),
        initial_state,
        apply_best_merge,
        format_ids,
    )


def _build_word_cache(
    documents_df: DataFrame, vocabulary: Vocabulary, text_col: str, num_buckets: int
) -> DataFrame:
    """Build a single-row cache of each bucket's most frequent words and their ids. Lookups scan from the end."""
    words_df = documents_df.select(explode(vocabulary.split(text_col)).alias("word"))
    word_counts_df = (
        words_df.filter(octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
        .groupBy("word")
        .count()
    )
    entries = array_join(
        sort_array(collect_list(struct("place", "entry")), asc=False)["entry"], ""
    )
    word = col("word")
    populated_buckets_df = (
        top_n_per_bucket(word_counts_df, "word", "count", num_buckets, WORDS_PER_BUCKET)
        .withColumn(
            "rank_map",
            _array_scalar_subquery(documents_df.sparkSession, vocabulary.rank_map),
        )
        .withColumn(
            "entry",
            concat(
                _bucket_entry_prefix(word),
                _apply_merges(word, vocabulary, col("rank_map")),
            ),
        )
        .groupBy("bucket")
        .agg(entries.alias("entries"))
    )
    all_buckets_df = (
        documents_df.sparkSession.range(num_buckets)
        .toDF("bucket")
        .join(populated_buckets_df, "bucket", "left")
    )
    sorted_buckets = sort_array(
        collect_list(struct("bucket", text_or_empty("entries").alias("entries")))
    )
    return all_buckets_df.agg(sorted_buckets["entries"].alias("table"))
