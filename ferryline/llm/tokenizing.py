"""Batch text encoding with the tokenizers library, caching the token ids of each distinct word."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# The cache of words and their token ids is cleared when it exceeds this size.
MAX_REMEMBERED_BYTES = 48 * 2**20

WORDS_PER_CALL = 4096

# Possible leading bytes of a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


class BatchEncoder:
    """Caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer always starts a new token at a space before a non-whitespace character,
    and at a period or comma after a letter. Texts are split into words at those boundaries, and most
    words are cache hits. Other tokenizers encode each text whole, without caching.
    """

    def __init__(self, tokenizer_json: str):
        # Avoid oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._token_bytes = (
            _bytes_per_token(self.tokenizer)
            if _is_plain_byte_level(self.tokenizer)
            else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's end offset. Nulls are not allowed."""
        if self._token_bytes is None:
            return self._ask(texts)
        data, offsets = _to_bytes_and_offsets(texts)
        boundary_mask = _word_start_mask(data, offsets)
        boundary_mask[offsets] = True
        word_offsets = np.flatnonzero(boundary_mask)
        words = _to_string_array(data, word_offsets).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            token_ids.flatten().to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets[1:])],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._words) + np.arange(len(miss_indices))
        new_words = words.take(miss_indices)
        encoded_batches = (
            self._learn(new_words[start : start + WORDS_PER_CALL])
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *encoded_batches])
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word.

        The tokenizer has high per-text overhead, so words are concatenated wherever it will re-split them.
        """
        data, offsets = _to_bytes_and_offsets(words)
        token_ids, _ = self._ask(
            _to_string_array(
                data,
                offsets[~_word_start_mask(data, offsets)[offsets] | (offsets == 0)],
            )
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(self._token_bytes[token_ids].cumsum(), offsets, "right"),
            token_ids,
        )

    def _ask(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        token_ids = np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings),
            np.uint32,
        )
        return token_ids, np.cumsum([len(encoding) for encoding in encodings])

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions guaranteed to start a token, with an extra entry for the end offset."""
    mask = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    mask[space_indices] = ~np.isin(np.arange(256), list(WHITESPACE_LEAD_BYTES))[
        data[space_indices + 1]
    ]
    # Exclude the last byte of each text, since the byte after it belongs to the next text.
    mask[offsets - 1] = False
    punctuation_indices = 1 + np.flatnonzero(
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    mask[punctuation_indices] = (data[punctuation_indices - 1] >= ord("a")) & (
        data[punctuation_indices - 1] <= ord("z")
    )
    return mask


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(
            token.content.isascii() and not set(token.content) & set(" .,")
            for token in added_tokens
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray:
    """Return token byte lengths indexed by token id. Byte-level tokens use one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths
