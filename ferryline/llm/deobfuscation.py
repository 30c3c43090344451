"""Deobfuscate words such as ``1d10t``, ``i d i o t`` or ``idiooot`` with noisy-channel decoding.

Each character of a potentially obfuscated word has a few candidates: itself, a lookalike letter, or a
deletion. The candidates form a lattice, and the Viterbi algorithm finds the lowest-cost path under a
character language model of the corpus plus a cost per edit. All costs are negative natural logarithms.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, lower, regexp_extract_all

from ferryline.llm.expressions import top_n_per_bucket
from ferryline.llm.text_functions import MemoCache, map_text, lazy_init_per_worker

NGRAM_ORDER = 5
WORD_BOUNDARY = " "
WORD_START = WORD_BOUNDARY * (NGRAM_ORDER - 1)

# Pseudo-count given to the estimate from the next lower-order context.
SMOOTHING = 8.0

# Leetspeak characters and the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
SEPARATORS = " .-_*"

SUBSTITUTION_COST = 3.0
SPACING_COST = 1.0
DOUBLING_COST = 5.0
# Applies to a character that occurs three or more times in a row, or to a repeated symbol.
ELONGATION_COST = 0.5
# Punctuation is common after a word, but any symbol before or inside one is unlikely.
TRAILING_SYMBOL_COST = 2.0
INNER_SYMBOL_COST = 7.0

_LETTER = r"[^\W\d_]"
_LOOKALIKE_CHAR = f"[{re.escape(''.join(LOOKALIKES))}]"
_LETTER_OR_LOOKALIKE = f"(?:{_LETTER}|{_LOOKALIKE_CHAR})"
_TOKEN_CHAR = rf"[\w{_LOOKALIKE_CHAR[1:]}"

# Matches three or more separated single characters, or a word with a lookalike or a doubled character.
# All other text has a single-path lattice and needs no decoding.
OBFUSCATION_PATTERN = (
    rf"(?<!{_TOKEN_CHAR})(?:{_LETTER_OR_LOOKALIKE}(?:[{re.escape(SEPARATORS)}]{_LETTER_OR_LOOKALIKE}(?![^\W_])){{2,}}"
    rf"|(?=\w*?(?:{_LOOKALIKE_CHAR}|(\w)\1)){_TOKEN_CHAR}+)"
)

# Matches a space between two single characters. No other space can be part of an obfuscated span.
LETTER_SPACING_PATTERN = r" (?<=\S )(?<![^\W_]\S )(?=\S(?![^\W_]))"


def count_character_ngrams(
    documents: DataFrame, text: str = "text", max_ngrams: int = 200_000
) -> dict[str, int]:
    """Count the character n-grams of length ``NGRAM_ORDER`` in the corpus's words for the language model.

    Words are aggregated first, so each distinct word is split into n-grams only once. Returns about
    ``max_ngrams`` frequent n-grams; rarer ones are estimated from lower-order contexts.
    """
    padded_word = concat(lit(WORD_START), "word", lit(WORD_BOUNDARY))
    ngram_counts = (
        documents.select(
            explode(regexp_extract_all(col(text), lit(r"\p{L}+"), 0)).alias("word")
        )
        .groupBy("word")
        .count()
        .select(
            explode(
                regexp_extract_all(lower(padded_word), lit(f"(?=(.{{{NGRAM_ORDER}}}))"))
            ).alias("ngram"),
            "count",
        )
        .groupBy("ngram")
        .agg(F.sum("count").alias("count"))
    )
    top_ngrams = top_n_per_bucket(
        ngram_counts, "ngram", "count", math.ceil(max_ngrams / 500), 500
    )
    return {row.ngram: row["count"] for row in top_ngrams.collect()}


def deobfuscate_texts(
    documents: DataFrame, ngram_counts: Mapping[str, int], text: str = "text"
) -> DataFrame:
    """Add or replace the ``restored`` column with the full text, lowercased and deobfuscated.

    Null text produces an empty string.
    """
    restore = lazy_init_per_worker(
        documents.sparkSession,
        lambda counts: Deobfuscator(counts).restore,
        ngram_counts,
    )
    return documents.withColumn("restored", map_text(text, restore, pa.string()))


class Deobfuscator:
    """Deobfuscates text using the n-gram counts from :func:`count_character_ngrams`."""

    def __init__(self, ngram_counts: Mapping[str, int]):
        self._counts = Counter()
        self._contexts = Counter()
        for ngram, count in ngram_counts.items():
            for start in range(NGRAM_ORDER):
                self._counts[ngram[start:]] += count
                self._contexts[ngram[start:-1]] += count
        self._suspects = re.compile(OBFUSCATION_PATTERN)
        self._spaced = re.compile(LETTER_SPACING_PATTERN)
        self._steps, self._decoded = MemoCache(
            lambda transition: self._advance(*transition)
        ), MemoCache(self.decode)

    def restore(self, text: str) -> str:
        return self._suspects.sub(lambda match: self._decoded[match[0]], text.lower())

    def pieces(self, text: str) -> list[str]:
        """Lowercase the text and split it on whitespace into tokens that can be restored independently.

        Spaces that may be part of an obfuscated span are preserved.
        """
        # Lowercased text has no capitals, so "X" is a safe placeholder for the spaces to preserve.
        masked_text, num_replaced = self._spaced.subn("X", text.lower())
        return (
            [token.replace("X", " ") for token in masked_text.split()]
            if num_replaced
            else masked_text.split()
        )

    def decode(self, observed: str) -> str:
        """Return the most likely decoding of one span. A span with no letters is returned unchanged."""
        if not any(map(str.isalpha, observed)):
            return observed
        # Map each context to the best path ending in it: (cost, linked list of chosen candidates).
        paths = {WORD_START: (0.0, None)}
        for candidates in build_lattice(observed):
            next_paths = {}
            for context, (path_cost, backpointer) in paths.items():
                for candidate, edit_cost in candidates:
                    next_context, lm_cost = self._steps[context, candidate]
                    cost = path_cost + edit_cost + lm_cost
                    if (
                        next_context not in next_paths
                        or cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = cost, (candidate, backpointer)
            paths = next_paths
        _, backpointer = paths[
            min(
                paths,
                key=lambda context: paths[context][0]
                + self._steps[context, WORD_BOUNDARY][1],
            )
        ]
        reversed_chars = []
        while backpointer:
            candidate, backpointer = backpointer
            reversed_chars.append(candidate)
        return "".join(reversed(reversed_chars))

    def surprise(self, text: str) -> float:
        """Return the negative log-likelihood of ``text`` under the language model, without edit costs."""
        context, total_cost = WORD_START, 0.0
        for char in text + WORD_BOUNDARY:
            context, cost = self._advance(context, char)
            total_cost += cost
        return total_cost

    def _advance(self, context: str, candidate: str) -> tuple[str, float]:
        """Return the next context and the transition cost. Any non-letter character ends the word."""
        symbol = candidate if candidate.isalpha() else WORD_BOUNDARY
        if not candidate or (symbol == WORD_BOUNDARY and context == WORD_START):
            return context, 0.0
        probability = 1 / 32
        for start in reversed(range(NGRAM_ORDER)):
            ngram_count = self._counts.get(context[start:] + symbol, 0)
            context_count = self._contexts.get(context[start:], 0)
            probability = (ngram_count + SMOOTHING * probability) / (
                context_count + SMOOTHING
            )
        return (
            WORD_START if symbol == WORD_BOUNDARY else context[1:] + symbol
        ), -math.log(probability)


def build_lattice(observed: str) -> list[list[tuple[str, float]]]:
    """Return the ``(candidate, edit cost)`` pairs for each character."""
    last_letter_index = max(
        index for index, char in enumerate(observed) if char.isalpha()
    )
    lattice = []
    for index, char in enumerate(observed):
        is_repeat = index > 0 and observed[index - 1] == char
        if char.isalpha() or char == WORD_BOUNDARY:
            candidates = [(char, 0.0)]
        else:
            is_trailing = index > last_letter_index and not char.isdigit()
            symbol_cost = (
                ELONGATION_COST
                if is_repeat
                else TRAILING_SYMBOL_COST if is_trailing else INNER_SYMBOL_COST
            )
            candidates = [
                (char, symbol_cost),
                *((letter, SUBSTITUTION_COST) for letter in LOOKALIKES.get(char, "")),
            ]
        if char in SEPARATORS:
            candidates.append(("", SPACING_COST))
        elif is_repeat:
            is_elongated = char * 3 in observed[max(0, index - 2) : index + 2]
            candidates.append(("", ELONGATION_COST if is_elongated else DOUBLING_COST))
        lattice.append(candidates)
    return lattice
