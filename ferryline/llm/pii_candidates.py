"""Regex patterns that generate candidate PII spans, and the features used to classify them.

Patterns start with a lookbehind and use possessive quantifiers. They match the same spans as the plain
forms, but in linear time and without recursion, even on very long alphanumeric runs.

Most text is prose that no pattern matches. A single pass therefore extracts an excerpt of the substrings
that start with a digit, colon or at sign, and a pattern scans the full text only if its prefilter matches.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    flatten,
    forall,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    when,
)

from ferryline.llm.expressions import bind_once, record, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

CONTEXT_CHARS = 32

EXCERPT_PATTERN = r"[0-9:@][0-9a-fA-F:@ ().\[\]/-]*+"


@dataclass(frozen=True)
class PiiPattern:
    """A PII ``regex`` with a cheap prefilter regex, ``clue``, that rules out texts with no relevant match.

    The prefilter must match within a single ``EXCERPT_PATTERN`` match. If words can replace the characters
    it looks for (such as "at" for "@"), ``spelled_out`` checks the full text for those forms.
    """

    regex: str
    clue: str
    spelled_out: Callable[[Column], Column] | None = None

    def may_match(self, text: Column, excerpt: Column) -> Column:
        passes_prefilter = excerpt.rlike(self.clue)
        return (
            passes_prefilter | self.spelled_out(text)
            if self.spelled_out
            else passes_prefilter
        )


def _has_obfuscated_at(text: Column) -> Column:
    return (
        text.contains("[at")
        | text.contains("(at")
        | text.rlike(r" at [\w-]++(?:\.[\w-]|[ \[(]++dot)")
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        weighted = transform(
            split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
        )
        total = aggregate(
            weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
        )
        return when(length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return bind_once(_extract_digits(match), passes_luhn)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


# Formats that count as PII regardless of context, provided the match passes its validator.
STRICT_FORMATS: dict[str, tuple[PiiPattern, Callable[[Column], Column]]] = {
    "email": (
        PiiPattern(
            r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            clue="@",
        ),
        lambda match: lit(True),
    ),
    "ip": (
        PiiPattern(
            r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
            clue=r"\d\.\d++\.\d++\.\d",
        ),
        _is_ip,
    ),
    "card": (
        PiiPattern(r"[0-9](?:[\x20-]?[0-9])++", clue=r"\d(?:[ -]?\d){11}"),
        _is_card,
    ),
    "phone": (
        PiiPattern(r"\+[0-9][\x20().0-9-]+[0-9]", clue=r"\d(?:[ ().-]*+\d){8}"),
        _is_phone,
    ),
}

# High-recall patterns. Matches can overlap, and many are false positives: dates, versions, order numbers, checksums.
CANDIDATE_PATTERNS = (
    (
        "email",
        PiiPattern(
            r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?(?:@|[\[(]at[\])]) ?| at )[\w-]{1,63}+"
            r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]{1,63}+){1,5}+",
            clue="@",
            spelled_out=_has_obfuscated_at,
        ),
    ),
    (
        "ip",
        PiiPattern(
            r"\d(?<![\d.]\d)\d{0,2}+(?:(?:\.|\[\.\])\d{1,3}+){3}(?!\.?\d)",
            clue=r"\d(?:\[?\.\]?\d++){3}",
        ),
    ),
    (
        "ip",
        PiiPattern(
            r"[0-9a-fA-F](?<![\w:].)[0-9a-fA-F]{0,3}+(?:::?[0-9a-fA-F]{1,4}+){2,7}+",
            clue=r":[0-9a-fA-F]{1,4}+:",
        ),
    ),
    ("card", PiiPattern(r"\d(?<!\d\d)\d{11,18}+(?!\d)", clue=r"\d{12}")),
    (
        "card",
        PiiPattern(
            r"\d(?<!\d\d)\d{3}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?!\d)",
            clue=r"\d{4}[\d .-]{13}",
        ),
    ),
    (
        "phone",
        PiiPattern(
            r"[+(\d](?<![\w+(].)(?=\d[\d ()./-]{5})\d{1,14}+(?:(?:[ ./-]| ?\(|\) ?)\d{2,8}+){0,5}+(?!\d)",
            clue=r"\d[\d ()./-]{5}",
        ),
    ),
    (
        "phone",
        PiiPattern(
            r"(?:\(\d{3}\) ?|\d(?<!\d\d)\d\d[ .-])\d{3}[ .-]\d{4}(?!\d)",
            clue=r"\d{3}[ .-]\d{4}",
        ),
    ),
    (
        "ssn",
        PiiPattern(
            r"\d(?<!\d\d)\d\d([ -]?)\d\d\1\d{4}(?!\d)", clue=r"\d{3}[ -]?\d\d[ -]?\d{4}"
        ),
    ),
    (
        "iban",
        PiiPattern(
            r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z0-9]{4}){3,7}+(?: ?\d{1,3})?", clue=r"\d\d"
        ),
    ),
    (
        "secret",
        PiiPattern(
            r"(?<![\w-])(?=[\w-]{16})(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++",
            clue=r"\d",
        ),
    ),
)

# Format features: the number of occurrences of each pattern in the match.
FORMAT_FEATURE_PATTERNS = (
    r"(?s).",
    r"\d",
    r"[a-z]",
    r"[A-Z]",
    r"[g-zG-Z]",
    r" ",
    r"\.",
    r"-",
    r":",
    r"::",
    r"[\[(]",
    r"^\+",
    r"^0",
    r"@|[\[(]at",
    r"\bdot\b",
    r"\W[a-z]{2,4}$",
    r"\d{3}\W{1,2}\d{3}\W\d{4}$",
    r"^(?:19|20)\d\d\W|\W(?:19|20)\d\d$",
)

# Left-context features: matched against the end of the lowercased text before the match.
_CUE_SUFFIX = r"\b\W*(?:\w+\W+)?$"
CUES_BEFORE = (
    rf"\b(?:call|phone|tel|mobile|fax|reach|dial){_CUE_SUFFIX}",
    rf"\b(?:card|visa|mastercard|amex|paid){_CUE_SUFFIX}",
    rf"\b(?:ssn|social security|taxpayer){_CUE_SUFFIX}",
    rf"(?:token|key|secret|password|bearer){_CUE_SUFFIX}",
    rf"\b(?:order|invoice|tracking|isbn|serial|part|sku|ref|ticket|timestamp|total|page){_CUE_SUFFIX}",
    rf"\b(?:version|release|build|section|commit|sha\d*|md5|checksum|uuid){_CUE_SUFFIX}",
    r"[\w/#$€£]$",
    r"\d[.,:-]$",
)

# Right-context features: matched against the start of the lowercased text after the match.
CUES_AFTER = (r"^\w", r"^[.,:/-]\d", r"^ (?:usd|eur|km|kg|ms|bytes|people|units)\b")

MAX_FEATURE_VALUE = 63


def extract_excerpt(text: Column) -> Column:
    """Extract the substrings that a prefilter could match, joined by newlines."""
    return array_join(regexp_extract_all(text, lit(EXCERPT_PATTERN), 0), "\n")


def find_strict_matches(text: Column, excerpt: Column) -> Column:
    """Return the strict-format matches that pass validation. Substrings of an invalid match are not retried."""

    def is_valid(span: Column) -> Column:
        checks = {
            PII_KINDS.index(kind): validator(span["match"])
            for kind, (_, validator) in STRICT_FORMATS.items()
        }
        return coalesce(
            *(when(span["kind"] == kind, check) for kind, check in checks.items())
        )

    return F.filter(
        _find_matches(
            text,
            excerpt,
            [(kind, pattern) for kind, (pattern, _) in STRICT_FORMATS.items()],
        ),
        is_valid,
    )


def generate_candidates(text: Column, excerpt: Column) -> Column:
    """Return the candidate spans matched by ``CANDIDATE_PATTERNS``."""
    return _find_matches(text, excerpt, CANDIDATE_PATTERNS)


def extract_features(candidate: Column) -> Column:
    """Encode a candidate's format and context features as an array of small integers."""
    match = candidate["match"]
    features = [
        candidate["kind"],
        size(array_distinct(split(match, ""))),
        _is_card(match),
        _is_ip(translate(match, "[]", "")),
        *(regexp_count(match, lit(pattern)) for pattern in FORMAT_FEATURE_PATTERNS),
        *(candidate["before"].rlike(cue) for cue in CUES_BEFORE),
        *(candidate["after"].rlike(cue) for cue in CUES_AFTER),
    ]
    return transform(
        array(*(x.cast("int") for x in features)),
        lambda x: least(x, lit(MAX_FEATURE_VALUE)),
    )


def _find_matches(
    text: Column, excerpt: Column, patterns: Sequence[tuple[str, PiiPattern]]
) -> Column:
    """Return each pattern's leftmost non-overlapping matches, with ``kind``, ``start``, ``end`` and context.

    Offsets are in code points. They are computed from the lengths of the matches and the gaps between
    them, and the context is sliced from those gaps, which avoids rescanning the text for each match.
    """

    def search(kind: str, pattern: PiiPattern) -> Column:
        def with_gaps(pattern_matches: Column) -> Column:
            gaps = when(size(pattern_matches) > 0, split(text, pattern.regex))
            return record(
                kind=lit(PII_KINDS.index(kind)), found=pattern_matches, gaps=gaps
            )

        matches = regexp_extract_all(text, lit(pattern.regex), 0)
        return when(pattern.may_match(text, excerpt), bind_once(matches, with_gaps))

    def to_spans(result: Column) -> Column:
        matches, gaps = result["found"], result["gaps"]
        ends = prefix_scan(
            transform(matches, lambda match, i: length(gaps[i]) + length(match)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, i: record(
                kind=result["kind"],
                start=end - length(matches[i]),
                end=end,
                match=matches[i],
                before=lower(substr(gaps[i], lit(-CONTEXT_CHARS))),
                after=lower(substring(gaps[i + 1], 1, CONTEXT_CHARS)),
            ),
        )

    results = array(*(search(kind, pattern) for kind, pattern in patterns))
    return flatten(
        transform(F.filter(results, lambda result: size(result["found"]) > 0), to_spans)
    )
