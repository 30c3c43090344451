"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from ferryline.llm import queries
from ferryline.llm.jaccard import jaccard_join, deduplicate_by_component
from ferryline.llm.prefix_tree import PrefixTree
from tests.llm.corpus import (
    make_documents_df,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_components(rows, percent=80, width=5):
    shingles = {key: make_shingles(text, width) for key, text in rows}
    roots, link_counts = {key: key for key in shingles}, Counter()
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            link_counts.update([left_id, right_id])
            low, high = sorted([roots[left_id], roots[right_id]])
            roots = {key: low if root == high else root for key, root in roots.items()}
    return {key: (len(shingles[key]), roots[key], link_counts[key]) for key in shingles}


def collect_results(joined_df):
    return collect_by_key(joined_df, "doc_id", "n_shingles", "component_id", "n_links")


def generate_near_duplicates(seed):
    """Generate ``(doc_id, text)`` rows by repeatedly applying small edits, covering a wide range of similarities."""
    rng = random.Random(seed)
    texts = [generate_text(length, length).split() for length in (6, 12, 40, 90, 200)]
    for _ in range(170):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = generate_text(
                rng.randrange(3), rng.randrange(9)
            ).split()
        texts.append(words)
    # Templated pages with unique suffixes: some are short enough for the pages to match each other, others too long.
    for template_seed, suffix_lengths in {
        1000: (0, 9, 9, 9),
        1001: (9, 9, 9),
        1002: (2, 2, 2, 9, 9),
    }.items():
        for suffix_length in suffix_lengths:
            texts.append(
                generate_text(50, template_seed).split()
                + [f"own{len(texts)}.{i}" for i in range(suffix_length)]
            )
    texts += texts[-8:]
    return list(zip(rng.sample(range(-50, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "percent, width, tile_elements", [(80, 5, 2000), (55, 2, 10**6), (100, 1, 400)]
)
def test_links_and_components_match_brute_force(spark, percent, width, tile_elements):
    rows = generate_near_duplicates(percent)
    joined_df = jaccard_join(
        make_documents_df(spark, rows), percent, width, tile_elements=tile_elements
    )
    assert collect_results(joined_df) == brute_force_components(rows, percent, width)


def test_sample_corpus_components_match_brute_force(
    spark, sample_export, sample_documents
):
    expected = brute_force_components(
        (row["doc_id"], row["text"]) for row in sample_documents
    )
    assert (
        collect_results(queries.near_duplicate_components(spark, sample_export))
        == expected
    )


def test_handles_edge_cases_and_exact_threshold(spark):
    words = [f"w{i}" for i in range(14)]
    long_text = generate_text(60_000, 1)
    rows = [
        *((key, " ".join(words[:count])) for key, count in [(1, 14), (2, 12), (3, 10)]),
        *zip(range(4, 8), [None, "", " \n", ""]),
        *zip(range(8, 12), ["Two\tWords", "two words", "É", "é"]),
        *[
            (12, long_text),
            (13, long_text + " more"),
            (14, "repeated"),
            (14, "repeated"),
            (None, "two words"),
        ],
        *[(15, "one text"), (15, "another"), (16, "another")],
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, rows), "component_id", "size", "digest"
    )
    joined_df = jaccard_join(df)
    assert Counter(tuple(row.values()) for row in collect_dicts(joined_df)) == Counter(
        [
            *[(1, 10, 1, 1), (2, 8, 1, 1), (3, 6, 3, 0)],
            *((key, 0, key, 0) for key in range(4, 8)),
            *[(8, 1, 8, 1), (9, 1, 8, 1), (10, 1, 10, 0), (11, 1, 11, 0)],
            *[
                (12, 59_996, 12, 1),
                (13, 59_997, 12, 1),
                (14, 1, 14, 0),
                (14, 1, 14, 0),
                (None, 1, None, 0),
            ],
            *[(15, 1, 15, 1), (15, 1, 15, 1), (16, 1, 15, 1)],
        ]
    )
    deduplicated = collect_dicts(deduplicate_by_component(df, joined_df))
    assert Counter(row["doc_id"] for row in deduplicated) == Counter(
        [1, 3, 4, 5, 6, 7, 8, 10, 11, 12, 14, 15, None]
    )
    assert list(deduplicated[0]) == df.columns and conflicting_columns_preserved(
        deduplicated
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert deduplicate_by_component(empty_df, jaccard_join(empty_df)).count() == 0


def test_prefix_tree_prunes_subtrees_below_threshold():
    sets = [np.array([0, 1, 2, 3, 10 + i]) for i in range(50)] + [
        np.array([0, 4, 5, 6, 10])
    ]
    tree = PrefixTree(sets, np.full(51, 5), np.ones(60, int), range(50))
    assert list(tree.matches(np.array([50]), 60, np.ones(60, bool))) == []
    assert tree.nodes_visited == 1
    assert (
        sum(
            len(matches)
            for _, matches in tree.matches(np.array([7]), 60, np.ones(60, bool))
        )
        == 50
    )
