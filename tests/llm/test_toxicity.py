"""Tests for deobfuscation against brute-force decoding and toxicity scores against held-out labels. All insults are synthetic."""

import itertools
import random
from collections import Counter

import pytest

from ferryline.llm import queries
from ferryline.llm.deobfuscation import Deobfuscator, build_lattice, deobfuscate_texts
from ferryline.llm.toxicity import _deduplicate_examples, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    make_documents_df,
    conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_dicts

INSULTS = ("idiot", "stupid", "worthless")
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "S T U P I D": "stupid",
    "w.0.r.t.h.l.3.s.s": "worthless",
    "$tuuuupid!!": "stupid!!",
}


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


def collect_shuffle_metrics(df, metric_name):
    """Execute ``df`` and return the named metric for each shuffle in its physical plan, in bottom-up order."""

    def walk(plan):
        for i in range(plan.children().size()):
            yield from walk(plan.children().apply(i))
        if plan.nodeName() == "Exchange":
            yield plan.metrics().apply(metric_name).value()

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(60, key) + (f" {INSULTS[key % 3]}" if key % 5 == 0 else "")
        for key in range(300)
    ]
    # Near-duplicates of one toxic text that also contains a rare, harmless word.
    texts += [
        f"{generate_text(200, 0)} idiot bystander {generate_text(1, key)}"
        for key in range(60)
    ]
    labels = [(key, int(key % 5 == 0 or key >= 300)) for key in range(360)]
    corpus_df = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (1, texts[1]), (None, None)]),
        "toxic",
    )
    return fit_toxicity(
        corpus_df, make_labels_df(spark, [*labels, (0, 0), (1, None), (None, 1)])
    )


def test_deduplication_keeps_min_text_per_key_then_per_near_duplicate_group(spark):
    # Texts with the same letters form one near-duplicate group, as do all texts without letters.
    retained_rows = [
        (1, True, "a b 1"),
        (3, False, "a b 3"),
        (4, True, "c d"),
        (5, True, "e f 2"),
        (6, True, "g"),
    ]
    retained_rows += [(7, True, ""), (10, False, None)]
    duplicate_rows = [
        (2, True, "a b 2"),
        (4, True, "e f 1"),
        (6, True, "g"),
        (6, True, None),
        (8, True, None),
        (9, True, "1"),
    ]
    labelled_df = spark.createDataFrame(
        duplicate_rows + retained_rows, "key long, toxic boolean, text string"
    )
    examples = _deduplicate_examples(labelled_df).select("toxic", "text").collect()
    assert Counter(map(tuple, examples)) == Counter(row[1:] for row in retained_rows)


def test_deduplication_does_not_shuffle_unique_examples(spark):
    texts = [generate_text(1000, key) for key in range(50)]
    rows = [(key, False, text) for key, text in enumerate([*texts, texts[0]])]
    examples_df = _deduplicate_examples(
        spark.createDataFrame(rows, "key long, toxic boolean, text string")
    )
    assert (
        sum(collect_shuffle_metrics(examples_df, "dataSize")) < sum(map(len, texts)) / 5
    )
    assert sorted(row.text for row in examples_df.collect()) == sorted(texts)


def test_restores_only_obfuscated_words(spark, model):
    expected = {
        **OBFUSCATED_INSULTS,
        "Worthless, 2024: $5": "worthless, 2024: $5",
        None: "",
        "ba" + "a" * 50_000: "ba",
    }
    restored_df = deobfuscate_texts(
        make_documents_df(spark, enumerate(expected)), model.ngrams
    )
    assert collect_by_key(restored_df, "text", "restored") == expected


@pytest.mark.parametrize(
    "seen", ["1d10t", "b a k 3", "l1m00$", "|1+a!!", "d0rr-7", "55e"]
)
def test_viterbi_finds_minimum_cost_path(model, seen):
    decoder, costs = Deobfuscator(model.ngrams), {}
    for path in itertools.product(*build_lattice(seen)):
        text = "".join(candidate for candidate, _ in path)
        cost = decoder.surprise(text) + sum(edit_cost for _, edit_cost in path)
        costs[text] = min(cost, costs.get(text, cost))
    assert costs[decoder.decode(seen)] == pytest.approx(min(costs.values()))


def test_restoring_segments_matches_restoring_full_text(model):
    decoder = Deobfuscator(model.ngrams)
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices("bakeliXé1$!2     .-_\n", k=25))
        assert (
            " ".join(map(decoder.restore, decoder.pieces(text))).split()
            == decoder.restore(text).split()
        )


def test_obfuscation_does_not_lower_score_and_edge_cases_are_scored(spark, model):
    filler = generate_text(50, 999)
    toxic_texts = [
        f"{filler} {word}" for pair in OBFUSCATED_INSULTS.items() for word in pair
    ] + [generate_text(50_000, 1) + " 1d10t" * 500]
    clean_texts = [
        None,
        "",
        filler,
        filler,
        f"{filler} bystander",
        generate_text(50_000, 1),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in toxic_texts + clean_texts]),
        "score",
    )
    rows = collect_dicts(score_toxicity(df, model))
    scores = [row["score"] for row in rows]
    assert scores[0:8:2] == scores[1:8:2]
    assert (
        1
        >= min(scores[: len(toxic_texts)])
        > 0.5
        > 0.1
        > max(scores[len(toxic_texts) :])
        > 0
    )
    assert conflicting_columns_preserved(rows)


def test_classifies_held_out_sample_documents(spark, sample_export, sample_labels):
    rows = collect_dicts(
        queries.toxicity_scores(spark, sample_export).filter("held_out")
    )
    outcomes = [
        (sample_labels[row["doc_id"]]["toxic"], row["predicted"])
        for row in rows
        if row["doc_id"] in sample_labels
    ]
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)
    assert outcomes.count((1, 1)) > 1.5 * outcomes.count((1, 0))


def test_untrained_model_handles_empty_input_and_predicts_non_toxic(spark):
    untrained_model = fit_toxicity(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert (
        collect_dicts(score_toxicity(make_documents_df(spark, []), untrained_model))
        == []
    )
    assert (
        collect_dicts(
            score_toxicity(make_documents_df(spark, [(1, "1d10t")]), untrained_model)
        )[0]["score"]
        < 0.001
    )
