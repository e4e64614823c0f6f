"""Tests for the quality rules and classifier. Clean and low-quality texts here are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.byte_network import ByteCNN, Chunks
from tallyhouse.llm.isolation_forest import IsolationForest
from tallyhouse.llm.quality_classifier import score_quality, train_quality_classifier
from tallyhouse.llm.quality_rules import (
    apply_rules,
    fit_rules,
    measure,
    compute_rule_statistics,
)
from tests.compare import assert_same_rows, to_tuples
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_labels_df,
    generate_text,
    add_conflicting_columns,
    words,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_mixed_quality_corpus(size: int) -> tuple[list[str], list[int]]:
    """Return texts and quality labels. Every seventh is low quality, in one of three patterns."""
    rng = random.Random(5)
    noise_fns = [" | ".join, lambda tokens: "!! ".join(tokens).upper(), "### ".join]
    labels = [int(i % 7 > 0) for i in range(size)]
    word_counts = [rng.randint(30, 200) for _ in labels]
    texts = [
        (
            generate_text(rng, count)
            if is_clean
            else rng.choice(noise_fns)(words(rng, count))
        )
        for is_clean, count in zip(labels, word_counts)
    ]
    return texts, labels


def counts_by_brute_force(text: str | None) -> tuple:
    tokens = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def collect_labelled_results(spark, data_dir, result_df, columns):
    joined_df = result_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    return map(np.array, zip(*to_tuples(joined_df.select(columns))))


TEXT_FRAGMENTS = st.sampled_from(
    ["a ", "a ", "a a a a ", "A ", "é#\n", "\n", " \r\n", "b "]
)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_statistics_match_brute_force(texts):
    actual = zip(
        *(column.tolist() for column in measure(pa.array(texts, pa.string()))[:6])
    )
    assert list(actual) == list(map(counts_by_brute_force, texts))


def test_isolation_forest_rejects_unlabelled_low_quality_texts(spark):
    texts, labels = generate_mixed_quality_corpus(700)
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (1, texts[1]), (None, texts[2])]
    stats_df = compute_rule_statistics(
        add_conflicting_columns(
            create_documents_df(spark, rows), "label", "n_words", "kept"
        )
    )
    labels_df = create_labels_df(
        spark, "quality", [*enumerate(labels[:350]), (400, None), (1, 0)]
    )
    result = apply_rules(stats_df, fit_rules(stats_df, labels_df)).toArrow()

    expected = [(doc_id, *counts_by_brute_force(text)) for doc_id, text in rows]
    assert_same_rows(result.select(["doc_id", *COUNT_COLUMNS]), expected)
    kept_by_doc_id = dict(to_tuples(result.select(["doc_id", "kept"])))
    assert (
        np.mean(
            [kept_by_doc_id[doc_id] == labels[doc_id] for doc_id in range(350, 700)]
        )
        >= 0.99
    )
    assert not any(
        kept_by_doc_id[doc_id] for doc_id in range(700, 700 + len(EDGE_CASE_TEXTS))
    )


@pytest.mark.parametrize("size", [0, 1, 30])
def test_only_base_rules_apply_without_labels(spark, size):
    stats_df = compute_rule_statistics(
        create_documents_df(
            spark, enumerate([*generate_mixed_quality_corpus(size)[0], "short"])
        )
    )
    rules = fit_rules(stats_df, create_labels_df(spark, "quality", []))
    assert apply_rules(stats_df, rules).filter("kept").count() == size
    assert apply_rules(stats_df.limit(0), rules).collect() == []


def test_outlier_has_highest_anomaly_score():
    points = np.vstack([np.random.default_rng(0).normal(size=(255, 3)), [[9, 9, 9]]])
    scores = IsolationForest.fit(points, np.ones(3), 100, 256).anomaly(points)
    assert scores.argmax() == 255 and scores[255] > 0.75 and np.median(scores) < 0.5


def test_rules_match_sample_labels(spark, sample_dir):
    base_passed_df = queries.rule_verdicts(spark, sample_dir).filter("NOT base_failed")
    is_kept, labels = collect_labelled_results(
        spark, sample_dir, base_passed_df, ["kept", "quality"]
    )
    assert is_kept[labels == 1].mean() >= 0.98 and is_kept[labels == 0].mean() <= 0.1


def test_classifier_matches_held_out_sample_labels(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    assert "Exchange" not in get_query_plan(scores_df)
    held_out_df = scores_df.filter("held_out")
    predicted, labels = collect_labelled_results(
        spark, sample_dir, held_out_df, ["predicted", "quality"]
    )
    assert (
        predicted[labels == 1].mean() >= 0.98 and predicted[labels == 0].mean() <= 0.1
    )


def test_classifier_scores_full_texts_and_edge_case_rows(spark):
    texts, labels = generate_mixed_quality_corpus(400)
    labels_df = create_labels_df(spark, "quality", enumerate(labels[:200]))
    network = train_quality_classifier(
        add_conflicting_columns(
            create_documents_df(spark, enumerate(texts)), "label", "place"
        ),
        labels_df,
    )

    clean = generate_text(random.Random(1), 20_000)
    low_quality = texts[0] * 100
    eval_texts = [
        *texts[200:],
        clean[:5000] + low_quality,
        low_quality[:5000] + clean,
        *EDGE_CASE_TEXTS,
        texts[200],
    ]
    scored_df = score_quality(
        add_conflicting_columns(
            create_documents_df(spark, enumerate(eval_texts)), "score"
        ),
        network,
    )
    scores = np.array(
        [score for _, score in sorted(to_tuples(scored_df.select("doc_id", "score")))]
    )
    assert ((scores[:202] >= 0.3) == [*labels[200:], 0, 1]).all()
    assert ((0 <= scores) & (scores <= 1)).all()
    assert scores[[202, 0]] == pytest.approx(scores[[203, -1]], abs=1e-13)


def test_classifier_returns_neutral_score_without_labels(spark):
    network = train_quality_classifier(
        create_documents_df(spark, []), create_labels_df(spark, "quality", [])
    )
    assert to_tuples(
        score_quality(create_documents_df(spark, [(1, "a")]), network)
    ) == [(1, "a", 0.5)]
    assert score_quality(create_documents_df(spark, []), network).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = (weights.shape for weights in ByteCNN.untrained(rng).weights)
    network = ByteCNN(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = RaggedArray.of(pa.array([*generate_mixed_quality_corpus(3)[0], "short"]))
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for weights, gradient in zip(
        network.weights, network.gradients(Chunks.of(texts), labels)
    ):
        perturbation = rng.normal(0, 1e-7, weights.shape)
        baseline_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation
