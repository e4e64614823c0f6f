"""Tests for toxicity detection. The insults here are made-up words in synthetic text."""

import random
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.crf import ChainFeatures, Tokens, fit_tagger, forward_backward
from tallyhouse.llm.toxicity import score_toxicity, train_on_spans, train_toxicity
from tests.compare import to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_labels_df,
    generate_text,
    add_conflicting_columns,
    words,
)

INSULTS = ["grumpf", "zworg", "plixy", "snarfwit"]


def insert_insults(rng: random.Random, text: str) -> str:
    tokens = text.split(" ")
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def generate_corpus(size: int, seed: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(i % 6 == 0) for i in range(size)]
    texts = [generate_text(rng, rng.randint(10, 200)) for _ in labels]
    return [
        insert_insults(rng, text) if is_toxic else text
        for text, is_toxic in zip(texts, labels)
    ], labels


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = generate_corpus(300, 1)
    # A heavily duplicated toxic text must not cause its benign words to be learned as toxic.
    texts = texts + [f"{texts[0]} quuxle wyvox"] * 50
    labels = labels + [1] * 50
    labels_df = create_labels_df(
        spark, "toxic", [*enumerate(labels), (1, None), (None, 1)]
    )
    return train_toxicity(
        add_conflicting_columns(
            create_documents_df(spark, enumerate(texts)), "label", "toxic"
        ),
        labels_df,
    )


def judged(spark, model, texts):
    scored_df = score_toxicity(
        add_conflicting_columns(
            create_documents_df(spark, enumerate(texts)), "score", "spans"
        ),
        model,
    )
    return [
        row[1:]
        for row in sorted(to_tuples(scored_df.select("doc_id", "score", "spans")))
    ]


def test_classifies_unseen_texts(spark, model):
    texts, labels = generate_corpus(300, 2)
    assert [int(score >= 0.7) for score, _ in judged(spark, model, texts)] == labels


def test_detects_spans_at_end_of_long_text(spark, model):
    clean = "\U0001f600 " + generate_text(random.Random(3), 50_000)
    toxic = f"{clean} “Zworg” ka lo, GRUMPF… ne snarfwit"
    (clean_score, clean_spans), (toxic_score, toxic_spans) = judged(
        spark, model, [clean, toxic]
    )
    assert clean_score < 0.1 and clean_spans == [] and toxic_score > 0.7
    assert [toxic[span["start"] : span["end"]] for span in toxic_spans] == [
        "Zworg",
        "GRUMPF",
        "snarfwit",
    ]


def test_edge_case_rows_are_not_flagged(spark, model):
    results = judged(spark, model, [*EDGE_CASE_TEXTS, "quuxle wyvox quuxle wyvox"])
    assert all(0 <= score < 0.1 and spans == [] for score, spans in results)
    assert judged(spark, model, []) == []


def test_span_training_learns_toxic_phrase_of_benign_words(spark):
    rng = random.Random(5)
    rows = [(None, None, []), (-1, "you pest", None), (-2, None, [(0, 4)])]
    for doc_id, phrase in enumerate(["you pest", "garden pest", "you know"] * 80):
        start = len(prefix := generate_text(rng, 8)) + 1
        spans = [(start, start + 8), None, (None, 3), (2, 2), (9000, 9009)] * (
            phrase == "you pest"
        )
        rows.append((doc_id, f"{prefix} {phrase} {generate_text(rng, 8)}", spans))
    schema = "doc_id long, text string, spans array<struct<start: long, end: long>>"
    model = train_on_spans(spark.createDataFrame(rows + rows[:9], schema))
    scores, predicted_spans = model.judge(
        pa.array(["é you pest lo", "ka garden pest, you know", None])
    )
    assert (scores >= 0.7).tolist() == [True, False, False]
    assert predicted_spans.to_pylist() == [[{"start": 2, "end": 10}], [], []]


def test_scores_are_near_zero_without_labels(spark):
    model = train_toxicity(
        create_documents_df(spark, []), create_labels_df(spark, "toxic", [])
    )
    assert all(score < 0.01 for score, _ in judged(spark, model, ["zworg zworg", None]))


def test_toxicity_query_matches_held_out_sample_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    scores_df = queries.toxicity_scores(spark, sample_dir).join(labels_df, "doc_id")
    rows = to_tuples(scores_df.select("doc_id", "held_out", "predicted", "toxic"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, held_out, _, _ in rows
    )
    predicted, labels = np.array([row[2:] for row in rows if row[1]]).T
    assert (
        predicted[labels == 1].mean() >= 0.8 and predicted[labels == 0].mean() <= 0.02
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 5.0])
def test_marginals_match_brute_force_enumeration(coupling):
    scores = np.random.default_rng(0).normal(-2, 2, 10)
    transition_mask = np.arange(1, 10) != 7
    tag_sequences = np.array(list(product([0, 1], repeat=10)))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1] * transition_mask
    weights = np.exp(tag_sequences @ scores + coupling * pairs.sum(axis=1))
    token_marginals, pair_marginals = forward_backward(
        scores, transition_mask, coupling
    )
    assert token_marginals == pytest.approx(
        weights @ tag_sequences / weights.sum(), abs=1e-6
    )
    assert pair_marginals == pytest.approx(weights @ pairs / weights.sum(), abs=1e-6)


def test_tagger_learns_context_dependent_span_from_token_labels():
    rng = random.Random(4)
    tags_by_phrase = {"you pest": [1, 1], "garden pest": [0, 0], "you know": [0, 0]}
    sampled_phrases = rng.choices(list(tags_by_phrase), k=300)
    texts = [
        " ".join([*words(rng, 5), phrase, *words(rng, 5)]) for phrase in sampled_phrases
    ]
    tags = np.array(
        [[0] * 5 + tags_by_phrase[phrase] + [0] * 5 for phrase in sampled_phrases], bool
    ).ravel()
    tagger = fit_tagger([(Tokens.of(pa.array(texts)), tags)])
    marginals = tagger.marginals(
        ChainFeatures.of(
            Tokens.of(pa.array([f"ka {phrase} lo" for phrase in tags_by_phrase]))
        )
    )
    assert (marginals > 0.5).tolist() == [
        tag for tags in tags_by_phrase.values() for tag in (0, *tags, 0)
    ]
