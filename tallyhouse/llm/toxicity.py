"""Detect toxic spans with a conditional random field (CRF) and use them to score documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import RaggedArray, Spans, sigmoid
from tallyhouse.llm.batches import with_batch_columns, slice_by_size
from tallyhouse.llm.crf import ChainFeatures, SpanTagger, Tokens, fit_tagger
from tallyhouse.llm.labelled import (
    DEFAULT_SAMPLE_LIMITS,
    SampleLimits,
    labelled_rows,
    collect_labelled_sample,
)

# Minimum toxic-to-clean frequency ratio for a word or stem to count as a toxicity cue.
CUE_RATIO = 12
# Calibration prior for `_document_features`: one confidently toxic token is borderline, two are not.
_PRIOR_WEIGHTS = np.array([0.0, 3.0, 0.0])
# Ignore marginals up to this threshold, so small probabilities don't add up over long clean texts.
_MIN_MARGINAL = 0.1
# Bytes of text per training step.
_STEP_BYTES = 1 << 18
_SCORES_SCHEMA = "score double, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic weights that map its marginals to a document score."""

    tagger: SpanTagger
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the toxicity score and toxic spans of each text."""
        tokens = Tokens.of(texts)
        marginals = self.tagger.marginals(ChainFeatures.of(tokens))
        toxic_runs = Spans.runs(tokens.words, marginals >= 0.5)
        text_starts = np.repeat(tokens.text_starts, np.diff(toxic_runs.bounds))
        offsets = (
            tokens.spans.starts[toxic_runs.starts],
            tokens.spans.ends[toxic_runs.ends - 1],
        )
        spans = pa.StructArray.from_arrays(
            [offset - text_starts for offset in offsets], ["start", "end"]
        )
        scores = sigmoid(_document_features(tokens, marginals) @ self.calibration)
        return scores, pa.ListArray.from_arrays(
            toxic_runs.bounds.astype(np.int32), spans
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
) -> ToxicityModel:
    """Run `fit_toxicity` on a sample, capped by ``limits``, of the texts with a ``toxic`` label.

    Null and conflicting labels are ignored. Unless both classes remain, the model flags nothing.
    """
    return fit_toxicity(*collect_labelled_sample(documents, labels, "toxic", limits))


def train_on_spans(
    documents: DataFrame, limits: SampleLimits = DEFAULT_SAMPLE_LIMITS
) -> ToxicityModel:
    """Fit a model on a sample, capped by ``limits``, of texts annotated with toxic ``spans``.

    Spans use the `score_toxicity` format, and a token is toxic if any span overlaps it. An empty
    list marks a clean text. Null lists and null or empty spans are ignored.
    """
    annotated = documents.filter("spans IS NOT NULL")
    labels = annotated.select("doc_id", (size("spans") > 0).alias("toxic"))
    sample = labelled_rows(annotated, labels, "toxic", limits, "spans")
    tagged_batches = []
    for row_slice in slice_by_size(sample["text"], _STEP_BYTES):
        tokens = Tokens.of(sample["text"][row_slice].combine_chunks())
        tagged_batches.append(
            (tokens, _tags_from_spans(tokens, sample["spans"][row_slice].to_pylist()))
        )
    is_toxic = [
        count > 0
        for tokens, tags in tagged_batches
        for count in tokens.words.total(tags)
    ]
    return _fit_and_calibrate(tagged_batches, np.array(is_toxic))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for the whole ``text``, along with its toxic ``spans``.

    Spans are half-open ``[start, end)`` ranges of zero-based code point offsets. Scores depend only
    on the text, so duplicates score the same. Null text, or text without words, has no spans and a
    score near 0. Existing ``score`` and ``spans`` columns are replaced; all other columns and all
    rows are preserved. No shuffle is required.
    """
    return with_batch_columns(documents, ["text"], model.judge, _SCORES_SCHEMA)


def fit_toxicity(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit a model from document-level labels.

    The tagger needs token-level labels. In a toxic text, tokens whose word or stem is strongly
    associated with toxic texts are labelled toxic. All other tokens are labelled clean.
    """
    batches = [
        (Tokens.of(texts[row_slice]), labels[row_slice] == 1)
        for row_slice in slice_by_size(texts, _STEP_BYTES)
    ]
    cues = (
        _find_cues(batches)
        if 0 < labels.sum() < len(labels)
        else np.empty(0, np.uint64)
    )
    return _fit_and_calibrate(
        [
            (tokens, _tags_from_cues(tokens, is_toxic, cues))
            for tokens, is_toxic in batches
        ],
        labels,
    )


def _fit_and_calibrate(
    tagged_batches: Sequence[tuple[Tokens, np.ndarray]], labels: np.ndarray
) -> ToxicityModel:
    tagger = fit_tagger(tagged_batches)
    if not any(tags.any() for _, tags in tagged_batches):
        return ToxicityModel(tagger, _PRIOR_WEIGHTS)
    features = [
        _document_features(tokens, tagger.marginals(ChainFeatures.of(tokens)))
        for tokens, _ in tagged_batches
    ]
    return ToxicityModel(tagger, _calibrate(np.concatenate(features), labels))


def _tags_from_spans(
    tokens: Tokens, spans: Sequence[Sequence[dict | None]]
) -> np.ndarray:
    tags = RaggedArray(np.zeros(len(tokens.words.values), bool), tokens.words.bounds)
    text_starts = np.repeat(tokens.text_starts, tags.lengths)
    starts = RaggedArray(tokens.spans.starts - text_starts, tags.bounds)
    ends = RaggedArray(tokens.spans.ends - text_starts, tags.bounds)
    for row, row_spans in enumerate(spans):
        for start, end in ((span["start"], span["end"]) for span in row_spans if span):
            if None not in (start, end) and start < end:
                first = ends[row].searchsorted(start, "right")
                last = starts[row].searchsorted(end)
                tags[row][first:last] = True
    return tags.values


def _tags_from_cues(
    tokens: Tokens, is_toxic: np.ndarray, cues: np.ndarray
) -> np.ndarray:
    has_cue = np.isin(tokens.traits, cues).any(axis=1)
    return has_cue[tokens.words.values] & np.repeat(is_toxic, tokens.words.lengths)


def _find_cues(batches: Sequence[tuple[Tokens, np.ndarray]]) -> np.ndarray:
    """Return the words and stems that are significantly more frequent in toxic than clean texts."""
    features = np.concatenate([tokens.traits for tokens, _ in batches])
    words, first_indices = np.unique(features[:, 0], return_index=True)
    context_counts = [
        _count_distinct_contexts(batches, words, label) for label in (False, True)
    ]
    feature_hashes, inverse = np.unique(
        features[first_indices].ravel(), return_inverse=True
    )
    clean_counts, toxic_counts = (
        np.bincount(inverse, np.repeat(counts, features.shape[1]))
        for counts in context_counts
    )

    toxic_rate = (context_counts[1].sum() + 1) / (
        context_counts[0].sum() + context_counts[1].sum() + 2
    )
    log_likelihood_ratio = sum(
        observed
        * np.log(
            np.maximum(observed, 1) / ((clean_counts + toxic_counts) * expected_rate)
        )
        for observed, expected_rate in (
            (toxic_counts, toxic_rate),
            (clean_counts, 1 - toxic_rate),
        )
    )
    meets_cue_ratio = toxic_counts / toxic_rate >= CUE_RATIO * clean_counts / (
        1 - toxic_rate
    )
    return feature_hashes[
        meets_cue_ratio & (log_likelihood_ratio >= np.log(len(feature_hashes) + 1))
    ]


def _count_distinct_contexts(
    batches: Sequence[tuple[Tokens, np.ndarray]], words: np.ndarray, target_label: bool
) -> np.ndarray:
    """Count each word's distinct (previous word, next word) contexts in the texts of one class.

    Counting distinct contexts keeps heavily duplicated texts from inflating word frequencies.
    """
    context_hashes, word_indices = [], []
    for tokens, labels in batches:
        hashes = tokens.traits[tokens.words.values, 0]
        in_class = np.repeat(labels == target_label, tokens.words.lengths)
        before = np.pad(hashes, (1, 0))
        after = np.pad(hashes, (0, 1))
        before[tokens.words.bounds] = after[tokens.words.bounds] = 0
        context_hashes.append(
            arrays.combine_hashes(
                arrays.combine_hashes(before[:-1], hashes), after[1:]
            )[in_class]
        )
        word_indices.append(
            np.searchsorted(words, tokens.traits[:, 0])[tokens.words.values[in_class]]
        )
    _, first_indices = np.unique(np.concatenate(context_hashes), return_index=True)
    return np.bincount(
        np.concatenate(word_indices)[first_indices], minlength=len(words)
    )


def _document_features(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept, log toxic token count and log total token count.

    The toxic count weights tokens by their squared marginals, so confident predictions dominate.
    """
    log_toxic_counts = np.log(
        0.1 + tokens.words.total(marginals**2 * (marginals > _MIN_MARGINAL))
    )
    return np.column_stack(
        [
            np.ones(len(log_toxic_counts)),
            log_toxic_counts,
            np.log1p(tokens.words.lengths / 256),
        ]
    )


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with Newton's method, L2-regularized towards the prior weights."""
    weights = _PRIOR_WEIGHTS.copy()
    l2_penalty = np.array([1.0, 1.0, 10.0])
    for _ in range(100):
        scores = sigmoid(features @ weights)
        gradient = features.T @ (labels - scores) - l2_penalty * (
            weights - _PRIOR_WEIGHTS
        )
        hessian = (features.T * scores * (1 - scores)) @ features + np.diag(l2_penalty)
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, 4 * np.abs(step).max())
    return weights
