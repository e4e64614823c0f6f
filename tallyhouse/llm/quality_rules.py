"""Document quality filtering with heuristic rules and isolation forest anomaly detection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, posexplode, regr_r2

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.batches import with_batch_columns, collect_sample, slice_by_size
from tallyhouse.llm.isolation_forest import IsolationForest
from tallyhouse.llm.labelled import get_unambiguous_labels
from tallyhouse.sources.files import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
# Base rule limits: minimum word count and maximum percentage of words in repeated n-grams.
FEWEST_WORDS, MOST_REPEAT_PERCENT = 20, 30
# Calibration searches thresholds in increments of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 1000
_STATISTICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, ratios array<double>"""


@dataclass(frozen=True)
class QualityRules:
    """An isolation forest and the anomaly score at or above which a document is rejected."""

    forest: IsolationForest
    threshold: float


def compute_rule_statistics(documents: DataFrame) -> DataFrame:
    """Compute quality statistics over the full ``text``, splitting words on ASCII whitespace.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in repeated
    8-grams), ``base_failed`` and ``ratios`` (the isolation forest's features). Null or empty text
    has all-zero counts, so it fails the base rules. Existing columns with these names are
    replaced; all other columns and all rows are preserved.
    """
    return with_batch_columns(documents, ["text"], measure, _STATISTICS_SCHEMA)


def fit_rules(
    statistics: DataFrame,
    labels: DataFrame,
    num_trees: int = 200,
    rows_per_tree: int = 64,
) -> QualityRules:
    """Fit an isolation forest to the `compute_rule_statistics` output, ideally materialized first.

    Each tree is trained on ``rows_per_tree`` documents sampled from those that pass the base rules.
    All passing documents with a ``quality`` label are used for calibration. Features that correlate
    more with the label are split on more often, so harmless outliers have little effect. The
    threshold minimizes misclassifications, with ties resolved to the median candidate. Null and
    conflicting labels are ignored. If either class is then missing, the forest rejects nothing.
    """
    passed = statistics.filter(~col("base_failed")).select("doc_id", "ratios")
    labelled = materialize(
        passed.join(get_unambiguous_labels(labels, "quality"), "doc_id"), "labelled"
    )
    sample = collect_sample(
        passed, passed.count(), num_trees * rows_per_tree, "doc_id", "ratios"
    )
    features = _to_feature_matrix(sample["ratios"].combine_chunks())
    forest = IsolationForest.fit(
        features,
        _feature_relevance(labelled, features.shape[1]),
        num_trees,
        rows_per_tree,
    )

    score_bin = floor(col("anomaly") * _THRESHOLD_STEPS)
    bad_counts, good_counts = histogram = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for label, bin_index, count in (
        _with_anomaly_score(labelled, forest)
        .groupBy("label", score_bin)
        .count()
        .collect()
    ):
        histogram[label, bin_index] = count
    if not (bad_counts.any() and good_counts.any()):
        return QualityRules(forest, np.inf)
    errors = arrays.lengths_to_bounds(bad_counts) - arrays.lengths_to_bounds(
        good_counts
    )
    best_bins = np.flatnonzero(errors == errors.min())
    return QualityRules(
        forest, float(best_bins[len(best_bins) // 2] / _THRESHOLD_STEPS)
    )


def apply_rules(statistics: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``anomaly`` and ``kept`` (passes the base rules and scores below the threshold)."""
    passes_rules = ~col("base_failed") & (col("anomaly") < rules.threshold)
    return _with_anomaly_score(statistics, rules.forest).withColumn(
        "kept", passes_rules
    )


def measure(column: pa.Array) -> list:
    """Return the `compute_rule_statistics` columns for a batch of texts."""
    texts = RaggedArray.of(column)
    word_hashes = arrays.find_words(texts).hashes(texts)
    raw_texts = column.cast(pa.binary()).fill_null(b"").to_pylist()
    n_lines, n_dup_lines = np.array([_count_lines(text) for text in raw_texts]).T
    n_repeat_words = _count_repeat_words(word_hashes)
    repeats_previous = np.zeros(len(word_hashes.values) + 1, bool)
    repeats_previous[1:-1] = word_hashes.values[1:] == word_hashes.values[:-1]
    repeats_previous[word_hashes.bounds] = False

    byte = np.arange(256, dtype=np.uint8)
    byte_counts = np.array(
        [np.bincount(texts[row], minlength=256) for row in range(len(texts))]
    )
    # Non-ASCII code points have a UTF-8 lead byte of 0xC0 or above and are counted as letters.
    is_word_char = ~arrays.is_ascii_whitespace(byte) & ((byte < 0x80) | (byte >= 0xC0))
    is_upper = arrays.in_ascii_range(byte, "A", "Z")
    is_letter = is_upper | arrays.in_ascii_range(byte, "a", "z") | (byte >= 0xC0)
    is_punct = is_word_char & ~is_letter & ~arrays.in_ascii_range(byte, "0", "9")
    n_chars, n_symbols, n_upper, n_punct, n_periods_commas = (
        byte_counts[:, char_class].sum(axis=1)
        for char_class in (is_word_char, list(SYMBOLS), is_upper, is_punct, list(b".,"))
    )

    n_words = word_hashes.lengths
    base_failed = (n_words < FEWEST_WORDS) | (
        100 * n_repeat_words > MOST_REPEAT_PERCENT * n_words
    )
    # Smooth the ratios with pseudocounts so that short texts do not become outliers by chance.
    smoothed_words = n_words + FEWEST_WORDS
    smoothed_chars = n_chars + 5 * FEWEST_WORDS
    ratios = [
        smoothed_chars / smoothed_words,
        n_symbols / smoothed_words,
        (n_punct - n_periods_commas) / smoothed_words,
        n_punct / smoothed_chars,
        (n_punct - n_periods_commas) / (n_punct + FEWEST_WORDS),
        n_upper / smoothed_chars,
        word_hashes.total(repeats_previous[:-1]) / smoothed_words,
        n_repeat_words / smoothed_words,
        n_dup_lines / (n_lines + FEWEST_WORDS),
    ]
    features = RaggedArray(
        np.column_stack(ratios).ravel(), np.arange(len(n_words) + 1) * len(ratios)
    )
    return [
        n_words,
        n_chars,
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
        features.to_lists(),
    ]


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _count_repeat_words(word_hashes: RaggedArray) -> np.ndarray:
    ngrams = arrays.ngram_hashes(word_hashes, REPEAT_WINDOW)
    counts = np.zeros(len(word_hashes), np.int64)
    for row in np.flatnonzero(ngrams.lengths > 1):
        sorted_ngrams = np.sort(ngrams[row])
        if len(
            duplicates := sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
        ):
            is_duplicate = (
                duplicates.take(np.searchsorted(duplicates, ngrams[row]), mode="clip")
                == ngrams[row]
            )
            gaps = np.diff(np.flatnonzero(is_duplicate))
            counts[row] = REPEAT_WINDOW + np.minimum(gaps, REPEAT_WINDOW).sum()
    return counts


def _feature_relevance(labelled: DataFrame, num_features: int) -> np.ndarray:
    """Return each feature's weight: a small baseline plus its R-squared against the label."""
    weights = np.full(num_features, 0.02)
    by_feature = labelled.select("label", posexplode("ratios")).groupBy("pos")
    for feature_index, r_squared in by_feature.agg(regr_r2("label", "col")).collect():
        weights[feature_index] += r_squared or 0
    return weights


def _to_feature_matrix(ratios: pa.Array) -> np.ndarray:
    return ratios.flatten().to_numpy().reshape(len(ratios), -1 if len(ratios) else 0)


def _with_anomaly_score(statistics: DataFrame, forest: IsolationForest) -> DataFrame:
    def score_batch(ratios: pa.Array) -> list[np.ndarray]:
        chunks = slice_by_size(ratios, 1 << 13)
        return [
            np.concatenate(
                [forest.anomaly(_to_feature_matrix(ratios[chunk])) for chunk in chunks]
            )
        ]

    return with_batch_columns(statistics, ["ratios"], score_batch, "anomaly double")
