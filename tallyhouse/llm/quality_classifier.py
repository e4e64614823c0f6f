"""Document quality scoring with a byte-level convolutional neural network (CNN)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.batches import with_batch_columns
from tallyhouse.llm.byte_network import ByteCNN, fit_network
from tallyhouse.llm.labelled import (
    DEFAULT_SAMPLE_LIMITS,
    SampleLimits,
    collect_labelled_sample,
)


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
) -> ByteCNN:
    """Train a CNN on a sample of the documents with a ``quality`` label, capped by ``limits``.

    Null and conflicting labels are ignored. If either class is then missing, the model gives every
    text the same score.
    """
    texts, targets = collect_labelled_sample(documents, labels, "quality", limits)
    return fit_network(RaggedArray.of(texts), targets)


def score_quality(documents: DataFrame, model: ByteCNN) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, without a shuffle.

    The score depends only on the text, so duplicates get the same score. Null text is treated as
    empty. An existing ``score`` column is replaced; all other columns and all rows are preserved.
    """
    return with_batch_columns(
        documents,
        ["text"],
        lambda texts: [model.probabilities(RaggedArray.of(texts))],
        "score double",
    )
