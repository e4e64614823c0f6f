"""Size-limited sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import collect_sample, materialize_with_metrics
from tallyhouse.sources.files import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes of text to collect for each of the two classes."""

    documents: int = 2000
    text_bytes: int = 6 << 20


DEFAULT_SAMPLE_LIMITS = SampleLimits()


def get_unambiguous_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label``, 0 or 1, per ``doc_id``, dropping ids that have both or neither."""
    typed = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    grouped = typed.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id")
    label_ranges = grouped.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits = DEFAULT_SAMPLE_LIMITS,
) -> tuple[pa.Array, np.ndarray]:
    """Return the texts and labels sampled by `labelled_rows`."""
    sample = labelled_rows(documents, labels, label_col, limits)
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def labelled_rows(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    limits: SampleLimits,
    *extra_cols: str,
) -> pa.Table:
    """Sample full texts with their labels and ``extra_cols``, in a reproducible random order.

    Ids are sampled from `get_unambiguous_labels` and then broadcast, so only sampled texts are
    shuffled. Null texts become empty, an id with several texts uses the first in sort order, and
    any text that exceeds the byte limit on its own is skipped.
    """
    positive_count = count_if(col("label") == 1).alias("ones")
    valid_labels, metrics = materialize_with_metrics(
        get_unambiguous_labels(labels, label_col), "labels", positive_count
    )
    class_samples = [
        collect_sample(
            valid_labels.filter(valid_labels.label == label),
            total,
            limits.documents,
            "doc_id",
        )
        for label, total in enumerate((metrics.rows - metrics.ones, metrics.ones))
    ]
    sampled_ids = documents.sparkSession.createDataFrame(
        pa.concat_tables(class_samples), valid_labels.schema
    )

    size = octet_length("text").alias("size")
    valid_text = make_valid_utf8(coalesce("text", lit("")))
    text_agg = F.min(valid_text).alias("text")
    extra_aggs = (
        F.min(struct(valid_text, name))[name].alias(name) for name in extra_cols
    )
    sample = documents.select("doc_id", "text", *extra_cols).join(
        broadcast(sampled_ids), "doc_id"
    )
    sample = sample.groupBy("label", xxhash64("doc_id").alias("luck")).agg(
        text_agg, *extra_aggs
    )
    sample = materialize(sample.filter(size <= limits.text_bytes), "sample")

    size_table = sample.select("label", "luck", size).toArrow().sort_by("luck")
    classes, hashes, sizes = (column.to_numpy() for column in size_table.columns)
    in_budget = lit(False)
    for label in np.unique(classes).tolist():
        cutoff = hashes[classes == label][
            np.cumsum(sizes[classes == label]) <= limits.text_bytes
        ][-1]
        in_budget |= (sample.label == label) & (sample.luck <= int(cutoff))
    # Rehash before sorting, because ids sampled from the majority class skew towards low hashes.
    return (
        sample.filter(in_budget)
        .withColumn("luck", xxhash64("luck"))
        .toArrow()
        .sort_by("luck")
    )
