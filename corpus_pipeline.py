"""Pipeline that cleans raw documents and packs them into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
labelled documents used to train the classifiers. Every stage except the last preserves its input
columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallyhouse.llm import queries
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.session import build_session
from tallyhouse.sources.files import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Null and empty texts are kept."""
    return (
        queries.train_and_score_toxicity(_to_operator_input(docs), sf_dir)
        .filter("predicted = 0")
        .select("row.*")
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.3. Null text is scored as an empty string."""
    return (
        queries.train_and_score_quality(_to_operator_input(docs), sf_dir)
        .filter("predicted = 1")
        .select("row.*")
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more rows, and update ``n_chars``.

    All rows are kept, even if their text becomes empty. Null text remains null.
    """
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_row = when(col("n_dropped") > 0, updated_row).otherwise(col("row"))
    return (
        drop_repeated_lines(_to_operator_input(docs))
        .select(output_row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster, plus all rows with no words."""
    return JaccardJoin().deduplicate(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and return the packed sequence segments."""
    return queries.pack_for_training(docs)


def _to_operator_input(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting the original row so added columns cannot overwrite it."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("quality_classifier", drop_poor),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
