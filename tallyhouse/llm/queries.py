"""Queries that run each corpus operator on a data directory's tables with production settings."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from tallyhouse.llm.embedding_dedup import EmbeddingDedup
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality_classifier import score_quality, train_quality_classifier
from tallyhouse.llm.quality_rules import apply_rules, fit_rules, compute_rule_statistics
from tallyhouse.llm.sentence_pieces import encode_and_verify
from tallyhouse.llm.sharding import shard_documents
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity
from tallyhouse.sources.datasets import dataset_path
from tallyhouse.sources.files import materialize

NUM_SHARDS = 8
# Tokenizer file names, relative to the TOKENIZER_DIR directory.
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 2


@dataclass(frozen=True)
class ClassifierConfig:
    """A classifier's holdout split and decision threshold."""

    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        fold = crc32(col("doc_id").cast("string")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)

    def add_to(self, scored: DataFrame) -> DataFrame:
        predicted = (col("score") >= self.threshold).cast("int")
        return scored.withColumns({"held_out": self.held_out(), "predicted": predicted})


TOXICITY_CONFIG = ClassifierConfig(folds=3, held_out_fold=1, threshold=0.7)
QUALITY_CONFIG = ClassifierConfig(folds=5, held_out_fold=0, threshold=0.3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(dataset_path(data_dir, name))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{name}"


def train_and_score_toxicity(documents: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity tagger on the labelled data in ``data_dir`` and score ``documents``."""
    model = train_toxicity(
        *_load_training_tables(documents.sparkSession, data_dir, TOXICITY_CONFIG)
    )
    return TOXICITY_CONFIG.add_to(score_toxicity(documents, model))


def train_and_score_quality(documents: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled data in ``data_dir`` and score ``documents``."""
    model = train_quality_classifier(
        *_load_training_tables(documents.sparkSession, data_dir, QUALITY_CONFIG)
    )
    return QUALITY_CONFIG.add_to(score_quality(documents, model))


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences. Return each chunk with its ``ids`` and checksum."""
    vocab_path = tokenizer_file(PACKING_VOCABULARY, tokenizer_dir)
    chunks = pack_documents(documents, vocab_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _load_training_tables(
    spark: SparkSession, data_dir: str, config: ClassifierConfig
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~config.held_out())
    return read_table(spark, data_dir, "documents"), labels


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents. Return line counts and the cleaned text's hash."""
    deduplicated = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping duplicates together."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    sharded = shard_documents(
        read_table(spark, data_dir, "documents"), NUM_SHARDS, ["doc_id", checksum]
    )
    # Left null because adding a shard changes every size-balanced shard.
    grown_shard = lit(None).cast("int").alias("grown_shard")
    strategy = lit("bytes").alias("law")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity of 0.95 and flag the one to keep per cluster."""
    return EmbeddingDedup().classes(read_table(spark, data_dir, "embeddings"))


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids and flag whether they decode back to its text."""
    documents = read_table(spark, data_dir, "documents")
    encoded = encode_and_verify(documents, tokenizer_file(PIECE_MODEL, tokenizer_dir))
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and isolation forest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = materialize(
        compute_rule_statistics(documents).drop("text"), "statistics"
    )
    rules = fit_rules(statistics, read_table(spark, data_dir, "labels"))
    stat_columns = statistics.drop("ratios").columns
    return apply_rules(statistics, rules).select(*stat_columns, "kept", "anomaly")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, training on two thirds of the labels."""
    scored = train_and_score_toxicity(
        read_table(spark, data_dir, "documents"), data_dir
    )
    return scored.select("doc_id", "held_out", "score", "predicted", "spans")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, training on four fifths of the labels."""
    scored = train_and_score_quality(read_table(spark, data_dir, "documents"), data_dir)
    return scored.select("doc_id", "held_out", "score", "predicted")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")
