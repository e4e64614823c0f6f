import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from tallyhouse.llm import arrays
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.batches import with_batch_columns, collect_sample, slice_by_size
from tallyhouse.llm.labelled import SampleLimits, collect_labelled_sample
from tallyhouse.llm.links import connected_components
from tallyhouse.llm.word_cache import WordCache
from tests.compare import to_tuples
from tests.llm.corpus import create_documents_df, create_labels_df

TEXTS = st.lists(
    st.none() | st.text("ab\0é \n\x0b", max_size=40), min_size=1, max_size=8
)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    ragged = RaggedArray.of(pa.array(["before", *texts], pa.string())[1:])
    hashes = arrays.find_words(ragged).hashes(ragged)
    expected = [(text or "").encode().split() for text in texts]
    assert hashes.lengths.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@no_deadline
@given(st.lists(TEXTS, max_size=4))
def test_word_cache_encodes_correctly_with_few_slots(batches):
    def to_code_points(words):
        utf32_words = pa.array(
            [word.encode("utf-32-le") for word in words], pa.binary()
        )
        return RaggedArray.of(utf32_words, np.int32)

    cache = WordCache(to_code_points, slots=4)
    for texts in batches:
        ragged = RaggedArray.of(pa.array(texts, pa.string()))
        encoded = cache.encode(ragged, arrays.find_words(ragged)).to_lists().to_pylist()
        assert encoded == [
            [ord(char) for char in text or "" if not char.isspace()] for text in texts
        ]


def test_slice_by_size_covers_all_rows_without_splitting_them():
    texts = pa.array(["x" * 500, None, "y" * 10, "z" * 10, "w" * 500])
    slices = slice_by_size(texts, 100)
    assert (
        sum((texts[row_slice].to_pylist() for row_slice in slices), [])
        == texts.to_pylist()
    )
    assert len(slices) > 1 and slice_by_size(texts[:0]) == []


def test_invalid_utf8_is_replaced_before_reaching_python(spark):
    # Synthetic input containing an invalid UTF-8 byte.
    df = spark.range(1).select(unhex(lit("61FF62")).cast("string").alias("text"))
    result_df = with_batch_columns(
        df, ["text"], lambda texts: [texts.to_pylist()], "copy string"
    )
    assert to_tuples(result_df.select("copy")) == [("a�b",)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_sample(spark.range(5000, numPartitions=n), 5000, 50, "id")
        for n in (1, 7)
    )
    assert len(first) == 50 and first == second


def test_labelled_sample_respects_limits_and_skips_ambiguous_labels(spark):
    documents_df = create_documents_df(
        spark, [(n, f"text {n:03}") for n in range(100)] + [(100, "x" * 999)]
    )
    edge_case_labels = [(0, 1), (1, None), (None, 1), (100, 0)]
    labels_df = create_labels_df(
        spark,
        "good",
        [(n, int(n >= 3)) for n in range(100) if n != 1] + edge_case_labels,
    )
    for limits in SampleLimits(documents=5, text_bytes=900), SampleLimits(
        text_bytes=40
    ):
        texts, classes = collect_labelled_sample(
            documents_df, labels_df, "good", limits
        )
        assert texts.filter(classes == 0).to_pylist() == ["text 002"]
        assert classes.sum() == 5


def test_connected_components_of_path_and_star_graphs(spark):
    path_df = spark.range(40).select(col("id").alias("a"), (col("id") + 1).alias("b"))
    star_df = spark.range(1000, 3000).select("id", lit(9999))
    labels = dict(to_tuples(connected_components(path_df.union(star_df).coalesce(2))))
    assert len(labels) == 41 + 2001
    assert len({(node < 1000, label) for node, label in labels.items()}) == 2
    assert labels[0] != labels[9999]
