import hashlib
import random
from collections import Counter

import pytest

from tallyhouse.llm import queries, sql
from tallyhouse.llm.cuckoo import CuckooFilter
from tallyhouse.llm.line_dedup import LineIndex, drop_repeated_lines, restore_lines
from tests.compare import assert_same_rows, to_tuples
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    query_documents,
    add_conflicting_columns,
    words,
)


def generate_corpus() -> list[tuple]:
    rng = random.Random(1)
    lines = [" ".join(words(rng, 3)) for _ in range(90)] + ["", " ", "É", "é"]
    formatters = [str, str.upper, " {}\r".format, " {}".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(rng.choice(lines)) for _ in range(rng.randint(1, 8))
        )
        for _ in range(80)
    ]
    return [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "once\n" * 9]),
        *[(7, "repeated row")] * 3,
        (None, "x"),
    ]


def brute_force_line_dedup(rows, indexed_rows, min_doc_freq=3):
    def normalize(line):
        return line.encode().strip().lower()

    doc_freqs = Counter(
        key
        for _, text in indexed_rows
        for key in set(map(normalize, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_freqs[normalize(line)] < min_doc_freq
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def select_summary_columns(stripped_df):
    return stripped_df.select("doc_id", "text", "n_lines", "n_dropped")


@pytest.fixture(scope="module")
def index(spark):
    return LineIndex.empty(spark, 3, shards=3).insert(
        create_documents_df(spark, generate_corpus())
    )


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.line_dedup(spark, sample_dir)
    assert "Exchange" not in get_query_plan(result_df)
    assert_same_rows(result_df, query_documents(sample_dir, sql.LINE_DEDUP_SQL))


@pytest.mark.parametrize("sizes", [{}, {"broadcast_bytes": 0, "block_bytes": 20_000}])
def test_strip_is_exact_and_reversible_with_or_without_broadcast(spark, index, sizes):
    documents_df = add_conflicting_columns(
        create_documents_df(spark, generate_corpus()),
        "key",
        "block",
        "shard",
        "lane",
        "n_lines",
    )
    stripped_df = index.strip(documents_df, **sizes)
    assert_same_rows(
        select_summary_columns(stripped_df),
        list(brute_force_line_dedup(generate_corpus(), generate_corpus())),
    )
    assert_same_rows(restore_lines(stripped_df), documents_df.drop("n_lines"))


def test_deleting_and_inserting_documents_updates_line_counts(spark, index, tmp_path):
    retained_rows = generate_corpus()[:40]
    deleted_rows = generate_corpus()[40:]
    index.delete(create_documents_df(spark, deleted_rows)).save(str(tmp_path / "index"))
    reduced_index = LineIndex.load(spark, str(tmp_path / "index"))
    restripped_df = reduced_index.strip(
        restore_lines(index.strip(create_documents_df(spark, retained_rows)))
    )
    assert_same_rows(
        select_summary_columns(restripped_df),
        list(brute_force_line_dedup(retained_rows, retained_rows)),
    )
    assert 0 < reduced_index.filter_bytes < index.filter_bytes

    expanded_index = reduced_index.insert(create_documents_df(spark, deleted_rows * 3))
    expected = brute_force_line_dedup(
        generate_corpus(), retained_rows + deleted_rows * 3
    )
    assert_same_rows(
        select_summary_columns(
            expanded_index.strip(create_documents_df(spark, generate_corpus()))
        ),
        list(expected),
    )


def test_deleting_unknown_document_or_loading_missing_index_raises(
    spark, index, tmp_path
):
    with pytest.raises(ValueError, match="never inserted"):
        index.delete(create_documents_df(spark, [(1, "a stranger")]))
    with pytest.raises(FileNotFoundError):
        LineIndex.load(spark, str(tmp_path))


def test_filter_false_positives_do_not_drop_lines(spark, index):
    unindexed_text = "\n".join(f"stranger {i}" for i in range(200_000))
    assert to_tuples(
        index.strip(create_documents_df(spark, [(1, unindexed_text)])).select(
            "n_dropped"
        )
    ) == [(0,)]


def test_handles_empty_input(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).count() == 0


def test_cuckoo_filter_removal_preserves_other_keys():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(30_000)]
    cuckoo_filter = CuckooFilter.holding(keys[:10_000])
    for key in keys[5000:10_000]:
        cuckoo_filter.remove(key)
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert all(key in cuckoo_filter for key in keys[:5000])
    assert sum(key in cuckoo_filter for key in keys[5000:]) < 10
    small_filter = CuckooFilter(bytes(2 * 1024))
    assert (
        900
        < next(count for count, key in enumerate(keys) if not small_filter.add(key))
        <= 1024
    )
