import random
import zlib
from functools import cache
from itertools import accumulate, groupby

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import shard_documents, write_shards
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    query_documents,
    add_conflicting_columns,
)


def brute_force_min_capacity(sizes: list[int], num_shards: int) -> int:
    """Return the minimum possible size of the largest shard by trying every split point."""
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def find_min_capacity(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1:
            return prefix_sums[-1] - prefix_sums[start]
        split_points = range(start, len(prefix_sums))
        return min(
            max(
                prefix_sums[end] - prefix_sums[start],
                find_min_capacity(end, remaining_shards - 1),
            )
            for end in split_points
        )

    return find_min_capacity(0, num_shards)


def validate_and_get_shard_sizes(sharded_df, rows, num_shards: int) -> list[int]:
    """Assert all sharding invariants and return the shard sizes."""
    assignments = to_tuples(
        sharded_df.select("shard", "slot", "size", "doc_id", "text")
    )
    assignments.sort(key=lambda row: row[:2])
    assert_same_rows([row[3:] for row in assignments], rows)
    assert all(
        size == len((text or "").encode()) + 1 for _, _, size, _, text in assignments
    )
    groups = [
        list(group)
        for _, group in groupby(assignments, key=lambda row: (row[0], row[4] or ""))
    ]
    assert len(groups) == len({text or "" for _, text in rows})
    rows_by_shard = {
        shard: list(shard_rows)
        for shard, shard_rows in groupby(assignments, key=lambda row: row[0])
    }
    assert list(rows_by_shard) == list(range(min(num_shards, len(groups))))
    assert all(
        [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    sizes = [sum(row[2] for row in shard_rows) for shard_rows in rows_by_shard.values()]
    assert max(sizes) == brute_force_min_capacity(
        [sum(row[2] for row in group) for group in groups], num_shards
    )
    return sizes


def generate_variable_length_texts(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        f"{rng.randrange(9)}é" * int(rng.lognormvariate(3, 1)) for _ in range(count)
    ]


@pytest.mark.parametrize(
    "texts, shards",
    [
        (generate_variable_length_texts(300, 1), 8),
        (generate_variable_length_texts(150, 2) + EDGE_CASE_TEXTS, 5),
        (list("abcdefghi"), 8),
        (["same"] * 4 + [None], 8),
        (["alone"], 1),
    ],
    ids=["varied", "odd", "ties", "few groups", "one"],
)
def test_minimizes_largest_shard_size(spark, texts, shards):
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "size", "shard", "group", "position", "row"
    )
    validate_and_get_shard_sizes(shard_documents(documents_df, shards), rows, shards)


def test_skewed_group_leaves_other_shards_balanced(spark, tmp_path):
    rows = list(enumerate([f"{number:03}" for number in range(280)] + ["hot"] * 140))
    write_shards(
        shard_documents(create_documents_df(spark, rows), 8), str(tmp_path / "shards")
    )
    sizes = sorted(
        validate_and_get_shard_sizes(
            spark.read.parquet(str(tmp_path / "shards")), rows, 8
        )
    )
    assert sizes[-1] == 140 * 4 and sizes[-2] <= 47 * 4


def test_handles_empty_input(spark):
    assert shard_documents(create_documents_df(spark, []), 8).count() == 0


def test_sharding_query_balances_sample(spark, sample_dir):
    result = queries.document_shards(spark, sample_dir).toArrow()
    rows = to_tuples(
        query_documents(sample_dir, "SELECT doc_id, encode(text) FROM documents")
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in rows
    ]
    assert_same_rows(result.drop_columns(["shard", "slot"]), expected)
    sizes = (
        result.group_by("shard").aggregate([("size", "sum")])["size_sum"].to_pylist()
    )
    assert len(sizes) == 8 and max(sizes) < 1.03 * sum(sizes) / 8
