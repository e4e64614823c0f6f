import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jaccard_join, queries, sql
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.jaccard_join import JaccardJoin, overlap_upper_bounds
from tallyhouse.llm.shingles import shingle_sets
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    create_documents_df,
    query_documents,
    track_tile_pair_counts,
    add_conflicting_columns,
    words,
)


def generate_corpus() -> list[tuple]:
    """Generate near-duplicates, an edit chain, growing prefixes, a shared passage and edge cases."""
    rng = random.Random(3)

    def replace_words(tokens: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(tokens)), num_edits)
        return [
            words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(tokens)
        ]

    base = words(rng, 100)
    passage = words(rng, 60)
    chain = [words(rng, 60)]
    for _ in range(15):
        chain.append(replace_words(chain[-1], 1))
    numbered_words = [f"w{i}" for i in range(50)]
    token_lists = [
        *(replace_words(base, rng.randrange(5)) for _ in range(90)),
        *chain,
        # These have 1, 1, 2, 3, 4, 12, 16 and 22 shingles, so two pairs score exactly 0.75.
        *(numbered_words[:size] for size in (4, 5, 6, 7, 8, 16, 20, 26)),
        *(words(rng, rng.randrange(40)) + passage for _ in range(60)),
        *(words(rng, rng.randint(1, 30)) for _ in range(30)),
    ]
    texts = [
        *map(" ".join, token_lists),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two three",
        "AB ab ab ab ab",
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    return [*zip(ids, texts), (ids[0], texts[0]), (ids[1], "another"), (None, texts[2])]


def get_shingles(text: str | None, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def brute_force_jaccard_join(rows, threshold="0.75", width=5) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    sets = [get_shingles(text, width) for _, text in rows]
    min_similarity = Fraction(threshold)
    adjacency = [
        [bool(a) and len(a & b) >= min_similarity * len(a | b) for b in sets]
        for a in sets
    ]
    components = brute_force_components(ids, adjacency)
    return [
        (doc_id, len(shingles), *component)
        for doc_id, shingles, component in zip(ids, sets, components)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_documents(sample_dir, sql.SIMILAR_DOCUMENTS_SQL)
    assert_same_rows(queries.similar_documents(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_bytes=10_000, tile_documents=7, tile_shingles=500),
        JaccardJoin(threshold=0.4, width=2, tile_documents=20),
    ],
    ids=["default", "small tiles", "loose"],
)
def test_every_link_is_found_and_counted_once(spark, join):
    documents_df = add_conflicting_columns(
        create_documents_df(spark, generate_corpus()),
        "digest",
        "block",
        "node",
        "n_links",
    )
    expected = brute_force_jaccard_join(
        generate_corpus(), str(join.threshold), join.width
    )
    assert_same_rows(join.classes(documents_df), expected)


def test_links_templated_documents_without_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(5)
    base_template = words(rng, 150)
    # Some documents from this variant are near-duplicates of those from the base template.
    variant_template = base_template[:131] + words(rng, 19)

    def fill_template(template: list[str], number: int, positions: list[int]) -> str:
        return " ".join(
            f"n{number}" if i in positions else word for i, word in enumerate(template)
        )

    texts = [
        *(fill_template(base_template, number, [0]) for number in range(500)),
        *(
            fill_template(variant_template, number, [rng.randrange(5)])
            for number in range(40)
        ),
        *(
            fill_template(base_template, 0, rng.sample(range(150), 1 + number % 5))
            for number in range(20)
        ),
    ]
    rows = list(enumerate(texts + texts[495:505]))
    pair_counts = track_tile_pair_counts(monkeypatch, jaccard_join)
    result_df = JaccardJoin(tile_documents=10).classes(create_documents_df(spark, rows))
    assert_same_rows(result_df, brute_force_jaccard_join(rows))
    assert pair_counts[0] <= (40 + 20) * len(texts)


def test_deduplicate_keeps_one_row_per_cluster(spark):
    text = " ".join(words(random.Random(1), 80))
    other_text = " ".join(words(random.Random(2), 80))
    retained_rows = [
        (2, text),
        (None, other_text),
        (2, "own words"),
        (7, ""),
        (7, ""),
        (8, None),
    ]
    duplicate_rows = [(5, text + " more"), (2, text), (None, text), (None, other_text)]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, duplicate_rows + retained_rows),
        "row",
        "digest",
        "keeps",
        "first_id",
    )
    deduplicated_df = JaccardJoin().deduplicate(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(deduplicated_df, [(*row, *["mine"] * 5) for row in retained_rows])


def test_handles_empty_input(spark):
    assert JaccardJoin().classes(create_documents_df(spark, [])).count() == 0


def test_bitmap_bounds_never_underestimate_overlap_and_prune_disjoint_pairs():
    texts = [text for _, text in generate_corpus()[60:160]]
    sets = shingle_sets(RaggedArray.of(pa.array(texts)), 5)
    reference_sets = [get_shingles(text, 5) for text in texts]
    overlaps = np.array([[len(a & b) for b in reference_sets] for a in reference_sets])
    bounds = overlap_upper_bounds(sets, sets)
    assert (bounds >= overlaps).all()
    min_overlaps = np.add.outer(sets.lengths, sets.lengths) * 3 / 7
    assert (bounds < min_overlaps)[overlaps == 0].mean() > 0.99
