import math

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import embedding_dedup, queries
from tallyhouse.llm.embedding_dedup import EmbeddingDedup
from tallyhouse.llm.multi_index import MultiIndex
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    brute_force_components,
    track_tile_pair_counts,
    add_conflicting_columns,
)

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def create_embeddings_df(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(3)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors: np.ndarray, cosine, rng) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(2000, 32)))
    neighbours = rotate_vectors(base[:1000], 0.9501, rng), rotate_vectors(
        base[1000:], 0.9499, rng
    )
    points = np.vstack([base, *neighbours]) * rng.uniform(0.1, 9, (4000, 1))
    result_df = EmbeddingDedup(cell_size=16).classes(
        create_embeddings_df(spark, enumerate(points.tolist()))
    )
    _, links, components, is_kept, recall = map(
        np.array, zip(*sorted(to_tuples(result_df)))
    )

    true_links = (normalize_vectors(points) @ normalize_vectors(points).T >= 0.95).sum(
        axis=1
    ) - 1
    assert (
        links <= true_links
    ).all() and links.sum() >= 0.97 * true_links.sum() == 0.97 * 2000
    assert recall[0] == pytest.approx(links.sum() / 2000, abs=0.02)
    duplicate_ids = np.flatnonzero(~is_kept)
    assert (components[duplicate_ids] == duplicate_ids - 2000).all() and 2 * len(
        duplicate_ids
    ) == links.sum()


def test_matches_brute_force_on_dense_cluster_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(2)
    background = normalize_vectors(rng.normal(size=(200, 6)))
    cluster = rotate_vectors(
        np.tile(background[0], (100, 1)), rng.uniform(0.93, 1, (100, 1)), rng
    )
    points = np.vstack([background, cluster, cluster[:5], cluster[:5] * 3])
    ids = [None, *rng.permutation(len(points) - 2).tolist(), 7]
    components = brute_force_components(
        ids, normalize_vectors(points) @ normalize_vectors(points).T >= 0.95
    )
    expected = [
        (vec_id, links, min_id, vec_id == min_id)
        for vec_id, (min_id, links) in zip(ids, components)
    ]

    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0] * 5 + [None],
        [math.nan] * 6,
        [math.inf] * 6,
    ] * 2
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(1000, 1012)]
    expected += [(2000, 1, 2000, True), (2001, 1, 2000, False)]
    rows = [*zip(ids, points.tolist()), *enumerate(invalid_vectors, 1000)]
    rows += [(2000, [1e300, 1e300]), (2001, [1e-300, 1e-300])]
    embeddings_df = add_conflicting_columns(
        create_embeddings_df(spark, rows), "key", "cell", "node", "kept", "label"
    )
    exhaustive_dedup = EmbeddingDedup(target_recall=1, cell_size=40, block_size=16)
    assert_same_rows(exhaustive_dedup.classes(embeddings_df).drop("recall"), expected)


def test_links_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    background = normalize_vectors(rng.normal(size=(4000, 32)))
    # The last 20 vectors straddle both the cluster's core boundary and the similarity threshold.
    cosines = np.append(rng.uniform(0.997, 1, 1980), np.linspace(0.94, 0.995, 20))
    points = np.vstack(
        [
            background,
            rotate_vectors(np.tile(background[0], (2000, 1)), cosines[:, None], rng),
        ]
    )
    pair_counts = track_tile_pair_counts(monkeypatch, embedding_dedup)
    dedup = EmbeddingDedup(cell_size=2, block_size=64)
    result_df = dedup.classes(create_embeddings_df(spark, enumerate(points.tolist())))
    _, links, components, _, _ = map(np.array, zip(*sorted(to_tuples(result_df))))

    true_links = np.array([(points @ point >= 0.95).sum() - 1 for point in points])
    assert (links <= true_links).all() and links.sum() >= 0.999 * true_links.sum()
    assert (components[4000:5980] == 0).all() and (components[1:4000] > 0).all()
    assert pair_counts[0] < 2000 * 2000 / 2 / 2


def test_handles_empty_input(spark):
    assert EmbeddingDedup().classes(create_embeddings_df(spark, [])).count() == 0


def test_query_keeps_all_rows_when_sample_has_no_duplicates(spark, sample_dir):
    ids, vectors, _ = zip(
        *to_tuples(queries.read_table(spark, sample_dir, "embeddings"))
    )
    points = normalize_vectors(np.array(vectors))
    components = brute_force_components(ids, points @ points.T >= 0.95)
    expected = [
        (vec_id, links, min_id, vec_id == min_id)
        for vec_id, (min_id, links) in zip(ids, components)
    ]
    assert_same_rows(
        queries.similar_embeddings(spark, sample_dir).drop("recall"), expected
    )


@pytest.mark.parametrize("probes", [1, 5, 30, 49, 99])
def test_multi_index_probes_nearest_cells_first(probes):
    points = np.random.default_rng(3).normal(size=(200, 9))
    index = MultiIndex.fit(points, 7)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    nearest_cells = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(axis=1)
    assert (index.traverse(points, probes) == nearest_cells[:, :probes]).all()
