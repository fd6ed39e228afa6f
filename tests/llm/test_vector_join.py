"""Tests for the product-quantized embedding similarity join, using brute force as the reference."""

import math

import numpy as np
import pytest

from candlemill.llm.crowds import NO_DENSE_CLUSTER, DenseClusters
from candlemill.llm.quantizer import Quantizer
from candlemill.llm.vector_join import VectorJoin
from tests.comparing import collect_sorted_rows
from tests.llm.graphs import expected_clusters
from tests.llm.prose import with_clashing_columns


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def make_embeddings(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    return with_clashing_columns(df.coalesce(2))


@pytest.mark.parametrize("block_rows", [512, 8])
def test_links_and_components_match_brute_force(spark, like_a_cluster, block_rows):
    rng = np.random.default_rng(1)
    background = l2_normalize(rng.normal(size=(300, 32)))
    dense_cluster = rotate_vectors(
        background[[0] * 200], rng.uniform(0.96, 0.999, 200), rng
    )
    near_threshold = rotate_vectors(background[1:81], [0.9499, 0.9501] * 40, rng)
    vectors = np.vstack(
        [
            background,
            dense_cluster,
            near_threshold,
            background[[90] * 20],
            3 * background[91:95],
        ]
    )
    clusters_df = VectorJoin(recall=0.9999, block_rows=block_rows).classes(
        make_embeddings(spark, enumerate(vectors.tolist()))
    )
    assert collect_sorted_rows(clusters_df) == expected_clusters(
        l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    )


def test_adjacent_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(4)
    background = l2_normalize(rng.normal(size=(100, 32)))
    centres = np.vstack([background[:1], rotate_vectors(background[:1], 0.955, rng)])
    cluster_members = rotate_vectors(
        centres[[0, 1] * 150], rng.uniform(0.98, 0.9999, 300), rng
    )
    vectors = np.vstack([background, cluster_members, cluster_members[:10]])
    assert len(DenseClusters.find(rng.permutation(vectors), 0.95, 32).centres) > 0
    clusters_df = VectorJoin(recall=0.9999, block_rows=32).classes(
        make_embeddings(spark, enumerate(vectors.tolist()))
    )
    assert collect_sorted_rows(clusters_df) == expected_clusters(
        vectors @ vectors.T >= 0.95
    )


def test_single_dense_cluster_forms_one_component(spark):
    vectors = rotate_vectors(np.eye(16)[[0] * 100], 0.999, np.random.default_rng(5))
    clusters_df = VectorJoin(block_rows=16).classes(
        make_embeddings(spark, enumerate(vectors.tolist()))
    )
    assert collect_sorted_rows(clusters_df) == [
        (vec_id, 99, 0, vec_id == 0) for vec_id in range(100)
    ]


def test_each_dense_cluster_is_detected_once_and_fully_connected():
    rng = np.random.default_rng(6)
    background = l2_normalize(rng.normal(size=(600, 32)))
    sample = rng.permutation(
        np.vstack(
            [background[2:], rotate_vectors(background[[0, 1] * 200], 0.995, rng)]
        )
    )
    dense_clusters = DenseClusters.find(sample, 0.95, 50)
    cluster_ids, sizes = np.unique(dense_clusters.of(sample), return_counts=True)
    assert (cluster_ids.tolist(), sizes.tolist()) == (
        [NO_DENSE_CLUSTER, 0, 1],
        [598, 200, 200],
    )
    assert len(dense_clusters.thinned(sample)) == 600
    for members in (
        sample[dense_clusters.of(sample) == cluster_id] for cluster_id in (0, 1)
    ):
        assert (members @ members.T >= 0.95).all()


def test_recall_is_high_for_pairs_at_the_threshold(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(2000, 64)))
    embeddings_df = make_embeddings(
        spark,
        enumerate(
            np.vstack([originals, rotate_vectors(originals, 0.9501, rng)]).tolist()
        ),
    )
    join = VectorJoin(sample_values=64 * 1000, block_rows=128)
    clusters_df = join.classes(embeddings_df)
    link_counts = [
        n_links
        for vec_id, n_links in collect_sorted_rows(clusters_df, "vec_id", "n_links")
        if vec_id % 4 == 0
    ]
    assert (
        join.measure_recall(embeddings_df, clusters_df, every=4)
        == sum(link_counts) / len(link_counts)
        >= 0.98
    )


def test_recall_is_high_for_high_dimensional_vectors_with_small_training_sample(spark):
    rng = np.random.default_rng(7)
    originals = l2_normalize(rng.normal(size=(2000, 384)))
    vectors = np.vstack([originals, rotate_vectors(originals, 0.951, rng)])
    clusters_df = VectorJoin(sample_values=384 * 400).classes(
        make_embeddings(spark, enumerate(vectors.tolist()))
    )
    actual = np.array(
        [
            n_links
            for _, n_links in collect_sorted_rows(clusters_df, "vec_id", "n_links")
        ]
    )
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.99


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e200, 0.0]),
        *[(21, [1e-200, 0.0])] * 2,
        (22, [1.0, 0.0, 0.0]),
        (None, [2.0, 0.0, 0.0]),
    ]
    assert collect_sorted_rows(
        VectorJoin().classes(
            make_embeddings(spark, [*enumerate(invalid_vectors), *valid_rows])
        )
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (22, 1, 22, True),
        (None, 1, 22, False),
    ]


def test_empty_input_has_no_components(spark):
    assert VectorJoin().classes(make_embeddings(spark, [])).isEmpty()


def test_asymmetric_distance_error_is_bounded_by_quantization_error():
    vectors = l2_normalize(np.random.default_rng(3).normal(size=(900, 20)))
    quantizer = Quantizer.fit(vectors[:600], lists=4)
    codes, errors = quantizer.encode(vectors[600:800], np.zeros(200, int))
    approximate = np.sqrt(quantizer.asymmetric_distances(0, codes, vectors[800:]))
    exact = np.linalg.norm(vectors[600:800, None] - vectors[800:], axis=2)
    assert (
        codes.shape == (200, 3)
        and (abs(approximate - exact) <= errors[:, None] + 1e-5).all()
    )
