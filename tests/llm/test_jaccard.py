"""Tests for the Chosen Path Jaccard similarity join against a brute-force reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm.chosen_path import ChosenPathSearch, sketch
from candlemill.llm.jaccard import JaccardJoin, plan_block_comparisons
from candlemill.llm.words import build_shingle_sets
from tests.comparing import collect_sorted_rows
from tests.llm.graphs import expected_clusters
from tests.llm.prose import documents


def brute_force_clusters(texts):
    tokenized_texts = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4))}
        for words in tokenized_texts
    ]
    return expected_clusters(
        np.array(
            [
                [5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets]
                for a in shingle_sets
            ]
        )
    )


def make_corpus(prose):
    base = prose.text(200)
    passage = prose.text(80)
    long_text = prose.text(20_000)
    revisions = [prose.text(300)]
    for _ in range(8):
        revisions.append(prose.edited(revisions[-1], 4))
    texts = [base] * 20 + [
        prose.edited(base, num_edits) for num_edits in [1] * 30 + [2, 3, 4, 5, 6, 8] * 4
    ]
    texts += [f"{passage} {prose.text(prose.random.randint(5, 40))}" for _ in range(60)]
    texts += [
        *revisions,
        long_text,
        prose.edited(long_text, 100),
        base.upper(),
        None,
        "",
        " \n",
        "two words",
        "Two  words",
        "two",
    ]
    return texts + [prose.text(50) for _ in range(40)]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(ChosenPathSearch(bucket_rows=6, max_depth=2), block_rows=12),
    ],
)
def test_links_and_clusters_match_brute_force(spark, like_a_cluster, prose, join):
    texts = make_corpus(prose)
    assert collect_sorted_rows(
        join.classes(documents(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)


def test_revision_chain_across_blocks_matches_brute_force(spark, prose):
    words = prose.words(2000)
    texts = [" ".join(words[start : start + 104]) for start in range(0, 1800, 6)]
    assert collect_sorted_rows(
        JaccardJoin(block_rows=10).classes(documents(spark, enumerate(texts)))
    ) == brute_force_clusters(texts)


def test_text_is_compared_only_with_candidate_blocks(spark):
    block_assignments_df = spark.range(100).selectExpr(
        "id AS node",
        "1L AS copies",
        "0L AS cluster",
        "id AS block",
        "id >= 98 AS core",
        "98L AS outer_blocks",
        "2L AS core_blocks",
    )
    neighbours_df = spark.range(99).selectExpr(
        "explode(array(id, id + 1)) AS node", "id AS hub"
    )
    blocks_by_node = {
        row.node: sorted(row.others)
        for row in plan_block_comparisons(block_assignments_df, neighbours_df).collect()
    }
    assert blocks_by_node == {
        0: [0, 1],
        **{node: [node - 1, node, node + 1] for node in range(1, 98)},
        98: [97],
    }


def test_matches_pairs_at_threshold_but_not_below(spark, prose):
    originals = [prose.words(104) for _ in range(400)]
    truncated = [words[: 84 - index % 2] for index, words in enumerate(originals)]
    clusters_df = JaccardJoin().classes(
        documents(spark, enumerate(map(" ".join, originals + truncated)))
    )
    assert collect_sorted_rows(clusters_df, "doc_id", "n_links") == [
        (doc_id, 1 - doc_id % 2) for doc_id in range(800)
    ]


def test_deduplicate_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark, prose):
    first, second, third, fourth = (prose.text(80) for _ in range(4))
    duplicates = [(5, first), (5, first), (None, first), (7, prose.edited(first, 1))]
    docs_df = documents(
        spark, [*duplicates, (5, second), (None, third), (None, fourth)]
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == Counter(
        [(5, first), (5, second), (None, third), (None, fourth)]
    )


def test_empty_input_has_no_clusters(spark):
    assert JaccardJoin().classes(documents(spark, [])).isEmpty()


def test_sketches_estimate_jaccard_similarity(prose):
    pairs = [(words, words[:164]) for words in (prose.words(204) for _ in range(200))]
    shingle_sets = build_shingle_sets(
        pa.array([" ".join(words) for pair in pairs for words in pair]), 5
    )
    sketches = np.array(
        [np.frombuffer(sketch(shingles), "<u2") for shingles in shingle_sets]
    )
    agreement = (sketches[0::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01) and agreement.std() < 0.045


def test_higher_recall_requires_more_runs():
    assert [ChosenPathSearch(recall=recall).runs for recall in (0.4, 0.99, 0.9999)] == [
        1,
        8,
        15,
    ]
