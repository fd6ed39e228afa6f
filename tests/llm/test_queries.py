"""Tests for the corpus queries on the sample tables."""

import hashlib
import os
import zlib
from collections import Counter
from itertools import compress

import duckdb
import numpy as np
import pytest

from candlemill.llm import queries
from candlemill.llm.queries_sql import ARCHIVED_PAGES
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.prose import documents
from tests.llm.word_runs import repeated_ngram_masks


@pytest.fixture(scope="module")
def large_folder(sample_folder):
    return os.path.join(os.path.dirname(sample_folder), "sf0.1")


def held_out_agreement(spark, data_dir, predictions_df, label_col):
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out_df = labels_df.filter(queries.IS_HELD_OUT).selectExpr(
        "doc_id", f"{label_col} AS label"
    )
    return dict(
        collect_sorted_rows(
            predictions_df.join(held_out_df, "doc_id").groupBy("label").avg("decision")
        )
    )


def test_archived_pages_match_reference_sql(spark, sample_folder):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW pages AS SELECT * FROM '{sample_folder}/pages.parquet'"
    )
    assert_same_rows(
        collect_sorted_rows(queries.archived_pages(spark, sample_folder)),
        connection.sql(ARCHIVED_PAGES).fetchall(),
    )


def test_repeated_passages_match_brute_force(spark, sample_folder):
    rows = collect_sorted_rows(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    window_counts = Counter(
        text[pos : pos + 400]
        for text in texts.values()
        for pos in range(len(text) - 399)
    )
    expected = []
    for (doc_id, text), ngram_mask in zip(
        texts.items(), repeated_ngram_masks(list(texts.values()), 51), strict=True
    ):
        keep_mask = bytearray(b"\1" * len(text))
        for pos in range(len(text) - 399):
            if window_counts[text[pos : pos + 400]] > 1:
                keep_mask[pos : pos + 400] = bytes(400)
        digest = hashlib.sha256(bytes(compress(text, keep_mask))).hexdigest()
        removal_stats = (
            doc_id,
            len(text),
            keep_mask.count(0),
            (b"\1" + keep_mask).count(b"\1\0"),
            digest,
        )
        num_repeated = int(np.sum(ngram_mask | ~np.frombuffer(keep_mask, bool)))
        expected.append((*removal_stats, num_repeated > 0, num_repeated))
    assert any(num_removed for _, _, num_removed, *_ in expected)
    assert sorted(
        map(tuple, queries.repeated_passages(spark, sample_folder).collect())
    ) == sorted(expected)


def test_repeats_of_over_fifty_short_words_are_reported_but_not_removed(
    spark, tmp_path, prose
):
    passage, fifty_words = (
        " ".join(word[:4] for word in prose.words(count)) for count in (51, 50)
    )
    texts = [
        f"one {passage} two",
        f"six {passage} ten",
        f"one {fifty_words} two",
        f"six {fifty_words} ten",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_rows(
        queries.repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "has_repeats",
        "n_repeated",
    )
    assert actual == [
        (doc_id, 0, doc_id < 2, len(passage.encode()) * (doc_id < 2))
        for doc_id in range(5)
    ]


def test_quality_accuracy_on_held_out_documents(spark, large_folder):
    scores_df = queries.quality_scores(spark, large_folder)
    split_assignments = collect_sorted_rows(scores_df, "doc_id", "held_out")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out in split_assignments
    )
    keep_rate_by_label = held_out_agreement(
        spark,
        large_folder,
        scores_df.selectExpr("doc_id", "predicted AS decision"),
        "quality",
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.05


def test_toxicity_accuracy_on_held_out_documents(spark, large_folder):
    predictions_df = queries.toxicity_scores(spark, large_folder).selectExpr(
        "doc_id", "int(toxic) AS decision"
    )
    flag_rate_by_label = held_out_agreement(
        spark, large_folder, predictions_df, "toxic"
    )
    # Recall is limited because about 5% of texts labelled toxic contain no word that recurs in toxic texts.
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.002
