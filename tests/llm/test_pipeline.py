"""Tests for the full pipeline on a corpus with known defects, and for each stage on edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from candlemill.llm import queries
from candlemill.llm.unigram import UnigramModel
from tests.comparing import collect_sorted_rows
from tests.llm.prose import TextGenerator, with_clashing_columns

LONG = TextGenerator(1).text(30_000)
ITEM = TextGenerator(2).text(20)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "said twice"),
    (3, "said twice"),
    (3, "same id"),
    (None, ITEM),
    (4, LONG),
]


def make_edge_case_documents(spark, rows):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return with_clashing_columns(
        spark.createDataFrame(
            [(*row, None, None, None) for row in rows], schema
        ).coalesce(2)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a benchmark with one usable item and a table of unusable labels, and return their directory."""
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(
        [(None, 0), (4, None)], "doc_id long, quality int"
    ).write.parquet(f"{path}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(None, ITEM), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.filter_quality, []),
        (corpus_pipeline.drop_near_duplicates, [(2, ""), (3, "said twice")]),
        (corpus_pipeline.cut_repeated_passages, [(1, None), (2, "")]),
        (corpus_pipeline.drop_benchmark_leaks, [(None, ITEM)]),
    ],
)
def test_filter_stage_preserves_schema_and_handles_edge_cases(
    spark, folder, stage, dropped
):
    docs_df = make_edge_case_documents(spark, EDGE_CASE_ROWS)
    filtered_df = stage(spark, docs_df, folder)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(collect_sorted_rows(filtered_df, "doc_id", "text")) == Counter(
        EDGE_CASE_ROWS
    ) - Counter(dropped)


def test_removes_repeats_over_fifty_words_regardless_of_word_length(
    spark, folder, prose
):
    def make_text(num_words, word_length=1, separator=" "):
        return separator.join(
            "".join(prose.random.choices("abcdefghijklmnop", k=word_length))
            for _ in range(num_words)
        )

    cases = []
    for passage in (
        make_text(51),
        make_text(51, 4),
        make_text(52, 3, "\n"),
        make_text(51, 2, "\u00a0"),
        f"é {make_text(60)}, {make_text(200)}",
    ):
        cases += [
            (f"one {passage} two", "one  two"),
            (f"{passage}. Six", ". Six"),
            (f"ten «{passage}»", "ten «»"),
        ]
    fifty_words = make_text(50, 4)
    left = make_text(20, 3)
    middle = make_text(28, 3)
    right = make_text(20, 3)
    unchanged_texts = [
        f"Yes. {fifty_words} then",
        f"No. {fifty_words} there",
        f"- {fifty_words} *",
        f"+ {fifty_words} !",
    ]
    unchanged_texts += [
        f"{left} {middle}",
        right,
        f"{middle} {right}",
        f"{left} {middle} {right}",
        make_text(300),
    ]
    texts, expected = zip(
        *cases, *zip(unchanged_texts, unchanged_texts, strict=True), strict=True
    )
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, make_edge_case_documents(spark, enumerate(texts)), folder
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(enumerate(expected))


def test_tokenization_stage_encodes_all_edge_case_rows(spark, folder):
    encoded_df = corpus_pipeline.encode_pieces(
        spark, make_edge_case_documents(spark, EDGE_CASE_ROWS), folder
    )
    actual = collect_sorted_rows(
        encoded_df.selectExpr("doc_id", "n_tokens > 0", "round_trip")
    )
    assert Counter(actual) == Counter(
        (doc_id, bool(text), True) for doc_id, text in EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_empty_input_produces_empty_output(spark, folder, stage):
    assert stage(spark, make_edge_case_documents(spark, []), folder).isEmpty()


def test_pipeline_applies_every_stage(spark, tmp_path, prose):
    clean_texts = [prose.text(120) for _ in range(60)]
    benchmark_item = prose.text(20)
    passage = prose.text(60)
    prefix, suffix = prose.text(100), prose.text(100)
    duplicates = [clean_texts[0], prose.edited(clean_texts[1], 1)]
    overlapping_texts = [f"{prefix}, {passage}", f"{passage}. {suffix}"]
    # Synthetic spam generated for this test.
    spam_texts = ["!! ".join(prose.words(100)).upper() for _ in range(20)]
    texts = [
        *clean_texts,
        *duplicates,
        *overlapping_texts,
        f"{prose.text(80)} {benchmark_item}",
        None,
        *spam_texts,
    ]
    tables = {
        "documents": (
            [(*row, 0) for row in enumerate(texts)],
            "doc_id long, text string, n_chars long",
        ),
        "labels": (
            [
                (doc_id, int(text not in spam_texts))
                for doc_id, text in enumerate(texts)
            ],
            "doc_id long, quality int",
        ),
        "benchmark": ([(1, benchmark_item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    decoded_col = UnigramModel.load(
        queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    ).decode()
    result_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", decoded_col)
    assert collect_sorted_rows(result_df) == [
        *enumerate(clean_texts),
        (62, f"{prefix}, "),
        (63, f". {suffix}"),
    ]
