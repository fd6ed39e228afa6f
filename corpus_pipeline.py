"""Corpus pipeline: quality filtering, near-duplicate and repeated-passage removal, decontamination and tokenization.

Each stage takes the previous stage's output and the folder of the corpus tables. All stages except the last return
their input columns. Decisions depend only on ``doc_id`` and the full ``text``, so other columns may be null and have
any name. IDs may be null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.sql import with_columns
from candlemill.llm.decontamination import Decontaminator
from candlemill.llm.jaccard import JaccardJoin
from candlemill.llm.quality import QualityModel
from candlemill.llm.queries import read_table, read_training_labels, with_piece_ids
from candlemill.llm.repeats import remove_repeats
from candlemill.sinks.scratch import materialize

# A repeated span counts as a passage if it reaches either threshold: word count (however short the words) or bytes.
MIN_REPEAT_WORDS = 51
MIN_REPEAT_BYTES = 275


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is scored as empty, and duplicate rows get the same result. If no document is labelled, all are kept.
    """
    return QualityModel.fit(docs, read_training_labels(spark, sf_dir)).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of exact and near duplicates.

    The document with the lowest ID is kept, with null IDs sorted last and ties broken by text hash. Identical rows
    count as duplicates of each other, as do all null, empty and blank texts.
    """
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and drop documents left with no text.

    Null and empty texts are also dropped, as are duplicate rows of at least passage length. ``n_chars`` is recomputed.
    """
    deduplicated = remove_repeats(docs, MIN_REPEAT_BYTES, min_words=MIN_REPEAT_WORDS)
    return with_columns(deduplicated, n_chars="bigint(length(text))").filter(
        "n_chars > 0"
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Each row's text is checked independently. Null and empty texts are kept, and an empty benchmark drops nothing.
    """
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).remove(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece token IDs and check that they decode to the original.

    Returns ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip`` per input row. Null and empty texts have no tokens.
    """
    return with_piece_ids(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
