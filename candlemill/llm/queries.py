"""Queries that run each corpus operator with its production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.functions.sql import columns, with_columns
from candlemill.llm import quality, repeats, toxicity, web_archive
from candlemill.llm.decontamination import Decontaminator
from candlemill.llm.jaccard import JaccardJoin
from candlemill.llm.main_text import BlockLabeller
from candlemill.llm.token_store import TextEncoder, TokenStore, checksum
from candlemill.llm.unigram import UnigramModel
from candlemill.llm.vector_join import VectorJoin
from candlemill.sinks.scratch import new_scratch_path

# Hold out 20% of the documents from training to evaluate the classifiers.
IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")


def with_piece_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the unigram ``ids`` and ``round_trip`` (whether they decode to the text)."""
    encoded = UnigramModel.load(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).encode_verified()
    return docs.select("doc_id", encoded.alias("encoded")).selectExpr(
        "doc_id",
        "bigint(size(encoded.ids)) AS n_tokens",
        "encoded.ids",
        "encoded.round_trip",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).flag(
        read_table(spark, sf_dir, "documents")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate links and cluster at Jaccard similarity 0.8 over five-word shingles."""
    return JaccardJoin().classes(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report per document the bytes covered by repeated 400-byte substrings and the digest of the remaining text.

    A repeat of over fifty words can be shorter than 400 bytes. It is not removed, but ``has_repeats`` and
    ``n_repeated`` (in bytes) include both kinds.
    """
    sum_span_bytes = "(total, span) -> total + span.stop - span.start"
    return repeats.find_passages(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        f"aggregate(spans, 0L, {sum_span_bytes}) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "size(passages) > 0 AS has_repeats",
        f"aggregate(passages, 0L, {sum_span_bytes}) AS n_repeated",
    )


def token_files(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, and read back each document's offset, length and checksum."""
    encoder = TextEncoder(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        by_words=True,
    )
    store = TokenStore.write(
        read_table(spark, sf_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        encoder,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to ZIP-packaged web archives, and read each record back through the packages' indexes."""
    pages = read_table(spark, sf_dir, "pages")
    packages = web_archive.write_packages(
        pages, new_scratch_path(spark, "archives"), datetime.now(UTC)
    )
    return web_archive.read_records(web_archive.read_index(packages)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def piece_ids(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip check."""
    return with_piece_ids(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, sf_dir, "pages")
    extracted = pages.select(
        "page_id", "url", BlockLabeller.fit(pages).main_text().alias("text")
    )
    return with_columns(extracted, n_chars="bigint(length(text))")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links and connected component at a cosine similarity threshold of 0.95."""
    return VectorJoin().classes(read_table(spark, sf_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probabilities for three abuse categories and its overall toxicity ``score``."""
    docs = read_table(spark, sf_dir, "documents")
    chain = toxicity.ClassifierChain.fit(
        docs, read_training_labels(spark, sf_dir), ["toxic"], toxicity.SEED_WORDS
    )
    return docs.select("doc_id", chain.probabilities().alias("chance")).select(
        "doc_id",
        *columns(toxic=f"chance.toxic >= {toxicity.THRESHOLD}", score="chance.toxic"),
        *(
            F.col("chance")[category].alias(category)
            for category in toxicity.SEED_WORDS
        ),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its prediction at the production threshold."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality.QualityModel.fit(docs, read_training_labels(spark, sf_dir))
    scored = docs.select(
        "doc_id", *columns(held_out=IS_HELD_OUT), model.score().alias("score")
    )
    return with_columns(scored, predicted=f"int(score >= {quality.THRESHOLD})")
