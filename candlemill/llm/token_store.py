"""Token ids stored as Parquet list columns, laid out for selective reads.

A store has two tables. ``tokens`` holds one file per ``doc_id`` range, sorted by ``doc_id``, in small row groups and
pages with page indexes. A filter on ``doc_id`` therefore reads only the pages that it needs, and a query for
lengths never reads the token ids. ``shards`` records each file's offset in the global token stream; it is written
last, so a store without it is incomplete.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Literal, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlemill.filesystem import escape_glob
from candlemill.functions.sql import columns, with_columns
from candlemill.llm.arrays import pack_lists, unpack_lists
from candlemill.llm.tasks import iter_text_slices
from candlemill.llm.word_cache import WordCache, concat_word_token_ids

# A plain word consists of Latin-1 letters, optionally followed by these punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '.,:;!?")#$%&*'

_TOKEN_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_SHARD_SCHEMA = "shard int, first_token bigint, tokens bigint"


class TextEncoder:
    """Encodes texts with a Hugging Face ``tokenizers`` file and appends ``end_id`` to each.

    Set ``by_words`` only if the tokenizer drops whitespace, keeps consecutive letters together, and splits off
    trailing punctuation. Each distinct word is then encoded only once, which gives the same ids many times faster.
    """

    def __init__(
        self, tokenizer_path: str, end_id: int, by_words: bool = False
    ) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id = end_id
        self._by_words = by_words
        self._stems = WordCache()
        self._others = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for a slice of texts."""
        ids, offsets = unpack_lists(
            self._encode_by_words(texts)
            if self._by_words
            else self._encode_whole(texts)
        )
        return pack_lists(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _spellings(self) -> list[str]:
        """Translation table from each Latin-1 character to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        characters = (
            normalizer.normalize_str(chr(code)) if normalizer else chr(code)
            for code in range(256)
        )
        return [
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(character))
            for character in characters
        ]

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.cast(pa.string()).to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        """Encode the letters of plain words directly with the tokenizer's model, and the rest with its full pipeline."""
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.values.dictionary_encode()
        words = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        stems = pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), "")
        if self._spellings[ord("A")] == self._spellings[ord("a")]:
            stems = pc.ascii_lower(stems)
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
        ids = pc.binary_join_element_wise(
            self._stems.look_up(stems, self._encode_stems),
            self._others.look_up(remainders, self._encode_whole),
            b"",
        )
        return concat_word_token_ids(
            ids.take(dict_encoded.indices), word_lists.offsets.to_numpy()
        )

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spellings
        ids, offsets = [], [0]
        for stem in stems.cast(pa.string()).to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(stem.translate(translation_table))]
            offsets.append(len(ids))
        return pack_lists(np.array(ids, np.int32), np.array(offsets))


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet storage settings for token ids.

    Dictionary encoding suits ids of any size. Delta encoding needs no dictionary, so it suits small row groups.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_text_bytes: int = 48 << 20
    row_group_bytes: int = 4 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        """Return Spark's Parquet writer options. The v2 writer uses delta encoding when dictionaries are disabled."""
        return {
            "compression": "snappy",
            "parquet.writer.version": {"dictionary": "v1", "delta": "v2"}[
                self.encoding
            ],
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 8,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored under ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: TextEncoder,
        layout: ParquetLayout = ParquetLayout(),
    ) -> Self:
        """Tokenize the full ``text`` of every row, and write the ids to a new folder in ascending ``doc_id`` order.

        Null or empty text produces only the end id. Every row is written, including duplicates. Null ``doc_id``
        values sort first, and a hash of the text breaks ties. Other columns are ignored.
        """

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for batch in batches:
                for texts in iter_text_slices(batch["text"]):
                    rows = batch[: len(texts)]
                    batch = batch[len(texts) :]
                    ids = encoder.encode(texts)
                    offsets = token_offset + ids.offsets.to_numpy().astype(np.int64)
                    token_offset = offsets[-1]
                    token_columns = {
                        "offset": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": ids,
                    }
                    yield pa.record_batch(
                        {
                            "doc_id": rows["doc_id"],
                            "shard": rows["shard"],
                            **token_columns,
                        }
                    )

        docs = docs.selectExpr("bigint(doc_id)", "string(text)")
        sort_keys = ["doc_id", F.xxhash64("text")]
        text_bytes = docs.selectExpr("sum(octet_length(text))").first()[0] or 0
        num_shards = max(
            1 + text_bytes // layout.shard_text_bytes,
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        sorted_docs = docs.repartitionByRange(
            num_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        encoded = with_columns(sorted_docs, shard="spark_partition_id()").mapInArrow(
            encode_shard, _TOKEN_SCHEMA
        )
        encoded.write.options(**layout.options()).parquet(f"{folder}/tokens")

        store = cls(docs.sparkSession, folder)
        sizes = (
            store._table("tokens", _TOKEN_SCHEMA)
            .groupBy("shard")
            .agg(*columns(tokens="sum(n_tokens)"))
        )
        with_columns(
            sizes, first_token="sum(tokens) OVER (ORDER BY shard) - tokens"
        ).write.parquet(f"{folder}/shards")
        return store

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
        joined = self._table("tokens", _TOKEN_SCHEMA).join(self._shards(), "shard")
        return joined.selectExpr(
            "doc_id", "first_token + offset AS start", "n_tokens", "ids"
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the part of each document in the token range ``[start, stop)``.

        The ``doc_id`` bounds are looked up from the small columns first, then pushed down to the page indexes.
        """
        overlapping = self.documents().filter(
            f"start < {stop:d} AND start + n_tokens > {start:d} AND {start < stop}"
        )
        min_doc_id, max_doc_id = overlapping.agg(
            F.min("doc_id"), F.max("doc_id")
        ).first()
        pruned = overlapping.filter(
            F.col("doc_id").between(min_doc_id, max_doc_id) | F.col("doc_id").isNull()
        )
        lower = f"greatest(start, {start})"
        upper = f"least(start + n_tokens, {stop})"
        return pruned.select(
            "doc_id",
            *columns(
                start=lower,
                ids=f"slice(ids, int({lower} - start) + 1, int({upper} - {lower}))",
            ),
        )

    def _shards(self) -> DataFrame:
        """Read the shard offsets, one row per file. Spark broadcasts them if their estimated size is small enough."""
        return self._table("shards", _SHARD_SCHEMA).select("shard", "first_token")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            escape_glob(f"{self.folder}/{name}")
        )


def checksum(ids_column: str) -> Column:
    """Compute the CRC-32 of each list of ids, serialized as little-endian 32-bit integers."""

    def compute_crc32(id_lists: pa.Array) -> pa.Array:
        values, offsets = unpack_lists(id_lists)
        data = values.astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(data[start:stop])
                for start, stop in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return F.arrow_udf(compute_crc32, "bigint")(ids_column)
