"""Tests for the Parquet token store: round trips, file layout, predicate pushdown and column pruning."""

import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from candlemill.llm.token_store import ParquetLayout, TextEncoder, TokenStore, checksum
from tests.comparing import collect_sorted_rows
from tests.llm.prose import documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def local_encoder():
    return make_word_encoder()


def make_word_encoder():
    return TextEncoder(resolve_tokenizer_path(WORD_TOKENIZER), end_id=2, by_words=True)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.text("aΣ's \t\n\x0b\x1c\x85\xa0́İ1.")
        | st.text('aZßàíÉÿ .,!*")'),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, local_encoder, texts):
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert local_encoder.encode(pa.array(texts)).to_pylist() == expected


def test_encoder_tokenizes_full_text_by_default():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    expected = [*Tokenizer.from_file(path).encode("two  words\n").ids, 50256]
    assert TextEncoder(path, 50256).encode(
        pa.array(["two  words\n", ""])
    ).to_pylist() == [expected, [50256]]


def test_token_ids_round_trip_in_document_order(
    spark, like_a_cluster, tmp_path, prose, tokenizer
):
    ordered_rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "a<|endoftext|>b"),
    ]
    ordered_rows += [
        (5, prose.text(60_000)),
        *((doc_id, prose.text(30)) for doc_id in range(10, 200)),
    ]
    store = TokenStore.write(
        documents(spark, reversed(ordered_rows)), str(tmp_path), make_word_encoder()
    )

    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in ordered_rows
    ]
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert collect_sorted_rows(
        store.documents().select("start", "doc_id", "n_tokens", "ids", checksum("ids"))
    ) == [
        (start, doc_id, len(ids), ids, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, _), ids, start in zip(
            ordered_rows, expected_ids, offsets, strict=False
        )
    ]
    stream = [token for ids in expected_ids for token in ids]
    for start, stop in [(1, 9), (len(stream) - 5000, len(stream) + 7), (20, 20)]:
        chunks = collect_sorted_rows(store.token_range(start, stop), "start", "ids")
        assert [token for _, chunk in chunks for token in chunk] == stream[start:stop]


@pytest.mark.parametrize(
    ("encoding", "written"),
    [("dictionary", "PLAIN_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_configured_layout(spark, tmp_path, prose, encoding, written):
    layout = ParquetLayout(
        encoding, row_group_bytes=16 << 10, page_bytes=4 << 10, page_rows=16
    )
    docs_df = documents(spark, ((doc_id, prose.text(100)) for doc_id in range(1000)))
    store = TokenStore.write(docs_df, str(tmp_path), make_word_encoder(), layout)

    footers = [
        pq.ParquetFile(path).metadata
        for path in (tmp_path / "tokens").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    assert len(row_groups) > 2 * len(footers)
    assert all(
        written in group.column(4).encodings and group.column(4).has_offset_index
        for group in row_groups
    )
    assert all(group.column(0).has_column_index for group in row_groups)

    filtered_df = store.documents().filter("doc_id = 500")
    assert (
        filtered_df.count() == 1
        and "EqualTo(doc_id,500)" in filtered_df._jdf.queryExecution().toString()
    )
    assert (
        "ids"
        not in store.documents()
        .select("start", "n_tokens")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        TokenStore.write(documents(spark, []), str(tmp_path), make_word_encoder())
        .documents()
        .isEmpty()
    )
