"""Exact substring deduplication with suffix arrays.

A suffix array of the whole corpus does not fit on one machine, so the windows are sharded to co-locate identical
windows, and each shard gets its own suffix array:

1. Split each text into runs of windows that share a seed (see ``ByteWindows``), about three runs per window length.
2. Drop runs whose seed occurs only once in the corpus, since they cannot be repeats. Only the remaining runs' bytes
   are shuffled.
3. Find the exact duplicate windows in each shard with its suffix array.
4. Salt seeds that are too frequent for one shard across several. These shards exchange one 128-bit digest per
   distinct window, so even a passage in a third of all documents causes no task skew, and no repeat is missed.

A passage can also qualify by word count. Word n-grams shorter than a byte window cannot be detected by the suffix
arrays, so they are matched by their 128-bit digests. ``find_passages`` prefilters them with separate seeds, since
most fifty-word sequences are shorter than the default window.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from candlemill.functions.sql import columns, with_columns
from candlemill.llm.arrays import (
    run_start_mask,
    pack_lists,
    slice_by_size,
    unpack_bytes,
)
from candlemill.llm.byte_windows import ByteWindows
from candlemill.llm.tasks import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_TYPE,
    SLICE_BYTES,
    map_groups,
    iter_text_slices,
)
from candlemill.llm.word_windows import find_seeded_runs, find_short_windows
from candlemill.session import temporarily
from candlemill.sinks.scratch import materialize

MIN_BYTES = 400
MIN_WORDS = 51
SHARD_BYTES = 256 << 10

# Without this, the shuffle files of a materialized step stay on disk until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_RUN_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, seed bigint, start bigint, windows bigint, anchors bigint, phases bigint"
_PASSAGE_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, seed bigint, start bigint, phases bigint, parts bigint, content binary"
_SPAN_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, start bigint, stop bigint"
_FINDINGS_SCHEMA = (
    f"meeting bigint, findings array<struct<{_SPAN_SCHEMA}, digest binary>>"
)

# The text segments before, between and after the spans. Casts between binary and string are lossless.
_RETAINED_SEGMENTS = """zip_with(
    concat(array(0L), spans.stop), concat(spans.start, array(bigint(octet_length(content)))),
    (start, stop) -> string(substring(content, int(start) + 1, int(stop - start))))"""
_REPORT_COLUMNS = (
    "original.doc_id",
    "bigint(octet_length(content)) AS n_bytes",
    "spans",
    f"binary(array_join({_RETAINED_SEGMENTS}, '')) AS kept",
)


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` bytes that occurs more than once in the corpus.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``spans`` (``start`` and exclusive ``stop``
    as UTF-8 byte offsets into ``text``) and the remaining bytes as ``kept``. All occurrences count, including
    overlapping ones within a text, and matches never cross document boundaries. Null text is treated as empty.
    Duplicate rows count as repeats of each other, ids may be null or duplicated, and other columns are ignored.
    Each text must fit in a single task.
    """
    return _with_spans(
        docs.select("doc_id", "text"), ByteWindows(min_bytes), shard_bytes
    ).selectExpr(*_REPORT_COLUMNS)


def find_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Extend ``find_repeats`` to also report repeats that reach ``min_words`` but have too few bytes to be removed.

    ``passages`` holds the maximal ranges covered by ``spans`` or by a repeated sequence of ``min_words`` words (see
    ``find_short_windows``). It does not affect ``kept``.
    """
    if min_words < 3:
        raise ValueError(f"a passage must have at least 3 words, not {min_words}")
    keyed_docs = _with_document_key(docs.select("doc_id", "text"))
    with temporarily(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        spans = materialize(
            _merge_overlaps(
                _find_long_repeats(keyed_docs, ByteWindows(min_bytes), shard_bytes)
            )
        )
        long_spans = spans.selectExpr("document", "inline(spans)")
        short_spans = _find_short_repeats(
            _find_candidate_excerpts(keyed_docs, long_spans, min_words),
            min_words,
            min_bytes,
        )
        passages = _merge_overlaps(long_spans.union(short_spans)).withColumnRenamed(
            "spans", "passages"
        )
        matches = materialize(passages.join(spans, "document", "left"))
    return _with_content(keyed_docs, matches).selectExpr(
        *_REPORT_COLUMNS, "coalesce(passages, array()) AS passages"
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all rows and columns.

    If ``min_words`` is set, repeated sequences of that many words are also removed regardless of byte length (see
    ``find_short_windows``). Characters split by a span boundary are dropped, as are replacement characters at the
    edges of the retained segments. Texts without repeats, including nulls, are unchanged.
    """
    valid_segments = f"transform({_RETAINED_SEGMENTS}, piece -> btrim(make_valid_utf8(piece), '\ufffd'))"
    deduped = with_columns(
        _with_spans(docs, ByteWindows(min_bytes), shard_bytes, min_words),
        text=f"if(size(spans) = 0, original.text, array_join({valid_segments}, ''))",
    )
    return deduped.select(
        deduped["original"].withField("text", deduped["text"]).alias("row")
    ).select("row.*")


def _with_document_key(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(f"{DOCUMENT_KEY} AS document", "struct(*) AS original")


def _with_spans(
    docs: DataFrame,
    windows: ByteWindows,
    shard_bytes: int,
    min_words: int | None = None,
) -> DataFrame:
    """Add each document's repeated spans. Both joins use the same document columns, so these are shuffled only once."""
    keyed_docs = _with_document_key(docs)
    spans = _find_long_repeats(keyed_docs, windows, shard_bytes)
    if min_words:
        full_texts = keyed_docs.selectExpr(
            "document", "0L AS start", "string(original.text) AS text"
        )
        spans = spans.union(_find_short_repeats(full_texts, min_words, windows.length))
    return _with_content(keyed_docs, _merge_overlaps(spans))


def _with_content(
    keyed_docs: DataFrame, matches: DataFrame, how: str = "left"
) -> DataFrame:
    joined = keyed_docs.join(matches, "document", how)
    return with_columns(
        joined,
        content="binary(coalesce(original.text, ''))",
        spans="coalesce(spans, array())",
    )


def _find_long_repeats(
    keyed_docs: DataFrame, windows: ByteWindows, shard_bytes: int
) -> DataFrame:
    """Return the spans of repeated byte windows. The spans may overlap."""
    passages = keyed_docs.join(
        _find_shared_seed_runs(keyed_docs, windows, shard_bytes), "document"
    ).mapInArrow(partial(_extract_passages, windows), _PASSAGE_SCHEMA)
    salted = with_columns(
        passages, lot="xxhash64(seed, pmod(xxhash64(document, start), parts))"
    )
    findings = map_groups(
        salted, "lot", partial(_search_shards, windows, shard_bytes), _FINDINGS_SCHEMA
    )
    return map_groups(findings, "meeting", _resolve_findings, _SPAN_SCHEMA)


def _find_candidate_excerpts(
    keyed_docs: DataFrame, known_spans: DataFrame, min_words: int
) -> DataFrame:
    """Return excerpts covering all occurrences of each ``min_words``-word repeat, unless ``known_spans`` covers all."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                data, offsets = unpack_bytes(texts)
                text_idx, start, stop, seed = find_seeded_runs(data, offsets, min_words)
                spans = {
                    "start": start - offsets[text_idx],
                    "stop": stop - offsets[text_idx],
                }
                yield pa.record_batch(
                    {
                        "document": batch["document"].take(row_offset + text_idx),
                        **spans,
                        "seed": seed,
                    }
                )
                row_offset += len(texts)

    doc_texts = keyed_docs.selectExpr("document", "string(original.text) AS text")
    runs = materialize(
        doc_texts.mapInArrow(extract_runs, f"{_SPAN_SCHEMA}, seed bigint")
    )
    shared = runs.join(
        materialize(runs.groupBy("seed").count().filter("count > 1").select("seed")),
        "seed",
        "semi",
    )
    covered_end = (
        "max(if(seed IS NULL, stop, 0)) OVER (PARTITION BY document ORDER BY start)"
    )
    flagged = with_columns(
        shared.unionByName(known_spans, allowMissingColumns=True),
        settled=f"stop <= {covered_end}",
    )
    flagged = materialize(flagged.filter("seed IS NOT NULL"))
    candidates = flagged.join(
        materialize(flagged.filter("NOT settled").select("seed").distinct()),
        "seed",
        "semi",
    )
    excerpt = "struct(span.start, string(substring(content, int(span.start) + 1, int(span.stop - span.start))) AS text)"
    return _with_content(keyed_docs, _merge_overlaps(candidates), "inner").selectExpr(
        "document", f"inline(transform(spans, span -> {excerpt}))"
    )


def _find_short_repeats(
    excerpts: DataFrame, min_words: int, byte_limit: int
) -> DataFrame:
    """Return the spans of repeated sequences of ``min_words`` words that are shorter than ``byte_limit`` bytes.

    An excerpt is the ``text`` at byte offset ``start`` of a ``document``. Excerpts must not overlap or split a word.
    """

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                data, offsets = unpack_bytes(texts)
                text_idx, start, stop = find_short_windows(
                    data, offsets, min_words, byte_limit
                )
                content = data.tobytes()
                digests = [
                    xxhash.xxh3_128_digest(content[span])
                    for span in map(slice, start.tolist(), stop.tolist())
                ]
                shift = (
                    batch["start"].to_numpy()[row_offset + text_idx] - offsets[text_idx]
                )
                yield pa.record_batch(
                    {
                        "document": batch["document"].take(row_offset + text_idx),
                        "start": start + shift,
                        "stop": stop + shift,
                        "digest": pa.array(digests, pa.binary()),
                    }
                )
                row_offset += len(texts)

    hashed_windows = materialize(
        excerpts.mapInArrow(hash_windows, f"{_SPAN_SCHEMA}, digest binary")
    )
    duplicate_digests = materialize(
        hashed_windows.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return hashed_windows.join(duplicate_digests, "digest", "semi").select(
        "document", "start", "stop"
    )


def _find_shared_seed_runs(
    keyed_docs: DataFrame, windows: ByteWindows, shard_bytes: int
) -> DataFrame:
    """Collect each document's ``runs`` with a repeated seed, along with the seed's salt bucket count (``parts``)."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_batches = [
                pa.record_batch(
                    {"document": batch["document"].take(text_idx), **run_columns}
                )
                for text_idx, run_columns in windows.runs(*unpack_bytes(batch["text"]))
            ]
            if run_batches:
                yield pa.concat_batches(run_batches)

    runs = materialize(
        keyed_docs.selectExpr("document", "string(original.text) AS text").mapInArrow(
            extract_runs, _RUN_SCHEMA
        )
    )
    load = f"(windows + {windows.length}) * bit_count(phases)"
    seeds = runs.groupBy("seed").agg(
        *columns(occurrences="sum(anchors)", parts=f"ceil(sum({load}) / {shard_bytes})")
    )
    shared = runs.join(
        materialize(seeds.filter("occurrences > 1").select("seed", "parts")), "seed"
    )
    return shared.groupBy("document").agg(
        *columns(runs="collect_set(struct(seed, start, windows, phases, parts))")
    )


def _extract_passages(
    windows: ByteWindows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = unpack_bytes(batch["original"].field("text"))
        runs, text_idx = (
            batch["runs"].flatten(),
            pc.list_parent_indices(batch["runs"]).to_numpy(),
        )
        starts = offsets[text_idx] + runs.field("start").to_numpy()
        sizes = runs.field("windows").to_numpy() + windows.length - 1
        for chunk in slice_by_size(sizes, SLICE_BYTES):
            content = [
                data[pos : pos + size].tobytes()
                for pos, size in zip(starts[chunk], sizes[chunk], strict=True)
            ]
            fields = {
                name: runs.field(name)[chunk]
                for name in ("seed", "start", "phases", "parts")
            }
            yield pa.record_batch(
                {
                    "document": batch["document"].take(text_idx[chunk]),
                    **fields,
                    "content": content,
                }
            )


def _search_shards(
    windows: ByteWindows, shard_bytes: int, passages: pa.RecordBatch, lots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    loads = pc.binary_length(passages["content"]).to_numpy() * np.bitwise_count(
        passages["phases"].to_numpy()
    )
    for chunk in slice_by_size(np.add.reduceat(loads, lots[:-1]), shard_bytes):
        yield from _search_shard(
            windows, passages[lots[chunk.start] : lots[chunk.stop]]
        )


def _search_shard(
    windows: ByteWindows, shard: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's repeated spans with null digests, then the distinct windows of salted seeds with digests."""
    data, offsets = unpack_bytes(shard["content"])
    seeds, starts, phases, parts = (
        shard[name].to_numpy() for name in ("seed", "start", "phases", "parts")
    )
    is_repeated, is_later_occurrence = windows.repeats(data, offsets, starts, phases)

    def build_findings(
        pos: np.ndarray, count: np.ndarray | int, digests: pa.Array, salt: np.ndarray
    ) -> pa.RecordBatch:
        run_idx = np.searchsorted(offsets, pos, "right") - 1
        start = starts[run_idx] + pos - offsets[run_idx]
        rows = pa.StructArray.from_arrays(
            [
                shard["document"].take(run_idx),
                start,
                start + count + windows.length - 1,
                digests,
            ],
            ["document", "start", "stop", "digest"],
        )
        shuffle_keys = seeds[run_idx] ^ salt % parts[run_idx]
        order = np.argsort(shuffle_keys, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(shuffle_keys[order]))
        grouped_rows = pack_lists(rows.take(order), np.append(group_starts, len(order)))
        return pa.record_batch(
            {"meeting": shuffle_keys[order[group_starts]], "findings": grouped_rows}
        )

    match_starts, match_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    yield build_findings(
        match_starts,
        match_stops - match_starts,
        pa.nulls(len(match_starts), pa.binary()),
        match_starts,
    )

    sizes = np.diff(offsets)
    last_window = np.repeat(
        np.where(parts > 1, offsets[1:] - windows.length, -1), sizes
    )
    distinct = np.flatnonzero(
        ~is_later_occurrence & (np.arange(len(data)) <= last_window)
    )
    content = data.tobytes()
    digests = [
        xxhash.xxh3_128_digest(content[pos : pos + windows.length])
        for pos in distinct.tolist()
    ]
    yield build_findings(
        distinct,
        1,
        pa.array(digests, pa.binary()),
        np.frombuffer(b"".join(digests), np.int64)[::2],
    )


def _resolve_findings(
    batch: pa.RecordBatch, _meetings: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Keep spans already confirmed within a shard and windows whose digest appears in more than one shard."""
    findings = pa.RecordBatch.from_struct_array(batch["findings"].flatten())
    codes = (
        findings["digest"].dictionary_encode(null_encoding="encode").indices.to_numpy()
    )
    yield findings.filter(
        pc.or_(findings["digest"].is_null(), np.bincount(codes)[codes] > 1)
    ).drop_columns("digest")


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    window_prefix = (
        "PARTITION BY document ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    flagged = with_columns(
        spans,
        opens=f"coalesce(start > max(stop) OVER ({window_prefix} 1 PRECEDING), true)",
    )
    grouped = with_columns(
        flagged, span="count_if(opens) OVER (PARTITION BY document ORDER BY start)"
    )
    merged = grouped.groupBy("document", "span").agg(
        *columns(start="min(start)", stop="max(stop)")
    )
    return merged.groupBy("document").agg(
        *columns(spans="sort_array(collect_list(struct(start, stop)))")
    )
