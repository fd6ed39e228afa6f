"""Helpers for running NumPy code on Spark over slices of texts or over complete groups."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import run_start_mask, slice_by_size
from candlemill.sinks.scratch import materialize

SLICE_BYTES = 2 << 20

# Per-row working memory overhead, expressed as equivalent bytes of text.
_ROW_OVERHEAD_BYTES = 128

# Identifies a document even when ids are null or duplicated. Only rows with the same id and text share a key.
DOCUMENT_KEY = "named_struct('doc_id', bigint(doc_id), 'text_hash', xxhash64(text))"
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

GroupFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def materialize_small_table(df: DataFrame) -> DataFrame:
    """Materialize a table much smaller than the corpus with one file per core instead of one per shuffle partition."""
    return materialize(df.coalesce(df.sparkSession.sparkContext.defaultParallelism))


def release_memory() -> None:
    """Return memory freed by this process to the operating system.

    Spark reuses its Python workers, and the Arrow and libc allocators retain freed memory. Without this, a worker
    stays at its peak memory usage through all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def releasing[T](
    task: Callable[[Iterator[T]], Iterator[T]],
) -> Callable[[Iterator[T]], Iterator[T]]:
    """Wrap a task to release memory both before and after it runs, since a task's model is freed only after it ends."""

    @wraps(task)
    def wrapper(batches: Iterator[T]) -> Iterator[T]:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of whole texts, sized to bound a task's working memory. Nulls become empty strings."""
    texts = texts.fill_null("")
    return (
        texts[part]
        for part in slice_by_size(
            pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, slice_bytes
        )
    )


def map_texts(
    column: str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one slice at a time, producing one value per text."""

    @releasing
    def map_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts))

    return F.arrow_udf(map_text_batches, return_type)(F.col(column).cast("string"))


def map_groups(
    df: DataFrame, key: str, func: GroupFunction, schema: str, num_partitions: int = 0
) -> DataFrame:
    """Repartition by an integer key, and call ``func`` with batches of complete groups and their offsets.

    The caller must bound the group size. Unlike ``applyInArrow``, this processes many small groups in a single call.
    Spark sizes partitions by shuffle bytes; set ``num_partitions`` when those do not reflect the compute cost.
    """

    def apply_to_groups(chunks: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = pa.concat_batches(chunks)
        return func(
            batch,
            np.append(
                np.flatnonzero(run_start_mask(batch[key].to_numpy())), len(batch)
            ),
        )

    @releasing
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
                yield from apply_to_groups([*buffered, batch[:last_group_start]])
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield from apply_to_groups(buffered)

    partitioned = (
        df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    )
    return partitioned.sortWithinPartitions(key).mapInArrow(process_partition, schema)
