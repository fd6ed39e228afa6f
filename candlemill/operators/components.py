"""Connected components by iterative graph contraction.

Each iteration splits the edges into chunks of bounded size and finds the local components of each chunk. Local
components that share a node are linked to form a smaller graph for the next iteration. Each local component is
labeled by its node with the lowest hash. The hash seed changes every iteration, so even a long chain shrinks by a
constant factor and the number of iterations is logarithmic. A node is emitted at most once per chunk, regardless
of its degree. Iteration stops once the edges fit in a single chunk.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.sql import with_columns
from candlemill.sinks.scratch import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each node with a representative node of its component. Edge columns ``a`` and ``b`` must share a type."""
    levels = []
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    for seed in count():
        edges = materialize(edges.distinct().coalesce(parallelism))
        num_chunks = max(1, math.ceil(edges.count() / edges_per_chunk))
        local_labels = materialize(
            _label_local_components(edges, seed, num_chunks, edges_per_chunk)
        )
        if num_chunks == 1:
            break
        level = with_columns(
            local_labels,
            component=f"min_by(part, struct(xxhash64({seed}, part), part)) OVER (PARTITION BY node)",
        )
        levels.append(level.select("node", "component").distinct())
        edges = level.filter("part != component").selectExpr(
            "part AS a", "component AS b"
        )
    labels = local_labels.toDF("node", "component")
    for level in reversed(levels):
        parent_labels = materialize(labels.toDF("component", "merged"))
        labels = level.join(parent_labels, "component", "left").selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return labels


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, using task-local union-find on edges ``src``-``dst``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_local_components(
    edges: DataFrame, seed: int, num_chunks: int, edges_per_chunk: int
) -> DataFrame:
    """Label each node with its local component (``part``) in each chunk.

    Range partitioning colocates a node's edges while still splitting high-degree nodes across partitions.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_chunk):
            yield _label_chunk(chunk)

    partitioned_df = (
        edges.repartitionByRange("b", "a")
        .coalesce(num_chunks)
        .sortWithinPartitions("b")
    )
    hashed_df = with_columns(
        partitioned_df, a_hash=f"xxhash64({seed}, a)", b_hash=f"xxhash64({seed}, b)"
    )
    return hashed_df.mapInArrow(
        label_partition, edges.selectExpr("a AS node", "a AS part").schema
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while table.num_rows > chunk_size:
            yield table.slice(0, chunk_size)
            table = table.slice(chunk_size)
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _label_chunk(chunk: pa.Table) -> pa.RecordBatch:
    endpoints = (
        pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    node_indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[node_indices] = np.concatenate(
        [chunk["a_hash"].to_numpy(), chunk["b_hash"].to_numpy()]
    )
    hash_order = np.argsort(hashes)
    root = find_component_roots(
        len(hash_order), *np.split(np.argsort(hash_order)[node_indices], 2)
    )
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch({"node": nodes, "part": nodes.take(root)})
