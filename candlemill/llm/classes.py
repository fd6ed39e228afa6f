"""Compute link counts and connected components for each input row without materializing the full edge list.

Exact duplicates collapse into one *node*, with their count in ``copies``. A task that compares two blocks of nodes
returns a summary for each node: the number of rows it links to in those blocks, and one representative connected node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.sql import columns, with_columns
from candlemill.llm.tasks import materialize_small_table
from candlemill.operators.components import connected_components, find_component_roots

LINK_COUNT_SCHEMA = "node bigint, links bigint, hub bigint"


def build_distinct_nodes(df: DataFrame, **extra_aggs: str) -> DataFrame:
    """Deduplicate by ``digest``, returning a ``node`` ID, ``copies``, the minimum ``id`` and any extra aggregates."""
    deduplicated_df = df.groupBy("digest").agg(
        *columns(copies="count(*)", first_id="min(id)", **extra_aggs)
    )
    return materialize_small_table(
        with_columns(deduplicated_df, node="monotonically_increasing_id()")
    )


def tally(
    nodes: np.ndarray, copies: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> pa.RecordBatch:
    """Aggregate link counts, where ``src`` and ``dst`` index into ``nodes``. Each link must appear exactly once."""
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    unique_nodes, codes = np.unique(nodes, return_inverse=True)
    hubs = unique_nodes[
        find_component_roots(len(unique_nodes), codes[src], codes[dst])[codes]
    ]
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "node": nodes[has_links],
            "links": link_counts[has_links].astype(np.int64),
            "hub": hubs[has_links],
        }
    )


def assign_components(
    df: DataFrame, nodes_df: DataFrame, link_counts_df: DataFrame
) -> DataFrame:
    """Return each row's ``id``, ``n_links``, ``component_id`` (the minimum ID in its component) and ``kept`` flag.

    Rows with a null digest have no links, and rows with a null ID are never kept.
    """
    link_counts_df = materialize_small_table(link_counts_df)
    components_df = connected_components(
        link_counts_df.filter("node != hub").selectExpr("node AS a", "hub AS b")
    )
    degrees_df = link_counts_df.groupBy("node").agg(*columns(links="sum(links)"))
    node_stats_df = nodes_df.select("digest", "node", "copies", "first_id").join(
        degrees_df.join(components_df, "node"), "node", "left"
    )
    duplicates_df = materialize_small_table(
        with_columns(
            node_stats_df.filter("copies > 1 OR links > 0"),
            component="coalesce(component, node)",
        )
    )
    component_ids_df = materialize_small_table(
        duplicates_df.groupBy("component").agg(*columns(least_id="min(first_id)"))
    )
    return (
        df.select("id", "digest")
        .join(duplicates_df.join(component_ids_df, "component"), "digest", "left")
        .selectExpr(
            "id",
            "coalesce(links, 0) + coalesce(copies, 1) - 1 AS n_links",
            "coalesce(least_id, id) AS component_id",
            "id IS NOT NULL AND id = coalesce(least_id, id) AS kept",
        )
    )
