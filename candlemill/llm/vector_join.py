"""Near-duplicate embedding detection using product quantization, verified by exact cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is encoded into one inverted list and probes the nearest
lists as a query, using lookup tables to compute its distance to each indexed vector. A candidate is pruned only if that
distance exceeds the threshold by more than the candidate's quantization error, so pruning is lossless; only the choice
of probed lists can reduce recall. Lists are searched in tiles of bounded size, and links are counted within each tile.

Members of a dense cluster of near-duplicates (see ``DenseClusters``) are searched against all other vectors but not
against each other, so the cost is linear rather than quadratic in the cluster size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.sql import columns, with_columns
from candlemill.llm.arrays import pack_bytes, pack_lists, unpack_bytes
from candlemill.llm.classes import (
    LINK_COUNT_SCHEMA,
    assign_components,
    build_distinct_nodes,
    tally,
)
from candlemill.llm.crowds import NO_DENSE_CLUSTER, DenseClusters
from candlemill.llm.quantizer import Quantizer
from candlemill.llm.tasks import map_groups, materialize_small_table
from candlemill.sinks.scratch import materialize

_IS_VALID_EMBEDDING = """exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('infinity'))"""
_BATCH_ROWS = 1024
_ROUNDING_TOLERANCE = 1e-4

# Minimum number of sampled vectors needed to identify a dense cluster.
_MIN_DENSE_CLUSTER_SIZE = 16

# One in this many sampled vectors is held out from index training to represent out-of-sample vectors.
_HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class VectorJoin:
    """Links rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Enough lists are probed to reach the target ``recall`` for pairs right at the threshold, searching in one direction
    only. The index contains every vector. It is trained on part of a sample of at most ``sample_values`` numbers,
    and the held-out part determines how many lists to probe. A tile has about ``block_rows`` indexed vectors and four
    times as many queries.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Vectors of different
    dimensions are not linked to each other: each dimension has its own index. Duplicate rows link to each other.
    """

    threshold: float = 0.95
    recall: float = 0.99
    sample_values: int = 1 << 22
    block_rows: int = 512

    def classes(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per input row. Other columns are ignored."""
        digest = f"if({_IS_VALID_EMBEDDING}, struct(xxhash64(embedding), xxhash64(reverse(embedding), 1)), NULL)"
        rows = embeddings.selectExpr(
            "bigint(vec_id) AS id", f"{digest} AS digest", "embedding"
        )
        nodes = build_distinct_nodes(
            rows.filter("digest IS NOT NULL"), embedding="first(embedding)"
        )
        dim_counts = (
            nodes.groupBy(*columns(length="size(embedding)"))
            .count()
            .filter("count > 1")
            .collect()
        )
        link_counts = (
            self._search(nodes.filter(f"size(embedding) = {dim}"), dim, count)
            for dim, count in dim_counts
        )
        merged = reduce(
            DataFrame.union,
            link_counts,
            nodes.selectExpr("node", "0L AS links", "node AS hub").limit(0),
        )
        return assign_components(rows, nodes, merged).withColumnRenamed("id", "vec_id")

    def measure_recall(
        self, embeddings: DataFrame, components: DataFrame, every: int = 100
    ) -> float:
        """Return the fraction of true links found in ``components``, for rows whose id is divisible by ``every``.

        Blocks of these queries are compared with all rows by brute force. Recall is 1 if there are no true links.
        """
        valid = embeddings.filter(_IS_VALID_EMBEDDING).selectExpr(
            "vec_id", "embedding", "size(embedding) AS length"
        )
        queries = valid.filter(f"vec_id % {every:d} = 0")
        query_count = queries.count()
        query_blocks, row_blocks = (
            1 + count // (4 * self.block_rows) for count in (query_count, valid.count())
        )

        def replicate_to_tiles(
            df: DataFrame,
            own_blocks: int,
            other_blocks: int,
            tile_key: str,
            is_query: bool,
        ) -> DataFrame:
            paired = with_columns(
                df,
                own=f"pmod(xxhash64(vec_id), {own_blocks})",
                other=f"explode(sequence(0L, {other_blocks - 1}))",
            )
            return paired.selectExpr(
                f"xxhash64(length, {tile_key}) AS tile",
                f"{is_query} AS is_query",
                "embedding",
            )

        def count_links(
            batch: pa.RecordBatch, tile_offsets: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for start, stop in pairwise(tile_offsets):
                vectors = _l2_normalize(batch["embedding"][start:stop])
                is_query = batch["is_query"][start:stop].to_numpy(zero_copy_only=False)
                yield pa.record_batch(
                    {
                        "links": [
                            (
                                vectors[is_query] @ vectors[~is_query].T
                                >= self.threshold
                            ).sum()
                        ]
                    }
                )

        tiled = replicate_to_tiles(
            queries, query_blocks, row_blocks, "own, other", True
        ).union(
            replicate_to_tiles(valid, row_blocks, query_blocks, "other, own", False)
        )
        matches = (
            map_groups(tiled, "tile", count_links, "links bigint")
            .selectExpr("sum(links)")
            .first()[0]
            or 0
        )
        found_links = (
            components.filter(f"vec_id % {every:d} = 0")
            .selectExpr("sum(n_links)")
            .first()[0]
        )
        return found_links / (matches - query_count) if matches > query_count else 1.0

    def _search(self, nodes: DataFrame, dim: int, count: int) -> DataFrame:
        """Count the links among ``count`` distinct vectors of dimension ``dim``."""
        sample_df = (
            nodes.orderBy("digest")
            .limit(max(2, self.sample_values // dim))
            .select("embedding")
        )
        sample = _l2_normalize(sample_df.toArrow()["embedding"].combine_chunks())
        clusters = DenseClusters.find(
            sample,
            self.threshold,
            max(_MIN_DENSE_CLUSTER_SIZE, self.block_rows * len(sample) // count),
        )
        sample = clusters.thinned(sample)
        train, held_out = np.split(
            sample, [len(sample) - len(sample) // _HOLDOUT_MODULUS]
        )
        num_lists = max(1, min(math.isqrt(count), len(train) // 8))
        quantizer = Quantizer.fit(train, num_lists)
        num_probes = (
            quantizer.probes_needed(held_out, self.threshold, self.recall)
            if len(held_out)
            else num_lists
        )
        vectors = nodes.select("node", "copies", "embedding")
        index_schema = f"{vectors.schema.toDDL()}, lists array<int>, code binary, error float, crowd int"
        index = materialize(
            vectors.mapInArrow(
                partial(_encode_vectors, quantizer, num_probes, clusters), index_schema
            )
        )
        link_counts = map_groups(
            self._tiles(index),
            "tile",
            partial(self._search_tiles, quantizer),
            LINK_COUNT_SCHEMA,
        )
        return (
            link_counts.union(_count_intra_cluster_links(index))
            if len(clusters.centres)
            else link_counts
        )

    def _tiles(self, index: DataFrame) -> DataFrame:
        """Hash-partition the vectors probing each list into blocks, and replicate them to one tile per block pair."""
        probes = with_columns(
            index.selectExpr("*", "posexplode(lists) AS (rank, list)"), guest="rank > 0"
        )
        with_blocks = with_columns(
            probes.join(
                materialize_small_table(self._layout(probes)),
                ["list", "guest", "crowd"],
            ),
            block="first + pmod(xxhash64(node), blocks)",
        )
        other_blocks = "flatten(transform(partners, party -> sequence(party.first, party.first + party.blocks - 1)))"
        return with_columns(with_blocks, other=f"explode({other_blocks})").selectExpr(
            "xxhash64(list, least(block, other), greatest(block, other)) AS tile",
            "int(sign(block - other)) AS side",
            "list",
            *index.drop("crowd").columns,
        )

    def _layout(self, probes: DataFrame) -> DataFrame:
        """Assign each group in a list ``blocks`` consecutive block ids from ``first``, with indexed groups first.

        Vectors are grouped by dense cluster (or none) and by whether they are indexed in the list or only query it
        (``guest``). ``partners`` holds the groups to compare against: two query-only groups are never compared, and a
        dense cluster is not compared with itself.
        """
        groups = probes.groupBy("list", "guest", "crowd").agg(
            *columns(
                blocks=f"ceil(count(*) / if(guest, {4 * self.block_rows}, {self.block_rows}))"
            )
        )
        numbered = with_columns(
            groups,
            first="sum(blocks) OVER (PARTITION BY list ORDER BY guest, crowd) - blocks",
        )
        candidates = with_columns(
            numbered,
            partners="collect_list(struct(guest, crowd, first, blocks)) OVER (PARTITION BY list)",
        )
        should_compare = f"NOT (guest AND party.guest) AND (crowd != party.crowd OR crowd = {NO_DENSE_CLUSTER})"
        return with_columns(
            candidates, partners=f"filter(partners, party -> {should_compare})"
        )

    def _search_tiles(
        self, quantizer: Quantizer, batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Count the links in each tile. Side 1 queries side -1, which is indexed in the list; side 0 is a self-join.

        Two vectors from different lists may each probe the other's list. Only the lower-numbered list counts the link.
        """
        for start, stop in pairwise(tile_offsets):
            tile = batch[start:stop]
            list_id = tile["list"][0].as_py()
            sides = tile["side"].to_numpy()
            vectors = _l2_normalize(tile["embedding"])
            codes = unpack_bytes(tile["code"])[0].reshape(len(tile), -1)
            lists = tile["lists"].flatten().to_numpy().reshape(len(tile), -1)
            indexed = np.flatnonzero(sides <= 0)
            queries = np.flatnonzero(sides >= 0)

            radius = (
                math.sqrt(2 - 2 * self.threshold)
                + tile["error"].to_numpy()[indexed, None]
            )
            candidates = (
                quantizer.asymmetric_distances(
                    list_id, codes[indexed], vectors[queries]
                )
                <= radius**2 + _ROUNDING_TOLERANCE
            )
            if sides[0] == 0:
                candidates = np.triu(candidates, 1)
            probed = np.zeros((len(indexed), len(quantizer.centroids)), bool)
            np.put_along_axis(probed, lists[indexed], True, axis=1)
            candidates &= ~(
                probed[:, lists[queries, 0]] & (lists[queries, 0] < list_id)
            )

            a, b = _rerank(
                vectors[indexed], vectors[queries], candidates, self.threshold
            )
            yield tally(
                tile["node"].to_numpy(),
                tile["copies"].to_numpy(),
                indexed[a],
                queries[b],
            )


def _count_intra_cluster_links(index: DataFrame) -> DataFrame:
    """Count the links from each member of a dense cluster to all other members."""
    members = index.filter(f"crowd != {NO_DENSE_CLUSTER}")
    totals = members.groupBy("crowd").agg(
        *columns(crowd_copies="sum(copies)", hub="min(node)")
    )
    return members.join(materialize_small_table(totals), "crowd").selectExpr(
        "node", "crowd_copies - copies AS links", "hub"
    )


def _encode_vectors(
    quantizer: Quantizer,
    probes: int,
    crowds: DenseClusters,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[i : i + _BATCH_ROWS]
        for batch in batches
        for i in range(0, len(batch), _BATCH_ROWS)
    ):
        vectors = _l2_normalize(rows["embedding"])
        row_offsets = np.arange(len(rows) + 1)
        lists = quantizer.nearest_lists(vectors, probes)
        codes, errors = quantizer.encode(vectors, lists[:, 0])
        index_columns = {
            "lists": pack_lists(lists.astype(np.int32).ravel(), row_offsets * probes),
            "code": pack_bytes(codes.ravel(), row_offsets * codes.shape[1]),
            "error": errors.astype(np.float32),
            "crowd": crowds.of(vectors).astype(np.int32),
        }
        yield pa.record_batch(
            {name: rows[name] for name in rows.column_names} | index_columns
        )


def _rerank(
    left: np.ndarray, right: np.ndarray, candidates: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the row and column indices of the candidates whose exact cosine similarity is at least ``threshold``."""
    rows = np.flatnonzero(candidates.any(axis=1))
    cols = np.flatnonzero(candidates.any(axis=0))
    a, b = np.nonzero(
        candidates[np.ix_(rows, cols)] & (left[rows] @ right[cols].T >= threshold)
    )
    return rows[a], cols[b]


def _l2_normalize(vectors: pa.ListArray) -> np.ndarray:
    """Convert same-dimension vectors to unit-norm rows. Rows are rescaled first to avoid overflow when squaring."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
