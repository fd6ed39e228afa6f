"""Similarity self-join of documents based on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The chosen-path search assigns the remaining sets to candidate groups,
and links are then verified against the full sets. Overlapping groups form a cluster. A large cluster is split into
blocks and verified in tiles (pairs of blocks). Two optimizations avoid a cost that is quadratic in the cluster size:

- A text is sent only to tiles that contain one of its candidates, so the cost of a long chain of revisions is
  proportional to its number of links.
- Members within half the maximum distance of the cluster's consensus set form its *core*. By the triangle inequality
  they are all linked to each other, so large groups of near-duplicates are counted without pairwise comparison.

The candidate and retained-document tables grow with the corpus, so they use sort-merge joins and are never broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from candlemill.functions.sql import columns, with_columns
from candlemill.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    pack_lists,
    slice_by_size,
)
from candlemill.llm.chosen_path import ChosenPathSearch, sketch
from candlemill.llm.classes import (
    LINK_COUNT_SCHEMA,
    assign_components,
    build_distinct_nodes,
    tally,
)
from candlemill.llm.tasks import (
    DOCUMENT_KEY,
    SLICE_BYTES,
    map_groups,
    map_texts,
    materialize_small_table,
    iter_text_slices,
)
from candlemill.llm.words import build_shingle_sets
from candlemill.operators.components import connected_components
from candlemill.operators.ranking import top_n_per_group
from candlemill.sinks.scratch import materialize

_ROW_OVERHEAD_BYTES = 2048
_CONSENSUS_TEXTS = 15
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``search.threshold``.

    A shingle is ``shingle_words`` lowercase words, and a shorter text is treated as a single shingle. Null, empty and
    blank texts are therefore duplicates of each other, as are repeated rows. A block holds about ``block_rows``
    texts, or fewer if they are long. Each text must fit in a task's memory.
    """

    search: ChosenPathSearch = ChosenPathSearch()
    shingle_words: int = 5
    block_rows: int = 512

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_links``, ``class_id`` and ``kept`` for each input row. Other columns are ignored.

        ``n_links`` counts the other rows at or above the threshold. A class is a connected component, identified by
        its smallest id; that document is kept. Null ids sort last, and ties are broken by a hash of the text.
        """
        return self._classify(docs).selectExpr(
            "id.document.doc_id",
            "n_links",
            "component_id.document.doc_id AS class_id",
            "kept",
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return exactly one row per class, with all columns. If the kept document is repeated, any copy is used."""
        retained_keys = materialize_small_table(
            self._classify(docs).filter("kept").select("id.document")
        ).hint("merge")
        keyed_docs = docs.selectExpr(
            f"{DOCUMENT_KEY} AS document", "struct(*) AS original"
        )
        return top_n_per_group(
            keyed_docs.join(retained_keys, "document", "semi"),
            ["document"],
            ["document"],
            1,
        ).select("original.*")

    def _classify(self, docs: DataFrame) -> DataFrame:
        keyed_docs = docs.selectExpr(
            f"named_struct('unnamed', doc_id IS NULL, 'document', {DOCUMENT_KEY}) AS id",
            "text",
        )
        summary = map_texts(
            "text", self._summarize, "struct<digest: binary, sketch: binary>"
        )
        signatures = materialize(
            keyed_docs.select("id", summary.alias("summary")).select("id", "summary.*")
        )
        nodes = build_distinct_nodes(signatures, sketch="first(sketch)")
        groups = self.search.groups(nodes)
        clusters = connected_components(
            groups.filter("node != hub").toDF("a", "b")
        ).toDF("node", "cluster")
        candidates = nodes.selectExpr("node", "copies", "first_id AS id").join(
            clusters, "node"
        )
        members = top_n_per_group(
            keyed_docs.join(materialize_small_table(candidates).hint("merge"), "id"),
            ["id"],
            ["id"],
            1,
        ).select(
            "cluster",
            "node",
            "copies",
            "text",
            *columns(load=f"greatest(1, octet_length(text) / {_ROW_OVERHEAD_BYTES})"),
        )
        return assign_components(
            signatures, nodes, self._verify(materialize_small_table(members), groups)
        )

    def _summarize(self, texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        summaries = [
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            list(map(sketch, shingle_sets)),
        ]
        return pa.StructArray.from_arrays(summaries, ["digest", "sketch"])

    def _verify(self, members: DataFrame, groups: DataFrame) -> DataFrame:
        """Count the links within each cluster. A pair's blocks determine its tile, so no link is counted twice."""
        block_assignments = materialize_small_table(self._place(members))
        texts_to_compare = members.select("node", "text").join(
            materialize_small_table(
                plan_block_comparisons(block_assignments, groups)
            ).hint("merge"),
            "node",
        )
        tiles = with_columns(texts_to_compare, other="explode(others)").selectExpr(
            "xxhash64(cluster, least(block, other), greatest(block, other)) AS tile",
            "int(sign(block - other)) AS side",
            "node",
            "copies",
            "text",
        )
        core_links = block_assignments.filter("core").selectExpr(
            "node", "core_copies - copies AS links", "core_hub AS hub"
        )
        return map_groups(tiles, "tile", self._compare_tiles, LINK_COUNT_SCHEMA).union(
            core_links
        )

    def _place(self, members: DataFrame) -> DataFrame:
        """Assign each member to a ``block`` in its cluster. Core blocks are numbered after the ``outer_blocks``."""
        flagged_members = (
            members.drop("text")
            .join(materialize_small_table(self._cores(members)), "node", "left")
            .fillna({"core": False})
        )
        cluster_stats = flagged_members.groupBy("cluster").agg(
            *columns(
                outer_blocks=f"ceil(sum(if(core, 0, load)) / {self.block_rows})",
                core_blocks=f"ceil(sum(if(core, load, 0)) / {self.block_rows})",
                core_copies="sum(copies) FILTER (WHERE core)",
                core_hub="min(node) FILTER (WHERE core)",
            )
        )
        return with_columns(
            flagged_members.join(materialize_small_table(cluster_stats), "cluster"),
            block="if(core, outer_blocks, 0) + pmod(xxhash64(node), if(core, core_blocks, outer_blocks))",
        )

    def _cores(self, members: DataFrame) -> DataFrame:
        """Return the core nodes of clusters larger than one block.

        Correctness does not depend on the choice of centre, so it is computed from a small sample of texts.
        """
        cluster_sizes = members.groupBy("cluster").agg(*columns(load="sum(load)"))
        large_cluster_members = members.join(
            materialize_small_table(cluster_sizes.filter(f"load > {self.block_rows}")),
            "cluster",
            "semi",
        )
        sample = top_n_per_group(
            large_cluster_members, ["cluster"], ["node"], _CONSENSUS_TEXTS
        ).select("cluster", "text")
        centres = materialize_small_table(
            map_groups(
                sample,
                "cluster",
                self._consensus,
                "cluster bigint, centre array<bigint>",
            )
        )
        members_with_centre = members.join(centres, "cluster").select(
            "node", "text", "centre"
        )
        return members_with_centre.mapInArrow(
            self._flag_core, "node bigint, core boolean"
        ).filter("core")

    def _consensus(
        self, sample: pa.RecordBatch, cluster_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for start, stop in pairwise(cluster_offsets):
            shingle_sets = build_shingle_sets(
                sample["text"][start:stop], self.shingle_words
            )
            shingles, counts = np.unique(
                np.concatenate(shingle_sets), return_counts=True
            )
            centre = shingles[2 * counts > len(shingle_sets)].view(np.int64)
            centres = pack_lists(centre, sizes_to_offsets([len(centre)]))
            yield pa.record_batch(
                {"cluster": sample["cluster"][start : start + 1], "centre": centres}
            )

    def _flag_core(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        core_threshold = (1 + self.search.threshold) / 2
        for batch in batches:
            shingle_sets = (
                shingle_set
                for texts in iter_text_slices(batch["text"])
                for shingle_set in build_shingle_sets(texts, self.shingle_words)
            )
            is_core = []
            for shingles, centre in zip(shingle_sets, batch["centre"], strict=True):
                intersection_size = len(
                    np.intersect1d(
                        shingles.view(np.int64),
                        centre.values.to_numpy(),
                        assume_unique=True,
                    )
                )
                is_core.append(
                    intersection_size
                    / (len(shingles) + len(centre) - intersection_size)
                    > core_threshold
                )
            yield pa.record_batch(
                {"node": batch["node"], "core": pa.array(is_core, pa.bool_())}
            )

    def _compare_tiles(
        self, members: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Count the links in each tile. ``side`` is -1 or 1 in a two-block tile, and 0 in a single-block tile."""
        nodes, copies, sides = (
            members[name].to_numpy() for name in ("node", "copies", "side")
        )
        text_sizes = pc.binary_length(members["text"]).fill_null(0).to_numpy()
        for tile_slice in slice_by_size(
            np.add.reduceat(text_sizes, tile_offsets[:-1]), SLICE_BYTES
        ):
            bounds = tile_offsets[tile_slice.start : tile_slice.stop + 1]
            shingle_sets = build_shingle_sets(
                members["text"][bounds[0] : bounds[-1]], self.shingle_words
            )
            link_counts = []
            for start, stop in pairwise(bounds):
                a, b = np.nonzero(
                    pairwise_jaccard(shingle_sets[start - bounds[0] : stop - bounds[0]])
                    >= self.search.threshold
                )
                in_tile = (a < b) & (sides[start + a] == -sides[start + b])
                link_counts.append(
                    tally(nodes[start:stop], copies[start:stop], a[in_tile], b[in_tile])
                )
            yield pa.concat_batches(link_counts)


def plan_block_comparisons(
    block_assignments: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the members that need comparing, with the blocks of their candidates in ``others``.

    Core members are compared against outer blocks only. In a single-block cluster, all members are compared
    within that block.
    """
    eligible_members = block_assignments.filter("outer_blocks > 0")
    multi_block_members = eligible_members.filter(
        "outer_blocks + core_blocks > 1"
    ).select("node", "block", "core")
    group_members = materialize_small_table(groups.join(multi_block_members, "node"))
    blocks_by_group = group_members.groupBy("hub").agg(
        *columns(
            all_blocks="collect_set(block)",
            outside_core="collect_set(block) FILTER (WHERE NOT core)",
        )
    )
    candidate_blocks = with_columns(
        group_members.join(materialize_small_table(blocks_by_group), "hub"),
        other="explode(if(core, outside_core, all_blocks))",
    )
    comparisons = eligible_members.join(
        candidate_blocks.groupBy("node").agg(*columns(others="collect_set(other)")),
        "node",
        "left",
    )
    return comparisons.filter("others IS NOT NULL OR NOT core").selectExpr(
        "node", "copies", "cluster", "block", "coalesce(others, array(block)) AS others"
    )


def pairwise_jaccard(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities from the sets' incidence matrix. The diagonal is not valid."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    row_idx = parent_indices(sizes)[is_shared[shingle_ids]]
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    intersection_sizes = np.zeros((len(shingle_sets), len(shingle_sets)))
    num_shared = is_shared.sum()
    for start in range(0, num_shared, _SHINGLE_BATCH_SIZE):
        in_batch = (start <= col_idx) & (col_idx < start + _SHINGLE_BATCH_SIZE)
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLE_BATCH_SIZE, num_shared - start)),
            np.float32,
        )
        incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
