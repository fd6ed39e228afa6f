"""Chosen Path candidate generation (Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join").

As in the paper, each set is first reduced to a MinHash sketch. A *path* is a sequence of sketch tokens in which the
current prefix determines the index of the next token. Sets that share a path form a bucket. Small buckets are
compared by brute force, and large ones are split further by extending their paths. Splitting is ineffective when
a bucket's mean pairwise similarity is high, so such a bucket is emitted as a single candidate group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.functions.sql import columns, with_columns
from candlemill.llm.arrays import unpack_bytes
from candlemill.llm.classes import LINK_COUNT_SCHEMA, tally
from candlemill.llm.tasks import map_groups, materialize_small_table

SKETCH_TOKENS = 128

_PERMUTATIONS = np.random.default_rng(0).integers(
    1 << 32, size=SKETCH_TOKENS, dtype=np.uint32
) | np.uint32(1)
_SHINGLE_BATCH_SIZE = 1024
_SIMILARITY_TOKENS = 32


def sketch(shingles: np.ndarray) -> bytes:
    """Compute a MinHash sketch with two bytes per permutation. The token match rate estimates Jaccard similarity."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = range(0, len(hashes), _SHINGLE_BATCH_SIZE)
    minima = (
        (hashes[start : start + _SHINGLE_BATCH_SIZE, None] * _PERMUTATIONS).min(axis=0)
        for start in starts
    )
    return reduce(np.minimum, minima).astype("<u2").tobytes()


@dataclass(frozen=True)
class ChosenPathSearch:
    """Candidate search that finds a pair of sets with similarity ``threshold`` with probability at least ``recall``.

    Buckets of up to ``bucket_rows`` sets are compared by brute force. Buckets that are still larger after
    ``max_depth`` splits are emitted whole as candidate groups, so neither limit drops candidates.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_rows: int = 256
    max_depth: int = 4

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def steps(self) -> int:
        """Tokens per split, chosen so that a pair at the threshold shares about one of a path's two branches."""
        return max(1, math.floor(math.log(0.5) / math.log(min(self.threshold, 0.9))))

    @property
    def runs(self) -> int:
        """Number of repetitions needed to reach the target recall, even for a pair that goes through every split."""
        survival_prob = 1.0
        for _ in range(self.max_depth):
            survival_prob = 1 - (1 - self.threshold**self.steps * survival_prob) ** 2
        num_runs = 1
        while (1 - survival_prob) ** num_runs > 1 - self.recall:
            num_runs += 1
        return num_runs

    def groups(self, sketches_df: DataFrame) -> DataFrame:
        """Assign each ``node`` to candidate groups based on its ``sketch``. All repetitions share the same shuffles.

        A group is identified by one member, its ``hub``. Groups may overlap, and every candidate pair shares one.
        """
        sketches_df = sketches_df.select("node", "sketch")
        pending_df = with_columns(
            sketches_df, path=f"explode(sequence(1L, {self.runs}L))"
        )
        small_bucket_dfs, edge_dfs = [], []
        for depth in range(1, self.max_depth + 1):
            members_df = self._split(pending_df, sketches_df)
            small_bucket_dfs.append(members_df.filter(f"size <= {self.bucket_rows}"))
            large_buckets_df = members_df.filter(f"size > {self.bucket_rows}")
            if large_buckets_df.isEmpty():
                break
            large_buckets_df = large_buckets_df.join(
                materialize_small_table(_compute_bucket_stats(large_buckets_df)), "path"
            )
            stop_condition = (
                f"likeness >= {0.9 * self.threshold} OR {depth == self.max_depth}"
            )
            edge_dfs.append(
                large_buckets_df.filter(stop_condition).select("node", "hub")
            )
            pending_df = large_buckets_df.filter(f"NOT ({stop_condition})")
            sketches_df = pending_df.select("node", "sketch").distinct()
        link_counts_df = map_groups(
            reduce(DataFrame.union, small_bucket_dfs),
            "path",
            self._brute_force,
            LINK_COUNT_SCHEMA,
        )
        return materialize_small_table(
            reduce(
                DataFrame.union, edge_dfs, link_counts_df.select("node", "hub")
            ).distinct()
        )

    def _split(self, members_df: DataFrame, sketches_df: DataFrame) -> DataFrame:
        """Branch and extend each path, dropping singleton buckets before joining the sketches back."""
        paths_df = with_columns(
            members_df, path="explode(array(xxhash64(path, 0), xxhash64(path, 1)))"
        )
        token_expr = f"substring(sketch, 2 * int(pmod(path, {SKETCH_TOKENS})) + 1, 2)"
        for _ in range(self.steps):
            paths_df = with_columns(paths_df, path=f"xxhash64(path, {token_expr})")
        bucket_sizes_df = materialize_small_table(
            paths_df.groupBy("path").agg(*columns(size="count(*)")).filter("size > 1")
        ).hint("merge")
        return materialize_small_table(
            paths_df.select("path", "node")
            .join(bucket_sizes_df, "path")
            .join(sketches_df, "node")
        )

    def _brute_force(
        self, batch: pa.RecordBatch, bucket_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Link pairs in each bucket whose sketch similarity is at least the threshold minus four standard errors."""
        tokens = unpack_bytes(batch["sketch"])[0].view("<u2").reshape(-1, SKETCH_TOKENS)
        min_matches = SKETCH_TOKENS * self.threshold - 4 * math.sqrt(
            SKETCH_TOKENS * self.threshold * (1 - self.threshold)
        )
        bucket_end = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
        rows, pairs = np.arange(len(batch)), []
        for gap in range(1, np.diff(bucket_offsets).max()):
            rows = rows[rows + gap < bucket_end[rows]]
            matched_rows = rows[
                (tokens[rows] == tokens[rows + gap]).sum(axis=1, dtype=np.uint8)
                >= min_matches
            ]
            pairs.append(np.stack([matched_rows, matched_rows + gap]))
        yield tally(batch["node"].to_numpy(), np.ones(len(batch)), *np.hstack(pairs))


def _compute_bucket_stats(members_df: DataFrame) -> DataFrame:
    """Return each bucket's minimum node ID (``hub``) and estimated mean pairwise similarity (``likeness``).

    When one bit of a token is mapped to +1 or -1, the expected product of two sets' signs is their similarity.
    The mean over all pairs is therefore the squared mean sign, which avoids enumerating pairs.
    """
    sign_exprs = [
        f"if(substring(sketch, {2 * i + 1}, 1) < X'80', 1, -1)"
        for i in range(_SIMILARITY_TOKENS)
    ]
    sum_of_squares = " + ".join(f"pow(avg({sign_expr}), 2)" for sign_expr in sign_exprs)
    return members_df.groupBy("path").agg(
        *columns(hub="min(node)", likeness=f"({sum_of_squares}) / {len(sign_exprs)}")
    )
