"""Link 64-bit fingerprints within a Hamming distance using a self-join of binary tries.

Pairs of trie nodes are traversed together, counting the bits in which their prefixes differ. A
pair is pruned once that distance exceeds the error budget.

If the full budget were available at the root, almost no pairs would be pruned in the upper levels.
So for a distance ``k`` the bits are split into a ring of ``k + 1`` blocks, with one trie starting at
each block. By the cycle lemma, two fingerprints within ``k`` bits have a rotation in which they differ
in no bit of the first block, in at most one bit of the first two, and so on. Each trie can therefore
increase its budget by one error per block, and together the tries still find every matching pair.

Spark traverses the upper levels, with one row per fingerprint under each node pair, until a pair
is small enough to process in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import split_batch
from cupel.operators.skew import skew_join
from cupel.sources.scratch import materialize, materialize_with_count

BITS = 64
MAX_PAIR_KEYS = 1 << 17

_NODE_PAIR = ["trie", "low", "high"]
_LEVELS_PER_PASS = 4
_KEYS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_pair_keys: int = MAX_PAIR_KEYS
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have a distinct, non-null ``bigint`` column ``fingerprint``. Each task reduces
    its edges to a spanning forest, so a dense cluster produces about as many edges as it has
    members. No task receives a node pair with more than ``max_pair_keys`` fingerprints under it.
    """
    if not 0 <= max_distance < BITS or max_pair_keys < 2:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and max_pair_keys at least 2"
        )
    starts = [BITS * block // (max_distance + 1) for block in range(max_distance + 1)]
    budgets = _compute_distance_budgets(starts)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node_pairs in split_batch(
                batch, batch["keys"].offsets.to_numpy(), _KEYS_PER_BATCH
            ):
                yield _build_spanning_forest(node_pairs, budgets)

    rotations = F.array(
        *(_rotate_left(F.col("fingerprint"), F.lit(start)) for start in starts)
    )
    keys = fingerprints.select(F.posexplode(rotations).alias("trie", "key"))
    small_pairs = reduce(
        DataFrame.unionByName, _iter_small_node_pairs(keys, budgets, max_pair_keys)
    )
    grouped = small_pairs.groupBy(*_NODE_PAIR, "depth").agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )
    inverse_shift = BITS - F.lit(starts)[F.col("trie")]
    edges = grouped.mapInArrow(find_partition_edges, "trie int, a bigint, b bigint")
    return edges.select(
        *(
            _rotate_left(F.col(endpoint), inverse_shift).alias(endpoint)
            for endpoint in ("a", "b")
        )
    )


def _compute_distance_budgets(starts: list[int]) -> np.ndarray:
    """Return the maximum Hamming distance allowed between prefixes, indexed by trie and depth."""
    block_starts = (np.array(starts)[None, :] - np.array(starts)[:, None]) % BITS
    blocks_entered = (block_starts[:, :, None] < np.arange(BITS + 1)).sum(axis=1)
    return np.maximum(blocks_entered - 1, 0).astype(np.uint8)


def _rotate_left(bits: Column, shift: Column) -> Column:
    wrapped = F.call_function("shiftrightunsigned", bits, BITS - shift)
    return F.call_function("shiftleft", bits, shift).bitwiseOR(wrapped)


def _node_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("key", BITS - depth)


def _assign_node_pairs(df: DataFrame, partner: Column, depth: int) -> DataFrame:
    low = F.least(_node_prefix(depth), partner)
    high = F.greatest(_node_prefix(depth), partner)
    return df.select(
        "trie", low.alias("low"), high.alias("high"), F.lit(depth).alias("depth"), "key"
    )


def _iter_small_node_pairs(
    keys: DataFrame, budgets: np.ndarray, max_keys: int
) -> Iterator[DataFrame]:
    """Yield, level by level, the ``key`` rows of unpruned node pairs (``low``, ``high``) that fit in one task."""
    depth = BITS // len(budgets)
    pair_keys = _assign_node_pairs(keys, _node_prefix(depth), depth)
    while True:
        has_both = F.bool_or(_node_prefix(depth) == F.col("low")) & F.bool_or(
            _node_prefix(depth) == F.col("high")
        )
        pair_sizes = pair_keys.groupBy(_NODE_PAIR).agg(
            F.count("*").alias("keys"), has_both.alias("has_both")
        )
        oversized_pairs, oversized_count = materialize_with_count(
            pair_sizes.filter(F.col("keys") > max_keys)
        )
        if not oversized_count:
            yield pair_keys
            return
        yield skew_join(pair_keys, oversized_pairs, _NODE_PAIR, "left_anti")

        parents = skew_join(
            pair_keys, oversized_pairs.filter("has_both"), _NODE_PAIR, "left_semi"
        )
        partner = F.when(_node_prefix(depth) == F.col("low"), F.col("high")).otherwise(
            F.col("low")
        )
        levels = min(_LEVELS_PER_PASS, BITS - depth)
        depth += levels
        first_child = F.shiftleft(partner, levels)
        children = parents.withColumn(
            "partner", F.explode(F.sequence(first_child, first_child + (2**levels - 1)))
        )
        distance = F.bit_count(_node_prefix(depth).bitwiseXOR(F.col("partner")))
        within_budget = children.filter(
            distance <= F.lit(budgets[:, depth].tolist())[F.col("trie")]
        )
        pair_keys = materialize(
            _assign_node_pairs(within_budget, F.col("partner"), depth)
        )


@dataclass(frozen=True)
class _Tries:
    """Path-compressed tries over runs of sorted keys, stored as arrays indexed by node.

    Given ``n`` keys, node ``i`` is the leaf for key ``i``, and node ``n + i`` is where keys ``i`` and ``i + 1`` diverge.
    """

    key: np.ndarray
    depth: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, run_ids: np.ndarray) -> _Tries:
        """Build the tries bottom-up by merging adjacent subtrees. Branch nodes between two runs get depth -1."""
        num_keys = len(keys)
        diff_bits = keys[:-1] ^ keys[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> shift
        branch_depth = np.where(
            run_ids[:-1] == run_ids[1:],
            BITS - np.bitwise_count(diff_bits).astype(np.int8),
            -1,
        )

        left, right = np.zeros((2, 2 * num_keys - 1), np.int64)
        first_leaf, last_leaf, root = (np.arange(num_keys) for _ in range(3))
        for depth in np.unique(branch_depth[branch_depth >= 0])[::-1]:
            branches = np.flatnonzero(branch_depth == depth)
            first = first_leaf[branches]
            last = last_leaf[branches + 1]
            left[num_keys + branches], right[num_keys + branches] = (
                root[first],
                root[branches + 1],
            )
            first_leaf[last], last_leaf[first], root[first] = (
                first,
                last,
                num_keys + branches,
            )
        depths = np.concatenate((np.full(num_keys, BITS, np.int8), branch_depth))
        return cls(np.concatenate((keys, keys[:-1])), depths, left, right)

    def close_leaves(
        self, branches: np.ndarray, budget: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the leaf pairs from opposite subtrees of ``branches`` that stay within the per-node ``budget``.

        The search is depth-first over batches of pairs, so memory is bounded regardless of the number of pairs.
        """
        prefix_masks = np.array(
            [(1 << BITS) - (1 << BITS - depth) for depth in range(BITS + 1)], np.uint64
        )[self.depth]
        stack = [(self.left[branches], self.right[branches])]
        while stack:
            nodes_a, nodes_b = stack.pop()
            if len(nodes_a) > _PAIRS_PER_BATCH:
                stack += zip(
                    np.array_split(nodes_a, 2), np.array_split(nodes_b, 2), strict=True
                )
                continue
            upper = np.where(
                self.depth[nodes_a] <= self.depth[nodes_b], nodes_a, nodes_b
            )
            lower = nodes_a + nodes_b - upper
            within_budget = (
                np.bitwise_count(
                    (self.key[nodes_a] ^ self.key[nodes_b]) & prefix_masks[upper]
                )
                <= budget[upper]
            )
            upper = upper[within_budget]
            lower = lower[within_budget]
            are_leaves = self.depth[upper] == BITS
            yield upper[are_leaves], lower[are_leaves]
            upper = upper[~are_leaves]
            lower = lower[~are_leaves]
            if len(upper):
                stack.append(
                    (
                        np.concatenate((self.left[upper], self.right[upper])),
                        np.tile(lower, 2),
                    )
                )


def _build_spanning_forest(
    node_pairs: pa.RecordBatch, budgets: np.ndarray
) -> pa.RecordBatch:
    """Complete the self-join under each node pair and return an edge from each linked key to its component's root."""
    keys = node_pairs["keys"].flatten().to_numpy()
    run_ids = np.repeat(
        np.arange(node_pairs.num_rows), node_pairs["keys"].value_lengths().to_numpy()
    )
    tries = _Tries.build(keys.view(np.uint64), run_ids)

    node_run_ids = np.concatenate((run_ids, run_ids[:-1]))
    trie, low, high, depth = (
        node_pairs[name].to_numpy()[node_run_ids] for name in (*_NODE_PAIR, "depth")
    )
    # For a node paired with itself, search every branch. For two distinct nodes, search only where they diverge.
    branches = np.flatnonzero(
        (tries.depth >= 0) & (tries.depth < np.where(low == high, BITS, depth))
    )
    roots = np.arange(len(keys))
    for leaves_a, leaves_b in tries.close_leaves(branches, budgets[trie, tries.depth]):
        roots = _union_components(roots, leaves_a, leaves_b)
    linked = np.flatnonzero(roots != np.arange(len(keys)))
    return pa.record_batch(
        {"trie": trie[linked], "a": keys[linked], "b": keys[roots[linked]]}
    )


def _union_components(
    roots: np.ndarray, nodes_a: np.ndarray, nodes_b: np.ndarray
) -> np.ndarray:
    """Merge the components of the given pairs (union-find) and return each key's root."""
    while (disjoint := roots[nodes_a] != roots[nodes_b]).any():
        nodes_a = roots[nodes_a[disjoint]]
        nodes_b = roots[nodes_b[disjoint]]
        np.minimum.at(roots, np.maximum(nodes_a, nodes_b), np.minimum(nodes_a, nodes_b))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
    return roots
