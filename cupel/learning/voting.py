"""One iteration of label propagation, in which customers vote on the groups of their products.

A product's votes are the sum of its customers' group preferences. To avoid exploding to one row per
purchase and group, products are partitioned into blocks. A customer's preferences are sent once to
each block containing their products, and that block's task sums them in a streaming aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.relational import union_all

# Votes are fixed-point integers, so totals do not depend on summation order.
_VOTE_SCALE = 10**8
# A block has one counter per product and group.
_COUNTERS_PER_BLOCK = 1 << 22
_PURCHASES_PER_BLOCK = 4_000_000
_MIN_PURCHASES_PER_BLOCK = 100_000


def reassign_product_groups(
    preferences: DataFrame,
    products: DataFrame,
    product_count: int,
    group_sizes: Sequence[int],
) -> DataFrame:
    """Assign each product to the group where its customers' other purchases most exceed the expected share.

    ``products`` and the result have the columns ``place`` (1 to ``product_count``), ``buyers`` and ``group``.
    ``group_sizes`` holds the purchase count per group. Each row of ``preferences`` has a customer's ``taste``
    (a map from group to purchase count) and ``places`` (the product keys of some of those purchases).

    Each customer has one vote, split across their purchases, so a catch-all account cannot dominate.
    """
    num_groups = len(group_sizes)
    purchase_count = max(sum(group_sizes), 1)
    num_blocks = max(
        math.ceil(product_count * num_groups / _COUNTERS_PER_BLOCK),
        math.ceil(purchase_count / _PURCHASES_PER_BLOCK),
        min(
            products.sparkSession.sparkContext.defaultParallelism,
            purchase_count // _MIN_PURCHASES_PER_BLOCK,
        ),
    )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Serialize product slots and customer preferences into one compressed payload per batch and block."""
        for batch in batches:
            counts = np.zeros((batch.num_rows, num_groups), np.int64)
            rows = batch["groups"].value_parent_indices()
            columns = batch["groups"].flatten()
            counts[rows.to_numpy(), columns.to_numpy()] = (
                batch["counts"].flatten().to_numpy()
            )
            counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
            slots, block_ids = np.divmod(
                batch["places"].flatten().to_numpy(), num_blocks
            )
            customer_indices = batch["places"].value_parent_indices().to_numpy()
            block_order = np.argsort(block_ids, kind="stable")
            unique_blocks, block_offsets = np.unique(
                block_ids[block_order], return_index=True
            )
            payloads = []
            for purchase_indices in np.split(block_order, block_offsets)[1:]:
                customers, customer_offsets = np.unique(
                    customer_indices[purchase_indices], return_index=True
                )
                customer_slots = pa.ListArray.from_arrays(
                    np.append(customer_offsets, len(purchase_indices)),
                    slots[purchase_indices].astype(np.int32),
                )
                preference_vectors = pa.FixedSizeListArray.from_arrays(
                    counts[customers].ravel(), num_groups
                )
                block_batch = pa.record_batch(
                    {"slots": customer_slots, "counts": preference_vectors}
                )
                sink = pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
                with pa.ipc.new_stream(
                    sink, block_batch.schema, options=options
                ) as writer:
                    writer.write_batch(block_batch)
                payloads.append(sink.getvalue().to_pybytes())
            yield pa.record_batch(
                {
                    "block": unique_blocks.astype(np.int32),
                    "parcel": pa.array(payloads, pa.binary()),
                }
            )

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum the votes for one block and assign each of its products a group. Ties go to the highest group ID."""
        num_slots = product_count // num_blocks + 1
        votes = np.zeros((num_groups, num_slots), np.int64)
        product_keys, buyer_counts, current_groups, self_votes = np.zeros(
            (4, num_slots), np.int64
        )
        for batch in batches:
            product_rows = batch.select(["place", "buyers", "group"]).drop_null()
            for target, column in zip(
                (product_keys, buyer_counts, current_groups), product_rows.columns
            ):
                target[product_rows["place"].to_numpy() // num_blocks] = (
                    column.to_numpy()
                )
            for payload in batch["parcel"].drop_null():
                block_batch = pa.ipc.open_stream(payload.as_py()).read_next_batch()
                counts = (
                    block_batch["counts"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, num_groups)
                    .astype(np.int64)
                )
                weights = _VOTE_SCALE // counts.sum(axis=1)
                slots = block_batch["slots"].flatten().to_numpy()
                customer_indices = (
                    block_batch["slots"].value_parent_indices().to_numpy()
                )
                np.add.at(self_votes, slots, weights[customer_indices])
                for group_votes, group_counts in zip(votes, counts.T):
                    np.add.at(
                        group_votes, slots, (group_counts * weights)[customer_indices]
                    )
        is_current_group = np.arange(num_groups)[:, None] == current_groups
        votes -= is_current_group * self_votes
        excess_votes = votes - votes.sum(axis=0) * (
            (np.array(group_sizes)[:, None] - is_current_group * buyer_counts)
            / purchase_count
        )
        excess_votes[(votes == 0) & ~is_current_group] = -np.inf
        new_groups = (num_groups - 1 - excess_votes[::-1].argmax(axis=0)).astype(
            np.int32
        )
        yield pa.record_batch(
            {"place": product_keys, "buyers": buyer_counts, "group": new_groups}
        ).filter(pa.array(product_keys > 0))

    preference_arrays = preferences.select(
        "places",
        F.map_keys("taste").alias("groups"),
        F.map_values("taste").alias("counts"),
    )
    products_with_block = products.withColumn(
        "block", (F.col("place") % num_blocks).cast("int")
    )
    block_inputs = union_all(
        [
            preference_arrays.mapInArrow(serialize_blocks, "block int, parcel binary"),
            products_with_block,
        ]
    )
    return block_inputs.repartitionById(num_blocks, "block").mapInArrow(
        assign_groups, "place bigint, buyers bigint, group int"
    )
