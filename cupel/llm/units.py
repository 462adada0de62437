"""Count text units, such as words or byte n-grams, and sum their values per document.

Both language models count the units in the corpus, assign each a value, and sum those values per
document. Neither step shuffles one row per unit occurrence. Counts are pre-aggregated map-side.
For the sums, a bounded set of the most frequent units is broadcast. Only the remaining units go
through a join, and they are too rare to become hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.batches import lists, split_text_batches
from cupel.llm.corpus import document_key
from cupel.llm.text import empty_if_null
from cupel.sources.scratch import materialize

MAX_BROADCAST_UNITS = 1 << 18

# A slice takes about thirty times its size in working memory.
_SLICE_BYTES = 2 << 20
_BANDS_PER_DOUBLING = 8


@dataclass(frozen=True)
class TextSplitter:
    """A strategy for splitting texts into units.

    ``cut`` returns a flat array of units and its offsets: the start of each text, then the end of the last.
    It must produce at least one unit per text.
    """

    sql_type: str
    cut: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def count_units(
    docs: DataFrame, splitter: TextSplitter, train_filter: Column
) -> DataFrame:
    """Return each ``unit`` with its total ``occurrences`` and its ``count`` in rows where ``train_filter`` is true."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            for is_training in batch["trains"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["trains"], is_training))
                units, counts = pc.value_counts(splitter.cut(texts)[0]).flatten()
                yield pa.record_batch(
                    {
                        "unit": units,
                        "occurrences": counts,
                        "count": counts.to_numpy() * is_training,
                    }
                )

    texts = docs.select(
        empty_if_null("text").alias("text"),
        F.coalesce(train_filter, F.lit(False)).alias("trains"),
    )
    partial_counts = texts.mapInArrow(
        compute_partial_counts,
        f"unit {splitter.sql_type}, occurrences bigint, count bigint",
    )
    return materialize(
        partial_counts.groupBy("unit").agg(
            *(F.sum(name).alias(name) for name in ("occurrences", "count"))
        )
    )


def sum_values(
    docs: DataFrame,
    splitter: TextSplitter,
    unit_table: DataFrame,
    values: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_UNITS,
) -> DataFrame:
    """Return each row's key ``doc``, ``n_units`` and the sum of each ``values`` column over its units.

    ``unit_table`` has one row per ``unit`` in the documents, with its ``occurrences`` and the value columns
    as doubles. It is read three times. ``max_broadcast`` affects only the execution strategy, not the result.
    """
    broadcast_units = docs.sparkSession.sparkContext.broadcast(
        _select_frequent_units(unit_table, max_broadcast)
        .select("unit", *values)
        .toArrow()
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_table = broadcast_units.value
        frequent_units = frequent_table["unit"].combine_chunks()
        lookups = {
            name: np.append(frequent_table[name].to_numpy(), 0.0) for name in values
        }
        for batch in split_text_batches(batches, _SLICE_BYTES):
            units, offsets = splitter.cut(batch["text"])
            lookup_indices = (
                pc.index_in(units, frequent_units)
                .fill_null(len(frequent_units))
                .to_numpy()
            )
            rare_positions = np.flatnonzero(lookup_indices == len(frequent_units))
            sums = {
                name: np.add.reduceat(lookup[lookup_indices], offsets[:-1])
                for name, lookup in lookups.items()
            }
            rare_by_doc = lists(
                np.searchsorted(rare_positions, offsets), units.take(rare_positions)
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_units": np.diff(offsets),
                    "rare": rare_by_doc,
                    **sums,
                }
            )

    texts = docs.select(
        document_key().alias("doc"), empty_if_null("text").alias("text")
    )
    columns = [
        f"doc {texts.dtypes[0][1]}",
        "n_units bigint",
        f"rare array<{splitter.sql_type}>",
    ]
    schema = ", ".join([*columns, *(f"{name} double" for name in values)])
    partial_sums = materialize(
        texts.mapInArrow(compute_partial_sums, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )

    rare_units = partial_sums.select("row", F.explode("rare").alias("unit")).join(
        unit_table, "unit"
    )
    rare_sums = rare_units.groupBy("row").agg(
        F.struct(*(F.sum(name).alias(name) for name in values)).alias("rest")
    )
    totals = (
        (F.col(name) + F.coalesce(F.col("rest")[name], F.lit(0.0))).alias(name)
        for name in values
    )
    return partial_sums.join(rare_sums, "row", "left").select("doc", "n_units", *totals)


def _select_frequent_units(unit_table: DataFrame, max_units: int) -> DataFrame:
    """Select up to ``max_units`` of the most frequent units, thresholding on a histogram of a few hundred buckets."""
    bucket = F.floor(F.log2("occurrences") * _BANDS_PER_DOUBLING)
    remaining_capacity = max_units
    for bucket_id, unit_count in sorted(
        unit_table.groupBy(bucket).count().collect(), reverse=True
    ):
        remaining_capacity -= unit_count
        if remaining_capacity < 0:
            return unit_table.filter(bucket > bucket_id)
    return unit_table
