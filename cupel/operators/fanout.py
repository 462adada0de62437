"""Compute totals over a fan-out join without performing the row-level join.

A dimension affects a total only through its row count per key, which is 1 for nearly all keys.
Rows are therefore pre-aggregated, with separate groups just for duplicate keys, and the sums are
then multiplied by that count.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.relational import find_duplicate_keys
from cupel.operators.sieve import add_candidate_key
from cupel.operators.skew import skew_join
from cupel.sources.scratch import materialize


@dataclass(frozen=True)
class DuplicateKeys:
    """The values of ``key`` that occur in more than one row of a dimension table."""

    key: str
    counts: DataFrame

    @classmethod
    def of(cls, dimension: DataFrame, key: str) -> DuplicateKeys:
        return cls(
            key, materialize(find_duplicate_keys(dimension, [key], skip_null=True))
        )

    @property
    def marker(self) -> str:
        """The name of the column to group by instead of the key."""
        return f"repeated_{self.key}"

    def marked(self, df: DataFrame) -> DataFrame:
        """Add the :attr:`marker` column, which is null for nearly all rows whose key is not a duplicate."""
        return add_candidate_key(df, self.counts, self.key, self.marker)

    def multiplied(self, totals: DataFrame, sum_cols: Iterable[str]) -> DataFrame:
        """Multiply ``sum_cols`` in the materialized ``totals`` by the dimension's row count for each marker."""
        counts = self.counts.toDF(self.marker, "_copies")
        joined_df = skew_join(
            totals, counts, self.marker, "left", right_may_be_hot=False
        )
        multiplier = F.coalesce("_copies", F.lit(1))
        return joined_df.withColumns(
            {name: F.col(name) * multiplier for name in sum_cols}
        ).drop("_copies")
