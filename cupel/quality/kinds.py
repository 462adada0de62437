"""Check types and single-pass evaluation of multiple checks on one table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import flag_orphans, find_orphans
from cupel.operators.relational import (
    get_distinct_values,
    drop_null_keys,
    find_duplicate_keys,
    add_load_timestamp,
)
from cupel.schemas import LOAD_TIMESTAMP_COLUMN, Feed, Layer

# Expected check results: no rows; no rows unless the business accepts them; or rows for manual review.
EMPTY = "empty"
ADVISORY = "advisory"
REVIEW = "review"

# Takes today's date and returns a condition that is true for rows that violate a rule.
ViolationPredicate = Callable[[date | Column], Column]


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a numbered data quality check on one table that returns its findings as rows."""

    id: str
    name: str
    feed: Feed
    expectation: str = field(default=EMPTY, kw_only=True)

    @abstractmethod
    def findings(self, layer: Layer, as_of: datetime) -> DataFrame:
        """Return the check's result rows."""


@dataclass(frozen=True)
class RowCheck(Check):
    """A row-level pass/fail check that can share a table scan with other checks."""

    shows: Callable[[], Sequence[Column | str]] | None = field(
        default=None, kw_only=True
    )

    @abstractmethod
    def flagged(
        self, df: DataFrame, layer: Layer, as_of: datetime
    ) -> tuple[DataFrame, Column]:
        """Return ``df`` with any helper columns added, and a condition that is true for failing rows."""

    def shown(self) -> Sequence[Column | str]:
        """Return the columns to report for a failing row, defaulting to all columns."""
        return self.shows() if self.shows else ["*"]


@dataclass(frozen=True)
class RuleCheck(RowCheck):
    """Finds rows whose own column values violate a rule."""

    violated: ViolationPredicate

    def flagged(
        self, df: DataFrame, layer: Layer, as_of: datetime
    ) -> tuple[DataFrame, Column]:
        return df, self.violated(as_of.date())

    def findings(self, layer: Layer, as_of: datetime) -> DataFrame:
        return (
            layer[self.feed].filter(self.violated(as_of.date())).select(*self.shown())
        )


@dataclass(frozen=True)
class ForeignKeyCheck(RowCheck):
    """Finds rows whose foreign key is null or missing from the parent table. Passing ``used_keys`` avoids a scan."""

    key: str
    parent: Feed
    parent_key: str
    used_keys: DataFrame | None = field(default=None, kw_only=True, compare=False)

    def flagged(
        self, df: DataFrame, layer: Layer, as_of: datetime
    ) -> tuple[DataFrame, Column]:
        flag_col = f"_no_{self.parent_key}"
        keys_df = layer[self.feed] if self.used_keys is None else self.used_keys
        return flag_orphans(
            df, self.key, layer[self.parent], self.parent_key, flag_col, keys_df
        ), F.col(flag_col)

    def findings(self, layer: Layer, as_of: datetime) -> DataFrame:
        return find_orphans(
            layer[self.feed], self.key, layer[self.parent], self.parent_key
        ).select(*self.shown())


@dataclass(frozen=True)
class UniqueCheck(Check):
    """Finds duplicate keys and their row counts."""

    keys: tuple[str, ...]
    skip_null: bool = False

    def findings(self, layer: Layer, as_of: datetime) -> DataFrame:
        return find_duplicate_keys(layer[self.feed], self.keys, self.skip_null)

    def from_counts(self, counts_df: DataFrame) -> DataFrame:
        """Return the findings from a precomputed ``count`` per key, which must cover all duplicate keys."""
        filtered_df = (
            drop_null_keys(counts_df, self.keys) if self.skip_null else counts_df
        )
        return filtered_df.filter("count > 1").withColumnRenamed(
            "count", "duplicate_count"
        )


@dataclass(frozen=True)
class DistinctValuesCheck(Check):
    """Lists the distinct values of a standardized column."""

    column: str
    expectation: str = field(default=REVIEW, kw_only=True)

    def findings(self, layer: Layer, as_of: datetime) -> DataFrame:
        return get_distinct_values(layer[self.feed], self.column)


@dataclass(frozen=True)
class FullTableCheck(Check):
    """Returns every row of the table with its load timestamp."""

    expectation: str = field(default=REVIEW, kw_only=True)

    def findings(self, layer: Layer, as_of: datetime) -> DataFrame:
        return add_load_timestamp(layer[self.feed], as_of, LOAD_TIMESTAMP_COLUMN)


@dataclass(frozen=True)
class CustomCheck(Check):
    """Returns the result of a custom query over the layer."""

    query: Callable[[Layer], DataFrame]

    def findings(self, layer: Layer, as_of: datetime) -> DataFrame:
        return self.query(layer)


def with_failed_checks(
    layer: Layer, checks: Sequence[RowCheck], as_of: datetime
) -> DataFrame:
    """Return the checks' shared table with a ``failed_checks`` column of comma-separated failed check ids."""
    df, failure_exprs = layer[checks[0].feed], []
    for check in checks:
        df, is_violation = check.flagged(df, layer, as_of)
        failure_exprs.append(F.when(is_violation, check.id))
    return df.select(
        *layer[checks[0].feed].columns,
        F.concat_ws(",", *failure_exprs).alias("failed_checks"),
    )


def find_violations(
    layer: Layer, checks: Sequence[RowCheck], as_of: datetime
) -> DataFrame:
    """Return one row per record and failed check, with ``check_id`` and the record's columns."""
    failed_check_ids = F.when(
        F.col("failed_checks") != "", F.split("failed_checks", ",")
    )
    checked_df = with_failed_checks(layer, checks, as_of)
    return checked_df.select(
        F.explode(failed_check_ids).alias("check_id"), *layer[checks[0].feed].columns
    )
