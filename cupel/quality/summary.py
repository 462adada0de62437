"""Silver layer summaries: table row counts and critical issue counts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.measures import total
from cupel.operators.joins import count_orphan_keys
from cupel.operators.relational import union_all
from cupel.quality.checks import CHECKS, find_missing_categories
from cupel.schemas import FEEDS, Feed, Layer, Table

QUALITY_SUMMARY = Table(
    "quality.summary", {"quality_check": "string", "issue_count": "bigint"}
)

# Summary labels mapped to their check IDs.
_DUPLICATE_KEY_CHECKS = {
    "Duplicate Customer IDs": "1.1",
    "Duplicate Product IDs": "2.1",
}
_ORPHAN_CHECKS = {
    "Orphan Sales Product Keys": "3.1",
    "Orphan Sales Customer IDs": "3.2",
}
_ROW_RULE_CHECKS = {
    "Invalid Sales Amounts": "3.6",
    "Invalid Sales Quantities": "3.7",
    "Invalid Sales Prices": "3.8",
    "Future Birth Dates": "4.3",
    "Invalid CRM Gender Values": "1.8",
    "Invalid CRM Marital Status Values": "1.6",
}
_MISSING_CATEGORIES_LABEL = "Missing Product Categories"


def summarize_row_counts(silver: Layer, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the ``row_count`` of each silver table."""
    return union_all(
        silver[feed].select(
            F.lit(feed.silver.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for feed in feeds
    )


def build_quality_summary(silver: Layer, as_of: datetime) -> DataFrame:
    """Return the ``issue_count`` for each of the eleven critical rules, including zero counts.

    Row-level rules on the same table share one scan. Orphan checks aggregate by key before joining
    to the parent table, which avoids shuffling order lines.
    """
    issue_counts = []
    for label, check_id in _DUPLICATE_KEY_CHECKS.items():
        issue_counts.append(
            _count_issues(label, CHECKS[check_id].findings(silver, as_of), F.count("*"))
        )
    for label, check_id in _ORPHAN_CHECKS.items():
        check = CHECKS[check_id]
        orphan_keys = count_orphan_keys(
            silver[check.feed], check.key, silver[check.parent], check.parent_key
        )
        issue_counts.append(_count_issues(label, orphan_keys, total("row_count")))
    for feed in FEEDS:
        rules = {
            label: CHECKS[check_id]
            for label, check_id in _ROW_RULE_CHECKS.items()
            if CHECKS[check_id].feed is feed
        }
        if rules:
            count_exprs = (
                F.count_if(rule.violated(as_of.date())).alias(label)
                for label, rule in rules.items()
            )
            issue_counts.append(
                silver[feed]
                .agg(*count_exprs)
                .unpivot([], None, *QUALITY_SUMMARY.columns)
            )
    issue_counts.append(
        _count_issues(
            _MISSING_CATEGORIES_LABEL,
            find_missing_categories(silver),
            total("row_count"),
        )
    )
    return union_all(issue_counts)


def _count_issues(label: str, issues: DataFrame, count_expr: Column) -> DataFrame:
    return issues.select(
        F.lit(label).alias("quality_check"), count_expr.alias("issue_count")
    )
