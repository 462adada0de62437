"""Quality gate that quarantines invalid order lines before they reach reporting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from cupel.quality.checks import get_checks
from cupel.quality.kinds import RowCheck, with_failed_checks
from cupel.schemas import SALES, Layer, Table
from cupel.sources.warehouse import Warehouse

VALID_SALES = Table("silver.sound_sales", SALES.cleaned_types)
QUARANTINED_SALES = Table(
    "quarantine.sales", {**SALES.cleaned_types, "failed_checks": "string"}
)


def validate_and_quarantine_sales(
    warehouse: Warehouse, silver: Layer, as_of: datetime
) -> None:
    """Run the row-level checks on silver sales and split them into valid and quarantined rows in one pass.

    Both tables are replaced in the same commit, so each order line is always in exactly one of them.
    """
    checked_df = with_failed_checks(silver, get_checks(RowCheck, SALES), as_of)
    target_table = F.when(F.col("failed_checks") == "", VALID_SALES.name).otherwise(
        QUARANTINED_SALES.name
    )
    warehouse.commit(
        *warehouse.stage_routed(
            checked_df, target_table, [VALID_SALES, QUARANTINED_SALES]
        )
    )
