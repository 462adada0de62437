"""Version history of CRM customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cupel.operators.relational import drop_null_keys
from cupel.operators.versions import close_versions, get_latest_records
from cupel.plans.silver import (
    CUSTOMER_TIEBREAKERS,
    CleaningSpec,
    build_customer_transforms,
)
from cupel.schemas import CUSTOMERS


def build_customer_history(raw_customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of cleaned customer records, each valid from its create date to ``valid_until``.

    Silver keeps only the latest record. This also retains superseded versions, one per id and day.
    The open-ended version is the one in silver.
    """
    date_col = "cst_create_date"
    daily_latest = get_latest_records(
        drop_null_keys(raw_customers, ["cst_id"]),
        ["cst_id", date_col],
        date_col,
        CUSTOMER_TIEBREAKERS,
    )
    versions = close_versions(daily_latest, ["cst_id"], date_col, [], "valid_until")
    return CleaningSpec(CUSTOMERS, versions, build_customer_transforms()).result(
        "valid_until"
    )
