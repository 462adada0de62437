"""Silver layer: clean each bronze table independently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions import cleanse
from cupel.functions.rules import any_of
from cupel.operators.relational import drop_null_keys, add_load_timestamp
from cupel.operators.versions import close_versions, get_latest_records
from cupel.plans.audit import (
    OnError,
    StagedResult,
    LoadStep,
    get_last_batch,
    run_audited_load,
)
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Feed,
    Layer,
)
from cupel.sources.warehouse import Warehouse

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
GENDERS = {"M": "Male", "F": "Female"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"US": "United States", "USA": "United States", "DE": "Germany"}
# Prefix that the ERP adds to CRM customer keys.
ERP_ID_PREFIX = "NAS"

# The sources do not order records with the same date, so the other raw columns break ties.
CUSTOMER_TIEBREAKERS = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
PRODUCT_TIEBREAKERS = ("prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")

# Earliest plausible sale and birth dates. Cleaning keeps earlier dates; quality checks report them.
MIN_SALE_DATE = date(1900, 1, 1)
MIN_BIRTH_DATE = date(1924, 1, 1)


class ImpossibleDateError(ValueError):
    """Raised when a strict load finds an eight-digit date that is not a valid calendar date."""


@dataclass(frozen=True)
class CleaningSpec:
    """The raw rows to keep and the column transforms to apply when cleaning one feed.

    Each transform reads the raw row, never the output of another transform.
    """

    feed: Feed
    rows: DataFrame
    changes: Mapping[str, Column]

    def result(self, *passthrough_cols: str) -> DataFrame:
        """Return the cleaned rows, with any ``passthrough_cols`` from the input appended."""
        cleaned_cols = (
            self.changes[name].alias(name) if name in self.changes else name
            for name in self.feed.cleaned_types
        )
        return self.rows.select(*cleaned_cols, *passthrough_cols)


def build_customer_transforms() -> dict[str, Column]:
    """Build expressions that trim names and decode marital status and gender."""
    return {
        "cst_firstname": cleanse.trim_text(F.col("cst_firstname")),
        "cst_lastname": cleanse.trim_text(F.col("cst_lastname")),
        "cst_marital_status": cleanse.decode_or_default(
            F.col("cst_marital_status"), MARITAL_STATUSES
        ),
        "cst_gndr": cleanse.decode_or_default(F.col("cst_gndr"), GENDERS),
    }


def clean_customers(raw: DataFrame) -> CleaningSpec:
    """Deduplicate to the latest record per non-null customer id, trim names and decode codes."""
    latest_df = get_latest_records(
        drop_null_keys(raw, ["cst_id"]),
        ["cst_id"],
        "cst_create_date",
        CUSTOMER_TIEBREAKERS,
    )
    return CleaningSpec(CUSTOMERS, latest_df, build_customer_transforms())


def close_product_versions(raw: DataFrame) -> DataFrame:
    """Add ``valid_until`` to raw product versions, since the feed's end dates are unreliable.

    Versions are partitioned by the full raw key, so a product that changed category has one history per category.
    """
    return close_versions(
        raw, ["prd_key"], "prd_start_dt", PRODUCT_TIEBREAKERS, "valid_until"
    )


def build_product_transforms() -> dict[str, Column]:
    """Build expressions that split the key, default the cost, decode the line and set validity dates.

    The input must already have a ``valid_until`` column.
    """
    category_id, product_number = cleanse.split_composite_key(F.col("prd_key"))
    return {
        "cat_id": category_id,
        "prd_key": product_number,
        "prd_cost": cleanse.fill_default(F.col("prd_cost"), 0),
        "prd_line": cleanse.decode_or_default(F.col("prd_line"), PRODUCT_LINES),
        "prd_start_dt": cleanse.timestamp_to_date(F.col("prd_start_dt")),
        "prd_end_dt": F.col("valid_until"),
    }


def clean_products(raw: DataFrame) -> CleaningSpec:
    """Keep every product version and rebuild its validity dates."""
    return CleaningSpec(
        PRODUCTS, close_product_versions(raw), build_product_transforms()
    )


def clean_sales(raw: DataFrame) -> CleaningSpec:
    """Keep every order line, parse its dates and repair its amount and price."""
    measures = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    date_transforms = {
        name: cleanse.parse_int_date(F.col(name)) for name in SALES_DATE_COLUMNS
    }
    measure_transforms = {
        "sls_sales": cleanse.repair_amount(*measures),
        "sls_price": cleanse.repair_price(*measures),
    }
    return CleaningSpec(SALES, raw, date_transforms | measure_transforms)


def clean_demographics(raw: DataFrame, as_of: datetime) -> CleaningSpec:
    """Align ERP ids with the CRM key, set future birth dates to null and decode gender."""
    transforms = {
        "cid": cleanse.strip_prefix(F.col("cid"), ERP_ID_PREFIX),
        "bdate": cleanse.null_future_date(F.col("bdate"), as_of),
        "gen": cleanse.decode_or_passthrough(F.col("gen"), GENDERS),
    }
    return CleaningSpec(DEMOGRAPHICS, raw, transforms)


def clean_locations(raw: DataFrame) -> CleaningSpec:
    """Align ERP ids with the CRM key and standardize country names."""
    transforms = {
        "cid": cleanse.remove_chars(F.col("cid"), "-"),
        "cntry": cleanse.standardize_synonyms(F.col("cntry"), COUNTRIES),
    }
    return CleaningSpec(LOCATIONS, raw, transforms)


def clean_categories(raw: DataFrame) -> CleaningSpec:
    """Pass categories through unchanged, since they need no cleaning."""
    return CleaningSpec(CATEGORIES, raw, {})


def build_cleaning_spec(feed: Feed, raw: DataFrame, as_of: datetime) -> CleaningSpec:
    """Build the cleaning spec for the given feed."""
    cleaners = {
        CUSTOMERS: clean_customers,
        PRODUCTS: clean_products,
        SALES: clean_sales,
        DEMOGRAPHICS: partial(clean_demographics, as_of=as_of),
        LOCATIONS: clean_locations,
        CATEGORIES: clean_categories,
    }
    return cleaners[feed](raw)


def derive_silver(bronze: Layer, as_of: datetime) -> Layer:
    """Derive the silver tables from bronze as lazy DataFrames, without the load timestamp."""
    return Layer(lambda feed: build_cleaning_spec(feed, bronze[feed], as_of).result())


def read_silver(warehouse: Warehouse) -> Layer:
    """Read the stored silver tables, without the load timestamp."""
    return Layer(
        lambda feed: warehouse.require(feed.silver).drop(LOAD_TIMESTAMP_COLUMN)
    )


def load_silver(
    warehouse: Warehouse,
    bronze: Layer,
    as_of: datetime | None = None,
    *,
    strict: bool = False,
    resume: bool = False,
    on_error: OnError = "raise",
    feeds: Sequence[Feed] = FEEDS,
    label: str | None = None,
) -> DataFrame:
    """Overwrite the silver tables with cleaned bronze data and return each table's audit record.

    ``as_of`` is the load timestamp for all rows and defaults to now. With ``strict``, a sales date that
    is not a valid calendar date fails the load instead of becoming null. ``resume`` continues the last
    load with its original timestamp and skips completed tables. The audit batch id is the load
    timestamp, prefixed with ``label`` if given.
    """
    if resume and as_of is None and (last_batch := get_last_batch(warehouse, "silver")):
        label, _, timestamp = last_batch.rpartition(" ")
        as_of = datetime.fromisoformat(timestamp)
    as_of = as_of or datetime.now()

    def stage_feed(feed: Feed) -> StagedResult:
        if strict and feed is SALES:
            _validate_sales_dates(bronze[SALES])
        return StagedResult(
            warehouse.stage(feed.silver, build_silver_table(feed, bronze[feed], as_of)),
            bronze[feed].count(),
        )

    warehouse.create(
        *(feed.silver for feed in feeds if not warehouse.holds(feed.silver))
    )
    steps = [LoadStep(feed.silver, partial(stage_feed, feed)) for feed in feeds]
    return run_audited_load(
        warehouse,
        "silver",
        " ".join(filter(None, [label, as_of.isoformat()])),
        steps,
        on_error,
        resume,
    )


def build_silver_table(feed: Feed, raw: DataFrame, as_of: datetime) -> DataFrame:
    """Clean a feed's raw rows and add the load timestamp."""
    return add_load_timestamp(
        build_cleaning_spec(feed, raw, as_of).result(), as_of, LOAD_TIMESTAMP_COLUMN
    )


def _validate_sales_dates(sales_df: DataFrame) -> None:
    has_invalid_date = any_of(
        cleanse.is_invalid_calendar_date(F.col(name)) for name in SALES_DATE_COLUMNS
    )
    if (
        invalid_row := sales_df.select("sls_ord_num", *SALES_DATE_COLUMNS)
        .filter(has_invalid_date)
        .first()
    ):
        raise ImpossibleDateError(
            f"An order line has a date that does not exist: {invalid_row.asDict()}"
        )
