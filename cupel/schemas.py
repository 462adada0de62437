"""Schema definitions for the six source feeds and their bronze and silver tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame

LOAD_TIMESTAMP_COLUMN = "dwh_create_date"

_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its ``namespace.name`` and ordered columns with their SQL types.

    An ``incremental`` table supports appends and partition overwrites. All other tables
    only support a full refresh.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: str | None = None
    incremental: bool = False

    @property
    def types(self) -> dict[str, str]:
        """The DataFrame column types, with ``varchar(n)`` mapped to ``string``."""
        return {
            name: _VARCHAR_PATTERN.sub("string", data_type)
            for name, data_type in self.columns.items()
        }

    @property
    def schema(self) -> str:
        """The DataFrame schema as a DDL string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each ``varchar(n)`` column, in characters."""
        matches = {
            name: _VARCHAR_PATTERN.fullmatch(data_type)
            for name, data_type in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}


@dataclass(frozen=True, eq=False)
class Feed:
    """A CSV feed: its name, its relative path within a delivery, and its bronze and silver target tables."""

    name: str
    location: str
    bronze: Table = field(repr=False)
    silver: Table = field(repr=False)

    @property
    def cleaned_types(self) -> dict[str, str]:
        """The silver column types, excluding the load timestamp."""
        return {
            name: data_type
            for name, data_type in self.silver.types.items()
            if name != LOAD_TIMESTAMP_COLUMN
        }


def _build_feed(
    name: str,
    location: str,
    raw: Mapping[str, str],
    cleaned: Mapping[str, str] | None = None,
) -> Feed:
    bronze = Table(f"bronze.{name}", raw)
    silver = Table(
        f"silver.{name}",
        {**(cleaned or bronze.types), LOAD_TIMESTAMP_COLUMN: "timestamp_ntz"},
    )
    return Feed(name, location, bronze, silver)


# The file paths, column order and varchar lengths below match the CRM and ERP exports.
CUSTOMERS = _build_feed(
    "crm_cust_info",
    "source_crm/cust_info",
    raw={
        "cst_id": "bigint",
        "cst_key": "varchar(50)",
        "cst_firstname": "varchar(50)",
        "cst_lastname": "varchar(50)",
        "cst_marital_status": "varchar(50)",
        "cst_gndr": "varchar(50)",
        "cst_create_date": "date",
    },
)

PRODUCTS = _build_feed(
    "crm_prd_info",
    "source_crm/prd_info",
    raw={
        "prd_id": "bigint",
        "prd_key": "varchar(50)",
        "prd_nm": "varchar(50)",
        "prd_cost": "int",
        "prd_line": "varchar(50)",
        "prd_start_dt": "timestamp_ntz",
        "prd_end_dt": "timestamp_ntz",
    },
    cleaned={
        "prd_id": "bigint",
        "cat_id": "string",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "date",
        "prd_end_dt": "date",
    },
)

SALES = _build_feed(
    "crm_sales_details",
    "source_crm/sales_details",
    raw={
        "sls_ord_num": "varchar(50)",
        "sls_prd_key": "varchar(50)",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
    cleaned={
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "date",
        "sls_ship_dt": "date",
        "sls_due_dt": "date",
        "sls_sales": "bigint",
        "sls_quantity": "int",
        "sls_price": "bigint",
    },
)

DEMOGRAPHICS = _build_feed(
    "erp_cust_az12",
    "source_erp/CUST_AZ12",
    raw={"cid": "varchar(50)", "bdate": "date", "gen": "varchar(50)"},
)

LOCATIONS = _build_feed(
    "erp_loc_a101",
    "source_erp/LOC_A101",
    raw={"cid": "varchar(50)", "cntry": "varchar(50)"},
)

CATEGORIES = _build_feed(
    "erp_px_cat_g1v2",
    "source_erp/PX_CAT_G1V2",
    raw={
        "id": "varchar(50)",
        "cat": "varchar(50)",
        "subcat": "varchar(50)",
        "maintenance": "varchar(10)",
    },
)

# In load order.
FEEDS = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

# An archive of delivered CSV files, one row per line. Line 1 of each file is its header.
FEED_LINES = Table(
    "archive.feed_lines",
    {
        "file_path": "string",
        "line_no": "bigint",
        "delivery_date": "date",
        "feed": "string",
        "line_text": "string",
    },
)


class Layer:
    """The six tables of the bronze or silver layer, keyed by feed and loaded lazily."""

    def __init__(self, table_loader: Callable[[Feed], DataFrame]):
        self._open_table = cache(table_loader)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._open_table(feed)

    def replacing(self, overrides: Mapping[Feed, DataFrame]) -> Layer:
        """Return a copy of this layer with the given tables overridden."""
        return Layer(lambda feed: overrides[feed] if feed in overrides else self[feed])
