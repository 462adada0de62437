"""Gold star schema: the customer dimension, product dimension and sales fact table.

The sources do not enforce unique keys, and gold does not deduplicate them: a customer with two ERP
records has two dimension rows, so each of their order lines fans out to two fact rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.cleanse import prefer_source
from cupel.operators.fanout import DuplicateKeys
from cupel.operators.joins import join_lookups, join_lookups_partial_broadcast
from cupel.operators.ordering import add_surrogate_key
from cupel.operators.relational import select_and_rename
from cupel.operators.versions import current_versions
from cupel.plans.silver import MIN_SALE_DATE
from cupel.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    Layer,
)
from cupel.session import run_concurrently
from cupel.sources.scratch import materialize

CUSTOMER_COLUMNS = {
    "customer_key": "bigint",
    "customer_id": "bigint",
    "customer_number": "string",
    "first_name": "string",
    "last_name": "string",
    "country": "string",
    "marital_status": "string",
    "gender": "string",
    "birthdate": "date",
    "create_date": "date",
}
PRODUCT_COLUMNS = {
    "product_key": "bigint",
    "product_id": "bigint",
    "product_number": "string",
    "product_name": "string",
    "category_id": "string",
    "category": "string",
    "subcategory": "string",
    "maintenance": "string",
    "cost": "int",
    "product_line": "string",
    "start_date": "date",
}
FACT_COLUMNS = {
    "order_number": "string",
    "product_key": "bigint",
    "customer_key": "bigint",
    "order_date": "date",
    "shipping_date": "date",
    "due_date": "date",
    "sales_amount": "bigint",
    "quantity": "int",
    "price": "bigint",
}

# Map silver column names to their business names in gold.
CUSTOMER_RENAMES = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "cst_gndr": "gender",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
PRODUCT_RENAMES = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
SALES_RENAMES = {
    "sls_ord_num": "order_number",
    "sls_prd_key": "product_number",
    "sls_cust_id": "customer_id",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

# Sort orders for assigning surrogate keys. Only identical rows can tie.
_CUSTOMER_ORDER = ("customer_id", "country", "gender", "birthdate")
_PRODUCT_ORDER = (
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
)


def customer_rows(silver: Layer) -> DataFrame:
    """Join CRM customers to ERP demographics and countries. The CRM gender takes precedence when known."""
    lookups = [
        (silver[feed].withColumnRenamed("cid", "cst_key"), "cst_key")
        for feed in (DEMOGRAPHICS, LOCATIONS)
    ]
    customers = join_lookups(silver[CUSTOMERS], lookups)
    resolved_df = customers.withColumn(
        "cst_gndr", prefer_source(F.col("cst_gndr"), F.col("gen"))
    )
    return select_and_rename(resolved_df, CUSTOMER_RENAMES)


def product_rows(silver: Layer) -> DataFrame:
    """Join the current product versions to their categories."""
    categories = silver[CATEGORIES].withColumn("cat_id", F.col("id"))
    products = join_lookups(
        current_versions(silver[PRODUCTS], "prd_end_dt"), [(categories, "cat_id")]
    )
    return select_and_rename(products, PRODUCT_RENAMES)


def dim_customers(silver: Layer) -> DataFrame:
    """Build the customer dimension, with surrogate keys from 1 ordered by customer id."""
    return add_surrogate_key(customer_rows(silver), _CUSTOMER_ORDER, "customer_key")


def dim_products(silver: Layer) -> DataFrame:
    """Build the product dimension, with surrogate keys from 1 ordered by start date and product number."""
    return add_surrogate_key(product_rows(silver), _PRODUCT_ORDER, "product_key")


def build_order_lines(sales: DataFrame) -> DataFrame:
    """Rename silver sales columns to their business names, keeping the natural keys."""
    return select_and_rename(sales, SALES_RENAMES)


def filter_by_order_date(df: DataFrame, end_date: date) -> DataFrame:
    """Keep order lines or fact rows with an order date from ``MIN_SALE_DATE`` to ``end_date``, inclusive."""
    return df.filter(F.col("order_date").between(MIN_SALE_DATE, end_date))


@dataclass(frozen=True)
class Star:
    """The customer and product dimensions and the sales that reference them.

    ``sales`` is either a stored fact table with surrogate keys or the output of :func:`build_order_lines`
    with natural keys. In both cases :meth:`facts` needs at most one join per dimension.
    """

    customers: DataFrame
    products: DataFrame
    sales: DataFrame

    @property
    def links(self) -> tuple[str, str]:
        """The join keys from sales to the customer and product dimensions."""
        has_natural_keys = "customer_id" in self.sales.columns
        return (
            ("customer_id", "product_number")
            if has_natural_keys
            else ("customer_key", "product_key")
        )

    def repeats(self) -> list[DuplicateKeys]:
        """Find the duplicate customer and product join keys that fan order lines out to multiple fact rows."""
        dimension_key_pairs = zip((self.customers, self.products), self.links)
        return run_concurrently(
            self.sales.sparkSession,
            *(partial(DuplicateKeys.of, *pair) for pair in dimension_key_pairs),
        )

    def facts(self, *columns: str) -> DataFrame:
        """Return the requested fact or dimension columns at fact grain. Defaults to the fact table's columns."""
        columns = columns or tuple(FACT_COLUMNS)
        sales = self.sales.select(
            [name for name in self.sales.columns if name in (*columns, *self.links)]
        )
        lookups = []
        for dimension, natural_key, surrogate_key in (
            (self.customers, "customer_id", "customer_key"),
            (self.products, "product_number", "product_key"),
        ):
            requested_columns = [name for name in dimension.columns if name in columns]
            if natural_key in self.sales.columns:
                # Join even if no dimension columns are requested, because duplicate keys change the row count.
                join_key = f"line_{natural_key}"
                sales = sales.withColumnRenamed(natural_key, join_key)
                lookups.append(
                    (
                        dimension.selectExpr(
                            f"{natural_key} AS {join_key}", *requested_columns
                        ),
                        join_key,
                    )
                )
            elif attributes := [
                name for name in requested_columns if name != surrogate_key
            ]:
                lookups.append(
                    (dimension.select(surrogate_key, *attributes), surrogate_key)
                )
        return join_lookups_partial_broadcast(sales, lookups).select(*columns)


def build_star(silver: Layer, numbered: bool = True) -> Star:
    """Compute both dimensions and leave the fact table lazily evaluated.

    Reports that do not need surrogate keys can pass ``numbered=False`` to avoid sorting the dimensions.
    """
    customers, products, sales = run_concurrently(
        silver[CATEGORIES].sparkSession,
        lambda: (
            dim_customers(silver) if numbered else materialize(customer_rows(silver))
        ),
        lambda: dim_products(silver) if numbered else materialize(product_rows(silver)),
        lambda: build_order_lines(silver[SALES]),
    )
    return Star(customers, products, sales)
