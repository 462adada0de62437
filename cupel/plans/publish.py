"""Write the gold star schema and publish it under stable view names for reporting tools.

Surrogate keys change between runs, so a fact table is only valid with the dimensions from the same
run. Runs therefore alternate between two slots (blue-green deployment). The three public views all
read from one switch view, which a single statement repoints to the new slot once it is fully written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.ordering import (
    add_surrogate_key_from_sizes,
    compute_range_boundaries,
    range_partition_id,
    add_surrogate_key,
)
from cupel.plans import gold
from cupel.plans.audit import LoadStep, run_audited_load, utc_now
from cupel.plans.gold import Star
from cupel.schemas import SALES, Layer, Table
from cupel.session import run_concurrently, get_shuffle_partitions, started
from cupel.sources.scratch import materialize
from cupel.sources.warehouse import Warehouse

_RELATIONS = {
    "dim_customers": gold.CUSTOMER_COLUMNS,
    "dim_products": gold.PRODUCT_COLUMNS,
    "fact_sales": gold.FACT_COLUMNS,
}
_SLOTS = {
    slot: {
        relation: Table(f"gold_store.{relation}_{slot}", columns)
        for relation, columns in _RELATIONS.items()
    }
    for slot in ("a", "b")
}
_ACTIVE_SLOT_KEY = "gold:slot"
_SWITCH_VIEW = "gold_store.live"

GOLD_TABLES = tuple(table for tables in _SLOTS.values() for table in tables.values())

EXPORTED_CUSTOMERS = Table("gold_export.dim_customers", gold.CUSTOMER_COLUMNS)
EXPORTED_PRODUCTS = Table("gold_export.dim_products", gold.PRODUCT_COLUMNS)
EXPORTED_FACT = Table(
    "gold_export.fact_sales",
    {"sales_key": "bigint", **gold.FACT_COLUMNS, "order_year": "int"},
    partition_by="order_year",
)
_EXPORT_ORDER = (
    "order_date",
    *(name for name in gold.FACT_COLUMNS if name != "order_date"),
)


def publish_gold(warehouse: Warehouse, silver: Layer) -> DataFrame:
    """Build and write the star schema, repoint the ``gold`` views and return the audit record for each table."""
    if is_published(warehouse):
        # A crash may have left the views pointing to the slot that is about to be overwritten.
        _restore_views(warehouse)
    target_slot = "b" if warehouse.mark(_ACTIVE_SLOT_KEY) == "a" else "a"

    dimension_builders = [
        lambda: gold.dim_customers(silver),
        lambda: gold.dim_products(silver),
    ]
    with started(warehouse.spark, dimension_builders) as (
        customers_future,
        products_future,
    ):
        order_lines = gold.build_order_lines(silver[SALES])
        table_builders = {
            "dim_customers": customers_future.result,
            "dim_products": products_future.result,
            "fact_sales": lambda: Star(
                customers_future.result(), products_future.result(), order_lines
            ).facts(),
        }
        steps = [
            LoadStep.writing(warehouse, _SLOTS[target_slot][relation], builder)
            for relation, builder in table_builders.items()
        ]
        audit_df = run_audited_load(warehouse, "gold", utc_now().isoformat(), steps)
    warehouse.commit(marks={_ACTIVE_SLOT_KEY: target_slot})
    _define_views(warehouse, target_slot)
    return audit_df


def is_published(warehouse: Warehouse) -> bool:
    """Return whether the gold layer has been published at least once."""
    return warehouse.mark(_ACTIVE_SLOT_KEY) is not None


def read_gold(warehouse: Warehouse) -> Star:
    """Read the published gold views, restoring them if missing, as in a new session without a metastore."""
    if not is_published(warehouse):
        raise LookupError(
            f"No gold layer has been published in {warehouse.root.location}"
        )
    views = [f"gold.{relation}" for relation in _RELATIONS]
    if not all(map(warehouse.catalog.lists, views)):
        _restore_views(warehouse)
    return Star(
        *(warehouse.spark.table(warehouse.catalog.name(view)) for view in views)
    )


def _restore_views(warehouse: Warehouse) -> None:
    active_slot = warehouse.mark(_ACTIVE_SLOT_KEY)
    warehouse.create(*_SLOTS[active_slot].values())
    _define_views(warehouse, active_slot)


def _define_views(warehouse: Warehouse, slot: str) -> None:
    catalog = warehouse.catalog
    null_exprs = {
        name: f"CAST(NULL AS {data_type}) {name}"
        for columns in _RELATIONS.values()
        for name, data_type in columns.items()
    }
    branches = []
    for relation, table in _SLOTS[slot].items():
        select_exprs = (
            name if name in table.columns else null_expr
            for name, null_expr in null_exprs.items()
        )
        branches.append(
            f"SELECT '{relation}' relation, {', '.join(select_exprs)} FROM {catalog.name(table.name)}"
        )
    catalog.define_view(_SWITCH_VIEW, " UNION ALL ".join(branches))
    # Filtering on a constant lets the optimizer prune the other union branches, so the switch view adds no scans.
    for relation, columns in _RELATIONS.items():
        query = f"SELECT {', '.join(columns)} FROM {catalog.name(_SWITCH_VIEW)} WHERE relation = '{relation}'"
        catalog.define_view(f"gold.{relation}", query)


def export_star(warehouse: Warehouse, star: Star) -> None:
    """Overwrite the export for frequent reporting: both dimensions and a keyed fact table partitioned by year."""
    changes = run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage(EXPORTED_CUSTOMERS, star.customers),
        lambda: warehouse.stage(EXPORTED_PRODUCTS, star.products),
        # Key assignment sorts rows by date, so each task writes to few year partitions without another shuffle.
        lambda: warehouse.stage(
            EXPORTED_FACT,
            _build_fact_with_sales_key(star).withColumn(
                "order_year", F.year("order_date")
            ),
        ),
    )
    warehouse.commit(*changes)


def _build_fact_with_sales_key(star: Star) -> DataFrame:
    """Build the fact table with a ``sales_key`` that is assigned as part of the final write.

    Rows are range-partitioned by order date and order number, which the order lines already contain.
    Partition sizes therefore come from a count over a few columns, and the dimensions are joined only once.
    """
    date_key = F.coalesce(F.col("order_date").cast("string"), F.lit("0000-00-00"))
    range_key = F.concat_ws("", date_key, "order_number")
    boundaries = compute_range_boundaries(
        star.sales, range_key, get_shuffle_partitions(star.sales.sparkSession)
    )
    if len(set(boundaries)) < len(boundaries):
        # Skew: one date and order number exceeds a partition, and splitting it requires the materialized fact table.
        return add_surrogate_key(star.facts(), _EXPORT_ORDER, "sales_key")

    customer_duplicates, product_duplicates = star.repeats()
    marked_sales = product_duplicates.marked(customer_duplicates.marked(star.sales))
    partition_id = range_partition_id(range_key, boundaries)
    line_counts = materialize(
        marked_sales.groupBy(
            partition_id.alias("slice"),
            customer_duplicates.marker,
            product_duplicates.marker,
        ).count()
    )
    fact_counts = product_duplicates.multiplied(
        customer_duplicates.multiplied(line_counts, ["count"]), ["count"]
    )
    counts_by_partition = dict(fact_counts.groupBy("slice").sum("count").collect())
    partition_sizes = [
        counts_by_partition.get(index, 0) for index in range(len(boundaries) + 1)
    ]
    return add_surrogate_key_from_sizes(
        star.facts(), _EXPORT_ORDER, "sales_key", partition_id, partition_sizes
    )
