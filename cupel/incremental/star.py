"""A stored star schema that is updated incrementally from CRM extracts, with stable surrogate keys.

Only the dimension rows of the extract's customers and products are recomputed. They reuse the
surrogate keys of the rows they replace, so fact rows change only for restated orders and where a
customer or product gains or loses dimension rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.incremental import layer, products
from cupel.incremental.keyed import KeyedTable
from cupel.operators.joins import join_lookups_partial_broadcast
from cupel.operators.ordering import add_group_row_number, add_surrogate_key
from cupel.operators.relational import union_all
from cupel.operators.sieve import add_candidate_key
from cupel.operators.skew import skew_join, fits_broadcast
from cupel.plans import gold
from cupel.plans.silver import build_product_transforms
from cupel.schemas import CUSTOMERS, PRODUCTS, SALES, Feed, Layer, Table
from cupel.session import run_concurrently
from cupel.sources.scratch import materialize, materialize_with_metric
from cupel.sources.warehouse import StagedChange, Warehouse

# Fact rows are upserted by `line`, a non-null hash of their order, customer and product.
FACT = KeyedTable(
    "gold_store.kept_fact_sales",
    {
        **gold.FACT_COLUMNS,
        "customer_id": "bigint",
        "product_number": "string",
        "line": "binary",
    },
    "line",
)
# Customers, products and orders that may have changed in silver and are not yet updated in the star schema. Each is
# identified by its `unit`, a hash of its natural key. Keys whose hashes collide are simply recomputed together.
PENDING = Table(
    "gold_store.pending_units",
    {"natural_key": "string", "unit": "bigint"},
    incremental=True,
)

_LINE_KEYS = ("order_number", "customer_id", "product_number")


@dataclass(frozen=True)
class _DimensionUpdate:
    """A staged dimension change, its resulting ``rows``, the units whose surrogate keys changed, and the last assigned key."""

    change: StagedChange
    rows: DataFrame
    rekeyed: DataFrame
    marks: Mapping[str, int]


class _Dimension:
    def __init__(
        self,
        name: str,
        columns: Mapping[str, str],
        natural_key: str,
        source: tuple[Feed, str],
        build_rows: Callable,
    ) -> None:
        self.table = KeyedTable(
            f"gold_store.kept_{name}", {**columns, "unit": "bigint"}, "unit"
        )
        self.natural, (self.surrogate, *self.attributes) = natural_key, columns
        self._source = source
        self._derive = build_rows
        self.last_key_mark = f"kept_{name}:last_key"

    def with_unit(self, df: DataFrame) -> DataFrame:
        return df.withColumn("unit", F.xxhash64(self.natural))

    def stage(
        self, warehouse: Warehouse, silver: Layer, units: DataFrame
    ) -> _DimensionUpdate:
        """Recompute and stage the rows for ``units``. A natural key's n-th row reuses its previous n-th row's surrogate key."""
        feed, source_key = self._source
        affected_rows = skew_join(
            silver[feed].withColumn("unit", F.xxhash64(source_key)),
            units,
            "unit",
            "left_semi",
        )
        stored = self.table.read(warehouse)
        before, recomputed = run_concurrently(
            warehouse.spark,
            lambda: self._ranked(
                skew_join(stored, units, "unit", "left_semi"), self.surrogate
            ),
            lambda: self._ranked(
                self.with_unit(
                    self._derive(silver.replacing({feed: materialize(affected_rows)}))
                )
            ),
        )
        joined = recomputed.join(
            before.select("owner", "rank", self.surrogate), ["owner", "rank"], "left"
        )
        last_key = warehouse.mark(self.last_key_mark)
        has_key = F.isnotnull(self.surrogate)
        unmatched = joined.filter(~has_key).drop(self.surrogate)
        new_rows = add_surrogate_key(
            unmatched, [self.natural, "rank"], self.surrogate, first=last_key + 1
        )
        after, max_key = materialize_with_metric(
            joined.filter(has_key).unionByName(new_rows), F.max(self.surrogate)
        )

        key_counts = union_all([before, after]).groupBy("unit", self.surrogate).count()
        return _DimensionUpdate(
            self.table.stage_difference(warehouse, before, after),
            skew_join(stored, units, "unit", "left_anti").unionByName(
                after.select(stored.columns)
            ),
            materialize(key_counts.filter("count = 1").select("unit").distinct()),
            {self.last_key_mark: max(last_key, max_key or 0)},
        )

    def _ranked(self, df: DataFrame, *tiebreakers: str) -> DataFrame:
        with_group_key = df.withColumn("owner", F.to_json(F.array(self.natural)))
        return add_group_row_number(
            with_group_key, "owner", [*self.attributes, *tiebreakers], "rank"
        )


_CUSTOMERS = _Dimension(
    "customers",
    gold.CUSTOMER_COLUMNS,
    "customer_id",
    (CUSTOMERS, "cst_id"),
    gold.customer_rows,
)
_PRODUCTS = _Dimension(
    "products",
    gold.PRODUCT_COLUMNS,
    "product_number",
    (PRODUCTS, "prd_key"),
    gold.product_rows,
)
TABLES = (_CUSTOMERS.table, _PRODUCTS.table, FACT)


def has_incremental_star(warehouse: Warehouse) -> bool:
    """Return whether the warehouse has an incrementally maintained star schema."""
    return warehouse.holds(FACT.base)


def store_star(warehouse: Warehouse) -> None:
    """Rebuild the star schema from the merged silver tables, assigning new surrogate keys."""
    star = gold.build_star(layer.read_merged_silver(warehouse))
    customer_changes, product_changes, fact_changes = run_concurrently(
        warehouse.spark,
        lambda: _CUSTOMERS.table.stage_all(
            warehouse, _CUSTOMERS.with_unit(star.customers)
        ),
        lambda: _PRODUCTS.table.stage_all(
            warehouse, _PRODUCTS.with_unit(star.products)
        ),
        lambda: FACT.stage_all(warehouse, _build_fact_rows(star)),
    )
    properties = {
        _CUSTOMERS.last_key_mark: customer_changes[0].rows,
        _PRODUCTS.last_key_mark: product_changes[0].rows,
    }
    warehouse.commit(
        *customer_changes,
        *product_changes,
        *fact_changes,
        StagedChange(PENDING, (), 0),
        marks=properties,
    )


def read_star(warehouse: Warehouse) -> gold.Star:
    """Read the fact table and both dimensions from the same commit."""
    customers, products, facts = warehouse.at_one_commit(
        lambda: [table.read(warehouse) for table in TABLES]
    )
    return gold.Star(
        customers.drop("unit"), products.drop("unit"), facts.select(*gold.FACT_COLUMNS)
    )


def apply_increment(warehouse: Warehouse, extract: Layer, origin: str) -> None:
    """Merge a raw incremental CRM extract into silver, then update the stored star schema in a single commit.

    The affected units are persisted first, so after a failure the next increment finishes the work.
    """
    if not has_incremental_star(warehouse):
        raise LookupError(
            f"No star has been stored for increments in {warehouse.root.location}"
        )
    warehouse.commit(
        warehouse.stage(PENDING, _get_affected_units(warehouse, extract)).appended()
    )
    layer.apply_crm_extract(warehouse, extract, origin)

    silver = layer.read_merged_silver(warehouse)
    pending = warehouse.read(PENDING)
    units = {
        key: pending.filter(F.col("natural_key") == key).select("unit").distinct()
        for key in _LINE_KEYS
    }
    customer_update, product_update = run_concurrently(
        warehouse.spark,
        lambda: _CUSTOMERS.stage(warehouse, silver, units["customer_id"]),
        lambda: _PRODUCTS.stage(warehouse, silver, units["product_number"]),
    )
    units |= {
        "customer_id": customer_update.rekeyed,
        "product_number": product_update.rekeyed,
    }
    lines = materialize(_filter_by_units(gold.build_order_lines(silver[SALES]), units))
    after = materialize(
        _build_fact_rows(gold.Star(customer_update.rows, product_update.rows, lines))
    )
    fact_change = FACT.stage_difference(
        warehouse, _filter_by_units(FACT.read(warehouse), units), after
    )
    properties = {**customer_update.marks, **product_update.marks}
    warehouse.commit(
        customer_update.change,
        product_update.change,
        fact_change,
        StagedChange(PENDING, (), 0),
        marks=properties,
    )
    for table in TABLES:
        table.tidy(warehouse)


def _get_affected_units(warehouse: Warehouse, extract: Layer) -> DataFrame:
    """Return the units in the extract, plus those of the products that its corrected versions previously belonged to."""
    incoming_ids = extract[PRODUCTS].select("prd_id").distinct()
    superseded = skew_join(
        products.read_product_history(warehouse), incoming_ids, "prd_id", "left_semi"
    )
    sources = [
        ("customer_id", extract[CUSTOMERS], F.col("cst_id")),
        ("product_number", extract[PRODUCTS], build_product_transforms()["prd_key"]),
        ("product_number", superseded, F.col("prd_key")),
        (
            "order_number",
            extract[SALES].filter("sls_ord_num IS NOT NULL"),
            F.col("sls_ord_num"),
        ),
    ]
    units = (
        df.select(F.lit(name), F.xxhash64(key)).toDF(*PENDING.columns)
        for name, df, key in sources
    )
    return union_all(units).distinct()


def _filter_by_units(df: DataFrame, units: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows where the hash of at least one natural key is in that key's ``units``, in a single scan."""
    if not all(map(fits_broadcast, units.values())):
        df = materialize(_prefilter_by_units(df, units))
    flagged = df
    for key, key_hashes in units.items():
        hashed = flagged.withColumn(f"_{key}", F.xxhash64(key))
        flags = key_hashes.toDF(f"_{key}").withColumn(f"_has_{key}", F.lit(True))
        left_keys = df.select(F.xxhash64(key).alias(f"_{key}"))
        flagged = skew_join(
            hashed,
            flags,
            f"_{key}",
            "left",
            left_keys=left_keys,
            right_may_be_hot=False,
        )
    return flagged.filter(F.coalesce(*(f"_has_{key}" for key in units))).select(
        df.columns
    )


def _prefilter_by_units(df: DataFrame, units: Mapping[str, DataFrame]) -> DataFrame:
    """Prefilter rows for :func:`_filter_by_units` without shuffling them. The result may include false positives."""
    flagged = df
    for key, key_hashes in units.items():
        flagged = add_candidate_key(
            flagged.withColumn("unit", F.xxhash64(key)), key_hashes, "unit", f"_{key}"
        )
    return flagged.filter(F.coalesce(*(f"_{key}" for key in units)).isNotNull()).select(
        df.columns
    )


def _build_fact_rows(star: gold.Star) -> DataFrame:
    """Build fact rows from order lines, keeping the natural keys so that later increments can match them."""
    lookups = [
        (star.customers.select("customer_id", "customer_key"), "customer_id"),
        (star.products.select("product_number", "product_key"), "product_number"),
    ]
    return join_lookups_partial_broadcast(star.sales, lookups).withColumn(
        "line", F.unhex(F.sha1(F.to_json(F.struct(*_LINE_KEYS))))
    )
