"""Entry points for running the identity resolution jobs on a directory of extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.identity import history, links, resolution, survivorship
from cupel.plans.queries import silver_layer
from cupel.schemas import CUSTOMERS
from cupel.sources.extracts import TODAY, read_extracts


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that share business keys, directly or transitively."""
    return links.build_identity_clusters(read_extracts(spark, data_dir)[CUSTOMERS])


def customer_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicates: pairs of customer ids with the same birth date and a similar name."""
    return links.find_duplicate_candidates(silver_layer(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer record with its validity period."""
    return history.build_customer_history(read_extracts(spark, data_dir)[CUSTOMERS])


def customer_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a customer dimension with one row per customer, resolving duplicate ERP records by majority vote."""
    return survivorship.apply_customer_survivorship(silver_layer(spark, data_dir))


def customer_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per person by merging the CRM and ERP records matched by a trained model."""
    return resolution.resolve_customers(read_extracts(spark, data_dir), TODAY).masters
