"""Group CRM and ERP records into the profiles that entity resolution compares.

A profile is a deterministic group of records: CRM records with the same id, or ERP records with the
same normalized key. A record without an id or key forms its own profile.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.cleanse import UNKNOWN, decode_or_default, standardize_synonyms
from cupel.identity.survivorship import resolve_by_majority
from cupel.operators.ordering import add_surrogate_key
from cupel.operators.relational import union_all
from cupel.operators.skew import skew_join
from cupel.plans.silver import (
    COUNTRIES,
    MIN_BIRTH_DATE,
    ERP_ID_PREFIX,
    GENDERS,
    CleaningSpec,
    build_customer_transforms,
)
from cupel.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, Layer
from cupel.sources.scratch import materialize

CRM_FIELDS = ("key", "first_name", "last_name", "gender", "marital_status")
ERP_FIELDS = ("birthdate", "erp_gender", "country")


def normalize_key(key: Column) -> Column:
    """Uppercase a business key and strip separators, padding and ERP prefixes. Return null if the result is empty."""
    normalized = F.regexp_replace(
        F.upper(F.regexp_replace(key, r"[^\p{L}\p{N}]", "")),
        f"^(?:{ERP_ID_PREFIX})+",
        "",
    )
    return F.nullif(normalized, F.lit(""))


def is_crm() -> Column:
    """Check whether a record comes from the CRM."""
    return F.col("source") == CUSTOMERS.name


def build_source_records(bronze: Layer, today: date) -> DataFrame:
    """Clean and union all raw customer, demographics and location records, adding ``record_id`` and ``profile``.

    Unknown values become null. Record ids are assigned in customer id order, and a profile is
    identified by its smallest record id.
    """
    gender_labels = {**GENDERS, **{label: label for label in GENDERS.values()}}
    source_dfs = {
        CUSTOMERS: CleaningSpec(
            CUSTOMERS, bronze[CUSTOMERS], build_customer_transforms()
        )
        .result()
        .toDF(
            "customer_id",
            "source_key",
            "first_name",
            "last_name",
            "marital_status",
            "gender",
            "create_date",
        ),
        DEMOGRAPHICS: bronze[DEMOGRAPHICS].select(
            F.col("cid").alias("source_key"),
            F.when(F.col("bdate").between(MIN_BIRTH_DATE, today), F.col("bdate")).alias(
                "birthdate"
            ),
            decode_or_default(F.regexp_replace("gen", r"\s", ""), gender_labels).alias(
                "erp_gender"
            ),
        ),
        LOCATIONS: bronze[LOCATIONS].select(
            F.col("cid").alias("source_key"),
            standardize_synonyms(F.col("cntry"), COUNTRIES).alias("country"),
        ),
    }
    null_sentinels = dict.fromkeys(["first_name", "last_name"], "")
    null_sentinels |= dict.fromkeys(
        ["gender", "marital_status", "erp_gender", "country"], UNKNOWN
    )
    records = (
        union_all(
            df.withColumn("source", F.lit(source.name))
            for source, df in source_dfs.items()
        )
        .withColumns(
            {
                name: F.nullif(name, F.lit(sentinel))
                for name, sentinel in null_sentinels.items()
            }
        )
        .withColumn("key", normalize_key(F.col("source_key")))
    )
    with_record_id = add_surrogate_key(
        records,
        [F.asc_nulls_last("customer_id"), "source", *records.columns],
        "record_id",
    )
    # Normalized keys never contain a space, so space-prefixed customer ids cannot collide with them.
    with_group_key = with_record_id.withColumn(
        "owner",
        F.when(is_crm(), F.concat(F.lit(" "), "customer_id")).otherwise(F.col("key")),
    )
    profile_ids = materialize(
        with_group_key.groupBy("owner").agg(F.min("record_id").alias("profile"))
    )
    with_profile = skew_join(
        with_group_key, profile_ids, "owner", "left", right_may_be_hot=False
    )
    return materialize(
        with_profile.withColumn("profile", F.coalesce("profile", "record_id")).drop(
            "owner"
        )
    )


def latest_non_null(col_name: str, tiebreaker: str) -> Column:
    """Return the column's latest non-null value, ordered by ``create_date`` and then ``tiebreaker``."""
    return F.max_by(
        col_name, F.when(F.isnotnull(col_name), F.struct("create_date", tiebreaker))
    ).alias(col_name)


def build_erp_profiles(records: DataFrame) -> DataFrame:
    """Build one row per ERP profile by majority vote, to prevent fan-out in downstream joins."""
    fields = ("profile", "key", *ERP_FIELDS)
    return resolve_by_majority(
        records.filter(~is_crm()).select(*fields), "profile"
    ).select(*fields)


def build_crm_profiles(records: DataFrame, erp_profiles: DataFrame) -> DataFrame:
    """Build one row per CRM profile from its latest non-null values, left-joined to the ERP profile by key."""
    crm_profiles = (
        records.filter(is_crm())
        .groupBy("profile")
        .agg(
            *(latest_non_null(name, "record_id") for name in CRM_FIELDS),
            F.max("create_date").alias("create_date"),
        )
    )
    return skew_join(
        crm_profiles,
        erp_profiles.withColumnRenamed("profile", "erp_profile"),
        "key",
        "left",
        right_may_be_hot=False,
    )
